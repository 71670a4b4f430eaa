"""Benchmark forecasts: pooled and per-entity training means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..spec import ID, TARGET


def entity_mean_forecast(train: DataFrame, rows: DataFrame, key: str = ID, target: str = TARGET) -> DataFrame:
    """Predict each entity's training mean target; the pooled training mean for unseen ones.

    The per-entity means are joined by key (Spark picks the join strategy
    from their size); the pooled mean is one aggregate value.
    """
    fit = train.filter(F.col(target).isNotNull())
    means = fit.groupBy(key).agg(F.avg(target).alias("_m"))
    pooled = fit.agg(F.avg(target)).first()[0]
    return (
        rows.join(means, key, "left")
        .withColumn("pred", F.coalesce(F.col("_m"), F.lit(pooled).cast("double")))
        .drop("_m")
    )
