"""Submitted forecasts: current submission per model, firm and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import finite_or_null
from ..spec import ID, TARGET, TIME

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField(ID, T.LongType()),
        T.StructField(TIME, T.DateType()),
        T.StructField("pred", T.DoubleType()),
        T.StructField("made_at", T.TimestampType()),
    ]
)
FORECAST_COLUMNS = ("model", ID, TIME, "pred", "made_at")


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FORECAST_SCHEMA).parquet(path)


def current_forecasts(raw: DataFrame) -> DataFrame:
    """Latest submission per ``(model, id, month of eom)``.

    ``eom`` becomes the month's last day; NaN and infinite forecasts become
    NULL.  A NULL in the latest submission stays NULL.  Exact repeats carry
    the same ``made_at`` and values, so whichever copy wins is the same.
    """
    return (
        raw.groupBy("model", F.col(ID), F.last_day(TIME).alias(TIME))
        .agg(F.max_by(F.struct("pred", "made_at"), F.col("made_at")).alias("r"))
        .select("model", ID, TIME, finite_or_null("r.pred").alias("pred"), F.col("r.made_at").alias("made_at"))
    )


def write_forecasts(forecasts: DataFrame, path: str, n_files: int | None = None) -> None:
    """Write current forecasts partitioned by model.

    Range partitioning on ``(model, eom, id)`` keeps a dominant model from
    landing in one task and keeps files per model few.
    """
    n = n_files or int(forecasts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forecasts.repartitionByRange(n, "model", TIME, ID).write.mode("overwrite").partitionBy("model").parquet(path)


def read_forecast_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FORECAST_SCHEMA).parquet(path).select(*FORECAST_COLUMNS)


def scored_pairs(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Forecasts joined to realised targets on ``(id, eom)``, both non-NULL.

    Returns ``model, id, eom, pred, y``.  The join shuffles both sides on
    the firm-month key; AQE splits a skewed key if one appears.
    """
    y = panel.select(ID, TIME, F.col(TARGET).alias("y")).filter(F.col("y").isNotNull())
    return (
        forecasts.filter(F.col("pred").isNotNull())
        .select("model", ID, TIME, "pred")
        .join(y, [ID, TIME])
    )


def orphan_forecasts(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Current forecasts whose firm-month the panel does not hold."""
    return forecasts.select("model", ID, TIME).join(panel.select(ID, TIME), [ID, TIME], "left_anti")
