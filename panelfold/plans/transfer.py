"""Does a return model trained on one country carry over to another?

Every market's test rows are scored by three ridge models: one trained on the
home market, one on the market itself and one on all markets together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import evaluate as ev
from ..operators import folds, linear
from ..operators.windowed import prepare_windows
from ..session import cut_lineage
from ..sources.tables import feature_catalog, split_bounds, table_path
from ..sources.vendor import vendor_panel
from ..spec import COUNTRY, FEATURES, TARGET, TIME

ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0)
# The training set of all markets.  Country codes are upper case, so no market has this name.
POOLED = "pooled"


def transfer_scores(
    rows: DataFrame,
    overrides: DataFrame | None = None,
    home: str = "USA",
    alphas: Sequence[float] = ALPHAS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """R-squared and mean monthly IC per market and training set.

    The sets are the home market (named in lower case, ``usa``), ``local`` and
    ``pooled``.

    ``rows`` have ``split``, the country, the month, the target and the
    features.  A row joins the training sets it belongs to, two at most, and a
    test row the three that score it, so all sets are fitted in one plan.
    Alpha has the lowest squared error on the set's valid rows, the smaller one
    on ties or without valid rows.  A set without train rows gives no row.
    """
    market = F.col(COUNTRY)
    own = F.array(market, F.lit(POOLED))
    scorers = F.array_distinct(F.array(F.lit(home), market, F.lit(POOLED)))
    member = rows.filter(F.col(TARGET).isNotNull()).select(
        F.explode(F.when(F.col("split") == "test", scorers).otherwise(own)).alias("trained"),
        F.col("split").alias("role"), market.alias("market"), TIME, TARGET, *features,
    )
    prepared, _ = prepare_windows(member, ["trained"], features, overrides=overrides)
    train = prepared.filter("role = 'train'")
    mom, shift = linear.moments(train, features, TARGET, ["trained"])
    fits = cut_lineage(linear.fit_linear(mom, shift, features, TARGET, list(enumerate(alphas)), ["trained"]))

    error = F.pow(F.col(TARGET) - F.col("pred"), 2)
    valid = linear.predict(prepared.filter("role = 'valid'"), fits, features, ["trained"])
    mse = valid.groupBy("trained", "setting_id").agg(F.avg(error).alias("mse"))
    best = Window.partitionBy("trained").orderBy(F.col("mse").asc_nulls_last(), "alpha")
    chosen = fits.join(mse, ["trained", "setting_id"], "left").withColumn("_r", F.row_number().over(best)).filter("_r = 1")
    means = train.groupBy("trained").agg(F.avg(TARGET).alias("y_null"))

    scored = linear.predict(prepared.filter("role = 'test'"), chosen, features, ["trained"])
    by = ["market", "trained"]
    scored = cut_lineage(scored.join(F.broadcast(means), "trained").select(*by, TIME, F.col(TARGET).alias("y"), "pred", "y_null"))
    r2 = ev.oos_r2(scored, F.col("y_null"), by)
    ics = ev.rank_ic(scored, [*by, TIME]).groupBy(*by).agg(F.avg("ic").alias("ic_mean"))
    names = F.array_compact(
        F.array(
            F.when(F.col("trained") == home, F.lit(home.lower())),
            F.when(F.col("trained") == F.col("market"), F.lit("local")),
            F.when(F.col("trained") == POOLED, F.lit(POOLED)),
        )
    )
    return r2.join(ics, by, "left").select(
        "market", F.explode(names).alias("trained_on"), F.col("n").alias("n_test"), "r2", "ic_mean"
    )


def country_transfer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How US-trained, locally trained and pooled ridge models do in every market of the vendor's panel."""
    panel = vendor_panel(spark.read.parquet(table_path(data_dir, "vendor_months")))
    rows = cut_lineage(folds.temporal_split(panel, split_bounds(spark, data_dir)))
    return transfer_scores(rows, feature_catalog(spark, data_dir).select("feature", "skewed"))
