"""Jobs over the current panel: splits, windows, profiles and fitted preprocessing."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import clip, signed_log
from ..operators import encode, folds, preprocess, profile
from ..session import cut_lineage, store_version
from ..sources.tables import backtest_runs, feature_catalog, split_bounds, table_path
from ..spec import COUNTRY, FEATURES, ID, SIZE_GROUP, TARGET, TIME
from . import inputs


def labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current panel rows with their split; rows outside every split are dropped."""
    return folds.temporal_split(inputs.panel(spark, data_dir), split_bounds(spark, data_dir))


def temporal_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows train, valid or test and write the panel partitioned by split."""

    def write(out: str) -> DataFrame:
        labelled_panel(spark, data_dir).repartitionByRange(TIME, ID).write.partitionBy("split").parquet(out)
        return spark.read.parquet(out).select(ID, TIME, "split")

    return store_version(spark, "panel_by_split", data_dir, write)


def panel_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bounds = split_bounds(spark, data_dir)
    labelled = inputs.panel(spark, data_dir, [TARGET]).withColumn("split", folds.split_label(bounds))
    return profile.panel_profile(labelled, list(bounds))


def select_predictors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = spark.read.parquet(table_path(data_dir, "stock_months")).schema
    return profile.select_predictors(schema, feature_catalog(spark, data_dir))


def clean_finite_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.clean_finite_report(labelled_panel(spark, data_dir), FEATURES).select(
        "split", "n_before", "n_after", "n_dropped"
    )


def target_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with at least one target, numbered from 0."""
    return folds.calendar(inputs.panel(spark, data_dir, [TARGET])).cache()


def rolling_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    w = folds.rolling_windows(target_calendar(spark, data_dir), backtest_runs(spark, data_dir))
    return w.select("run_id", "window_id", "train_start", "train_end", "test_start", "test_end", "phase")


def block_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of the current panel inside the train and valid splits, numbered from 0."""
    bounds = split_bounds(spark, data_dir)
    start = min(bounds["train"][0], bounds["valid"][0])
    end = max(bounds["train"][1], bounds["valid"][1])
    rows = inputs.panel(spark, data_dir, [TARGET]).filter(F.col(TIME).between(F.lit(start), F.lit(end)))
    return folds.calendar(rows, target=None).cache()


def rolling_blocks_job(spark: SparkSession, data_dir: str, train_size: int = 12, val_size: int = 0, step: int = 12) -> DataFrame:
    blocks = folds.rolling_blocks(block_calendar(spark, data_dir), train_size, val_size, step)
    return blocks.select("i_window", "start", "train_end", "end")


def window_audit_job(spark: SparkSession, data_dir: str, min_rows: int = 1000) -> DataFrame:
    cal = block_calendar(spark, data_dir)
    blocks = folds.rolling_blocks(cal)
    rows = inputs.panel(spark, data_dir, [TARGET]).filter(F.col(TARGET).isNotNull())
    return folds.window_audit(blocks, rows, cal, min_rows).select("i_window", "n_train_rows", "status")


def expanding_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bounds = split_bounds(spark, data_dir)
    start, end = bounds["test"]
    rows = inputs.panel(spark, data_dir, [TARGET]).filter(F.col(TARGET).isNotNull())
    return folds.expanding_windows(rows, list(range(start.year, end.year + 1)))


def assign_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = target_calendar(spark, data_dir)
    windows = folds.rolling_windows(cal, backtest_runs(spark, data_dir))
    wm = folds.window_months(windows, cal)
    rows = inputs.panel(spark, data_dir, [TARGET]).filter(F.col(TARGET).isNotNull()).select(ID, TIME)
    return folds.assign_windows(rows, wm).select("run_id", "window_id", ID, TIME, "role")


# ---- fitted parameters on the train split ----------------------------------


def train_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature values of the train split in long form, materialised because every fit reads them more than once."""
    return cut_lineage(preprocess.to_long(inputs.train_panel(spark, data_dir, FEATURES), [], FEATURES))


def impute_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians per feature, stored as a parameter table."""
    med = preprocess.fit_median(train_long(spark, data_dir)).select("feature", "n_obs", "median", "all_missing")

    def write(out: str) -> DataFrame:
        med.write.parquet(out)
        return spark.read.parquet(out)

    return store_version(spark, "impute_median_params", data_dir, write)


def skew_screen_job(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    sk = preprocess.fit_skewness(train_long(spark, data_dir))
    flags = preprocess.skew_flags(sk, feature_catalog(spark, data_dir), threshold)
    return flags.select("feature", "n", "skewness", F.col("log").alias("flagged"))


def winsor_bounds_job(spark: SparkSession, data_dir: str, lower_q: float = 0.01, upper_q: float = 0.99) -> DataFrame:
    return preprocess.fit_bounds(train_long(spark, data_dir), (), lower_q, upper_q).select("feature", "lower", "upper")


def standardize_params_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess.fit_moments(train_long(spark, data_dir)).select("feature", "mean", "sd")


def approx_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles 1, 50 and 99 per feature from a bounded-memory sketch."""
    from ..functions.ranking import approx_quantiles

    long = train_long(spark, data_dir).filter(F.col("value").isNotNull())
    q = approx_quantiles(long, ["feature"], "value", [0.01, 0.5, 0.99])
    return q.select(
        "feature", F.col("n").alias("n_obs"), F.col("q")[0].alias("q01"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q99")
    )


def _skew_stages(before: DataFrame, after: DataFrame, top: int) -> DataFrame:
    """The ``top`` features by absolute skewness of the values ``before`` and ``after`` a treatment."""
    both = before.select("feature", F.lit("before").alias("stage"), "value").unionByName(
        after.select("feature", F.lit("after").alias("stage"), "value")
    )
    sk = preprocess.fit_skewness(both, ["stage"]).filter(F.col("skewness").isNotNull())
    w = Window.partitionBy("stage").orderBy(F.abs("skewness").desc(), F.col("feature"))
    ranked = sk.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("stage", "rank", "feature", "skewness")


def skew_report_job(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top features by absolute skewness before and after a signed log of every feature."""
    long = train_long(spark, data_dir).filter(F.col("value").isNotNull())
    return _skew_stages(long, long.withColumn("value", signed_log("value")), top)


def skew_report_after_clip_job(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top features by absolute skewness before and after clipping to the winsorizing bounds."""
    long = train_long(spark, data_dir).filter(F.col("value").isNotNull())
    clipped = long.join(preprocess.fit_bounds(long), "feature").withColumn("value", clip("value", F.col("lower"), F.col("upper")))
    return _skew_stages(long, clipped, top)


def one_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = inputs.panel(spark, data_dir, [COUNTRY, SIZE_GROUP])
    train = inputs.train_panel(spark, data_dir, [COUNTRY, SIZE_GROUP])
    vocab = encode.one_hot_vocabulary(train, [COUNTRY, SIZE_GROUP])
    return encode.one_hot_long(panel, [ID, TIME], vocab)


# The characteristics whose pairwise products the interaction report adds.
INTERACTION_FEATURES = ("be_me", "gp_at", "ret_12_1", "ivol_ff3_21d")


def interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.interactions(inputs.panel(spark, data_dir, INTERACTION_FEATURES), [ID, TIME], INTERACTION_FEATURES)


def log_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.log_size(inputs.panel(spark, data_dir, ["me"])).select(ID, TIME, "log_me")


# ---- prepared datasets ----------------------------------------------------------


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    config: preprocess.PreprocessConfig = preprocess.IMPUTE_FIRST,
) -> DataFrame:
    """Split the panel, fit preprocessing on train rows, apply it to all splits and persist.

    Writes ``data/`` (partitioned by split), ``params/`` (one JSON row per
    feature) and ``summary/`` (one JSON row).  Returns the prepared rows read
    back from ``data/``.
    """
    labelled = cut_lineage(labelled_panel(spark, data_dir).select("split", ID, TIME, TARGET, *FEATURES))
    train = labelled.filter(F.col("split") == "train")
    overrides = feature_catalog(spark, data_dir).select("feature", "skewed")
    params = preprocess.fit_preprocess(train, FEATURES, (), config, overrides).cache()
    prepared = preprocess.apply_preprocess(labelled, params, FEATURES, (), config.order)
    data_path = os.path.join(out_dir, "data")
    prepared.repartitionByRange(TIME, ID).write.mode("overwrite").partitionBy("split").parquet(data_path)
    params.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "params"))
    result = spark.read.parquet(data_path).select("split", ID, TIME, TARGET, *FEATURES)
    counts = {r["split"]: r["n"] for r in result.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    logged = [r["feature"] for r in params.filter(F.col("log")).select("feature").collect()]
    summary = {
        "order": config.order,
        "rows_per_split": counts,
        "predictors": list(FEATURES),
        "logged_features": sorted(logged, key=FEATURES.index),
        "skew_threshold": config.skew_threshold,
        "winsor_quantiles": [config.lower_q, config.upper_q],
    }
    spark.createDataFrame([(json.dumps(summary),)], "summary string").coalesce(1).write.mode("overwrite").text(
        os.path.join(out_dir, "summary")
    )
    return result


PARAMS_SCHEMA = (
    "feature string, median double, all_missing boolean, log boolean, lower double, upper double, mean double, "
    "sd double, skewness double"
)


def stored_params(spark: SparkSession, out_dir: str) -> DataFrame:
    """The parameters that ``prepare_dataset`` wrote under ``out_dir``, ready for ``apply_preprocess``."""
    return spark.read.schema(PARAMS_SCHEMA).json(os.path.join(out_dir, "params"))


def prepare_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_version(spark, "prepared_impute_first", data_dir, lambda out: prepare_dataset(spark, data_dir, out, preprocess.IMPUTE_FIRST))


def prepare_dataset_log_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_version(spark, "prepared_log_first", data_dir, lambda out: prepare_dataset(spark, data_dir, out, preprocess.LOG_FIRST))
