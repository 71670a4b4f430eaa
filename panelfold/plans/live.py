"""Live scoring: fit once, store the parameters and the model, score the newest month from what is stored."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import linear, preprocess
from ..operators import portfolio as pf
from ..session import latest_version, store_version
from ..spec import FEATURES, ID, TIME
from . import inputs, prepare
from .linear_models import ridge_fits, validation_curve

MODEL_SCHEMA = "setting_id int, alpha double, intercept double, coefs array<double>"


def store_model(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Fit preprocessing and the validation-tuned ridge; write ``params/`` and ``model/`` under ``out_dir``."""
    data, fits, settings = ridge_fits(spark, data_dir)
    chosen = validation_curve(data, fits, settings).filter("chosen").select("setting_id")
    fits.join(chosen, "setting_id", "left_semi").coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "model"))
    params = prepare.stored_params(spark, latest_version(spark, "prepared_impute_first", data_dir))
    params.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "params"))


def score_stored(rows: DataFrame, model_dir: str, order: str = preprocess.IMPUTE_FIRST.order) -> DataFrame:
    """Forecasts and rank weights of ``rows`` from the stored parameters and model: ``id, eom, pred, weight``.

    Nothing is fitted here, so a firm's forecast does not depend on the other rows.
    """
    spark = rows.sparkSession
    params = spark.read.parquet(os.path.join(model_dir, "params"))
    model = spark.read.schema(MODEL_SCHEMA).parquet(os.path.join(model_dir, "model"))
    prepared = preprocess.apply_preprocess(rows.select(ID, TIME, *FEATURES), params, FEATURES, (), order)
    scored = linear.predict(prepared, model, FEATURES).select(ID, TIME, "pred")
    return pf.rank_weights(scored, [TIME]).select(ID, TIME, "pred", "weight")


def newest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current panel rows of the latest month, whether or not their target is known yet."""
    last = inputs.panel(spark, data_dir, []).agg(F.max(TIME)).first()[0]
    if last is None:
        return inputs.panel(spark, data_dir, FEATURES)
    return inputs.panel_between(spark, data_dir, last, last, FEATURES)


def score_new_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store_version(spark, "live_model", data_dir, lambda out: store_model(spark, data_dir, out))
    return score_stored(newest_month(spark, data_dir), latest_version(spark, "live_model", data_dir))
