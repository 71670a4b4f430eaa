"""Scoring jobs: portfolios, errors and rank ICs of the submitted forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate as ev
from ..operators import portfolio as pf
from ..session import cut_lineage, store_version
from ..sources.results import write_wide_csv
from ..spec import ID, SIZE_GROUP, TARGET, TIME
from . import inputs

WEIGHT_COLUMNS = ("model", ID, TIME, "weight")


def scored_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current forecasts with their target, materialised for the several reads that follow."""
    return cut_lineage(inputs.scored(spark, data_dir))


def rank_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.rank_weights(scored_once(spark, data_dir)).select(*WEIGHT_COLUMNS)


def demeaned_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.demeaned_weights(scored_once(spark, data_dir)).select(*WEIGHT_COLUMNS)


def balanced_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.balanced_weights(scored_once(spark, data_dir)).select(*WEIGHT_COLUMNS)


def model_returns(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Monthly rank-weighted long-short return per model: ``model, eom, n, ret``."""
    return pf.portfolio_returns(pf.rank_weights(scored or scored_once(spark, data_dir)))


def portfolio_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_returns(spark, data_dir).select("model", TIME, "n", "ret")


def portfolio_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each model's portfolio trades, and the trading cost that would consume its return."""
    weighted = cut_lineage(pf.rank_weights(scored_once(spark, data_dir)))
    monthly = pf.portfolio_returns(weighted).join(pf.traded_volume(weighted), ["model", TIME])
    return monthly.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_months"), F.avg("traded").alias("turnover"), (12 * F.avg("ret")).alias("ann_ret"),
        F.try_divide(F.avg("ret"), F.avg("traded")).alias("breakeven_cost"),
    )


def return_by_firm_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model's return comes from firms large enough to trade."""
    weighted = pf.rank_weights(scored_once(spark, data_dir))
    sizes = inputs.panel(spark, data_dir, [SIZE_GROUP]).select(ID, TIME, SIZE_GROUP)
    return pf.return_by_group(cut_lineage(weighted.join(sizes, [ID, TIME], "left")), SIZE_GROUP)


def market_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.market_benchmark(inputs.panel(spark, data_dir, [TARGET]), TARGET).select(TIME, "n", "ret")


def return_series(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Model returns plus the market over the months the models cover; ``scored`` spares building the pairs."""
    market = pf.market_benchmark(inputs.panel(spark, data_dir, [TARGET]), TARGET)
    return pf.with_market(model_returns(spark, data_dir, scored), market)


def cumulative_return_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.cumulative_return(return_series(spark, data_dir))


def annualized_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.annualized_performance(return_series(spark, data_dir)).select(
        "model", "n_months", "ann_ret", "ann_vol", "sharpe"
    )


def oos_r2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = inputs.train_target_mean(spark, data_dir)
    null_pred = F.lit(m).cast("double")
    return ev.oos_r2(inputs.scored(spark, data_dir), null_pred).select("model", "n", "r2")


def forecast_mse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.forecast_mse(inputs.scored(spark, data_dir)).select("model", "n", "mse")


def rank_ic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.rank_ic(inputs.scored(spark, data_dir)).select("model", TIME, "n", "ic")


def ic_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.ic_summary(rank_ic_job(spark, data_dir)).select("model", "n_months", "ic_mean", "ic_std", "t_stat")


def ic_newey_west_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ics = rank_ic_job(spark, data_dir)
    return ev.newey_west_t(ics, ["model"], TIME, "ic").select("model", "n_months", "lag", "t_nw")


def model_scoreboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per submitted model, plus ``market``: R-squared, returns, Sharpe and IC strength."""
    scored = scored_once(spark, data_dir)
    m = inputs.train_target_mean(spark, data_dir)
    r2 = ev.oos_r2(scored, F.lit(m).cast("double")).select("model", "r2")
    perf = pf.annualized_performance(return_series(spark, data_dir, scored)).select("model", "ann_ret", "ann_vol", "sharpe")
    ics = cut_lineage(ev.rank_ic(scored))
    summ = ev.ic_summary(ics).select("model", "ic_mean", F.col("t_stat").alias("ic_t"))
    nw = ev.newey_west_t(ics, ["model"], TIME, "ic").select("model", F.col("t_nw").alias("ic_t_nw"))
    models = inputs.forecasts(spark, data_dir).select("model").distinct().unionByName(
        spark.range(1).select(F.lit("market").alias("model"))
    )
    out = models.join(r2, "model", "left").join(perf, "model", "left").join(summ, "model", "left").join(nw, "model", "left")
    return out.select("model", "r2", "ann_ret", "ann_vol", "sharpe", "ic_mean", "ic_t", "ic_t_nw")


# The models exported by the wide return report, in column order.
EXPORTED_MODELS = ("ridge_all", "ridge_pca", "xgb_all", "xgb_sel", "hist_avg")


def portfolio_returns_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns pivoted to one column per exported model plus the market, written as CSV."""
    returns = model_returns(spark, data_dir)
    months = returns.select(TIME).distinct()
    wide = months.join(
        returns.groupBy(TIME).pivot("model", list(EXPORTED_MODELS)).agg(F.first("ret")), TIME, "left"
    )
    market = pf.market_benchmark(inputs.panel(spark, data_dir, [TARGET]), TARGET).select(TIME, F.col("ret").alias("market"))
    wide = wide.join(market, TIME, "left").select(TIME, *EXPORTED_MODELS, "market")
    store_version(spark, "portfolio_returns_wide", data_dir, lambda out: write_wide_csv(wide, out, order_by=TIME))
    return wide


def entity_mean_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each firm's training mean target for valid and test rows, else the pooled mean."""
    from ..operators.models import entity_mean_forecast
    from ..sources.tables import split_bounds

    bounds = split_bounds(spark, data_dir)
    panel = inputs.panel(spark, data_dir, [TARGET])
    train = panel.filter(inputs.split_filter(bounds, "train"))
    rows = panel.filter(inputs.split_filter(bounds, "valid") | inputs.split_filter(bounds, "test"))
    return entity_mean_forecast(train, rows).select(ID, TIME, "pred")
