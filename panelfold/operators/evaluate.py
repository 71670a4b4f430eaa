"""Forecast evaluation: errors, out-of-sample R-squared and rank ICs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import guarded_corr
from ..functions.ranking import with_average_ranks
from ..session import cut_lineage
from ..spec import TIME


def forecast_mse(scored: DataFrame, by: Sequence[str] = ("model",), target: str = "y", pred: str = "pred") -> DataFrame:
    """Pair count and mean squared error per group."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col(target) - F.col(pred), 2)).alias("mse")
    )


def oos_r2(
    scored: DataFrame,
    null_pred: F.Column,
    by: Sequence[str] = ("model",),
    target: str = "y",
    pred: str = "pred",
) -> DataFrame:
    """``1 - SSE(model) / SSE(null)``; NULL when ``SSE(null)`` is 0.

    ``null_pred`` is the benchmark forecast as a column expression, usually
    a training mean, which may vary by row (for example by window).
    """
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pow(F.col(target) - F.col(pred), 2)).alias("sse"),
        F.sum(F.pow(F.col(target) - null_pred, 2)).alias("sse0"),
    )
    return agg.select(
        *by, "n", F.when(F.col("sse0") != 0, 1.0 - F.col("sse") / F.col("sse0")).alias("r2")
    )


def rank_correlation(
    df: DataFrame, by: Sequence[str], x: str, y: str, min_rows: int = 2
) -> DataFrame:
    """Spearman correlation of ``x`` and ``y`` per group over complete pairs.

    Both sides are ranked within the group (average ranks for ties), then
    Pearson's correlation of the ranks is taken; NULL below ``min_rows`` pairs
    or when either side is constant.  The pairs are materialised once, because
    both ranks read them.
    """
    pairs = cut_lineage(df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*by, x, y))
    ranked = with_average_ranks(pairs, by, {x: "_rx", y: "_ry"})
    agg = ranked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("_rx").alias("_vx"),
        F.var_pop("_ry").alias("_vy"),
        F.covar_pop("_rx", "_ry").alias("_cxy"),
    )
    return agg.select(
        *by, "n", guarded_corr(F.col("n"), F.col("_vx"), F.col("_vy"), F.col("_cxy"), min_rows).alias("ic")
    )


def rank_ic(scored: DataFrame, by: Sequence[str] = ("model", TIME)) -> DataFrame:
    """Monthly rank IC of forecasts against realised targets."""
    return rank_correlation(scored, by, "pred", "y")


def ic_summary(ics: DataFrame, by: Sequence[str] = ("model",), ic: str = "ic") -> DataFrame:
    """Mean, sample sd and t-statistic of defined ICs; ``t`` NULL unless sd > 0."""
    agg = ics.filter(F.col(ic).isNotNull()).groupBy(*by).agg(
        F.count(ic).alias("n_months"), F.avg(ic).alias("ic_mean"), F.stddev_samp(ic).alias("ic_std")
    )
    t = F.when(
        F.col("ic_std") > 0, F.col("ic_mean") / (F.col("ic_std") / F.sqrt(F.col("n_months").cast("double")))
    )
    return agg.withColumn("t_stat", t)


def newey_west_t(
    series: DataFrame, by: Sequence[str], order: str, value: str, lag: int | None = None
) -> DataFrame:
    """Newey-West t-statistic of each series' mean.

    Missing values are dropped first.  ``L = floor(4 (n/100)^(2/9))`` unless
    ``lag`` is given, clamped to ``[0, n-1]``.  Autocovariances are divided
    by ``n`` and weighted by ``1 - l/(L+1)``; ``t = mean / sqrt(var/n)``, 0
    when ``n < 2`` or ``var <= 0``.

    Each observation is paired with the ones up to ``L`` steps earlier by an
    equi-join on ``(by, t - l)``, so only ``n (L+1)`` pairs are formed.
    """
    g = Window.partitionBy(*by)
    pos = Window.partitionBy(*by).orderBy(order)
    x = series.filter(F.col(value).isNotNull() & ~F.isnan(value)).select(*by, order, value)
    x = (
        x.withColumn("_t", F.row_number().over(pos))
        .withColumn("_n", F.count(F.lit(1)).over(g))
        .withColumn("_dev", F.col(value) - F.avg(value).over(g))
    )
    if lag is None:
        lag_expr = F.floor(4.0 * F.pow(F.col("_n") / 100.0, 2.0 / 9.0)).cast("int")
    else:
        lag_expr = F.lit(int(lag))
    lag_expr = F.greatest(F.lit(0), F.least(lag_expr, (F.col("_n") - 1).cast("int")))
    x = x.withColumn("_maxlag", lag_expr)
    lags = x.select(*by, "_t", "_maxlag", "_n", "_dev", F.explode(F.sequence(F.lit(0), F.col("_maxlag"))).alias("_l"))
    prev = x.select(*by, F.col("_t").alias("_tp"), F.col("_dev").alias("_devp"))
    pairs = lags.withColumn("_tp", F.col("_t") - F.col("_l")).join(prev, [*by, "_tp"])
    gam = pairs.groupBy(*by, "_l").agg(
        (F.sum(F.col("_dev") * F.col("_devp")) / F.first("_n")).alias("_g"),
        F.first("_maxlag").alias("_maxlag"),
    )
    var = gam.groupBy(*by).agg(
        F.sum(
            F.when(F.col("_l") == 0, F.col("_g")).otherwise(
                2.0 * (1.0 - F.col("_l") / (F.col("_maxlag") + 1.0)) * F.col("_g")
            )
        ).alias("_var"),
        F.first("_maxlag").alias("lag"),
    )
    stats = x.groupBy(*by).agg(F.count(F.lit(1)).alias("n_months"), F.avg(value).alias("_mean"))
    out = stats.join(var, list(by), "left")
    t = F.when(
        (F.col("n_months") >= 2) & (F.col("_var") > 0),
        F.col("_mean") / F.sqrt(F.col("_var") / F.col("n_months")),
    ).otherwise(F.lit(0.0))
    return out.select(*by, "n_months", F.col("lag").cast("int").alias("lag"), t.alias("t_nw"))
