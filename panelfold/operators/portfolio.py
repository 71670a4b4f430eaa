"""Long-short portfolios from cross-sectional forecasts.

Weights are computed per ``by`` group (model and month by default).  Every
model and month shares one plan of grouped sums and joins, so a month of any
size spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clip
from ..functions.grouping import by_size, join_groups, with_totals
from ..functions.ranking import average_rank, value_ranks, with_average_ranks
from ..session import cut_lineage
from ..spec import ID, TIME

BY = ("model", TIME)


def _weights_by_value(scored: DataFrame, by: Sequence[str], pred: str) -> DataFrame:
    """Per group and distinct forecast: its centred rank ``_c`` and the rows that share it, ``_same``.

    Rank weights depend on a forecast only through this table, so the caps and
    totals are worked out on it and the rows are joined once.
    """
    ranks = value_ranks(scored, by, pred).filter(F.col("_same") > 0)
    return cut_lineage(ranks.select(*by, pred, "_same", (average_rank() - (F.col("_n") + 1.0) / 2.0).alias("_c")))


def rank_weights(
    scored: DataFrame,
    by: Sequence[str] = BY,
    pred: str = "pred",
    max_w: float | str = 0.05,
    eps: float = 1e-8,
) -> DataFrame:
    """Capped rank weights.

    Per group: ``w0 = rank - (n+1)/2``; ``w1 = w0 / (sum|w0| + eps)``;
    ``w2 = clip(w1, -max_w, max_w)``; ``weight = w2 / (sum|w2| + eps)``.
    Any increasing transform of ``pred`` leaves the weights unchanged.  A
    missing forecast has no weight.  ``max_w`` is a number or one of ``by``.
    """
    return by_size(
        scored, by,
        lambda rows: _rank_weights_in_tasks(rows, by, pred, max_w, eps),
        lambda rows: _rank_weights_spread(rows, by, pred, max_w, eps),
    )


def _rank_weights_in_tasks(scored: DataFrame, by: Sequence[str], pred: str, max_w: float | str, eps: float) -> DataFrame:
    cap = F.col(max_w) if isinstance(max_w, str) else F.lit(max_w)
    group = Window.partitionBy(*by)
    out = with_average_ranks(scored, by, {pred: "_w"}).withColumn("_w", F.col("_w") - (F.count("_w").over(group) + 1.0) / 2.0)
    out = out.withColumn("_w", clip(F.col("_w") / (F.sum(F.abs("_w")).over(group) + eps), -cap, cap))
    return out.withColumn("weight", F.col("_w") / (F.sum(F.abs("_w")).over(group) + eps)).drop("_w")


def _rank_weights_spread(scored: DataFrame, by: Sequence[str], pred: str, max_w: float | str, eps: float) -> DataFrame:
    cap = F.col(max_w) if isinstance(max_w, str) else F.lit(max_w)
    values = with_totals(_weights_by_value(scored, by, pred), by, _gross=F.sum(F.col("_same") * F.abs("_c")))
    capped = values.withColumn("_w", clip(F.col("_c") / (F.col("_gross") + eps), -cap, cap))
    capped = with_totals(capped, by, _capped=F.sum(F.col("_same") * F.abs("_w")))
    weights = capped.select(*by, pred, (F.col("_w") / (F.col("_capped") + eps)).alias("weight"))
    return join_groups(scored, weights, [*by, pred], "left")


def demeaned_weights(scored: DataFrame, by: Sequence[str] = BY, pred: str = "pred") -> DataFrame:
    """``(pred - mean) / sum|pred - mean|`` per group; all 0 when that sum is 0."""
    out = with_totals(scored, by, _mean=F.avg(pred)).withColumn("_d", F.col(pred) - F.col("_mean"))
    out = with_totals(out, by, _gross=F.sum(F.abs("_d")))
    weight = F.when(F.col("_gross") > 0, F.col("_d") / F.col("_gross")).otherwise(F.lit(0.0))
    return out.withColumn("weight", weight).drop("_mean", "_d", "_gross")


def _halve_legs(values: DataFrame, by: Sequence[str], column: str, out: str) -> DataFrame:
    """Scale the positive and the negative side of ``column`` to an absolute sum of 0.5 each."""
    x, same = F.col(column), F.col("_same")
    legs = with_totals(
        values, by, _long=F.sum(F.when(x > 0, same * x).otherwise(0.0)), _short=F.sum(F.when(x < 0, -same * x).otherwise(0.0))
    )
    scaled = F.when(x > 0, 0.5 * x / F.col("_long")).when(x < 0, 0.5 * x / F.col("_short")).otherwise(F.lit(0.0))
    both = (F.col("_long") > 0) & (F.col("_short") > 0)
    return legs.withColumn(out, F.when(both, scaled).otherwise(F.lit(0.0))).drop("_long", "_short")


def balanced_weights(
    scored: DataFrame, by: Sequence[str] = BY, pred: str = "pred", max_w: float = 0.05
) -> DataFrame:
    """Rank weights with each leg holding half the gross exposure.

    ``c = rank - (n+1)/2``; each leg scaled to an absolute sum of 0.5, clipped
    to ``+-max_w``, then rescaled to 0.5.  All 0 when either leg is empty.
    """
    values = _halve_legs(_weights_by_value(scored, by, pred), by, "_c", "_s")
    values = values.withColumn("_k", clip("_s", F.lit(-max_w), F.lit(max_w)))
    weights = _halve_legs(values, by, "_k", "weight").select(*by, pred, "weight")
    return join_groups(scored, weights, [*by, pred], "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))


def portfolio_returns(weighted: DataFrame, by: Sequence[str] = BY, target: str = "y") -> DataFrame:
    """``sum(weight * target)`` and the pair count per group."""
    return weighted.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("weight") * F.col(target)).alias("ret")
    )


def traded_volume(weighted: DataFrame, series: str = "model", key: str = ID, time: str = TIME) -> DataFrame:
    """Per series and month: the sum over firms of the change in weight since the series' preceding month.

    A firm without a weight in one of the two months counts as 0 there, and
    before the first month all weights are 0.  Every weight is sent to its own
    month and, with a minus sign, to the next one, so no firm history is sorted.
    """
    order = Window.partitionBy(series).orderBy(time)
    held = weighted.filter(F.col("weight").isNotNull())
    # One row per series and month, so the window is bounded by the calendar.
    months = held.select(series, time).distinct().withColumn("_next", F.lead(time).over(order))
    now = held.select(series, time, key, "weight")
    then = held.join(months, [series, time]).filter(F.col("_next").isNotNull()).select(
        series, F.col("_next").alias(time), key, (-F.col("weight")).alias("weight")
    )
    changes = now.unionByName(then).groupBy(series, time, key).agg(F.abs(F.sum("weight")).alias("_change"))
    return changes.groupBy(series, time).agg(F.sum("_change").alias("traded"))


def return_by_group(weighted: DataFrame, group: str, by: str = "model", target: str = "y", time: str = TIME) -> DataFrame:
    """Exposure and annual return of each part of a portfolio: ``(by, group, n_firms, exposure, ann_ret)``.

    Both are averages over all months in which the portfolio has weights.  Rows
    without a group count as ``unknown``.
    """
    held = weighted.filter(F.col("weight").isNotNull()).withColumn(group, F.coalesce(group, F.lit("unknown")))
    months = held.select(by, time).distinct().groupBy(by).agg(F.count(F.lit(1)).alias("_months"))
    firms = held.groupBy(by, group, ID).agg(F.sum(F.abs("weight")).alias("_gross"), F.sum(F.col("weight") * F.col(target)).alias("_ret"))
    parts = firms.groupBy(by, group).agg(F.count(F.lit(1)).alias("n_firms"), F.sum("_gross").alias("_gross"), F.sum("_ret").alias("_ret"))
    return parts.join(months, by).select(
        by, group, "n_firms", (F.col("_gross") / F.col("_months")).alias("exposure"), (12 * F.col("_ret") / F.col("_months")).alias("ann_ret")
    )


def market_benchmark(panel: DataFrame, target: str, time: str = TIME) -> DataFrame:
    """Equal-weighted mean target per month with at least one target."""
    return (
        panel.filter(F.col(target).isNotNull())
        .groupBy(time)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("ret"))
    )


def cumulative_return(series: DataFrame, by: Sequence[str] = ("model",), time: str = TIME) -> DataFrame:
    """``prod(1 + ret) - 1`` up to each date, per series.

    The window holds one series (one row per month), so its size is bounded
    by the calendar, not by the panel.
    """
    w = Window.partitionBy(*by).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return series.select(*by, time, (F.product(1.0 + F.col("ret")).over(w) - 1.0).alias("cum_ret"))


def annualized_performance(
    series: DataFrame,
    by: Sequence[str] = ("model",),
    ddof: int = 1,
    zero_vol: str = "zero",
) -> DataFrame:
    """Annual mean, volatility and Sharpe ratio of monthly returns.

    ``ddof=1`` uses the sample sd (NULL below two months), ``ddof=0`` the
    population sd.  When volatility is 0 or NULL, ``zero_vol='zero'`` gives
    a Sharpe of 0 and ``zero_vol='null'`` gives NULL.
    """
    sd = F.stddev_samp("ret") if ddof == 1 else F.stddev_pop("ret")
    agg = series.groupBy(*by).agg(
        F.count("ret").alias("n_months"),
        (F.avg("ret") * 12.0).alias("ann_ret"),
        (sd * F.sqrt(F.lit(12.0))).alias("ann_vol"),
    )
    ratio = F.try_divide(F.col("ann_ret"), F.col("ann_vol"))
    good = F.col("ann_vol").isNotNull() & (F.col("ann_vol") != 0)
    fallback = F.lit(0.0) if zero_vol == "zero" else F.lit(None).cast("double")
    return agg.withColumn("sharpe", F.when(good, ratio).otherwise(fallback))


def with_market(returns: DataFrame, market: DataFrame, time: str = TIME) -> DataFrame:
    """Model return series plus the market benchmark as model ``market``.

    The market is restricted to months that any model's series holds.
    """
    months = returns.select(time).distinct()
    mkt = market.join(months, time, "left_semi").select(F.lit("market").alias("model"), time, "ret")
    return returns.select("model", time, "ret").unionByName(mkt)
