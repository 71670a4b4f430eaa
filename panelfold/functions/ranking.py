"""Ranks and quantiles over keyed groups of any size.

Both come from one small idea: count the rows of each distinct value, then add
the counts up in value order.  ``value_ranks`` does this without ever sorting a
large group in one task.  Borders taken from the values themselves cut a large
group into slices of similar length, however close its values lie; counts are
added up inside each slice, and the few slices of a group are added up in turn.
A value that a third of all rows share is one row of that table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .grouping import by_size, join_groups, side_by_side

# Distinct values in a slice, on average.
SLICE_VALUES = 50_000


def slices_below(borders: Column, value: Column) -> Column:
    """How many of the sorted, non-empty ``borders`` are at most ``value``, by binary search."""
    halvings = F.sequence(F.ceil(F.log2(F.size(borders) + 1)).cast("int") - 1, F.lit(0), F.lit(-1))
    steps = F.transform(halvings, lambda k: F.pow(F.lit(2.0), k).cast("int"))
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(borders, at + step - 1) <= value, at + step).otherwise(at)
    )


def with_slices(counts: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Number the slice of each distinct value in ``_slice``; it never falls as the value rises.

    The hash of a value decides whether it is a border, so about one in
    ``SLICE_VALUES`` is, and every reading of the data finds the same ones.
    """
    is_border = F.col(value).isNotNull() & (F.pmod(F.xxhash64(value), F.lit(SLICE_VALUES)) == 0)
    borders = counts.filter(is_border).groupBy(*by).agg(F.sort_array(F.collect_list(value)).alias("_borders"))
    found = F.when(F.col("_borders").isNull() | F.col(value).isNull(), 0).otherwise(slices_below(F.col("_borders"), F.col(value)))
    return join_groups(counts, borders, by, "left").withColumn("_slice", found).drop("_borders")


def value_ranks(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Per group and distinct value: rows with it, rows below it, and present rows in the group.

    Returns ``(by..., value, _same, _below, _n)``.  NULL values have one row per
    group with ``_same`` 0 and count for nobody.  NaN sorts above all numbers.
    """
    counts = with_slices(df.groupBy(*by, value).agg(F.count(value).alias("_same")), by, value)
    lower = Window.partitionBy(*by, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn("_lower", F.coalesce(F.sum("_same").over(lower), F.lit(0)))
    # A group has one slice for every SLICE_VALUES distinct values, so these windows stay small.
    group = Window.partitionBy(*by)
    before = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = counts.groupBy(*by, "_slice").agg(F.sum("_same").alias("_in_slice")).select(
        *by, "_slice", F.coalesce(F.sum("_in_slice").over(before), F.lit(0)).alias("_before"),
        F.sum("_in_slice").over(group).alias("_n"),
    )
    return join_groups(inside, slices, [*by, "_slice"]).select(
        *by, value, "_same", (F.col("_before") + F.col("_lower")).alias("_below"), "_n"
    )


def average_rank() -> Column:
    """The mean rank of the rows that share a value, from the columns of ``value_ranks``."""
    return F.when(F.col("_same") > 0, F.col("_below") + (F.col("_same") + 1.0) / 2.0)


def with_average_ranks(df: DataFrame, by: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """Add the ascending rank of each column of ``columns`` within ``by`` under its new name.

    Ties share their mean rank.  NULL values get a NULL rank and do not count.
    ``df`` is read several times, so cut its lineage first when it is costly.
    """
    return by_size(df, by, lambda rows: _ranks_in_tasks(rows, by, columns), lambda rows: _ranks_spread(rows, by, columns))


def _ranks_in_tasks(df: DataFrame, by: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    out = side_by_side(df, by)
    for value, name in columns.items():
        first = F.rank().over(Window.partitionBy(*by).orderBy(F.col(value).asc_nulls_last()))
        same = F.count(value).over(Window.partitionBy(*by, value))
        out = out.withColumn(name, F.when(F.col(value).isNotNull(), first + (same - 1) / 2.0))
    return out


def _ranks_spread(df: DataFrame, by: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    out = df
    for value, name in columns.items():
        ranks = value_ranks(df, by, value).select(*by, value, average_rank().alias(name))
        out = join_groups(out, ranks, [*by, value])
    return out


def exact_quantiles(
    long_df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    out: str = "q",
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``keys`` group.

    The quantile at ``q`` sits at position ``q * (n - 1)`` of the sorted
    non-NULL values, interpolating between neighbours.  Returns ``keys``,
    ``n`` and ``out``, an array aligned with ``probs`` (of NULLs when ``n`` is 0).
    """
    ranks = value_ranks(long_df, keys, value)

    def value_at(position: Column) -> Column:
        # The value at a position is the greatest one with no more rows below it.
        return F.max(F.when((F.col("_same") > 0) & (F.col("_below") <= position), F.col(value)))

    ends = []
    for i, p in enumerate(probs):
        position = F.lit(float(p)) * (F.col("_n") - 1)
        ends += [value_at(F.floor(position)).alias(f"_lo{i}"), value_at(F.ceil(position)).alias(f"_hi{i}")]
    found = ranks.groupBy(*keys).agg(F.max("_n").alias("n"), *ends)

    def between(i: int, p: float) -> Column:
        position = F.lit(float(p)) * (F.col("n") - 1)
        share = position - F.floor(position)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        return F.when(lo == hi, lo).otherwise((1 - share) * lo + share * hi)

    return found.select(*keys, "n", F.array(*[between(i, p) for i, p in enumerate(probs)]).alias(out))


def approx_quantiles(
    long_df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 10000,
    out: str = "q",
) -> DataFrame:
    """Quantiles from Spark's bounded-memory sketch (``percentile_approx``).

    Each returned value is one of the group's values, within ``1/accuracy``
    of the requested rank share.  Memory per group is bounded by ``accuracy``
    whatever the group size.
    """
    return long_df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(
            F.col(value), F.array(*[F.lit(float(p)) for p in probs]), accuracy
        ).alias(out),
    )
