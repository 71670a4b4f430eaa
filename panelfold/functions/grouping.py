"""Joins of rows with values of their group, as an alternative to group-wide windows.

A window without an order sends a whole group to one task.  A grouped
aggregate is reduced before the shuffle, and the join back to the rows can be
broadcast or split by Spark when a group is large.

Many small groups are cheaper to work out one by one, each in a single task.
``by_size`` chooses between the two ways for each group.
"""

from __future__ import annotations

from functools import reduce

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a group that one task may hold at once: about 200 MB with fifty columns.
TASK_ROWS = 500_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` with the other columns of ``groups``, matched on ``keys``; NULL keys match NULL keys."""
    theirs = {k: f"_of_{k}" for k in keys}
    renamed = groups.select(*[F.col(k).alias(t) for k, t in theirs.items()], *[c for c in groups.columns if c not in theirs])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(t)) for k, t in theirs.items()])
    return rows.join(renamed, same, how).drop(*theirs.values())


def with_totals(rows: DataFrame, by: Sequence[str], **totals: Column) -> DataFrame:
    """Add each aggregate of ``totals``, taken over the rows of the same ``by`` group."""
    return join_groups(rows, rows.groupBy(*by).agg(*[c.alias(name) for name, c in totals.items()]), by)


def side_by_side(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """``rows`` with those of a group in one task, spread over a fixed number of tasks.

    Work on a group can cost far more than its few bytes suggest to Spark.
    """
    return rows.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism, *by)


def by_size(
    rows: DataFrame, by: Sequence[str], in_task: Callable[[DataFrame], DataFrame], spread: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``in_task`` of the groups that a task can hold and ``spread`` of the larger ones, as one result.

    Both must give the same rows for the same group.  ``rows`` are counted first, so they should be cheap to read again.
    """
    sizes = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    least, most = sizes.agg(F.min("_rows"), F.max("_rows")).first()
    if most is None or most <= TASK_ROWS:
        return in_task(rows)
    if least > TASK_ROWS:
        return spread(rows)
    sized = with_totals(rows, by, _rows=F.count(F.lit(1)))
    small, large = F.col("_rows") <= TASK_ROWS, F.col("_rows") > TASK_ROWS
    return in_task(sized.filter(small).drop("_rows")).unionByName(spread(sized.filter(large).drop("_rows")))
