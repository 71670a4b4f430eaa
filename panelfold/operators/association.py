"""Association between panel columns: Pearson, Spearman, correlation ratio, Cramér's V.

All measures use pairwise deletion: each pair is measured over the rows where
both of its columns are present.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.grouping import by_size, join_groups, side_by_side, with_totals
from ..functions.moments import pairwise_moments, rank_moments, with_pearson
from ..functions.shipping import ship_package
from ..functions.slices import average_ranks
from ..session import cut_lineage


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Mean of each column: one small aggregate, used to shift values before co-moments."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: (row[c] if row[c] is not None else 0.0) for c in columns}


def pearson_matrix(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), upper_only: bool = True) -> DataFrame:
    """Pearson correlation of every pair: ``(by..., a, b, n, corr)``.

    NULL below two complete rows, 0 when either side is constant.
    """
    m = pairwise_moments(df, columns, by, shift=column_means(df, columns), upper_only=upper_only)
    return with_pearson(m, "corr").select(*by, "a", "b", "n", "corr")


def rank_columns(df: DataFrame, row_key: Sequence[str], columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Replace each column by its average rank within ``by`` (NULL stays NULL).

    A group that a task can hold is ranked there.  The values of others are
    ranked slice by slice in many tasks.
    """
    if not by:
        return _rank_spread(df, row_key, columns, by)
    return by_size(
        df, by, lambda rows: _rank_in_tasks(rows, row_key, columns, by), lambda rows: _rank_spread(rows, row_key, columns, by)
    )


def _rank_in_tasks(df: DataFrame, row_key: Sequence[str], columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    ship_package()
    columns = list(columns)
    rows = df.select(*by, *row_key, *[F.col(c).cast("double").alias(c) for c in columns])

    def rank(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf[columns] = pdf[columns].rank()
        return pdf

    return side_by_side(rows, by).groupBy(*by).applyInPandas(rank, rows.schema)


def _rank_spread(df: DataFrame, row_key: Sequence[str], columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    return average_ranks(df, row_key, columns, by)


def spearman_matrix(
    df: DataFrame, row_key: Sequence[str], columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Spearman correlation of every ordered pair: ``(by..., a, b, rho)``.

    Each column is ranked over all of its non-NULL values in the group, then
    Pearson's correlation of two rank columns is taken over rows where both
    are present.  Undefined results become 0; the diagonal is 1.
    """
    def spread(rows: DataFrame) -> DataFrame:
        return pairwise_moments(_rank_spread(rows, row_key, columns, by), columns, by)

    return _both_ways(by_size(df, by, lambda rows: rank_moments(rows, columns, by), spread) if by else spread(df), by)


def correlate_ranks(ranks: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``spearman_matrix`` of columns that hold ranks already."""
    return _both_ways(pairwise_moments(ranks, columns, by), by)


def _both_ways(m: DataFrame, by: Sequence[str], *others: str) -> DataFrame:
    """The correlation of every ordered pair from the moments of each pair of ranks; ``others`` come along."""
    upper = with_pearson(m, "rho").select(*by, "a", "b", F.coalesce("rho", F.lit(0.0)).alias("rho"), *others)
    swapped = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    ways = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b"))).otherwise(F.array(F.struct("a", "b"), swapped))
    full = upper.select(*by, F.inline(ways), "rho", *others)
    return full.withColumn("rho", F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.col("rho")))


def shape_information(ranks: DataFrame, features: Sequence[str], target: str, by: Sequence[str]) -> DataFrame:
    """What each feature tells about ``target`` by a relation of any shape, in nats: ``(by..., feature, information)``.

    The mutual information of quantile bins, less what unrelated columns show
    on average; 0 unless it clearly exceeds that.  ``ranks`` holds average
    ranks, so equal values share a bin.  A column has 3 to 10 bins, with about
    five rows in a cell of two columns.  The rows are reduced to one count for
    each feature and cell.
    """
    counted = with_totals(ranks, by, **{f"_n_{c}": F.count(c) for c in (*features, target)})

    def bin_of(column: str) -> Column:
        n = F.col(f"_n_{column}")
        bins = F.least(F.lit(10), F.greatest(F.lit(3), F.floor(F.sqrt(n / 5))))
        return F.floor((F.col(column) - 0.5) * bins / n).cast("int")

    binned = counted.select(*by, bin_of(target).alias("_y"), *[bin_of(f).alias(f) for f in features])
    long = binned.filter(F.col("_y").isNotNull()).unpivot([*by, "_y"], list(features), "feature", "_x").filter(F.col("_x").isNotNull())
    key = [*by, "feature"]
    cells = long.groupBy(*key, "_x", "_y").agg(F.count(F.lit(1)).alias("_xy"))
    # A feature has at most a hundred cells, so these windows are small, and one shuffle serves them all.
    within = {"_n": key, "_of_x": [*key, "_x"], "_of_y": [*key, "_y"]}
    cells = cells.repartition(*key).withColumns({name: F.sum("_xy").over(Window.partitionBy(*k)) for name, k in within.items()})
    told = F.sum(F.col("_xy") / F.col("_n") * F.ln(F.col("_xy") * F.col("_n") / (F.col("_of_x") * F.col("_of_y"))))
    freedom = (F.size(F.collect_set("_x")) - 1) * (F.size(F.collect_set("_y")) - 1)
    found = cells.groupBy(*key).agg(told.alias("_told"), freedom.alias("_free"), F.first("_n").alias("_n"))
    # Twice n times the information of unrelated columns has mean _free and variance 2 * _free.
    clear = (F.col("_free") > 0) & (2 * F.col("_n") * F.col("_told") > F.col("_free") + 3 * F.sqrt(2 * F.col("_free")))
    return found.select(*key, F.when(clear, F.col("_told") - F.col("_free") / (2 * F.col("_n"))).otherwise(0.0).alias("information"))


def rank_information(ranks: np.ndarray) -> np.ndarray:
    """``shape_information`` about the last column by each other one, from one group's ranks; NaN without pairs."""
    n = np.count_nonzero(~np.isnan(ranks), axis=0)
    bins = np.clip(np.floor(np.sqrt(n / 5)), 3, 10)
    found = np.full(ranks.shape[1] - 1, np.nan)

    def bin_of(column: int) -> np.ndarray:
        return np.floor((ranks[:, column] - 0.5) * bins[column] / max(n[column], 1))

    of_last = bin_of(-1)
    for j in range(len(found)):
        cell = bin_of(j) * 10 + of_last
        cells = np.bincount(cell[~np.isnan(cell)].astype(int), minlength=100).reshape(10, 10)
        of_x, of_y, pairs = cells.sum(1), cells.sum(0), cells.sum()
        if not pairs:
            continue
        x, y = np.nonzero(cells)
        seen = cells[x, y]
        told = (seen / pairs * np.log(seen * pairs / (of_x[x] * of_y[y]))).sum()
        free = (np.count_nonzero(of_x) - 1) * (np.count_nonzero(of_y) - 1)
        clear = free > 0 and 2 * pairs * told > free + 3 * np.sqrt(2 * free)
        found[j] = told - free / (2 * pairs) if clear else 0.0
    return found


def relation_matrix(
    df: DataFrame, row_key: Sequence[str], features: Sequence[str], target: str, by: Sequence[str]
) -> DataFrame:
    """``spearman_matrix`` of the features and ``target``, with each feature's ``relevance`` beside its pair with the target.

    Relevance, in nats, is the larger of what the rank correlation tells about
    the target, ``-ln(1 - rho^2) / 2``, and ``shape_information``, which also
    sees effects that rise and fall.
    """
    columns = [*features, target]

    def in_tasks(rows: DataFrame) -> DataFrame:
        return _both_ways(rank_moments(rows, columns, by, {"information": rank_information}), by, "information")

    def spread(rows: DataFrame) -> DataFrame:
        ranks = cut_lineage(_rank_spread(rows, row_key, columns, by))
        told = shape_information(ranks, features, target, by)
        ends = F.array(F.struct(F.col("feature").alias("a"), F.lit(target).alias("b")), F.struct(F.lit(target).alias("a"), F.col("feature").alias("b")))
        told = told.select(*by, "information", F.inline(ends))
        return join_groups(correlate_ranks(ranks, columns, by), told, [*by, "a", "b"], "left").select(*by, "a", "b", "rho", "information")

    matrix = by_size(df, by, in_tasks, spread)
    monotone = -F.ln(F.greatest(1 - F.col("rho") ** 2, F.lit(1e-12))) / 2
    to_target = (F.col("a") == target) != (F.col("b") == target)
    return matrix.withColumn("relevance", F.when(to_target, F.greatest(monotone, "information"))).drop("information")


def correlation_ratio(
    df: DataFrame, categories: Sequence[str], numbers: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Correlation ratio ``eta = sqrt(SS_between / SS_total)`` per (category, number).

    Per category level: count, mean and within-level sum of squares; a second
    aggregate combines the levels.  NULL with no complete rows; 0 when the
    number is constant over them.  Returns ``(by..., category, feature, n, eta)``.
    """
    long = df.select(
        *by,
        *[F.col(c).cast("string").alias(c) for c in categories],
        *[F.col(x).cast("double").alias(x) for x in numbers],
    ).unpivot([*by, *categories], list(numbers), "feature", "value").filter(F.col("value").isNotNull())
    cat_long = long.unpivot([*by, "feature", "value"], list(categories), "category", "level").filter(
        F.col("level").isNotNull()
    )
    levels = cat_long.groupBy(*by, "category", "feature", "level").agg(
        F.count(F.lit(1)).alias("nk"),
        F.avg("value").alias("mk"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("ssk"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    total = levels.groupBy(*by, "category", "feature").agg(
        F.sum("nk").alias("n"),
        (F.sum(F.col("nk") * F.col("mk")) / F.sum("nk")).alias("m"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    parts = levels.join(total.select(*by, "category", "feature", "m"), [*by, "category", "feature"])
    ss = parts.groupBy(*by, "category", "feature").agg(
        F.sum(F.col("nk") * F.pow(F.col("mk") - F.col("m"), 2)).alias("ssb"),
        F.sum("ssk").alias("ssw"),
    )
    out = total.join(ss, [*by, "category", "feature"])
    sst = F.col("ssb") + F.col("ssw")
    eta = F.when(F.col("lo") == F.col("hi"), F.lit(0.0)).otherwise(
        F.sqrt(F.least(F.lit(1.0), F.col("ssb") / sst))
    )
    out = out.select(*by, "category", "feature", F.col("n").cast("bigint").alias("n"), eta.alias("eta"))
    if by:
        return out
    # Every (category, number) pair gets a row, including pairs with no complete rows.
    grid = df.sparkSession.createDataFrame(
        [(c, x) for c in categories for x in numbers], "category string, feature string"
    )
    return grid.join(out, ["category", "feature"], "left").select(
        "category", "feature", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "eta"
    )


def cramers_v(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Uncorrected Cramér's V for each pair ``(a, b)`` with ``a`` before ``b``.

    ``nx`` and ``ny`` count distinct non-NULL values over all rows; the
    contingency table uses rows where both are present.  ``chi2 / n`` is
    ``sum(o^2 / (row * col)) - 1`` over observed cells.  NULL with no
    complete rows; 0 when ``min(nx-1, ny-1)`` is 0.
    """
    cols = list(columns)
    strs = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    card = strs.agg(*[F.count_distinct(c).alias(c) for c in cols]).first().asDict()
    results = []
    spark = df.sparkSession
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            pair = strs.select(F.col(a).alias("x"), F.col(b).alias("y")).filter(
                F.col("x").isNotNull() & F.col("y").isNotNull()
            )
            cells = pair.groupBy("x", "y").agg(F.count(F.lit(1)).alias("o"))
            rows = cells.groupBy("x").agg(F.sum("o").alias("r"))
            colsum = cells.groupBy("y").agg(F.sum("o").alias("c"))
            term = cells.join(rows, "x").join(colsum, "y").agg(
                F.sum(F.col("o") * F.col("o") / (F.col("r") * F.col("c"))).alias("s"), F.sum("o").alias("n")
            )
            k = min(card[a] - 1, card[b] - 1)
            v = F.when(F.col("n").isNull() | (F.col("n") == 0), F.lit(None).cast("double")).when(
                F.lit(k) <= 0, F.lit(0.0)
            ).otherwise(F.sqrt(F.greatest(F.lit(0.0), F.col("s") - 1.0) / F.lit(float(max(k, 1)))))
            results.append(
                term.select(
                    F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), v.alias("v"),
                )
            )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
