"""Pairwise co-moments of many numeric columns, computed per task and merged by Spark.

For ``p`` columns there are ``p (p+1) / 2`` pairs.  Spelling each pair's sums
as a Spark aggregate gives thousands of expressions; instead each task
reduces its Arrow batches to ``p x p`` partial sums with NumPy, emits them
as rows keyed by ``(by..., a, b)``, and a grouped ``sum`` merges the tasks.
The shuffle carries ``tasks x keys x p^2`` rows, independent of the row count.

For every pair the sums run over rows where both values are present
(pairwise deletion).  Values are shifted by a per-column constant first, so
the raw sums stay well conditioned.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .grouping import side_by_side
from .shipping import ship_package

MOMENT_FIELDS = ("n", "sa", "sb", "saa", "sbb", "sab", "min_a", "max_a", "min_b", "max_b")


def _key_schema(df: DataFrame, by: Sequence[str]) -> list[T.StructField]:
    return [T.StructField(k, df.schema[k].dataType) for k in by]


def _partial_moments(pdf: pd.DataFrame, columns: Sequence[str], shift: np.ndarray) -> dict[str, np.ndarray]:
    x = pdf[list(columns)].to_numpy(dtype=float) - shift
    m = ~np.isnan(x)
    xz = np.where(m, x, 0.0)
    mf = m.astype(float)
    x2 = xz * xz
    out = {
        "n": mf.T @ mf,
        "sa": xz.T @ mf,
        "saa": x2.T @ mf,
        "sab": xz.T @ xz,
    }
    # Copies, because the sums of later rows are added in place.
    out["sb"] = out["sa"].T.copy()
    out["sbb"] = out["saa"].T.copy()
    p = x.shape[1]
    lo = np.full((p, p), np.inf)
    hi = np.full((p, p), -np.inf)
    complete = len(x) > 0 and m.all()
    if complete:
        lo[:], hi[:] = x.min(axis=0)[:, None], x.max(axis=0)[:, None]
    for j in () if complete else range(p):
        rows = m[:, j]
        if rows.any():
            lo[:, j] = np.where(m[rows], x[rows], np.inf).min(axis=0)
            hi[:, j] = np.where(m[rows], x[rows], -np.inf).max(axis=0)
    out["min_a"], out["max_a"] = lo, hi
    out["min_b"], out["max_b"] = lo.T, hi.T
    return out


def pairwise_moments(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    shift: Mapping[str, float] | None = None,
    upper_only: bool = True,
) -> DataFrame:
    """Co-moments of every pair of ``columns`` per ``by`` group.

    Returns ``(by..., a, b, n, sa, sb, saa, sbb, sab, min_a, max_a, min_b,
    max_b)`` over rows where both ``a`` and ``b`` are present, with values
    shifted by ``shift`` (0 by default).  ``a`` and ``b`` are column names;
    with ``upper_only`` only pairs with ``a`` at or before ``b`` are kept.
    NaN counts as missing.
    """
    cols = list(columns)
    p = len(cols)
    shift_vec = np.array([float((shift or {}).get(c, 0.0) or 0.0) for c in cols])
    keys = list(by)
    ia, ib = np.triu_indices(p) if upper_only else np.indices((p, p)).reshape(2, -1)
    names = np.array(cols, dtype=object)

    schema = T.StructType(
        _key_schema(df, keys)
        + [T.StructField("a", T.StringType()), T.StructField("b", T.StringType())]
        + [T.StructField(f, T.DoubleType()) for f in MOMENT_FIELDS]
    )

    def reduce(batches):
        acc: dict[tuple, dict[str, np.ndarray]] = {}
        for pdf in batches:
            groups = [((), pdf)] if not keys else pdf.groupby(keys, sort=False, dropna=False)
            for key, g in groups:
                key = key if isinstance(key, tuple) else (key,)
                part = _partial_moments(g, cols, shift_vec)
                if key in acc:
                    a = acc[key]
                    for f in ("n", "sa", "sb", "saa", "sbb", "sab"):
                        a[f] += part[f]
                    for f in ("min_a", "min_b"):
                        a[f] = np.minimum(a[f], part[f])
                    for f in ("max_a", "max_b"):
                        a[f] = np.maximum(a[f], part[f])
                else:
                    acc[key] = part
        for key, a in acc.items():
            data = {k: [v] * len(ia) for k, v in zip(keys, key)}
            data["a"] = names[ia]
            data["b"] = names[ib]
            for f in MOMENT_FIELDS:
                data[f] = a[f][ia, ib]
            yield pd.DataFrame(data)

    ship_package()
    present = [F.col(c).cast("double").alias(c) for c in cols]
    rows = df.select(*keys, *present)
    if keys:
        # A group's rows side by side, so that few tasks send sums for it; a large group still spreads over many.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionByRange(tasks, *keys, F.xxhash64(*cols))
    partial = rows.mapInPandas(reduce, schema)
    merged = partial.groupBy(*keys, "a", "b").agg(
        *[F.sum(f).alias(f) for f in ("n", "sa", "sb", "saa", "sbb", "sab")],
        F.min("min_a").alias("min_a"), F.max("max_a").alias("max_a"),
        F.min("min_b").alias("min_b"), F.max("max_b").alias("max_b"),
    )
    return merged.withColumn("n", F.col("n").cast("bigint"))


def rank_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], of_last: Mapping[str, Callable[[np.ndarray], np.ndarray]] | None = None
) -> DataFrame:
    """``pairwise_moments`` of the columns' average ranks within each ``by`` group; a task holds one group at a time.

    Each function of ``of_last`` takes a group's ranks and gives a value for each column but the last, which
    stands under the function's name beside the column's pair with the last one.
    """
    ship_package()
    cols, keys = list(columns), list(by)
    ia, ib = np.triu_indices(len(cols))
    names = np.array(cols, dtype=object)
    schema = T.StructType(
        _key_schema(df, keys)
        + [T.StructField("a", T.StringType()), T.StructField("b", T.StringType()), T.StructField("n", T.LongType())]
        + [T.StructField(f, T.DoubleType()) for f in (*MOMENT_FIELDS[1:], *(of_last or ()))]
    )
    with_last = (ib == len(cols) - 1) & (ia < ib)

    def reduce(pdf: pd.DataFrame) -> pd.DataFrame:
        ranks = pdf[cols].rank()
        found = _partial_moments(ranks, cols, np.zeros(len(cols)))
        pairs = pd.DataFrame({"a": names[ia], "b": names[ib], **{f: found[f][ia, ib] for f in MOMENT_FIELDS}})
        for name, value in (of_last or {}).items():
            pairs.loc[with_last, name] = value(ranks.to_numpy())
        return pairs.astype({"n": "int64"}).assign(**{k: pdf[k].iloc[0] for k in keys})[schema.names]

    rows = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols])
    return side_by_side(rows, keys).groupBy(*keys).applyInPandas(reduce, schema)


def centred(m: DataFrame) -> DataFrame:
    """Add ``cxx, cyy, cxy``: centred sums of squares and cross-products from raw sums."""
    n = F.col("n").cast("double")
    return (
        m.withColumn("cxx", F.when(n > 0, F.col("saa") - F.col("sa") * F.col("sa") / n))
        .withColumn("cyy", F.when(n > 0, F.col("sbb") - F.col("sb") * F.col("sb") / n))
        .withColumn("cxy", F.when(n > 0, F.col("sab") - F.col("sa") * F.col("sb") / n))
    )


def with_pearson(m: DataFrame, out: str = "corr", constant_value: float | None = 0.0) -> DataFrame:
    """Add Pearson's correlation to ``pairwise_moments`` output.

    NULL below two rows; ``constant_value`` when either side is constant
    (exactly: its minimum equals its maximum over the pair's rows).
    """
    constant = (F.col("min_a") == F.col("max_a")) | (F.col("min_b") == F.col("max_b"))
    # Rounding can leave a variance at or below zero; such a side is constant too.
    constant = constant | (F.col("cxx") <= 0) | (F.col("cyy") <= 0)
    r = F.try_divide(F.col("cxy"), F.sqrt(F.col("cxx") * F.col("cyy")))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    const = F.lit(constant_value).cast("double")
    value = F.when(F.col("n") < 2, F.lit(None).cast("double")).when(constant, const).otherwise(r)
    return centred(m).withColumn(out, value)
