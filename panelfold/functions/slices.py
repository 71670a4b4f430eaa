"""Order statistics and ranks of many columns at once, for groups of any size.

Some of a column's own values cut it into slices of similar length, and the rows
of every slice are counted.  The counts tell which slices hold a wanted position,
so quantiles need the values of those few slices only.  Ranks need every value
once: values travel to the task of their slice and back, packed by the thousand.
A value that many rows share is sent once by each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .grouping import join_groups
from .shipping import ship_package

# Distinct values in a slice, on average: for quantiles, which read few slices, and for ranks, which read all.
QUANTILE_SLICE, RANK_SLICE = 50_000, 500_000
# Rows whose ranks are put together at once, as a power of two.
CHUNK_BITS = 14


@dataclass(frozen=True)
class Slices:
    """By number of group and column: the sorted borders of the slices, and the rows in each slice."""

    borders: Mapping[tuple[int, int], np.ndarray]
    counts: Mapping[tuple[int, int], np.ndarray]

    def of(self, group: int, column: int, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders.get((group, column), np.empty(0)), values, side="right")


def number_groups(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` with the number of each row's group in ``_group``, and the table of groups."""
    spark = df.sparkSession
    found = df.select(*by).distinct().collect() if by else [()]
    schema = T.StructType([*(df.schema[k] for k in by), T.StructField("_group", T.IntegerType())])
    groups = spark.createDataFrame([(*row, i) for i, row in enumerate(found)], schema)
    return (join_groups(df, F.broadcast(groups), by) if by else df.withColumn("_group", F.lit(0))), groups


def columns_of(pdf: pd.DataFrame, columns: Sequence[str]) -> Iterator[tuple[int, np.ndarray]]:
    """The number of each group in ``pdf`` with its values, a row for each column."""
    group, x = pdf["_group"].to_numpy(), pdf[list(columns)].to_numpy(dtype=float).T
    for g in np.unique(group):
        yield int(g), np.ascontiguousarray(x[:, group == g])


def are_borders(values: np.ndarray, slice_values: int) -> np.ndarray:
    """Whether each value is a border: about one in ``slice_values`` is, and equal values agree."""
    mixed = (values + 0.0).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(32)) % np.uint64(slice_values) == 0


def sums_by_column(
    rows: DataFrame, columns: Sequence[str], length: Callable[[int, int], int], add: Callable[[int, int, np.ndarray], np.ndarray]
) -> dict[tuple[int, int], np.ndarray]:
    """``add(group, column, values)``, ``length`` numbers, summed up over all rows of each group and column."""
    ship_package()
    columns = list(columns)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for pdf in batches:
            for g, x in columns_of(pdf, columns):
                for j, values in enumerate(x):
                    found = add(g, j, values)
                    sums[g, j] = sums[g, j] + found if (g, j) in sums else found
        for (g, j), found in sums.items():
            yield pd.DataFrame({"_group": g, "_column": j, "place": np.arange(len(found)), "value": found.astype(float)})

    kinds = "_group int, _column int, place int, value double"
    total = rows.select("_group", *columns).mapInPandas(reduce, kinds).groupBy("_group", "_column", "place").agg(F.sum("value").alias("value"))
    out = {}
    for (g, j), own in total.toPandas().groupby(["_group", "_column"]):
        key = int(g), int(j)
        out[key] = np.zeros(length(*key))
        out[key][own["place"].to_numpy()] = own["value"].to_numpy()
    return out


def find_slices(rows: DataFrame, columns: Sequence[str], slice_values: int) -> Slices:
    """The slices of every group and column of numbered ``rows``; NaN and NULL belong to none."""
    ship_package()
    columns = list(columns)

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [
                pd.DataFrame({"_group": g, "_column": j, "value": np.unique(values[are_borders(values, slice_values) & ~np.isnan(values)])})
                for g, x in columns_of(pdf, columns) for j, values in enumerate(x)
            ]
            yield pd.concat(found)

    picked = rows.select("_group", *columns).mapInPandas(pick, "_group int, _column int, value double").distinct().toPandas()
    borders = {key: np.sort(own.to_numpy()) for key, own in picked.groupby(["_group", "_column"])["value"]}
    empty = Slices(borders, {})

    def size(g: int, j: int) -> int:
        return len(borders.get((g, j), ())) + 1

    def count(g: int, j: int, values: np.ndarray) -> np.ndarray:
        return np.bincount(empty.of(g, j, values[~np.isnan(values)]), minlength=size(g, j))

    counts = sums_by_column(rows, columns, size, count)
    return Slices(borders, {key: found.astype(np.int64) for key, found in counts.items()})


def order_statistics(
    rows: DataFrame, columns: Sequence[str], slices: Slices, positions: Mapping[tuple[int, int], Sequence[int]]
) -> dict[tuple[int, int, int], float]:
    """The value at each wanted position, from 0, of the sorted values of a group's column, by ``(group, column, position)``."""
    columns = list(columns)
    wanted: dict[tuple[int, int, int], tuple[int, list[int]]] = {}
    for (g, j), places in positions.items():
        ends = slices.counts[g, j].cumsum()
        for place in sorted(set(places)):
            k = int(np.searchsorted(ends, place, side="right"))
            wanted.setdefault((g, j, k), (int(ends[k] - slices.counts[g, j][k]), []))[1].append(place)
    needed: dict[tuple[int, int], list[int]] = {}
    for g, j, k in wanted:
        needed.setdefault((g, j), []).append(k)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [pd.DataFrame({"_group": [], "_column": [], "_slice": [], "value": [], "same": []})]
            for g, x in columns_of(pdf, columns):
                for j, values in enumerate(x):
                    if (g, j) in needed:
                        values = values[~np.isnan(values)]
                        at = slices.of(g, j, values)
                        value, same = np.unique(values[np.isin(at, needed[g, j])], return_counts=True)
                        found.append(pd.DataFrame({"_group": g, "_column": j, "_slice": slices.of(g, j, value), "value": value, "same": same}))
            yield pd.concat(found)

    def look_up(pdf: pd.DataFrame) -> pd.DataFrame:
        g, j, k = (int(pdf[c].iloc[0]) for c in ("_group", "_column", "_slice"))
        before, places = wanted[g, j, k]
        counts = pdf.groupby("value")["same"].sum()
        at = np.searchsorted(before + counts.to_numpy().cumsum(), places, side="right")
        return pd.DataFrame({"_group": g, "_column": j, "place": places, "value": counts.index.to_numpy()[at]})

    kept = rows.select("_group", *columns).mapInPandas(keep, "_group int, _column int, _slice int, value double, same long")
    found = kept.groupBy("_group", "_column", "_slice").applyInPandas(look_up, "_group int, _column int, place long, value double")
    return {(r["_group"], r["_column"], r["place"]): r["value"] for r in found.collect()}


def average_ranks(df: DataFrame, keys: Sequence[str], columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``by``, ``keys`` and the average rank of each column's values within ``by``; missing values stay missing."""
    ship_package()
    columns, names = list(columns), [*by, *(k for k in keys if k not in by)]
    rows, _ = number_groups(df.select(*names, *[F.col(c).cast("double").alias(c) for c in columns]), by)
    if by:
        # Neighbours are of one group then, so its values are sent in few packets.
        rows = rows.repartitionByRange(4 * df.sparkSession.sparkContext.defaultParallelism, "_group", F.xxhash64(*names))
    rows = cut_lineage(rows.withColumn("_chunk", F.shiftright(F.monotonically_increasing_id(), CHUNK_BITS)))
    slices = find_slices(rows, columns, RANK_SLICE)
    below = {key: counts.cumsum() - counts for key, counts in slices.counts.items()}
    packet = "_chunk long, _group int, _column int, _slice int, numbers binary, same binary"

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for chunk, part in pdf.groupby("_chunk"):
                for g, x in columns_of(part, columns):
                    for j, values in enumerate(x):
                        value, same = np.unique(values[~np.isnan(values)], return_counts=True)
                        at = slices.of(g, j, value)
                        ends = np.flatnonzero(np.diff(at, append=-1)) + 1
                        for start, end in zip([0, *ends[:-1]], ends):
                            own = slice(start, end)
                            found.append((chunk, g, j, at[start], value[own].tobytes(), same[own].astype(np.int32).tobytes()))
            yield pd.DataFrame(found, columns=["_chunk", "_group", "_column", "_slice", "numbers", "same"])

    def rank(pdf: pd.DataFrame) -> pd.DataFrame:
        g, j, k = (int(pdf[c].iloc[0]) for c in ("_group", "_column", "_slice"))
        values, same = np.frombuffer(b"".join(pdf["numbers"])), np.frombuffer(b"".join(pdf["same"]), dtype=np.int32)
        _, place = np.unique(values, return_inverse=True)
        counts = np.bincount(place, same)
        ranks = (below[g, j][k] + counts.cumsum() - counts + (counts + 1) / 2)[place]
        ends = (pdf["numbers"].str.len() // 8).cumsum().to_numpy()
        return pdf.assign(numbers=[own.tobytes() for own in np.split(ranks, ends[:-1])])

    def put_back(pdf: pd.DataFrame, ranked: pd.DataFrame) -> pd.DataFrame:
        found = {
            j: np.sort(np.repeat(np.frombuffer(b"".join(own["numbers"])), np.frombuffer(b"".join(own["same"]), dtype=np.int32)))
            for j, own in ranked.groupby("_column")
        }
        out = {}
        for j, c in enumerate(columns):
            values = pdf[c].to_numpy(dtype=float)
            out[c] = np.full(len(values), np.nan)
            # Ranks rise with the values, so both in order belong together; missing values come last.
            out[c][np.argsort(values)[: len(found.get(j, ()))]] = found.get(j, ())
        return pdf[names].assign(**out)

    ranked = rows.mapInPandas(pack, packet).groupBy("_group", "_column", "_slice").applyInPandas(rank, packet)
    both = rows.groupBy("_group", "_chunk").cogroup(ranked.groupBy("_group", "_chunk"))
    return both.applyInPandas(put_back, T.StructType([rows.schema[c] for c in (*names, *columns)]))
