"""Group near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, each the majority among the hashes of the text's
word shingles.  Two documents are linked when their fingerprints differ in at
most ``max_bits`` bits, and groups are the connected components of these links.

Equal fingerprints are one point.  Points are found close by a vantage-point
tree whose upper levels are Spark partitions:

1. Fingerprints within ``k`` bits agree on one of ``k + 1`` blocks of bits, so
   points are compared only within a shared block.  (Distances from one point
   to random 64-bit fingerprints gather around 32, where triangle bounds alone
   would prune little.)
2. Within a block the smallest fingerprint is the vantage point.  Points are
   sharded by their distance from it; one near the outer edge of its shell also
   visits the next, since only there can a close partner lie.
3. In a shard the tree goes on in memory: halves around the median distance are
   searched apart, and across the boundary only the points within reach.

A shard returns a spanning forest, never all pairs, so a family of ``n`` near
copies gives fewer than ``n`` links, and none between different groups is lost.

Defined cases: a missing or empty text has fingerprint zero and is linked like
any other; repeated rows share a fingerprint; rows without an identifier link
others but never name a group, unless the group has no identifier at all.
Either way one row of each group is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_package
from ..sources.tables import read_table
from .common import stage_table, text_or_empty
from .components import connected_components

SEED = 42
PAIRS_AT_ONCE = 1 << 22
SMALL = 1024


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of UTF-8 ``text`` as a signed integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[width - 1 :].tolist())], dtype="<u8"
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int, text: str = "text", out: str = "fingerprint") -> DataFrame:
    ship_package()

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash((t or "").encode(), shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(out, fingerprint(F.col(text).cast("string")))


class Forest:
    """Union of groups over points numbered from 0."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, x: np.ndarray) -> np.ndarray:
        while True:
            up = self.parent[x]
            if (up == x).all():
                return x
            x = up

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def link_across(points: np.ndarray, left: np.ndarray, right: np.ndarray, max_bits: int, forest: Forest) -> None:
    """Unite each point of ``left`` with those of ``right`` within ``max_bits``, some rows at a time."""
    if not len(right):
        return
    step = max(1, PAIRS_AT_ONCE // len(right))
    for at in range(0, len(left), step):
        some = left[at : at + step]
        i, j = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[right][None, :]) <= max_bits)
        forest.unite(some[i], right[j])


def link_close(points: np.ndarray, max_bits: int, forest: Forest) -> None:
    """Unite all points within ``max_bits`` of each other by a vantage-point tree."""
    todo = [np.arange(len(points))]
    while todo:
        members = todo.pop()
        distance = np.bitwise_count(points[members] ^ points[members[0]]).astype(np.int64)
        middle = np.median(distance)
        inside = distance <= middle
        if len(members) <= SMALL or inside.all():
            link_across(points, members, members, max_bits, forest)
            continue
        todo += [members[inside], members[~inside]]
        link_across(
            points, members[inside & (distance > middle - max_bits)],
            members[~inside & (distance <= middle + max_bits)], max_bits, forest,
        )


def close_links(points: DataFrame, max_bits: int, points_per_task: int = 50_000) -> DataFrame:
    """Links ``a``, ``b`` that join all points (column ``point``, distinct) within ``max_bits`` into their groups."""
    ship_package()
    edges = [round(i * 64 / (max_bits + 1)) for i in range(max_bits + 2)]
    blocks = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned("point", low).bitwiseAND((1 << (high - low)) - 1).alias("value"),
        )
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    width = 2 * max_bits + 1
    keyed = points.select("point", F.inline(F.array(*blocks)))
    distance = F.bit_count(F.col("point").bitwiseXOR(F.min("point").over(Window.partitionBy("block", "value"))))
    shells = keyed.withColumn("distance", distance).select(
        "point", "block", "value",
        F.explode(
            F.array_distinct(F.array(F.floor(F.col("distance") / width), F.floor((F.col("distance") + max_bits) / width)))
        ).alias("shell"),
    )
    tasks = max(1, points.count() * (max_bits + 1) // points_per_task)
    key = F.xxhash64("block", "value", "shell")

    def link(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard", kind="stable")
        values = shards["point"].to_numpy()
        bounds = np.flatnonzero(np.diff(shards["shard"].to_numpy())) + 1
        found = []
        for some in np.split(values, bounds):
            if len(some) > 1:
                forest = Forest(len(some))
                link_close(some.view(np.uint64), max_bits, forest)
                root = forest.roots(np.arange(len(some)))
                linked = root != np.arange(len(some))
                found.append(np.stack([some[linked], some[root[linked]]], axis=1))
        pairs = np.concatenate([np.empty((0, 2), np.int64), *found])
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (
        shells.select("point", key.alias("shard"))
        .groupBy(F.pmod("shard", F.lit(tasks)).alias("task"))
        .applyInPandas(link, "a long, b long")
    )


def grouped_rows(rows: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``rows`` (``_doc``, ``_text`` and others) with ``point``, ``root`` and ``component_id`` of their group in place of the text."""
    marked = stage_table(with_fingerprint(rows, shingle_words, "_text", "point").drop("_text"), "fingerprints")
    points = stage_table(marked.groupBy("point").agg(F.min("_doc").alias("least")), "points")
    roots = connected_components(stage_table(close_links(points.select("point"), max_bits), "close"), "a", "b")
    rooted = stage_table(
        points.join(roots.withColumnRenamed("node", "point"), "point", "left").withColumn("root", F.coalesce("root", "point")),
        "rooted",
    )
    groups = stage_table(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "near-groups")
    named = stage_table(rooted.join(groups, "root").select("point", "root", "component_id"), "named-points")
    return marked.join(named, "point")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its identifier, ``fingerprint`` (a long) and ``component_id``, the smallest identifier of its group."""
    rows = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"))
    return grouped_rows(rows, shingle_words, max_bits).select(
        F.col("_doc").alias(doc_id), F.col("point").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest identifier, a missing one coming last."""
    digest = F.md5(text_or_empty("text").cast("binary"))
    rows = docs.select(F.col("doc_id").alias("_doc"), F.col("text").alias("_text"), digest.alias("_digest"))
    each = grouped_rows(rows, shingle_words, max_bits).groupBy("root", "_doc", "_digest").agg(F.count(F.lit(1)).alias("_rows"))
    each = stage_table(each.withColumn("_order", F.struct(F.isnull("_doc").alias("missing"), "_doc", "_digest")), "near-copies")
    best = each.groupBy("root").agg(F.min("_order").alias("_best"))
    stays = F.col("_order").eqNullSafe(F.col("_best")).alias("_stays")
    # Most groups are one row, which needs no mark.
    marks = each.join(best, "root").select(F.col("_doc").alias("_copy"), F.col("_digest").alias("_copy_digest"), "_rows", stays)
    marks = stage_table(marks.filter("not _stays or _rows > 1").drop("_rows"), "near-marks")
    same = F.col("doc_id").eqNullSafe(F.col("_copy")) & (digest == F.col("_copy_digest"))
    kept = docs.join(marks.hint("shuffle_hash"), same, "left_anti")
    repeated = marks.filter("_stays")
    if repeated.isEmpty():
        return kept
    row = F.first(F.struct(*[docs[c] for c in docs.columns])).alias("_row")
    return kept.unionByName(docs.join(F.broadcast(repeated), same).groupBy("_copy", "_copy_digest").agg(row).select("_row.*"))


def near_duplicates_job(spark, data_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the group of near copies it belongs to."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
