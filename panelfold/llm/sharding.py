"""Shuffle documents uniformly into shards whose row counts differ by one at most.

How many rows each input partition sends to each shard is drawn first, from
the multivariate hypergeometric distribution: it is the table of counts that a
uniform permutation of all rows would give.  Then

1. each partition permutes its rows and cuts them by its row of that table;
2. the rows are exchanged, every shard split into chunks by a random number;
3. each chunk is sorted by that number, which permutes the shard.

Every permutation is equally likely, shard sizes are exact, and no task holds
more than a chunk.  The driver holds one count per partition and shard.

Equal texts are not kept together: rows alone decide, so a text that fills a
third of the corpus is spread over all shards like any other.  Missing texts and
repeated rows are rows like any other.  ``docs`` must list its rows in the same
partitions and order each time it is read, as a table of files does.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import text_or_empty

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items, taken without replacement, are good.

    Inverts the distribution function over the mean and 12 deviations to each
    side; what lies beyond has a chance below 1e-30.  Works for any population.
    """
    low, high = max(0, draws - bad), min(draws, good)
    total = good + bad
    if low == high:
        return low
    mean = draws * good / total
    spread = 12 * (mean * (bad / total) * (total - draws) / max(1, total - 1)) ** 0.5 + 12
    k = np.arange(max(low, int(mean - spread)), min(high, int(mean + spread)) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[min(len(k) - 1, np.searchsorted(chance, rng.random() * chance[-1], side="right"))])


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that partition ``i`` sends to shard ``j``; row and column sums are exact."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = []
    for n in rows:
        left, sent = sum(room), []
        for j in range(shards):
            left -= room[j]
            sent.append(draw_hypergeometric(rng, room[j], left, n) if n else 0)
            n -= sent[-1]
        room = [r - s for r, s in zip(room, sent, strict=True)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps within the shard)."""
    spark = docs.sparkSession
    counts = {
        r["part"]: r["count"] for r in docs.groupBy(F.spark_partition_id().alias("part")).count().collect()
    }
    parts = sorted(counts)
    matrix = communication_matrix([counts[p] for p in parts], shards, seed)
    cuts = spark.createDataFrame(
        [(p, np.cumsum(sent).tolist()) for p, sent in zip(parts, matrix, strict=True)], "_part int, _cuts array<long>"
    )
    place = F.monotonically_increasing_id()
    local = (
        docs.withColumn("_random", F.rand(seed))
        .sortWithinPartitions("_random")
        .withColumn("_row", place)
        .withColumn("_part", F.shiftright("_row", LOCAL_BITS).cast("int"))
        .withColumn("_row", F.col("_row").bitwiseAND((1 << LOCAL_BITS) - 1))
        .withColumn("_order", F.rand(seed + 1))
    )
    # One row per input partition, so the table's size follows the number of partitions, not of documents.
    cut = local.join(F.broadcast(cuts), "_part").withColumn(
        "_shard", F.size(F.filter("_cuts", lambda c: c <= F.col("_row")))
    )
    chunks = max(1, -(-4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    cut = cut.withColumn("_chunk", F.floor(F.col("_order") * chunks).cast("int"))
    earlier = Window.partitionBy("_shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy("_shard", "_chunk").count()
        .select("_shard", "_chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("_shard", "_chunk").orderBy("_order", "_part", "_row")
    placed = cut.withColumn("_rank", F.row_number().over(within)).join(F.broadcast(starts), ["_shard", "_chunk"])
    return placed.select(
        *[docs[c] for c in docs.columns if c not in ("shard", "slot")],
        F.col("_shard").alias("shard"),
        (F.col("_start") + F.col("_rank") - 1).alias("slot"),
    )


def shard_documents_job(spark, data_dir: str, shards: int = 40) -> DataFrame:
    """Each document's shard and slot, with the size and checksum of what was placed."""
    placed = shuffle_into_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), shards)
    return placed.select(
        "doc_id",
        (F.octet_length(text_or_empty("text")) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text_or_empty("text"), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard"),
        F.col("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
