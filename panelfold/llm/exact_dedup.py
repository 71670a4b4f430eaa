"""Find documents with equal text by naming blocks, with no chance of a false match.

Texts are equal when they agree after all white space is deleted.  Each text is
cut into blocks of fixed size.  The distinct blocks of the corpus are sorted
and numbered: a block's number is its name.  Adjacent names are then paired,
the distinct pairs sorted and numbered in turn, and so on until each document
has one name.  Two documents have the same name at the same level exactly when
their texts are equal.

A block finds its name through a 128-bit hash, so block texts are shuffled
once.  The table of names is checked for two blocks with the same hash; should
that ever happen, the hashes are drawn again with another seed.

Of equal texts, the row with the most characters before deletion stays, then
the smallest identifier.  Defined cases: a missing text counts as empty, and
empty texts are equal; a missing identifier counts as the smallest; rows that
agree in identifier, length and text are named once, but each is counted and
returned, and one of them at most stays; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import WHITE_SPACE, stage_table, text_or_empty

BLOCK_BYTES = 4096
ROW = ["_doc", "_chars", "_digest"]


def without_white_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, text)


def text_blocks(docs: DataFrame, block_bytes: int, doc_id: str, text: str) -> DataFrame:
    """One row per block of a text, the empty text having one empty block."""
    plain = docs.select(
        F.col(doc_id).alias("_doc"),
        F.char_length(text_or_empty(text)).cast("long").alias("_chars"),
        F.encode(without_white_space(text_or_empty(text)), "UTF-8").alias("_bytes"),
    )
    n = F.greatest(F.lit(1), F.ceil(F.octet_length("_bytes") / block_bytes)).cast("int")
    return plain.select(
        "_doc", "_chars", F.sha2("_bytes", 256).alias("_digest"), n.alias("_left"),
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), n - 1), lambda i: F.substring("_bytes", i * block_bytes + 1, F.lit(block_bytes))
            )
        ).alias("_pos", "_block"),
    )


def number_sorted(distinct: DataFrame, by: list[str]) -> DataFrame:
    """Number rows in sorted order within each partition; numbers never repeat."""
    return distinct.sortWithinPartitions(*by).withColumn("_name", F.monotonically_increasing_id())


def name_blocks(blocks: DataFrame) -> DataFrame:
    """Replace each block's content by its name."""
    distinct = number_sorted(blocks.select("_block").distinct(), ["_block"])
    seed = 0
    while True:
        hashes = [F.xxhash64(F.lit(seed + i), "_block").alias(f"_hash_{i}") for i in (0, 1)]
        names = stage_table(distinct.select(*hashes, "_name"), "block-names")
        if names.groupBy("_hash_0", "_hash_1").count().filter("count > 1").isEmpty():
            break
        seed += 2
    return blocks.select(*ROW, "_left", "_pos", F.lit(1).cast("long").alias("_copies"), *hashes).join(names, ["_hash_0", "_hash_1"]).drop("_hash_0", "_hash_1")


def name_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its collision-free identity ``_level``, ``_name``; ``_copies`` counts the rows it stands for."""
    named = stage_table(name_blocks(text_blocks(docs, block_bytes, doc_id, text)), "named-blocks")
    most = named.agg(F.max("_left")).first()[0] or 1
    level, done = 0, []
    while True:
        done.append(
            named.filter("_left = 1").groupBy(*ROW, F.lit(level).alias("_level"), "_name").agg(F.sum("_copies").alias("_copies"))
        )
        if most == 1:
            return reduce(DataFrame.unionByName, done)
        even = F.col("_pos") % 2 == 0
        pairs = (
            named.filter("_left > 1")
            .groupBy(*ROW, F.ceil(F.col("_left") / 2).cast("int").alias("_left"), F.expr("_pos div 2").cast("int").alias("_at"))
            .agg(
                F.max(F.when(even, F.col("_name"))).alias("_a"),
                F.coalesce(F.max(F.when(~even, F.col("_name"))), F.lit(-1)).alias("_b"),
                F.sum(F.when(even, F.col("_copies"))).alias("_copies"),
            )
            .withColumnRenamed("_at", "_pos")
        )
        pairs = stage_table(pairs, "pairs")
        names = stage_table(number_sorted(pairs.select("_a", "_b").distinct(), ["_a", "_b"]), "pair-names")
        named = stage_table(pairs.join(names, ["_a", "_b"]).drop("_a", "_b"), "named-pairs")
        most = (most + 1) // 2
        level += 1


def equal_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the text without white space."""
    identities = stage_table(name_documents(docs, block_bytes, doc_id, text), "identities")
    best = F.struct((-F.col("_chars")).alias("less"), F.col("_doc").alias("doc"))
    groups = stage_table(
        identities.groupBy("_level", "_name").agg(F.sum("_copies").alias("_size"), F.min(best).alias("_best")), "groups"
    )
    own = F.struct((-F.col("_chars")).alias("less"), F.col("_doc").alias("doc"))
    rows = identities.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    return rows.join(groups, ["_level", "_name"]).select(
        F.col("_doc").alias(doc_id),
        F.col("_best.doc").alias("keep_id"),
        F.col("_size").alias("group_size"),
        (own.eqNullSafe(F.col("_best")) & (F.col("_copy") == 1)).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def exact_dedup_job(spark, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of each group stays."""
    return equal_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"))
