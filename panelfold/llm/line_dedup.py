"""Remove lines that many documents share, such as menus, notices and licence lines.

Two lines are the same when they agree after white space is stripped at both
ends and A-Z is lower-cased.  A line of at least ``min_chars`` characters that
stands in at least ``min_docs`` documents stays only in the document with the
largest identifier.

Only hashes of lines are shuffled.  They are range-partitioned by hash, then
document and position, so a line that half of all documents hold spreads over
many slices.  Within a slice the sorted rows are streamed: the first document
of a hash is the one that keeps the line.  A hash can run on into the next
slice only at a slice's ends, so those few hashes, at most two per slice, are
summed up apart.  The result is one bitmap per document, not text.

Defined cases: a missing text is one empty line; a missing identifier counts as
the smallest; rows with equal identifier and text get the same bitmap and all
keep the line when theirs is the largest identifier; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import WHITE_SPACE, lower_ascii, stage_table, text_or_empty

LINE = ["_hash_a", "_hash_b"]
DOC = ["_doc", "_text_hash"]


def line_occurrences(docs: DataFrame, min_chars: int, doc_id: str, text: str) -> DataFrame:
    """One row per long line: a 128-bit hash of its key, its document and its position."""
    keys = F.transform(
        F.split(lower_ascii(text_or_empty(text)), "\n", -1),
        lambda line, i: F.struct(i.alias("_pos"), F.btrim(line, F.lit(WHITE_SPACE)).alias("_key")),
    )
    long_keys = F.filter(keys, lambda k: F.char_length(k["_key"]) >= min_chars)
    hashed = F.transform(
        long_keys,
        lambda k: F.struct(
            k["_pos"].alias("_pos"),
            F.xxhash64(k["_key"]).alias("_hash_a"),
            F.xxhash64(F.lit(1), k["_key"]).alias("_hash_b"),
        ),
    )
    return docs.select(
        F.col(doc_id).alias("_doc"), F.xxhash64(text_or_empty(text)).alias("_text_hash"), F.inline(hashed)
    )


def repeated_line_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document that loses lines: ``_doc``, ``_text_hash`` and ``_dropped``.

    ``_dropped`` is a bitmap in 64-bit words, bit ``i % 64`` of word ``i / 64``
    set when line ``i`` goes.  Words after the last dropped line are left out,
    and so are documents that keep every line.
    """
    order = [*LINE, F.desc("_doc"), "_text_hash", "_pos"]
    lines = stage_table(line_occurrences(docs, min_chars, doc_id, text), "lines")
    slices = stage_table(
        lines.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_slice", F.spark_partition_id()),
        "line-slices",
    )

    run = Window.partitionBy("_slice", *LINE)
    stream = run.orderBy(F.desc("_doc"), "_text_hash", "_pos")
    document = F.struct(*DOC)
    opens = (~F.lag(document).over(stream).eqNullSafe(document)).cast("int")
    streamed = (
        slices.withColumn("_opens", opens)
        .withColumn("_n_docs", F.sum("_opens").over(run))
        .withColumn("_keeper", F.max("_doc").over(run))
    )

    line = F.struct(*LINE)
    ends = slices.groupBy("_slice").agg(F.min(line).alias("_first"), F.max(line).alias("_last"))
    crossing = (
        ends.select(F.explode(F.array_distinct(F.array("_first", "_last"))).alias("_line"))
        .groupBy("_line").count().filter("count > 1").select("_line.*")
    )
    crossing_totals = (
        slices.join(F.broadcast(crossing), LINE)
        .groupBy(*LINE)
        .agg(F.count_distinct(document).alias("_all_docs"), F.max("_doc").alias("_all_keeper"))
    )
    known = F.col("_all_docs").isNotNull()
    dropped = (
        streamed.join(F.broadcast(crossing_totals), LINE, "left")
        .filter(F.coalesce("_all_docs", "_n_docs") >= min_docs)
        .filter(~F.col("_doc").eqNullSafe(F.when(known, F.col("_all_keeper")).otherwise(F.col("_keeper"))))
    )
    words = dropped.groupBy(*DOC, F.expr("_pos div 64").cast("int").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, _pos % 64))").alias("_bits")
    )
    sparse = words.groupBy(*DOC).agg(
        F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_words"), F.max("_word").alias("_top")
    )
    return sparse.select(
        *DOC,
        F.transform(
            F.sequence(F.lit(0), F.col("_top")), lambda w: F.coalesce(F.try_element_at("_words", w), F.lit(0))
        ).alias("_dropped"),
    )


def apply_line_bitmaps(docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the dropped lines, and with ``n_lines`` (before) and ``n_dropped``.

    Columns of ``docs`` with these two names are replaced.
    """
    keyed = docs.withColumn("_own_hash", F.xxhash64(text_or_empty(text)))
    same = keyed[doc_id].eqNullSafe(bitmaps["_doc"]) & (keyed["_own_hash"] == bitmaps["_text_hash"])
    # The bitmaps are far smaller than the texts, so they are hashed and the texts need no sort.
    joined = keyed.join(bitmaps.hint("shuffle_hash"), same, "left")
    lines = F.split(text_or_empty(text), "\n", -1)
    stays = lambda _, i: F.coalesce(
        F.getbit(F.get("_dropped", F.floor(i / 64).cast("int")), i % 64), F.lit(0)
    ) == 0
    n_dropped = F.aggregate("_dropped", F.lit(0).cast("long"), lambda n, w: n + F.bit_count(w))
    new = {
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(n_dropped, F.lit(0).cast("long")),
        text: F.when(F.col("_dropped").isNull(), text_or_empty(text)).otherwise(
            F.array_join(F.filter(lines, stays), "\n")
        ),
    }
    others = [docs[c] for c in docs.columns if c not in new]
    return joined.select(*others, *[c.alias(name) for name, c in new.items()])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with each widely repeated line kept in one document only."""
    return apply_line_bitmaps(docs, repeated_line_bitmaps(docs, min_chars, min_docs))


def line_dedup_job(spark, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of the text that stays."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
