"""Turn raw documents into packed training sequences.

The stages, in order: drop documents of low quality, drop lines that many
documents share, keep one document of each group of near duplicates, cut out
benchmark passages, and pack what is left into sequences of tokens.  Each stage
takes ``(spark, docs, data_dir)``, where ``data_dir`` holds ``labels`` and
``benchmark``, and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfold.llm.common import stage_table
from panelfold.llm.decontaminate import remove_benchmark_passages
from panelfold.llm.line_dedup import drop_repeated_lines
from panelfold.llm.packing import default_tokenizer, pack_documents
from panelfold.llm.quality import score_quality
from panelfold.llm.simhash import keep_one_per_group
from panelfold.sources.tables import read_table


def like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with the character count brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return score_quality(docs, read_table(spark, data_dir, "labels")).filter("predicted = 1").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return like(docs, drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_per_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return like(docs, remove_benchmark_passages(docs, read_table(spark, data_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and place in a sequence."""
    return pack_documents(docs, default_tokenizer(), keep_ids=True)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written before the next one starts."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
