"""Month-partitioned tables that a stream keeps current by rewriting touched months."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from ..spec import TIME


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_months(spark: SparkSession, path: str, schema: T.StructType, months: list) -> DataFrame:
    """Rows of the touched months only: partition pruning on ``eom``."""
    if not months or not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).filter(F.col(TIME).isin(months)).select(*schema.fieldNames())


def rewrite_months(df: DataFrame, path: str) -> None:
    """Replace the partitions of the months present in ``df`` (dynamic overwrite).

    ``df`` is checkpointed first, because it is usually computed from the
    partitions it replaces.
    """
    staged = cut_lineage(df)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(TIME)
        .parquet(path)
    )


def upsert_months(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: T.StructType,
    merge: Callable[[DataFrame], DataFrame],
) -> list:
    """Merge ``batch`` into the months it touches: ``merge(stored ∪ batch)`` replaces them.

    Returns the touched months.  ``merge`` must be idempotent (applying a batch
    twice leaves the table unchanged) so a replayed batch is harmless.
    """
    months = [r[0] for r in batch.select(TIME).distinct().collect()]
    if not months:
        return months
    stored = read_months(spark, path, schema, months)
    rewrite_months(merge(stored.unionByName(batch.select(*schema.fieldNames()))), path)
    return months
