"""Helpers shared by the text operators: text expressions and tables between stages."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_made: list[str] = []


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only, so that no letter of another alphabet changes."""
    return F.translate(text, UPPER, UPPER.lower())


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The rows are computed once, survive a lost executor, and later plans start
    from the file.  ``drop_stage_tables`` removes what this process wrote.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/panelfold-stages/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_stage_tables(spark: SparkSession) -> None:
    """Delete the stage tables of this process, once the results built on them are written."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(conf).delete(path, True)
