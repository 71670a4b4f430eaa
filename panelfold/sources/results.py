"""Result tables as CSV: wide export and long read-back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_wide_csv(df: DataFrame, path: str, order_by: str | None = None) -> None:
    """Write a small report table as one CSV folder with a header row.

    Report tables are bounded by the calendar and the model list, so one
    output file keeps them readable.
    """
    out = df.orderBy(order_by) if order_by else df
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_wide_csv(
    spark: SparkSession, path: str, label: str, label_type: T.DataType, value_columns: Sequence[str]
) -> DataFrame:
    """Read a wide report back as ``(label, name, value)`` rows.

    The schema is given, not inferred: ``label`` first, then doubles.
    """
    schema = T.StructType(
        [T.StructField(label, label_type)] + [T.StructField(c, T.DoubleType()) for c in value_columns]
    )
    wide = spark.read.schema(schema).option("header", True).csv(path)
    return wide.unpivot([label], list(value_columns), "name", "value")
