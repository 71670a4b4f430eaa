"""Readers for the panel's input tables: one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def split_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """``split, start_date, end_date`` with inclusive dates."""
    return read_table(spark, data_dir, "split_plan").select(
        "split", F.to_date("start_date").alias("start_date"), F.to_date("end_date").alias("end_date")
    )


def split_bounds(spark: SparkSession, data_dir: str) -> dict[str, tuple]:
    """The split plan as ``{split: (start, end)}``; three rows, held by the driver."""
    return {r["split"]: (r["start_date"], r["end_date"]) for r in split_plan(spark, data_dir).collect()}


def hyper_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hyper_grid")


def backtest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backtest_runs")


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_catalog")
