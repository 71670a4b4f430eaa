"""The shared inputs of the jobs, derived lazily from the raw tables of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.forecasts import current_forecasts, read_forecasts, scored_pairs
from ..sources.panel import current_panel, read_raw_panel
from ..sources.tables import split_bounds, table_path
from ..spec import TARGET, TIME


def raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_panel(spark, table_path(data_dir, "stock_months"))


def panel(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The current panel (one cleaned record per firm-month), optionally only some columns."""
    return current_panel(raw_panel(spark, data_dir), columns)


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current forecasts (latest submission per model, firm and month)."""
    return current_forecasts(read_forecasts(spark, table_path(data_dir, "forecasts")))


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current forecasts with a realised target: ``model, id, eom, pred, y``."""
    return scored_pairs(forecasts(spark, data_dir), panel(spark, data_dir, [TARGET]))


def split_filter(bounds: dict, name: str, time: str = TIME) -> F.Column:
    start, end = bounds[name]
    return (F.col(time) >= F.lit(start)) & (F.col(time) <= F.lit(end))


def panel_between(spark: SparkSession, data_dir: str, start, end, columns=None) -> DataFrame:
    """Current panel rows with ``start <= eom <= end``.

    All records of a firm-month share its calendar month, so the raw scan can
    be limited to the months of ``[start, end]`` before deduplication without
    changing any kept record; that bound is a plain date range on the raw
    ``eom`` column, which Parquet applies as a pushed filter.
    """
    lo = dt.date(start.year, start.month, 1)
    nxt = dt.date(end.year + (end.month // 12), end.month % 12 + 1, 1)
    hi = nxt - dt.timedelta(days=1)
    raw = raw_panel(spark, data_dir).filter((F.col(TIME) >= F.lit(lo)) & (F.col(TIME) <= F.lit(hi)))
    return current_panel(raw, columns).filter((F.col(TIME) >= F.lit(start)) & (F.col(TIME) <= F.lit(end)))


def train_panel(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Current panel rows in the train split, NULL targets included, optionally only some columns."""
    start, end = split_bounds(spark, data_dir)["train"]
    return panel_between(spark, data_dir, start, end, columns)


def train_target_mean(spark: SparkSession, data_dir: str) -> float | None:
    """Mean target over current train-split rows: the benchmark forecast."""
    start, end = split_bounds(spark, data_dir)["train"]
    row = panel_between(spark, data_dir, start, end, [TARGET]).agg(F.avg(TARGET).alias("m")).first()
    return row["m"]
