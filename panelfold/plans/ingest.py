"""Ingest jobs: the current panel and forecasts, their audit, and merges of new loads."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, store_version
from ..sources import forecasts as fc
from ..sources import panel as pn
from ..sources.tables import table_path
from ..sources.vendor import ingest_vendor_panel
from ..spec import ID, LOADED_AT, PANEL_COLUMNS, TIME
from . import inputs


def ingest_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, deduplicate and clean the raw loads; write the panel by month."""
    raw = table_path(data_dir, "stock_months")
    return store_version(spark, "current_panel", data_dir, lambda out: pn.ingest_panel(spark, raw, out))


def quarantine_panel_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records that ingest drops, each with its reason."""
    return pn.quarantined_records(inputs.raw_panel(spark, data_dir))


def panel_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN, infinite and badly formatted counts of every raw column."""
    raw = spark.read.parquet(table_path(data_dir, "stock_months"))
    return pn.quality_report(raw)


def ingest_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest forecast per model, firm and month; write by model."""

    def write(out: str) -> DataFrame:
        fc.write_forecasts(inputs.forecasts(spark, data_dir), out)
        return fc.read_forecast_table(spark, out)

    return store_version(spark, "current_forecasts", data_dir, write)


def orphan_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current forecasts for firm-months that the current panel lacks."""
    return fc.orphan_forecasts(inputs.forecasts(spark, data_dir), inputs.panel(spark, data_dir, []))


# Loads at or after this instant (UTC) form the delivery.
DEFAULT_CUTOFF = dt.datetime(2024, 1, 1, 0, 0, 0)


def upsert_panel_loads(spark: SparkSession, data_dir: str, table: str, cutoff: dt.datetime) -> DataFrame:
    """Merge the loads delivered at or after ``cutoff`` into ``table``, built from those before it.

    Only the months that the delivery touches are read, merged and rewritten
    (dynamic partition overwrite), from a checkpointed copy so that the job
    never overwrites what it is reading.
    """
    raw = inputs.raw_panel(spark, data_dir)
    cut = F.timestamp_seconds(F.lit(calendar.timegm(cutoff.timetuple())))
    pn.write_panel(pn.current_panel(raw.filter(F.col(LOADED_AT) < cut)), table)
    delivery = cut_lineage(raw.filter(F.col(LOADED_AT) >= cut))
    touched = delivery.select(F.last_day(TIME).alias(TIME)).distinct()
    existing = pn.read_panel_table(spark, table).join(F.broadcast(touched), TIME, "left_semi")  # one row per month
    merged, actions = pn.merge_delivery(existing, delivery)
    changed, actions = cut_lineage(merged), cut_lineage(actions)
    (
        changed.select(*PANEL_COLUMNS)
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), TIME, ID)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(TIME)
        .parquet(table)
    )
    return actions


def upsert_panel_loads_job(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Merge the newest delivery into the panel before it; one row per delivered firm-month, ``insert`` or ``update``."""
    return store_version(spark, "upsert_panel", data_dir, lambda table: upsert_panel_loads(spark, data_dir, table, cutoff))


def ingest_vendor_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor's text-typed loads as a typed current panel, written as a table."""
    raw = table_path(data_dir, "vendor_months")
    return store_version(spark, "vendor_panel", data_dir, lambda out: ingest_vendor_panel(spark, raw, out))
