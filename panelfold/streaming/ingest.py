"""Streaming ingest of panel loads and streaming rank-IC scores of forecasts.

Both read new Parquet load files as they arrive (Structured Streaming file
source), and merge every micro-batch into month-partitioned tables with
``foreachBatch``.  Progress lives in the stream's checkpoint folder; merges
are idempotent, so a batch replayed after a restart changes nothing, and no
record is ever dropped as late: a load for any past month rewrites that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.evaluate import rank_ic
from ..sources.forecasts import FORECAST_SCHEMA, current_forecasts
from ..sources.panel import RAW_PANEL_SCHEMA, clean_record_columns, kept_records
from ..spec import ID, LOADED_AT, PANEL_COLUMNS, TARGET, TIME
from .tables import read_months, rewrite_months, upsert_months

RAW_EOM = "_raw_eom"

# The stored panel keeps the delivered day of the month for the tie-break rule.
PANEL_STATE_SCHEMA = T.StructType(
    [
        T.StructField(c, next(f.dataType for f in RAW_PANEL_SCHEMA.fields if f.name == c))
        for c in PANEL_COLUMNS
    ]
    + [T.StructField(RAW_EOM, T.DateType())]
)


def _batch_panel_records(raw: DataFrame) -> DataFrame:
    """Current record per firm-month within one batch, cleaned, with its delivered day."""
    kept = kept_records(raw)
    return clean_record_columns(kept).join(
        kept.select(F.col("_k_id").alias(ID), F.col("_k_month").alias(TIME), F.col(TIME).alias(RAW_EOM)), [ID, TIME]
    ).select(*PANEL_STATE_SCHEMA.fieldNames())


def _latest_panel(rows: DataFrame) -> DataFrame:
    """One row per ``(id, eom)``: latest load, then the later delivered day."""
    cols = PANEL_STATE_SCHEMA.fieldNames()
    return (
        rows.groupBy(ID, TIME)
        .agg(F.max_by(F.struct(*cols), F.struct(F.col(LOADED_AT), F.col(RAW_EOM))).alias("r"))
        .select("r.*")
    )


def merge_panel_batch(spark: SparkSession, raw_batch: DataFrame, table: str) -> list:
    """Upsert one batch of raw loads into the current-panel table; returns touched months."""
    return upsert_months(spark, _batch_panel_records(raw_batch), table, PANEL_STATE_SCHEMA, _latest_panel)


def read_current_panel(spark: SparkSession, table: str) -> DataFrame:
    """The streamed current panel, in panel column order."""
    return spark.read.schema(PANEL_STATE_SCHEMA).parquet(table).select(*PANEL_COLUMNS)


def stream_ingest_panel(
    spark: SparkSession, source_dir: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream raw load files from ``source_dir`` into the current-panel table at ``table``.

    Runs until every available file is processed (``availableNow``); rerunning
    resumes from ``checkpoint`` and processes only new files.
    """
    reader = spark.readStream.schema(RAW_PANEL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, _: merge_panel_batch(spark, df, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current_panel(spark, table)


# ---- forecasts ------------------------------------------------------------------

FORECAST_STATE_SCHEMA = T.StructType([f for f in FORECAST_SCHEMA.fields])
SCORE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField(TIME, T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("ic", T.DoubleType()),
    ]
)


def _latest_forecasts(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("model", ID, TIME)
        .agg(F.max_by(F.struct("pred", "made_at"), F.col("made_at")).alias("r"))
        .select("model", ID, TIME, "r.pred", "r.made_at")
    )


def merge_forecast_batch(spark: SparkSession, raw_batch: DataFrame, state: str, scores: str, panel: DataFrame) -> list:
    """Upsert a batch of submissions and rescore every month it touches.

    The forecasts of a touched month are re-read from the state table, so a
    resubmission replaces its earlier value before the month's rank IC is
    recomputed; scores of untouched months stay as they are.
    """
    batch = current_forecasts(raw_batch)
    months = upsert_months(spark, batch, state, FORECAST_STATE_SCHEMA, _latest_forecasts)
    if not months:
        return months
    current = read_months(spark, state, FORECAST_STATE_SCHEMA, months)
    y = panel.filter(F.col(TIME).isin(months)).select(ID, TIME, F.col(TARGET).alias("y")).filter(F.col("y").isNotNull())
    pairs = current.filter(F.col("pred").isNotNull()).join(y, [ID, TIME])
    fresh = rank_ic(pairs)
    # Every (model, month) the state holds for a touched month gets a row; one
    # with no scored pair keeps n = 0 so it replaces any older score.
    groups = current.select("model", TIME).distinct()
    full = groups.join(fresh, ["model", TIME], "left").select(
        "model", TIME, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "ic"
    )
    rewrite_months(full, scores)
    return months


def stream_forecast_scores(
    spark: SparkSession,
    source_dir: str,
    panel: DataFrame,
    state: str,
    scores: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep monthly rank ICs current while forecast files stream in from ``source_dir``."""
    reader = spark.readStream.schema(FORECAST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, _: merge_forecast_batch(spark, df, state, scores, panel))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_scores(spark, scores)


def read_scores(spark: SparkSession, scores: str) -> DataFrame:
    """Monthly rank ICs of the streamed forecasts (months with scored pairs only)."""
    return spark.read.schema(SCORE_SCHEMA).parquet(scores).filter(F.col("n") > 0).select(*SCORE_SCHEMA.fieldNames())
