"""Raw panel loads: schema check, current-record selection, audit and merge.

A vendor delivers one record per firm and month, but a firm-month can arrive
many times: exact copies, and restatements with a later ``ingested_at``.
The current panel keeps, per ``(id, month of eom)``, the record with the
latest ``ingested_at`` and then the greatest ``eom``.  Records are never
merged field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import finite_or_null
from ..spec import COUNTRY, FEATURES, ID, INDUSTRY, LOADED_AT, PANEL_COLUMNS, SIZE_GROUP, TARGET, TIME

RAW_PANEL_SCHEMA = T.StructType(
    [
        T.StructField(ID, T.LongType()),
        T.StructField(TIME, T.DateType()),
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(INDUSTRY, T.IntegerType()),
        T.StructField(SIZE_GROUP, T.StringType()),
        T.StructField(TARGET, T.DoubleType()),
    ]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField(LOADED_AT, T.TimestampType())]
)

NUMERIC_VALUES = (TARGET,) + FEATURES


class SchemaMismatch(ValueError):
    """The delivered files do not have the expected columns and types."""


def check_raw_schema(schema: T.StructType) -> None:
    """Fail before any row is read when names or types differ from the contract."""
    have = {f.name: f.dataType for f in schema.fields}
    problems = []
    for f in RAW_PANEL_SCHEMA.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_raw_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw loads after checking the file schema (footers only)."""
    check_raw_schema(spark.read.parquet(path).schema)
    return spark.read.schema(RAW_PANEL_SCHEMA).parquet(path)


def month_key(eom: Column | str = TIME) -> Column:
    """The month-end date of ``eom``: the grouping key of a firm-month."""
    return F.last_day(F.col(eom) if isinstance(eom, str) else eom)


def _version_order() -> Column:
    # Later load wins; within one load, the later day of the month wins.
    return F.struct(F.col(LOADED_AT), F.col(TIME))


def kept_records(raw: DataFrame) -> DataFrame:
    """One raw record per ``(id, month)``: the current version, as delivered.

    A single aggregation with map-side combine, so a firm-month repeated
    millions of times is reduced before the shuffle.
    """
    cols = [c for c in raw.columns]
    return (
        raw.groupBy(F.col(ID).alias("_k_id"), month_key().alias("_k_month"))
        .agg(F.max_by(F.struct(*cols), _version_order()).alias("r"))
        .select("_k_id", "_k_month", "r.*")
    )


def clean_record_columns(df: DataFrame, month_col: str = "_k_month") -> DataFrame:
    """Project kept records to the current-panel schema and clean values."""
    exprs = []
    for c in [c for c in PANEL_COLUMNS if c in df.columns]:
        if c == TIME:
            exprs.append(F.col(month_col).alias(TIME))
        elif c == COUNTRY:
            exprs.append(F.upper(F.regexp_replace(F.col(COUNTRY), r"^\s+|\s+$", "")).alias(COUNTRY))
        elif c in NUMERIC_VALUES:
            exprs.append(finite_or_null(c).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def current_panel(raw: DataFrame, columns=None) -> DataFrame:
    """The current panel: one cleaned row per firm and calendar month.

    With ``columns``, only those columns (plus the keys and load time that
    decide which record is current) are read and carried through the
    deduplication, so the scan reads no other column.
    """
    if columns is not None:
        keep = [ID, TIME, LOADED_AT] + [c for c in columns if c not in (ID, TIME, LOADED_AT)]
        raw = raw.select(*keep)
    return clean_record_columns(kept_records(raw))


def write_panel(panel: DataFrame, path: str, n_files: int | None = None) -> None:
    """Write the panel partitioned by month.

    Rows are range-partitioned by ``(eom, id)`` first, so each task writes a
    contiguous slice of months and the table has few files per month, and a
    big month is spread over several tasks instead of one.
    """
    n = n_files or int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        panel.repartitionByRange(n, TIME, ID)
        .write.mode("overwrite")
        .partitionBy(TIME)
        .parquet(path)
    )


def read_panel_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a written current-panel table back in panel column order."""
    schema = T.StructType(
        [f for f in RAW_PANEL_SCHEMA.fields]
    )
    return spark.read.schema(schema).parquet(path).select(*PANEL_COLUMNS)


def ingest_panel(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    """Validate the raw loads, keep current records and write the panel table.

    A rerun over the same input overwrites the table with the same rows.
    """
    write_panel(current_panel(read_raw_panel(spark, raw_path)), out_path)
    return read_panel_table(spark, out_path)


def quarantined_records(raw: DataFrame) -> DataFrame:
    """Every raw record that the current panel does not keep, with the reason.

    ``repeat``: an exact copy of the kept record (NULL equals NULL, NaN equals
    NaN, text as delivered).  ``superseded``: any other record of the key.
    Copies of the kept record are counted per key and expanded, so a hot key
    is reduced map-side before the join.
    """
    cols = raw.columns
    kept = kept_records(raw)
    kept_cols = [F.col(f"k.{c}") for c in cols]
    tagged = raw.withColumn("_k_id", F.col(ID)).withColumn("_k_month", month_key()).alias("r").join(
        kept.alias("k"), ["_k_id", "_k_month"]
    )
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}"))
    tagged = tagged.select(
        F.col(f"r.{ID}").alias(ID), F.col(f"r.{TIME}").alias(TIME), F.col(f"r.{LOADED_AT}").alias(LOADED_AT),
        same.alias("_same"),
    )
    superseded = tagged.filter(~F.col("_same")).select(
        ID, TIME, LOADED_AT, F.lit("superseded").alias("reason")
    )
    repeats = (
        tagged.filter(F.col("_same"))
        .groupBy(ID, TIME, LOADED_AT)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select(ID, TIME, LOADED_AT, F.explode(F.sequence(F.lit(2), F.col("_copies").cast("int"))).alias("_i"))
        .select(ID, TIME, LOADED_AT, F.lit("repeat").alias("reason"))
    )
    return superseded.unionByName(repeats)


def quality_report(raw: DataFrame) -> DataFrame:
    """Missing and non-finite counts of every raw column, before cleaning.

    One aggregation pass; the result has one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    fields = raw.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"null_{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan_{i}"))
            aggs.append(F.count_if(F.abs(c) == F.lit(float("inf"))).alias(f"inf_{i}"))
        if f.name == COUNTRY:
            aggs.append(F.count_if(c != F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))).alias(f"bad_{i}"))
    wide = raw.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        rows.append(
            F.struct(
                F.lit(f.name).alias("column"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"null_{i}").alias("n_null"),
                (F.col(f"nan_{i}") if is_double else F.lit(0).cast("bigint")).alias("n_nan"),
                (F.col(f"inf_{i}") if is_double else F.lit(0).cast("bigint")).alias("n_inf"),
                (F.col(f"bad_{i}") if f.name == COUNTRY else F.lit(0).cast("bigint")).alias("n_bad_text"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def merge_delivery(existing: DataFrame, delivery_raw: DataFrame, stored_raw_eom: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge raw delivered loads into a current-panel table.

    Returns ``(merged, actions)``.  ``merged`` is the new current panel: for
    every key the delivery touches, the newer of the stored record and the
    delivery's best record; untouched keys pass through.  ``actions`` has one
    row per delivered key: ``insert`` when the table held no record of it,
    else ``update``.  The merge is a full outer join on ``(id, eom)``; both
    sides hold at most one row per key.
    """
    best = current_panel(delivery_raw).withColumn("_raw_order", F.col(LOADED_AT))
    d_eom = kept_records(delivery_raw).select(
        F.col("_k_id").alias(ID), F.col("_k_month").alias(TIME), F.col(TIME).alias("_d_raw_eom")
    )
    best = best.join(d_eom, [ID, TIME])
    old = existing.alias("o")
    new = best.alias("d")
    joined = old.join(new, [ID, TIME], "full_outer")
    o_raw_eom = F.col(f"o.{stored_raw_eom}") if stored_raw_eom else F.col(TIME)
    take_new = F.col(f"d.{LOADED_AT}").isNotNull() & (
        F.col(f"o.{LOADED_AT}").isNull()
        | (F.col(f"d.{LOADED_AT}") > F.col(f"o.{LOADED_AT}"))
        | ((F.col(f"d.{LOADED_AT}") == F.col(f"o.{LOADED_AT}")) & (F.col("d._d_raw_eom") >= o_raw_eom))
    )
    merged = joined.select(
        *[
            (F.col(c) if c in (ID, TIME) else F.when(take_new, F.col(f"d.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
            for c in PANEL_COLUMNS
        ]
    )
    actions = joined.filter(F.col(f"d.{LOADED_AT}").isNotNull()).select(
        ID, TIME,
        F.when(F.col(f"o.{LOADED_AT}").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("action"),
    )
    return merged, actions
