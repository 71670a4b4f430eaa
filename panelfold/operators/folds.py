"""Time splits and backtest windows.

Windows are small tables keyed by ``window_id`` (and ``run_id``): their size
depends on the calendar and the configuration, never on the number of panel
rows.  Panel rows meet windows through an equi-join on the month.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..spec import TARGET, TIME


def split_label(bounds: Mapping[str, tuple], time: str = TIME) -> Column:
    """The split whose inclusive ``[start, end]`` range holds ``time``; NULL if none."""
    expr = None
    for name, (start, end) in bounds.items():
        cond = (F.col(time) >= F.lit(start)) & (F.col(time) <= F.lit(end))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def temporal_split(panel: DataFrame, bounds: Mapping[str, tuple], time: str = TIME) -> DataFrame:
    """Label rows by split and drop rows outside every range.

    Each bound becomes a date literal, so the filter is pushed to the scan.
    """
    return panel.withColumn("split", split_label(bounds, time)).filter(F.col("split").isNotNull())


def calendar(panel: DataFrame, time: str = TIME, target: str | None = TARGET) -> DataFrame:
    """Sorted distinct months, positions from 0: ``(eom, pos)``.

    With ``target`` set, only months with at least one non-NULL target count.
    The distinct months are few (one per period), so numbering them in one
    partition is cheap.
    """
    rows = panel if target is None else panel.filter(F.col(target).isNotNull())
    months = rows.select(time).distinct()
    return months.withColumn("pos", (F.row_number().over(Window.orderBy(time)) - 1).cast("int"))


def _dates(windows: DataFrame, cal: DataFrame, pos_cols: Mapping[str, Column], time: str = TIME) -> DataFrame:
    out = windows
    for name, pos in pos_cols.items():
        lookup = F.broadcast(cal.select(F.col("pos").alias(f"_{name}_pos"), F.col(time).alias(name)))
        out = out.withColumn(f"_{name}_pos", pos).join(lookup, f"_{name}_pos").drop(f"_{name}_pos")
    return out


def rolling_windows(cal: DataFrame, runs: DataFrame, time: str = TIME) -> DataFrame:
    """Rolling train/test windows of every run.

    Starts are ``0, step, ...`` below ``N - tr - te`` plus ``N - tr - te`` itself.
    A window trains on positions ``s .. s+tr-1`` and tests on the next ``te``.
    ``phase`` is ``tuning`` when the test ends before ``val_start``.
    Returns ``run_id, window_id, start_pos, tr_size, te_size, train_start,
    train_end, test_start, test_end, phase``.
    """
    n = cal.count()
    short = runs.filter(F.lit(n) - F.col("tr_size") - F.col("te_size") < 0).select("run_id").collect()
    if short:
        raise ValueError(f"calendar of {n} months is too short for runs {[r[0] for r in short]}")
    last = F.lit(n) - F.col("tr_size") - F.col("te_size")
    starts = F.when(
        last > 0, F.array_union(F.sequence(F.lit(0), last - 1, F.col("w_step")), F.array(last))
    ).otherwise(F.array(last))
    w = runs.select(
        "run_id", "tr_size", "te_size", F.to_date("val_start").alias("val_start"),
        F.posexplode(starts).alias("window_id", "start_pos"),
    ).withColumn("window_id", F.col("window_id").cast("int"))
    w = _dates(
        w,
        cal,
        {
            "train_start": F.col("start_pos"),
            "train_end": F.col("start_pos") + F.col("tr_size") - 1,
            "test_start": F.col("start_pos") + F.col("tr_size"),
            "test_end": F.col("start_pos") + F.col("tr_size") + F.col("te_size") - 1,
        },
        time,
    )
    phase = F.when(F.col("test_end") < F.col("val_start"), F.lit("tuning")).otherwise(F.lit("evaluation"))
    return w.withColumn("phase", phase)


def rolling_blocks(cal: DataFrame, train_size: int = 12, val_size: int = 0, step: int = 12, time: str = TIME) -> DataFrame:
    """Complete ``train + val`` blocks only: starts ``0, step, ...`` while ``s + train + val <= N``.

    Returns ``i_window, start, train_end, end`` plus ``start_pos``.
    """
    n = cal.count()
    last = n - train_size - val_size
    if last < 0:
        return cal.sparkSession.createDataFrame(
            [], "i_window int, start_pos int, start date, train_end date, end date"
        )
    blocks = cal.sparkSession.range(1).select(
        F.posexplode(F.sequence(F.lit(0), F.lit(last), F.lit(step))).alias("i_window", "start_pos")
    ).withColumn("i_window", F.col("i_window").cast("int"))
    return _dates(
        blocks,
        cal,
        {
            "start": F.col("start_pos"),
            "train_end": F.col("start_pos") + train_size - 1,
            "end": F.col("start_pos") + train_size + val_size - 1,
        },
        time,
    ).select("i_window", "start_pos", "start", "train_end", "end")


def window_months(windows: DataFrame, cal: DataFrame, keys: Sequence[str] = ("run_id", "window_id"), time: str = TIME) -> DataFrame:
    """Expand windows to ``(keys, eom, role)``: one row per training or test month."""
    train = windows.select(
        *keys, F.lit("train").alias("role"),
        F.explode(F.sequence(F.col("start_pos"), F.col("start_pos") + F.col("tr_size") - 1)).alias("pos"),
    )
    test = windows.select(
        *keys, F.lit("test").alias("role"),
        F.explode(
            F.sequence(F.col("start_pos") + F.col("tr_size"), F.col("start_pos") + F.col("tr_size") + F.col("te_size") - 1)
        ).alias("pos"),
    )
    return train.unionByName(test).join(F.broadcast(cal), "pos").select(*keys, time, "role")


def assign_windows(rows: DataFrame, wmonths: DataFrame, time: str = TIME) -> DataFrame:
    """Attach each row to every window holding its month, as ``train`` or ``test``.

    An equi-join on the month; Spark broadcasts the window-month table when it is small.
    """
    return rows.join(wmonths, time)


def expanding_windows(rows: DataFrame, test_years: Sequence[int], time: str = TIME) -> DataFrame:
    """Per test year ``Y``: training rows before ``Y-01-01`` and test rows in ``Y``.

    Rows are first reduced to one count per year; running totals over the
    years give the training side.  Years without test rows are skipped.
    """
    yearly = rows.groupBy(F.year(time).alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.min(time).alias("first"), F.max(time).alias("last")
    )
    before = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    yearly = yearly.select(
        F.col("year").cast("int").alias("test_year"),
        F.col("n").alias("n_test"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).cast("bigint").alias("n_train"),
        F.min("first").over(before).alias("train_first"),
        F.max("last").over(before).alias("train_last"),
    )
    return yearly.filter(F.col("test_year").isin(list(test_years)) & (F.col("n_test") > 0)).select(
        "test_year", "n_train", "n_test", "train_first", "train_last"
    )


def window_audit(blocks: DataFrame, rows: DataFrame, cal: DataFrame, min_rows: int = 1000, time: str = TIME) -> DataFrame:
    """Training rows per block; blocks below ``min_rows`` are marked ``too_few_rows``.

    Rows are counted per month first, so the join is between two small tables.
    """
    monthly = rows.groupBy(time).agg(F.count(F.lit(1)).alias("_n"))
    months = blocks.select(
        "i_window", F.explode(F.sequence(F.col("start"), F.col("train_end"), F.expr("interval 1 month"))).alias("_d")
    ).select("i_window", F.last_day("_d").alias(time))
    counts = months.join(monthly, time, "left").groupBy("i_window").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_train_rows")
    )
    out = blocks.select("i_window").join(counts, "i_window", "left").fillna(0, ["n_train_rows"])
    status = F.when(F.col("n_train_rows") < min_rows, F.lit("too_few_rows")).otherwise(F.lit("ok"))
    return out.withColumn("status", status)
