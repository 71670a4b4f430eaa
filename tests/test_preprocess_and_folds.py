"""Fitted transforms and time windows on hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelfold.operators import folds, preprocess


def long_values(spark, values, feature="x"):
    return spark.createDataFrame([(feature, None if v is None else float(v)) for v in values], "feature string, value double")


def test_median_skew_and_bounds(spark):
    assert preprocess.fit_median(long_values(spark, [1, 2, 3, 4, None])).first()["median"] == 2.5
    sk = preprocess.fit_skewness(long_values(spark, [1, 2, 3, 4, 100])).first()["skewness"]
    assert sk == pytest.approx(2.2323959116, abs=1e-9)
    assert preprocess.fit_skewness(long_values(spark, [5, 5, 5, 5])).first()["skewness"] == 0.0
    assert preprocess.fit_skewness(long_values(spark, [1, 2])).first()["skewness"] is None
    b = preprocess.fit_bounds(long_values(spark, [1, 2, 3, 4, 100])).first()
    assert (b["lower"], b["upper"]) == pytest.approx((1.04, 96.16))


def test_fit_ignores_non_training_rows(spark):
    """Changing rows outside the training set changes no fitted parameter."""
    rows = [(i, "train" if i < 30 else "test", float(i % 7), float((i * 3) % 11)) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, split string, a double, b double")
    changed = df.withColumn("a", F.when(F.col("split") == "test", F.lit(1e9)).otherwise(F.col("a")))
    fit = lambda d: sorted(
        tuple(r) for r in preprocess.fit_preprocess(d.filter(F.col("split") == "train"), ["a", "b"]).collect()
    )
    assert fit(df) == fit(changed)


def test_apply_uses_training_parameters(spark):
    train = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None)], "id long, a double")
    params = preprocess.fit_preprocess(train, ["a"], config=preprocess.FILL_SCALE)
    out = preprocess.apply_preprocess(spark.createDataFrame([(9, None), (10, 2.0)], "id long, a double"), params, ["a"], order="fill_scale")
    vals = [r["a"] for r in out.orderBy("id").collect()]
    assert vals == pytest.approx([0.0, 0.0])


def months(spark, n):
    dates = []
    y, m = 2000, 1
    for _ in range(n):
        nxt = dt.date(y + (m // 12), m % 12 + 1, 1)
        dates.append((nxt - dt.timedelta(days=1), 0.1))
        y, m = y + (m // 12), m % 12 + 1
    return spark.createDataFrame(dates, "eom date, ret_exc_lead1m double")


def runs(spark, tr, te, step):
    return spark.createDataFrame(
        [(1, tr, te, step, dt.date(2100, 1, 1))], "run_id long, tr_size int, te_size int, w_step int, val_start date"
    )


@pytest.mark.parametrize("tr,expected", [(6, 78), (12, 76), (24, 72), (48, 64)])
def test_rolling_window_counts(spark, tr, expected):
    cal = folds.calendar(months(spark, 239))
    assert folds.rolling_windows(cal, runs(spark, tr, 3, 3)).count() == expected


def test_rolling_windows_and_blocks_starts(spark):
    cal = folds.calendar(months(spark, 11))
    w = folds.rolling_windows(cal, runs(spark, 4, 2, 2)).orderBy("window_id").collect()
    assert [r["start_pos"] for r in w] == [0, 2, 4, 5]
    b = folds.rolling_blocks(cal, 4, 2, 2).orderBy("i_window").collect()
    assert [r["start_pos"] for r in b] == [0, 2, 4]


def test_too_short_calendar_is_an_error(spark):
    cal = folds.calendar(months(spark, 5))
    with pytest.raises(ValueError):
        folds.rolling_windows(cal, runs(spark, 4, 2, 2))


def test_equal_values_have_no_spread(spark):
    """Sums of 0.1 round, which must not leave a tiny sd that blows up later rows."""
    long = spark.createDataFrame([("f", 0.1)] * 7, "feature string, value double").repartition(3)
    row = preprocess.fit_moments(long).first()
    assert (row["mean"], row["sd"]) == (0.1, 1.0)
    assert preprocess.fit_skewness(long).first()["skewness"] == 0.0
