"""Portfolio weights, performance and IC statistics on small hand-worked inputs."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelfold.functions.ranking import exact_quantiles, with_average_ranks
from panelfold.operators import evaluate as ev
from panelfold.operators import portfolio as pf

D = dt.date(2020, 1, 31)


def scored(spark, preds, ys=None):
    ys = ys or [0.0] * len(preds)
    fl = lambda v: None if v is None else float(v)
    rows = [("m", i, D, fl(p), fl(y)) for i, (p, y) in enumerate(zip(preds, ys))]
    return spark.createDataFrame(rows, "model string, id long, eom date, pred double, y double")


def weights(df):
    return [r["weight"] for r in df.orderBy("id").collect()]


def test_rank_weights_examples(spark):
    assert weights(pf.rank_weights(scored(spark, [1, 2, 3, 4]))) == pytest.approx([-0.25, -0.25, 0.25, 0.25], abs=1e-6)
    assert weights(pf.rank_weights(scored(spark, [1, 1, 1, 4]))) == pytest.approx([-0.25, -0.25, -0.25, 0.25], abs=1e-6)
    assert weights(pf.rank_weights(scored(spark, [7, 7, 7]))) == pytest.approx([0, 0, 0], abs=1e-12)


def test_rank_weights_ignore_increasing_transform(spark):
    preds = [0.3, -1.2, 5.0, 0.3, 2.2, -0.7]
    a = weights(pf.rank_weights(scored(spark, preds)))
    b = weights(pf.rank_weights(scored(spark, [math.exp(p) for p in preds])))
    assert a == pytest.approx(b, abs=1e-15)


def test_demeaned_and_balanced_weights(spark):
    w = weights(pf.demeaned_weights(scored(spark, [1.0, 2.0, 3.0, 6.0])))
    assert sum(w) == pytest.approx(0.0, abs=1e-12)
    assert sum(abs(x) for x in w) == pytest.approx(1.0)
    assert weights(pf.demeaned_weights(scored(spark, [7, 7, 7]))) == [0.0, 0.0, 0.0]
    b = weights(pf.balanced_weights(scored(spark, list(range(40)))))
    assert sum(b) == pytest.approx(0.0, abs=1e-12)
    assert sum(abs(x) for x in b) == pytest.approx(1.0)
    assert max(abs(x) for x in b) <= 0.05 + 1e-12


def test_annualized_performance_example(spark):
    rets = [0.008333092773842064, -0.0020933114848434237, 0.011028925906309751]
    df = spark.createDataFrame([("m", dt.date(2020, i + 1, 28), r) for i, r in enumerate(rets)], "model string, eom date, ret double")
    r = pf.annualized_performance(df).first()
    assert r["n_months"] == 3
    assert r["ann_ret"] == pytest.approx(0.0690748288, abs=1e-9)
    assert r["sharpe"] == pytest.approx(2.8772661204, abs=1e-9)
    one = pf.annualized_performance(df.limit(1)).first()
    assert one["ann_vol"] is None and one["sharpe"] == 0.0


def test_rank_ic_example_and_guards(spark):
    x = [1, 2, None, 4, 5, 9]
    y = [2, 1, 3, None, 7, 4]
    df = scored(spark, x, y)
    assert ev.rank_ic(df).first()["ic"] == pytest.approx(0.6)
    const = scored(spark, [1, 1, 1], [1, 2, 3])
    assert ev.rank_ic(const).first()["ic"] is None


def test_ic_summary_and_newey_west(spark):
    vals = [0.01, 0.03, -0.02, 0.04, 0.02]
    df = spark.createDataFrame([("m", dt.date(2020, i + 1, 28), v) for i, v in enumerate(vals)], "model string, eom date, ic double")
    nw = ev.newey_west_t(df, ["model"], "eom", "ic").first()
    assert nw["lag"] == 2
    assert nw["t_nw"] == pytest.approx(3.3104235544, abs=1e-8)
    s = ev.ic_summary(df).first()
    assert s["n_months"] == 5
    assert s["t_stat"] == pytest.approx(s["ic_mean"] / (s["ic_std"] / math.sqrt(5)))


def test_oos_r2_of_the_null_forecast_is_zero(spark):
    df = spark.createDataFrame([("m", 1, D, 0.5, 1.0), ("m", 2, D, 0.5, 0.0)], "model string, id long, eom date, pred double, y double")
    assert ev.oos_r2(df, F.lit(0.5)).first()["r2"] == pytest.approx(0.0)
    assert ev.oos_r2(df, F.col("y")).first()["r2"] is None


def test_ranks_and_quantiles_match_pandas(spark):
    """Ties, NULLs, both signs, tiny and huge values, a NULL group and one very common value."""
    rng = np.random.default_rng(3)
    rows = [("a", i, float(v)) for i, v in enumerate(rng.normal(0, 1e-6, 300).round(8))]
    rows += [("b", 1000 + i, float(v)) for i, v in enumerate(np.sinh(rng.normal(0, 20, 200)))]
    rows += [("b", 2000 + i, 0.0) for i in range(400)] + [("b", 3000 + i, None) for i in range(5)]
    rows += [(None, 4000 + i, float(i % 3)) for i in range(10)] + [("none", 5000, None)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    want = pd.DataFrame(rows, columns=["g", "id", "v"]).astype({"v": float})
    want["r"] = want.groupby("g", dropna=False)["v"].rank()
    got = with_average_ranks(df, ["g"], {"v": "r"}).toPandas().set_index("id")["r"].astype(float)
    pd.testing.assert_series_equal(got.sort_index(), want.set_index("id")["r"].sort_index(), check_names=False)

    probs = [0.0, 0.01, 0.5, 0.99, 1.0]
    found = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g, part in want.groupby("g", dropna=False):
        row = found[None if pd.isna(g) else g]
        assert row["n"] == part["v"].count()
        if row["n"]:
            assert row["q"] == pytest.approx(part["v"].quantile(probs).tolist(), rel=1e-12)
        else:
            assert row["q"] == [None] * len(probs)


def test_cumulative_return_compounds(spark):
    rets = [0.1, -0.05, 0.02]
    df = spark.createDataFrame([("m", dt.date(2020, i + 1, 28), r) for i, r in enumerate(rets)], "model string, eom date, ret double")
    got = [r["cum_ret"] for r in pf.cumulative_return(df).orderBy("eom").collect()]
    assert got == pytest.approx([0.1, 1.1 * 0.95 - 1, 1.1 * 0.95 * 1.02 - 1])


def test_traded_volume_counts_entries_and_exits(spark):
    d2 = dt.date(2020, 3, 31)  # the series skips February
    rows = [("m", "a", D, 0.5), ("m", "b", D, -0.5), ("m", "b", d2, 0.5), ("m", "c", d2, -0.5), ("k", "a", d2, None)]
    df = spark.createDataFrame(rows, "model string, id string, eom date, weight double")
    assert {(r["model"], r["eom"]): r["traded"] for r in pf.traded_volume(df).collect()} == {("m", D): 1.0, ("m", d2): 2.0}
