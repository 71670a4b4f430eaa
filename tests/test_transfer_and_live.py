"""Training sets of other markets, stored models and ridge on factors, against NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from panelfold.operators.association import relation_matrix
from panelfold.plans import live, transfer
from panelfold.spec import FEATURES

MONTHS = {"train": (2001, 8), "valid": (2002, 4), "test": (2003, 5)}


def panel(seed=5, markets=("USA", "FRA", "JPN"), firms=12):
    """Invented returns that depend on two features, with a slope that differs by market."""
    rng = np.random.default_rng(seed)
    rows = []
    for k, market in enumerate(markets):
        for split, (year, months) in MONTHS.items():
            if market == "JPN" and split == "train":
                continue
            for month in range(1, months + 1):
                for _ in range(firms):
                    x = rng.normal(size=2)
                    y = 0.5 * x[0] + (k - 1) * x[1] + rng.normal() * 0.3
                    rows.append((split, market, dt.date(year, month, 28), float(y), *map(float, x)))
    return pd.DataFrame(rows, columns=["split", "excntry", "eom", "ret_exc_lead1m", "a", "b"])


def expected_scores(pdf, trained, market):
    own = pdf if trained == "pooled" else pdf[pdf.excntry == (market if trained == "local" else "USA")]
    train, valid = own[own.split == "train"], own[own.split == "valid"]
    test = pdf[(pdf.split == "test") & (pdf.excntry == market)]
    if train.empty:
        return None
    raw = train[["a", "b"]]
    low, high = raw.quantile(0.01), raw.quantile(0.99)
    clipped = raw.clip(low, high, axis=1)
    prepare = lambda d: ((d[["a", "b"]].clip(low, high, axis=1) - clipped.mean()) / clipped.std(ddof=0)).to_numpy()
    x, y = prepare(train), train.ret_exc_lead1m.to_numpy()
    best = None
    for alpha in transfer.ALPHAS:
        beta = np.linalg.solve(x.T @ x + alpha * np.eye(2), x.T @ (y - y.mean()))
        mse = np.mean((valid.ret_exc_lead1m - y.mean() - prepare(valid) @ beta) ** 2)
        if best is None or mse < best[0]:
            best = (mse, beta)
    pred = y.mean() + prepare(test) @ best[1]
    target = test.ret_exc_lead1m
    r2 = 1 - ((target - pred) ** 2).sum() / ((target - y.mean()) ** 2).sum()
    scored = test.assign(pred=pred)
    ics = [g.pred.rank().corr(g.ret_exc_lead1m.rank()) for _, g in scored.groupby("eom")]
    return len(test), r2, np.mean(ics)


def test_transfer_matches_numpy(spark):
    pdf = panel()
    rows = transfer.transfer_scores(spark.createDataFrame(pdf), features=["a", "b"]).collect()
    got = {(r["market"], r["trained_on"]): (r["n_test"], r["r2"], r["ic_mean"]) for r in rows}
    want = {(m, t): expected_scores(pdf, t, m) for m in ("USA", "FRA", "JPN") for t in ("usa", "local", "pooled")}
    assert want.pop(("JPN", "local")) is None  # no train rows of its own
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value, rel=1e-6), key
    assert got["USA", "usa"] == got["USA", "local"]


def test_stored_model_scores_each_firm_alone(spark, tmp_path):
    params = [(f, 0.5, False, False, -2.0, 2.0, 0.1, 2.0, 0.0) for f in FEATURES]
    names = "feature string, median double, all_missing boolean, log boolean, lower double, upper double, mean double, sd double, skewness double"
    spark.createDataFrame(params, names).write.parquet(str(tmp_path / "params"))
    coefs = [0.01 * (i + 1) for i in range(len(FEATURES))]
    spark.createDataFrame([(1, 0.5, 0.25, coefs)], live.MODEL_SCHEMA).write.parquet(str(tmp_path / "model"))
    rng = np.random.default_rng(1)
    x = rng.normal(size=(5, len(FEATURES))) * 2
    x[0, 0] = np.nan
    pdf = pd.DataFrame(x, columns=FEATURES).assign(id=range(5), eom=dt.date(2020, 1, 31))
    rows = spark.createDataFrame(pdf).replace(float("nan"), None)
    got = {r["id"]: r for r in live.score_stored(rows, str(tmp_path)).collect()}
    filled = np.clip(np.where(np.isnan(x), 0.5, x), -2, 2)
    pred = 0.25 + (filled - 0.1) / 2 @ np.array(coefs)
    assert [got[i]["pred"] for i in range(5)] == pytest.approx(pred)
    assert sorted(got, key=lambda i: got[i]["weight"]) == list(np.argsort(pred))
    alone = live.score_stored(rows.filter("id = 3"), str(tmp_path)).first()
    assert alone["pred"] == got[3]["pred"] and alone["weight"] == 0
