"""Groups that a task can hold give the same results as groups that are spread over many tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelfold.functions import grouping
from panelfold.operators import association, portfolio, preprocess

FEATURES = ["a", "b", "gone", "level"]


@pytest.fixture(scope="module")
def rows(spark):
    """Two groups of 25 and 45 rows with ties, gaps, a feature without values and one with a single value."""
    rng = np.random.default_rng(3)
    n = 70
    pdf = pd.DataFrame({"w": np.repeat([1, 2], [25, 45]), "id": np.arange(n), "eom": np.arange(n) % 2, "y": rng.normal(size=n)})
    pdf["a"] = np.where(rng.random(n) < 0.2, np.nan, np.exp(3 * rng.normal(size=n)))
    pdf["b"], pdf["gone"], pdf["level"] = rng.integers(0, 5, n).astype(float), np.nan, 0.1
    values = [[None if pd.isna(v) else v for v in r] for r in pdf.astype(object).to_numpy().tolist()]
    frame = spark.createDataFrame(values, "w int, id long, eom int, y double, a double, b double, gone double, level double")
    return frame.localCheckpoint()


def both_ways(monkeypatch, job, keys):
    """The results with all groups in tasks, with only the smaller one there, and with none."""
    found = []
    for limit in (1000, 30, 0):
        monkeypatch.setattr(grouping, "TASK_ROWS", limit)
        found.append(job().toPandas().sort_values(keys).reset_index(drop=True))
    for other in found[1:]:
        pd.testing.assert_frame_equal(found[0], other[found[0].columns], check_dtype=False, rtol=1e-9, atol=1e-12)
    return found[0]


@pytest.mark.parametrize("config", [preprocess.IMPUTE_FIRST, preprocess.LOG_FIRST, preprocess.CLIP_FIRST], ids=lambda c: c.order)
def test_preparation(spark, rows, monkeypatch, config):
    overrides = spark.createDataFrame([("b", True), ("a", None)], "feature string, skewed boolean")
    params = both_ways(monkeypatch, lambda: preprocess.fit_preprocess(rows, FEATURES, ["w"], config, overrides), ["w", "feature"])
    assert params["all_missing"].tolist() == [False, False, True, False] * 2
    fitted = spark.createDataFrame(params.astype(object).where(params.notna(), None), preprocess.fit_preprocess(rows, FEATURES, ["w"], config).schema)
    by_key = preprocess.apply_preprocess(rows, fitted, FEATURES, ["w"], config.order).filter("w = 2").toPandas()
    literal = preprocess.apply_preprocess(rows.filter("w = 2"), fitted.filter("w = 2"), FEATURES, (), config.order).toPandas()
    pd.testing.assert_frame_equal(by_key.sort_values("id", ignore_index=True), literal.sort_values("id", ignore_index=True))


def test_rank_correlations(rows, monkeypatch):
    rho = both_ways(monkeypatch, lambda: association.spearman_matrix(rows, ["id"], ["a", "b", "level"], ["w"]), ["w", "a", "b"])
    assert len(rho) == 18


def test_rank_weights(rows, monkeypatch):
    found = both_ways(monkeypatch, lambda: portfolio.rank_weights(rows.select("w", "id", "a"), ["w"], "a"), ["w", "id"])
    assert found["weight"].isna().equals(found["a"].isna())


def test_relations_with_the_target(rows, monkeypatch):
    job = lambda: association.relation_matrix(rows, ["id"], ["a", "b", "level", "gone"], "y", ["w"])
    found = both_ways(monkeypatch, job, ["w", "a", "b"])
    assert len(found) == 50 and found["relevance"].notna().sum() == 16


def test_relations_in_tasks_do_not_store_ranks(rows, monkeypatch):
    stored = []
    monkeypatch.setattr(association, "cut_lineage", lambda df: stored.append(df) or df)
    assert association.relation_matrix(rows, ["id"], ["a", "b"], "y", ["w"]).count() == 18
    assert not stored
