"""Relevance of features by effects of any shape."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from panelfold.operators.association import rank_columns, relation_matrix, shape_information


def table(n: int = 900) -> pd.DataFrame:
    """Invented rows of two groups: ``u`` acts on the target at both ends, ``near`` follows it loosely."""
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame({"id": np.arange(2 * n), "w": np.repeat([0, 1], n)})
    u = np.tile((np.arange(n) - (n - 1) / 2) / n * 2, 2)
    pdf["u"], pdf["near"] = u, u + 0.15 * rng.normal(size=2 * n)
    pdf["noise"], pdf["flat"] = rng.normal(size=2 * n), 1.0
    pdf["y"] = np.where(pdf.w == 0, u**2, rng.normal(size=2 * n))
    pdf.loc[::50, "noise"] = np.nan
    return pdf


def test_information_matches_a_count_in_pandas(spark):
    pdf = table()
    features = ["u", "near", "noise", "flat"]
    ranks = rank_columns(spark.createDataFrame(pdf), ["id"], [*features, "y"], ["w"])
    got = shape_information(ranks, features, "y", ["w"]).toPandas().set_index(["w", "feature"]).information

    def bins(x: pd.Series) -> pd.Series:
        k = min(10, max(3, int(np.sqrt(x.count() / 5))))
        return np.floor((x.rank() - 0.5) * k / x.count())

    for w, own in pdf.groupby("w"):
        for f in features:
            p = pd.crosstab(bins(own[f]), bins(own.y)).to_numpy()
            n = p.sum()
            expected = p.sum(1, keepdims=True) @ p.sum(0, keepdims=True) / n
            told = (p[p > 0] / n * np.log(p[p > 0] / expected[p > 0])).sum()
            free = (p.shape[0] - 1) * (p.shape[1] - 1)
            clear = free > 0 and 2 * n * told > free + 3 * np.sqrt(2 * free)
            assert got[w, f] == pytest.approx(told - free / 2 / n if clear else 0.0), (w, f)
    assert got[0, "u"] > 1 and got[0, "noise"] == got[1, "u"] == 0
