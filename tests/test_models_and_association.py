"""Ridge, OLS, correlations and clustering against NumPy and brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from panelfold.operators import association as assoc


def test_pearson_pairwise_deletion_and_constant(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 7.0, 5.0), (4.0, 1.0, 5.0), (None, 3.0, 5.0), (6.0, 9.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = {(r["a"], r["b"]): r for r in assoc.pearson_matrix(df, ["a", "b", "c"]).collect()}
    both = [(x, y) for x, y, _ in rows if x is not None and y is not None]
    expect = np.corrcoef(np.array(both).T)[0, 1]
    assert out[("a", "b")]["n"] == len(both)
    assert out[("a", "b")]["corr"] == pytest.approx(expect)
    assert out[("a", "c")]["corr"] == 0.0


def test_spearman_example(spark):
    x = [1, 2, None, 4, 5, 9]
    y = [2, 1, 3, None, 7, 4]
    fl = lambda v: None if v is None else float(v)
    df = spark.createDataFrame([(i, fl(a), fl(b)) for i, (a, b) in enumerate(zip(x, y))], "id long, x double, y double")
    out = {(r["a"], r["b"]): r["rho"] for r in assoc.spearman_matrix(df, ["id"], ["x", "y"]).collect()}
    assert out[("x", "y")] == pytest.approx(0.8)
    assert out[("y", "x")] == pytest.approx(0.8)
    assert out[("x", "x")] == 1.0


def test_cramers_v_and_correlation_ratio(spark):
    rows = [("a", "p", 1.0), ("a", "p", 2.0), ("b", "q", 3.0), ("b", "q", 4.0), ("a", "q", None), ("c", None, 6.0)]
    df = spark.createDataFrame(rows, "u string, v string, x double")
    cv = assoc.cramers_v(df, ["u", "v"]).first()
    # Complete rows: (a,p) x2, (b,q) x2, (a,q) x1: chi2 / n = sum(o^2 / (r c)) - 1.
    table = np.array([[2, 1], [0, 2]])
    r, c, n = table.sum(1), table.sum(0), table.sum()
    chi2_n = (table**2 / np.outer(r, c)).sum() - 1
    assert cv["n"] == 5
    assert cv["v"] == pytest.approx(np.sqrt(chi2_n / min(3 - 1, 2 - 1)))
    eta = {r["category"]: r for r in assoc.correlation_ratio(df, ["u"], ["x"]).collect()}["u"]
    vals = pd.DataFrame([(u, x) for u, _, x in rows if x is not None], columns=["u", "x"])
    m = vals.x.mean()
    ssb = sum(len(g) * (g.x.mean() - m) ** 2 for _, g in vals.groupby("u"))
    sst = ((vals.x - m) ** 2).sum()
    assert eta["n"] == 5 and eta["eta"] == pytest.approx(np.sqrt(ssb / sst))


def brute_upgma(d, k):
    clusters = [[i] for i in range(len(d))]
    while len(clusters) > k:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                v = np.mean([d[a, b] for a in clusters[i] for b in clusters[j]])
                key = (v, min(clusters[i]), min(clusters[j]))
                if best is None or key < best[0]:
                    best = (key, i, j)
        _, i, j = best
        clusters[i] = sorted(clusters[i] + clusters[j])
        del clusters[j]
    labels = np.zeros(len(d), dtype=int)
    for lab, c in enumerate(sorted(clusters, key=min), start=1):
        labels[c] = lab
    return labels
