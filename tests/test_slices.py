"""Order statistics, ranks and forecasts of many columns at once, with slices and chunks of a few rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelfold.functions import slices

COLUMNS = ["a", "b", "gone"]


@pytest.fixture(scope="module")
def pdf():
    rng = np.random.default_rng(8)
    found = pd.DataFrame({"id": np.arange(900), "w": np.where(np.arange(900) % 3 == 0, "x", None)})
    found["a"] = np.where(rng.random(900) < 0.3, 0.0, rng.normal(size=900))
    found["b"], found["gone"] = np.where(rng.random(900) < 0.2, np.nan, rng.normal(size=900)), np.nan
    return found


@pytest.mark.parametrize("by", [[], ["w"]])
def test_ranks_from_slices(spark, pdf, by, monkeypatch):
    monkeypatch.setattr(slices, "RANK_SLICE", 20)
    monkeypatch.setattr(slices, "CHUNK_BITS", 5)
    got = slices.average_ranks(spark.createDataFrame(pdf, "id long, w string, a double, b double, gone double"), ["id"], COLUMNS, by)
    got = got.toPandas().set_index("id").sort_index()
    want = pdf.groupby(pdf.w.fillna("") if by else pdf.id * 0)[COLUMNS].rank()
    assert got[COLUMNS].to_numpy(dtype=float) == pytest.approx(want.to_numpy(), nan_ok=True)


def test_values_at_positions(spark, pdf):
    rows, _ = slices.number_groups(spark.createDataFrame(pdf[COLUMNS]), [])
    found = slices.find_slices(rows, COLUMNS, 20)
    assert len(found.counts[0, 0]) > 5 and found.counts[0, 2].sum() == 0
    got = slices.order_statistics(rows, COLUMNS, found, {(0, 0): [0, 450, 899], (0, 1): [3, 4]})
    a, b = np.sort(pdf.a), np.sort(pdf.b)
    assert got == {(0, 0, 0): a[0], (0, 0, 450): a[450], (0, 0, 899): a[899], (0, 1, 3): b[3], (0, 1, 4): b[4]}
