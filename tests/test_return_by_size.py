"""Portfolio returns split by firm size."""

from __future__ import annotations

import pytest

from panelfold.operators.portfolio import return_by_group
from panelfold.plans import scoring


def test_parts_are_averaged_over_all_months_of_the_model(spark):
    rows = [("m", 1, 1, "big", 0.25, 0.1), ("m", 2, 1, "big", -0.25, 0.2), ("m", 3, 1, None, 0.5, 0.0), ("m", 3, 2, None, 1.0, 0.3)]
    df = spark.createDataFrame(rows, "model string, id long, eom int, size_grp string, weight double, y double")
    got = {r["size_grp"]: tuple(r)[2:] for r in return_by_group(df, "size_grp").collect()}
    assert got == {"big": pytest.approx((2, 0.25, -0.15)), "unknown": pytest.approx((1, 0.75, 1.8))}


def test_parts_add_up_to_the_return_of_the_model(spark, odd):
    parts = scoring.return_by_firm_size_job(spark, odd).toPandas().groupby("model").ann_ret.sum()
    whole = scoring.portfolio_returns_job(spark, odd).toPandas().groupby("model").ret.mean() * 12
    assert len(parts) > 0 and parts.to_dict() == pytest.approx(whole.to_dict(), abs=1e-12)
