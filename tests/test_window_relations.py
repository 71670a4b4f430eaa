"""Parameters, moments and rank relations of windows, however many rows they have."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from panelfold.functions.moments import pairwise_moments

FEATURES = ["a", "b", "c"]


def test_sums_of_several_batches_add_up(spark):
    x = np.random.default_rng(1).normal(3.0, 1.0, (25_000, 3))
    rows = spark.createDataFrame(pd.DataFrame(x, columns=FEATURES)).coalesce(1)
    got = pairwise_moments(rows, FEATURES).toPandas()
    for r in got.itertuples():
        a, b = x[:, FEATURES.index(r.a)], x[:, FEATURES.index(r.b)]
        assert (r.sa, r.sb, r.saa, r.sbb, r.sab) == pytest.approx((a.sum(), b.sum(), a @ a, b @ b, a @ b))
