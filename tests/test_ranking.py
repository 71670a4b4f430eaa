"""Ranks and quantiles of groups that are cut into slices, against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelfold.functions import ranking


def close_values(spark, n: int):
    """``n`` values between 1,000 and 1,001, a third of them equal, and a small group beside them."""
    value = F.when(F.col("id") % 3 == 0, 1000.5).otherwise(1000 + F.pmod(F.xxhash64("id"), F.lit(10**9)) / 1e9)
    large = spark.range(n).select(F.lit("large").alias("g"), "id", value.alias("v"))
    odd = [("small", -1, None), ("small", -2, 2.0), ("small", -3, -0.0), ("small", -4, 0.0), (None, -5, 7.0), ("small", -6, float("inf"))]
    return large.unionByName(spark.createDataFrame(odd, "g string, id long, v double"))


def test_close_values_spread_over_slices_and_rank_as_in_pandas(spark):
    rows = close_values(spark, 1_000_000)
    counts = rows.groupBy("g", "v").agg(F.count("v").alias("_same"))
    sizes = ranking.with_slices(counts, ["g"], "v").filter("g = 'large'").groupBy("_slice").count().toPandas()["count"]
    assert len(sizes) >= 5
    assert sizes.max() < 0.5 * sizes.sum()

    got = ranking.with_average_ranks(rows, ["g"], {"v": "rank"}).toPandas().set_index("id").sort_index()
    want = rows.toPandas().set_index("id").sort_index()
    expected = want.groupby("g", dropna=False)["v"].rank()
    pd.testing.assert_series_equal(got["rank"], expected, check_names=False)

    probs = [0.0, 0.01, 0.5, 0.77, 1.0]
    q = {r["g"]: r["q"] for r in ranking.exact_quantiles(rows, ["g"], "v", probs).collect()}
    np.testing.assert_allclose(q["large"], np.quantile(want.loc[want.g == "large", "v"], probs), rtol=1e-15)
    assert q[None] == [7.0] * 5


def test_binary_search_counts_borders_up_to_a_value(spark):
    rng = np.random.default_rng(3)
    cases = [(sorted(rng.integers(0, 20, size).tolist()), int(v)) for size in range(1, 18) for v in (-1, 0, 7, 19, 20)]
    df = spark.createDataFrame(cases, "borders array<int>, v int")
    for r in df.withColumn("k", ranking.slices_below(F.col("borders"), F.col("v"))).collect():
        assert r["k"] == sum(b <= r["v"] for b in r["borders"])
