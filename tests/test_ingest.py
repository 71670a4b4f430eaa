"""Ingest laws on the odd tables (repeats, restatements, NaN, dirty codes) and SQL oracles."""

from __future__ import annotations

import os

import duckdb
import pytest

from panelfold.plans import ingest, inputs
from panelfold.sources import panel as pn
from panelfold.sources.tables import table_path


def test_ingest_laws(spark, odd):
    raw = inputs.raw_panel(spark, odd)
    cur = pn.current_panel(raw)
    n_raw, n_cur = raw.count(), cur.count()
    assert cur.select("id", "eom").distinct().count() == n_cur
    assert pn.quarantined_records(raw).count() + n_cur == n_raw
    # Order and repeats do not matter.
    shuffled = pn.current_panel(raw.unionByName(raw).repartition(7))
    assert shuffled.exceptAll(cur).count() == 0 and cur.exceptAll(shuffled).count() == 0


def test_schema_is_checked_before_rows(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "id long, eom string")
    path = str(tmp_path / "bad.parquet")
    bad.write.parquet(path)
    with pytest.raises(pn.SchemaMismatch):
        pn.read_raw_panel(spark, path)


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("stock_months", "forecasts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    return con


def same(spark_rows, duck_rows, tol=1e-9):
    """Equal as multisets: sorted by their non-float fields, floats within ``tol``."""
    if len(spark_rows) != len(duck_rows):
        return False
    key = lambda r: tuple((0, "") if isinstance(v, float) or v is None else (1, str(v)) for v in r)
    for a, b in zip(sorted(spark_rows, key=key), sorted(duck_rows, key=key)):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                    if not (x is None and y is None):
                        return False
            elif x != y:
                return False
    return True
