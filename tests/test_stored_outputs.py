"""Outputs that jobs store: versions, and a panel kept up to date by deliveries."""

from __future__ import annotations

import os

import pytest

from panelfold.plans import ingest, inputs, prepare
from panelfold.session import latest_version, store_version
from panelfold.sources import panel as pn
from panelfold.spec import ID, PANEL_COLUMNS, TIME


def test_earlier_results_stay_readable(spark, odd):
    first, split = ingest.ingest_panel_job(spark, odd), prepare.temporal_split_job(spark, odd)
    second = ingest.ingest_panel_job(spark, odd)
    prepare.temporal_split_job(spark, odd)
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty() and split.count() > 0
    assert set(first.inputFiles()).isdisjoint(second.inputFiles())


def test_a_failed_run_leaves_the_latest_version(spark, tmp_path):
    place = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        latest_version(spark, "job", place)
    store_version(spark, "job", place, lambda out: spark.range(3).write.parquet(out))

    def fail(out):
        spark.range(5).write.parquet(out)
        raise RuntimeError("made up for this test")

    with pytest.raises(RuntimeError):
        store_version(spark, "job", place, fail)
    assert spark.read.parquet(latest_version(spark, "job", place)).count() == 3


def test_merged_deliveries_equal_an_ingest_of_all_loads(spark, sf001, tmp_path):
    table = os.path.join(str(tmp_path), "panel")
    actions = ingest.upsert_panel_loads(spark, sf001, table, ingest.DEFAULT_CUTOFF)
    whole = pn.current_panel(inputs.raw_panel(spark, sf001)).select(*PANEL_COLUMNS)
    merged = pn.read_panel_table(spark, table).select(*PANEL_COLUMNS)
    assert merged.count() == whole.count() and merged.exceptAll(whole).isEmpty()
    counts = {r["action"]: r["count"] for r in actions.groupBy("action").count().collect()}
    assert counts["insert"] > 0 and actions.select(ID, TIME).distinct().count() == sum(counts.values())
