"""Marts folded in load by load: stops, repeats and lines without a receipt time."""

from __future__ import annotations

from pyspark.sql import functions as F

from safemart import session
from safemart.plans import jobs, mart_loads
from safemart.sources import read_published
from safemart.streaming import progress
from tests.conftest import data_dir, rows_of, same_multiset


def test_a_stopped_and_repeated_load_counts_once(spark, monkeypatch):
    raw = jobs._raw(spark, data_dir("sf0.001"))
    recent = raw["pharmacy_claims"].where("received_at >= '2026-05-01'")
    undated = recent.limit(5).withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    raw["pharmacy_claims"] = recent.unionByName(undated).checkpoint()
    folder = session.new_run_dir(spark, "mart-loads-test")
    publish, calls = mart_loads.publish_marts, []

    def stop_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        publish(*args)

    monkeypatch.setattr(mart_loads, "publish_marts", stop_at_second)
    try:
        mart_loads.fold_in_loads(raw, "test-salt", folder)
    except KeyboardInterrupt:
        pass
    monkeypatch.undo()
    assert len(mart_loads.finished_loads(spark, folder)) == 2
    assert mart_loads.fold_in_loads(raw, "test-salt", folder)[-1] == progress.UNDATED
    assert mart_loads.fold_in_loads(raw, "test-salt", folder) == []
    from safemart.operators import marts, safe_tables

    want = marts.marts(safe_tables.safe_tables(raw, "test-salt"), None)
    for name in ("pbm_spend_by_plan", "rx_spend_by_age_group", "claims_trend_by_month"):
        assert same_multiset(rows_of(read_published(spark, folder, name).select(want[name].columns)), rows_of(want[name]))


def test_members_are_looked_up_once_for_all_new_loads(spark, monkeypatch):
    raw = jobs._raw(spark, data_dir("sf0.001"))
    raw["pharmacy_claims"] = raw["pharmacy_claims"].where("received_at >= '2026-05-01'")
    join, joins = mart_loads.marts.join_null_safe, []
    monkeypatch.setattr(mart_loads.marts, "join_null_safe", lambda *args: joins.append(args) or join(*args))
    monkeypatch.setattr(mart_loads, "publish_marts", lambda *args: None)
    assert len(mart_loads.fold_in_loads(raw, "test-salt", session.new_run_dir(spark, "mart-joins-test"))) > 1
    assert len(joins) == 2  # one for plans, one for age groups
