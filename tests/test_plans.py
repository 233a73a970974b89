"""Physical plans: no Python UDFs, filters and columns pushed to the scan, no nested-loop joins of big inputs.

Jobs that publish return a table read back from disk, so the plans here are those of the
frames that they write.
"""

from __future__ import annotations

import pytest

from safemart.operators import finance, marts, quality, safe_tables
from safemart.plans import jobs
from safemart.sources import read_sources
from tests.conftest import data_dir

PAYER = ["members", "enrollment", "pharmacy_claims"]
READ_ONLY_JOBS = ["member_spend_profile", "route_questions", "dq_unmatched_keys", "small_cell_suppression",
                  "enrollment_movement_by_plan_month", "claims_quality_by_received_day"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native(text: str) -> None:
    assert "Scan parquet" in text and ("Join" in text or "Aggregate" in text or "Project" in text)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_run_natively(spark, name):
    assert_native(plan_text(getattr(jobs, name)(spark, data_dir("sf0.01"))))


@pytest.mark.parametrize("name", marts.MART_NAMES)
def test_marts_run_natively(spark, name):
    raw = read_sources(spark, data_dir("sf0.01"), PAYER)
    built = marts.marts(safe_tables.safe_tables(raw, "salt"), quality.ingestion_quality_summary(raw))
    assert_native(plan_text(built[name]))


def test_a_member_with_many_lines_is_reduced_before_the_roster_check(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = read_sources(spark, data_dir("sf0.01"), PAYER)
        lines = plan_text(quality.ingestion_quality_summary(raw)).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [i for i, line in enumerate(lines) if "Join [member_id" in line]
    assert len(joins) == 2 and all("LeftAnti" in lines[i] for i in joins)
    for i in joins:  # below the join the lines are sorted, and counted per member
        assert any("HashAggregate(keys=[member_id" in line for line in lines[i + 1:i + 4])


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.late_claims_by_month(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<claim_date:string,received_at:timestamp_ntz>" in text


def test_claim_versions_are_dealt_out_before_they_are_sorted(spark):
    text = plan_text(jobs.claims_restatement_by_month(spark, data_dir("sf0.01")))
    assert "hashpartitioning(claim_id" in text and "REPARTITION_BY_COL" in text


def test_plan_spend_of_current_versions_deals_claims_out_first(spark):
    text = plan_text(jobs.pbm_spend_by_plan_current_versions(spark, data_dir("sf0.01")))
    assert "hashpartitioning(claim_id" in text and "REPARTITION_BY_COL" in text


def test_outcomes_read_the_claims_once(spark):
    raw = read_sources(spark, data_dir("sf0.01"), PAYER)
    enrollment = safe_tables.enrollment_safe(raw["enrollment"], raw["members"], "salt")
    text = plan_text(finance.claim_outcomes(raw["pharmacy_claims"], raw["members"], enrollment, "salt"))
    assert text.count("pharmacy_claims.parquet") == 1
