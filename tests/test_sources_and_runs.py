"""Sources, sinks, the audit log and whole runs: failures name what is missing, round trips keep values."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from safemart.plans import jobs, refresh
from safemart.sources import (
    MissingSourceError, NotPublishedError, append_audit, read_audit_log, read_published, read_sources, write_table,
)
from safemart.schemas import RAW_SCHEMAS
from tests.conftest import data_dir


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_missing_tables_and_columns_are_all_named(spark):
    folder = fresh_dir()
    spark.createDataFrame([("M1", 1)], "member_id string, source_line long").write.parquet(folder + "/members.parquet")
    with pytest.raises(MissingSourceError) as err:
        read_sources(spark, folder, ["members", "enrollment", "pharmacy_claims"])
    text = str(err.value)
    assert "enrollment" in text and "pharmacy_claims" in text and "member_name" in text and "ssn" in text


def test_unpublished_table_fails_with_its_name(spark):
    with pytest.raises(NotPublishedError, match="claims_trend_by_month"):
        read_published(spark, fresh_dir(), "claims_trend_by_month")


def test_csv_round_trip_keeps_blanks_spaces_quotes_and_booleans(spark):
    # made-up values chosen to stress CSV quoting
    rows = [("", " padded ", 'say "hi"', True, None), ("a,b", "\ttab", "line", False, "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string, flag boolean, n string")
    folder = fresh_dir()
    write_table(df, folder, "t", fmt="csv")
    write_table(df, folder, "t", fmt="csv")
    back = read_published(spark, folder, "t", fmt="csv", schema=df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_audit_append_is_idempotent_per_batch(spark):
    log = fresh_dir() + "/audit"
    ev = spark.createDataFrame([(dt.datetime(2026, 1, 1), "System", "run", "Allowed", "r", "t", "p")],
                               RAW_SCHEMAS["audit_log"])
    append_audit(ev, log, "b1")
    append_audit(ev, log, "b1")
    append_audit(ev, log, "b2")
    assert read_audit_log(spark, log).count() == 2
    assert read_audit_log(spark, fresh_dir() + "/none").count() == 0


def test_refresh_twice_keeps_history_and_republishes(spark):
    src = data_dir("sf0.001")
    work = fresh_dir()
    history = read_sources(spark, src, ["audit_log"], fill_blanks=False)["audit_log"]
    append_audit(history, work + "/audit", "history")
    as_of = F.lit("2026-07-01 00:00:00").cast("timestamp_ntz")
    m1 = refresh.run(spark, src, work + "/out", work + "/audit", "test-salt", as_of).collect()[0]
    trend1 = read_published(spark, work + "/out", "claims_trend_by_month").collect()
    m2 = refresh.run(spark, src, work + "/out", work + "/audit", "test-salt", as_of).collect()[0]
    trend2 = read_published(spark, work + "/out", "claims_trend_by_month").collect()
    assert m1 == m2 and sorted(trend1) == sorted(trend2)
    assert read_audit_log(spark, work + "/audit").count() == history.count() + 4
    assert m1["allowed_tables"][0] == "executive_metrics" and m1["blocked_columns"] == ["ssn"]
    assert os.path.isdir(work + "/out/manifest")


def test_marts_do_not_depend_on_partitioning(spark):
    src = data_dir("sf0.01")
    a = jobs.pbm_spend_by_plan(spark, src).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.pbm_spend_by_plan(spark, src).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_trend_sums_to_executive_spend(spark):
    src = data_dir("sf0.01")
    trend = jobs.claims_trend_by_month(spark, src).agg(F.sum("total_pbm_spend")).collect()[0][0]
    kpi = jobs.executive_metrics(spark, src).collect()[0]["total_pbm_spend"]
    assert trend == kpi


def test_no_raw_identifier_in_published_tables(spark):
    assert jobs.reidentification_scan(spark, data_dir("sf0.01")).count() == 0


def test_answers_cover_every_question_and_audit_once(spark):
    src = data_dir("sf0.01")
    out = jobs.answer_questions(spark, src)
    questions = read_sources(spark, src, ["questions"], fill_blanks=False)["questions"]
    assert out.count() == questions.count()
    blocked = out.where(~F.col("allowed"))
    assert blocked.where(F.col("sql_used") != "No SQL executed.").count() == 0
    assert out.where(F.col("allowed") & ~F.col("answer").contains("aggregate")).count() == 0


def test_approximations_within_bounds(spark):
    src = data_dir("sf0.01")
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_members_by_plan(spark, src).collect()}
    exact = {(r["plan_name"], r["plan_type"]): r["active_members"] for r in jobs.active_members_by_plan(spark, src).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= (2 if v < 40 else 0.05 * v)
    safe = jobs._safe(spark, src)["pharmacy_claims_safe"]
    q = jobs.approx_paid_amount_quantiles(spark, src).collect()
    for r in q:
        g = safe.where(F.col("drug_class_category") == r["drug_class_category"])
        n = r["n"]
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = g.where(F.col("paid_amount").cast("double") <= v).count()
            strictly = g.where(F.col("paid_amount").cast("double") < v).count()
            assert strictly - 0.01 * n <= p * n <= below + 0.01 * n


def test_classifier_holds_out_and_ranks_well(spark):
    from safemart.operators.classifier import member_features, roc_auc

    src = data_dir("sf0.01")
    scored = jobs.high_risk_classifier(spark, src)
    s = jobs._safe(spark, src)
    labels = member_features(s["members_safe"], s["pharmacy_claims_safe"]).select("member_token", "label").distinct()
    assert roc_auc(scored, labels).collect()[0]["auc"] >= 0.75
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    held = scored.where(F.col("in_test")).select(F.substring("member_token", -1, 1).alias("d")).distinct().collect()
    assert {r["d"] for r in held} <= {"0", "1"}


def test_raw_csv_extracts_read_as_text_with_blanks_kept(spark):
    folder = fresh_dir()
    src = data_dir("sf0.001")
    raw = read_sources(spark, src, ["members", "enrollment", "pharmacy_claims"])
    for name, df in raw.items():
        df.coalesce(1).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                     ignoreTrailingWhiteSpace=False,
                                     timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{folder}/{name}.csv")
    back = read_sources(spark, folder, ["members", "enrollment", "pharmacy_claims"], fmt="csv")
    for name in raw:
        assert back[name].schema == raw[name].schema
        assert sorted(back[name].collect()) == sorted(raw[name].collect())


def test_shown_sql_returns_the_row_each_answer_states(spark):
    from safemart.operators import insights, marts, quality, safe_tables

    src = data_dir("sf0.01")
    raw = read_sources(spark, src, ["members", "enrollment", "pharmacy_claims"])
    built = marts.marts(safe_tables.safe_tables(raw, "test-salt"), quality.ingestion_quality_summary(raw))
    for name, df in built.items():
        df.createOrReplaceTempView(name)
    answers = {r["intent"]: r for r in insights.answer_table(spark, built).collect()}
    for intent, r in answers.items():
        if intent == "blocked":
            assert r["sql_used"] == "No SQL executed." and r["tables_used"] == "None"
            continue
        row = spark.sql(r["sql_used"]).collect()
        assert len(row) == 1
        label = str(row[0][0])
        assert label in r["answer"]


def test_command_line_runs_a_job_and_rejects_unknown_names(spark):
    from safemart.__main__ import main

    out = fresh_dir() + "/trend"
    assert main(["job", "claims_trend_by_month", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == jobs.claims_trend_by_month(spark, data_dir("sf0.001")).count()
    assert main(["job", "no_such_job", data_dir("sf0.001"), out]) == 2


def test_cluster_settings_scale_with_cores():
    from safemart.session import cluster_settings

    conf = cluster_settings(1000, 8)
    assert conf["spark.sql.shuffle.partitions"] == "24000"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_csv_refuses_nested_columns(spark):
    df = spark.createDataFrame([("a", ["x"])], "t string, checks array<string>")
    with pytest.raises(ValueError, match="checks"):
        write_table(df, fresh_dir(), "t", fmt="csv")
