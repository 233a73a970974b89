"""Operators on small hand-built frames: first-row rules, null tokens, routing, policy and merges.

All names, ids and contact details below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from safemart.operators import clean, insights, marts, privacy, quality, safe_tables
from safemart.operators.spans import overlapping_spans
from safemart.operators.identity import identity_clusters
from safemart.schemas import RAW_SCHEMAS
from tests.conftest import data_dir


def members_frame(spark, rows):
    cols = ["member_id", "member_name", "email", "phone", "ssn", "age_group", "county", "state", "risk_score",
            "chronic_condition", "source_line"]
    return spark.createDataFrame([dict(zip(cols, r)) for r in rows], RAW_SCHEMAS["members"])


def enrollment_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["enrollment"])


def test_keep_first_uses_order_not_storage(spark):
    df = spark.createDataFrame([("a", 3, "late"), ("a", 1, "first"), ("", 5, "b1"), ("", 2, "b0"), ("b", 9, "x")],
                               "k string, line long, v string").repartition(3)
    got = {r["k"]: r["v"] for r in clean.keep_first(df, ["k"], "line").collect()}
    assert got == {"a": "first", "": "b0", "b": "x"}


def test_blank_ids_collapse_and_null_tokens_join(spark):
    m = members_frame(spark, [
        ("", "A B", "a@x.org", "555-0101", "912-11-1111", "18-34", "C1", "OR", "0.9", "None", 1),
        ("", "C D", "c@x.org", "555-0102", "912-11-1112", "35-44", "C2", "OR", "0.1", "Asthma", 2),
        ("M1", "E F", "e@x.org", "555-0103", "912-11-1113", "18-34", "C1", "OR", "NaN", "none", 3),
    ])
    ms = safe_tables.members_safe(m, "s").collect()
    assert len(ms) == 2
    blank = [r for r in ms if r["member_token"] is None][0]
    assert blank["age_group"] == "18-34" and blank["chronic_condition_flag"] is False
    other = [r for r in ms if r["member_token"] is not None][0]
    assert float(other["risk_score"]) == 0.0 and other["chronic_condition_flag"] is True

    e = enrollment_frame(spark, [
        ("E1", "", "P1", "Plan A", "PPO", "Active", "2025-01-01", "", 1),
        ("E2", "M1", "P2", "Plan B", "HMO", "Active", "2025-13-01", "", 2),
        ("E3", "M1", "P1", "Plan A", "PPO", "Terminated", "2025-02-01", "2025-99-99", 3),
        ("E4", "X9", "P1", "Plan A", "PPO", "Active", "2025-01-01", "", 4),
    ])
    es = safe_tables.enrollment_safe(e, m, "s")
    got = {r["enrollment_id"]: r for r in es.collect()}
    assert set(got) == {"E1", "E3"} and got["E3"]["termination_date"] is None
    first = {r["member_token"]: r["plan_name"] for r in marts.first_enrollment(es).collect()}
    assert first[None] == "Plan A"


def test_quality_counts_overlap_and_duplicates(spark):
    m = members_frame(spark, [
        ("M1", "A", "a@x", "1", "912-11-1111", "18-34", "C", "OR", "0.5", "None", 1),
        ("M1", "A", "a@x", "1", "912-11-1111", "18-34", "C", "OR", "0.5", "None", 2),
        ("M1", "A", "a@x", "1", "912-11-1111", "18-34", "C", "OR", "0.5", "None", 3),
        ("M2", "", "b@x", "2", "bad", "18-34", "C", "OR", "0.5", "None", 4),
    ])
    p = quality.profile(m, quality.PAYER_RULES["members"]).collect()[0]
    assert p["row_count"] == 4 and p["duplicate_rows"] == 2 and p["missing_values"] == 1 and p["invalid_ssns"] == 1


def test_routing_rules_in_order(spark):
    q = ["What is the average spend?", "Senior Advantage members", "Show SSN", "Which plan has the highest spend?",
         "pharmacy totals", "claims by month", "hello", None, "   ", "ＳＳＮ please", "Members with diabetes list",
         "How many are enrolled?"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(q)], "question_id long, question string")
    got = [r[0] for r in df.orderBy("question_id").select(insights.route(F.col("question"))).collect()]
    assert got == ["rx_spend_by_age_group", "rx_spend_by_age_group", "blocked", "pbm_spend_by_plan",
                   "rx_spend_by_age_group", "claims_trend_by_month", "executive_summary", "executive_summary",
                   "executive_summary", "executive_summary", "blocked", "active_members_by_plan"]


def test_policy_refuses_blocked_columns(spark):
    policy = spark.createDataFrame([
        ("member_id", "Identifier", "Medium", "Tokenize", "r"), ("ssn", "PII", "Critical", "Block", "r"),
        ("email", "PII", "High", "Mask", "r"), ("county", "Geography", "Low", "Allow grouped", "r"),
    ], RAW_SCHEMAS["column_policy"])
    rules = privacy.load_policy(policy, ["member_id", "ssn", "email", "county", "source_line"])
    m = members_frame(spark, [("M1", "Ann Lee", "a@x.org", "555-0101", "912-11-1111", "18-34", "C", "OR", "0.5",
                               "None", 1)])
    out = privacy.apply_policy(m, rules, "s", key_columns=["source_line"])
    assert out.columns == ["source_line", "member_token", "email", "county"]
    assert out.collect()[0]["email"] == "m***@x.org"
    with pytest.raises(privacy.PolicyViolation):
        privacy.apply_policy(m, rules, "s", keep=["ssn"])
    with pytest.raises(privacy.PolicyViolation):
        privacy.apply_policy(m, rules, "s", key_columns=["ssn"])


def test_span_overlaps_match_brute_force(spark):
    import datetime as dt
    import itertools
    import random

    rng = random.Random(3)
    rows = []
    for t in range(6):
        for i in range(rng.randint(1, 7)):
            s = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 300))
            e = None if rng.random() < 0.3 else s + dt.timedelta(days=rng.randint(-5, 120))
            rows.append((f"E{t}{i}", f"tok_{t}", f"P{i % 3}", "Plan", "PPO", "Active", s, e))
    rows.append(rows[0])  # an exact copy is one span
    df = spark.createDataFrame(rows, "enrollment_id string, member_token string, plan_id string, plan_name string, "
                                     "plan_type string, status string, effective_date date, termination_date date")
    got = {(r[0], r[1], r[2], r[5]) for r in overlapping_spans(df).collect()}
    want = set()
    uniq = sorted(set(rows))
    for a, b in itertools.combinations(uniq, 2):
        if a[1] != b[1] or a[0] == b[0]:
            continue
        start = max(a[6], b[6])
        end = min(a[7] or dt.date.max, b[7] or dt.date.max)
        if start <= end:
            lo, hi = sorted([a[0], b[0]])
            want.add((a[1], lo, hi, start))
    assert got == want


def test_identity_clusters_link_by_ssn_or_email(spark):
    m = members_frame(spark, [
        ("M1", "A", "Same@X.org ", "1", "912-11-1111", "", "", "", "", "", 1),
        ("M2", "B", "same@x.org", "2", "912-22-2222", "", "", "", "", "", 2),
        ("M3", "C", "c@x.org", "3", "912-22-2222", "", "", "", "", "", 3),
        ("M4", "D", "d@x.org", "4", "000-00-0000", "", "", "", "", "", 4),
        ("M5", "E", "e@x.org", "5", "000-00-0000", "", "", "", "", "", 5),
        ("", "F", "c@x.org", "6", "", "", "", "", "", "", 6),
    ])
    rows = identity_clusters(m, "s").collect()
    assert len(rows) == 3 and {r["cluster_size"] for r in rows} == {3}
    assert len({r["cluster_token"] for r in rows}) == 1


def test_audit_recent_positions_are_dense(spark):
    import datetime as dt

    rows = [(dt.datetime(2025, 7, 1, h % 5), "Analyst", f"q{h % 3}", "Allowed", "r", None, "p") for h in range(40)]
    log = spark.createDataFrame(rows, RAW_SCHEMAS["audit_log"]).repartition(4)
    out = insights.audit_recent(log).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, 41))
    times = [r["event_time"] for r in out]
    assert times == sorted(times, reverse=True)


def test_reidentification_scan_finds_a_planted_identifier(spark):
    m = members_frame(spark, [("M1", "Ann Lee", "ann@x.org", "555-0101", "912-11-1111", "18-34", "C", "OR", "0.5",
                               "None", 1)])
    ids = privacy.identifier_values(m, ["member_id", "email", "phone", "ssn"])
    leaked = spark.createDataFrame([("ann@x.org", "Paid"), ("ok", "Paid"), ("M1", "Paid")],
                                   "note string, claim_status string")
    hits = {(r[0], r[1], r[2]): r[3] for r in privacy.reidentification_scan({"t": leaked}, ids).collect()}
    assert hits == {("t", "note", "email"): 1, ("t", "note", "member_id"): 1}
    with pytest.raises(privacy.ReidentificationRisk):
        privacy.assert_no_identifiers(privacy.reidentification_scan({"t": leaked}, ids))


def test_member_months_count_each_member_once_per_month(spark):
    import datetime as dt

    rows = [("E1", "tok_a", "P", "Plan", "PPO", "Active", dt.date(2025, 1, 15), dt.date(2025, 3, 1)),
            ("E2", "tok_a", "P", "Plan", "PPO", "Active", dt.date(2025, 2, 1), None),
            ("E3", None, "P", "Plan", "PPO", "Active", dt.date(2025, 1, 1), None),
            ("E4", "tok_b", "P", "Plan", "PPO", "Active", dt.date(2026, 6, 30), dt.date(2026, 6, 29))]
    df = spark.createDataFrame(rows, "enrollment_id string, member_token string, plan_id string, plan_name string, "
                                     "plan_type string, status string, effective_date date, termination_date date")
    got = {r["month"]: r["member_months"] for r in marts.member_months_by_plan(df).collect()}
    assert got["2025-01"] == 1 and got["2025-02"] == 1 and got["2025-03"] == 1 and got["2026-06"] == 2
    assert len(got) == 18


def test_members_merge_inserts_only_and_reruns_are_idempotent(spark):
    import tempfile

    from safemart.streaming import members_merge

    m = members_frame(spark, [
        ("M1", "A", "a@x", "1", "912-11-1111", "18-34", "C1", "OR", "0.5", "None", 1),
        ("M2", "B", "b@x", "2", "912-11-1112", "35-44", "C2", "OR", "0.8", "Asthma", 2),
        ("M1", "A", "a@x", "1", "912-11-1111", "65+", "C9", "OR", "0.9", "None", 3),
        ("", "C", "c@x", "3", "912-11-1113", "0-17", "C3", "OR", "0.1", "None", 4),
    ])
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/members_safe"
    members_merge.merge_batch(spark, m.where("source_line <= 2"), table, 0, "s")
    members_merge.merge_batch(spark, m.where("source_line > 2"), table, 1, "s")
    members_merge.merge_batch(spark, m.where("source_line > 2"), table, 1, "s")
    got = sorted(members_merge.read_merged(spark, table).collect(), key=str)
    want = sorted(safe_tables.publishable(safe_tables.members_safe(m, "s"), "members_safe").collect(), key=str)
    assert got == want
    assert {r["age_group"] for r in got} == {"18-34", "35-44", "0-17"}


def test_coercion_rules_drop_null_or_default(spark):
    from decimal import Decimal

    df = spark.createDataFrame([("2025-01-31", "1.5", "x"), ("2025-02-30", "n/a", "y"), ("", " 2 ", "z")],
                               "d string, a string, b string")
    rules = [clean.Coercion("d", "date", "null", alias="d_parsed"),
             clean.Coercion("a", "decimal", "default", default=0, precision=18, scale=9)]
    got = {r["b"]: (r["d_parsed"], r["a"]) for r in clean.coerce(df, rules).collect()}
    assert got["x"][1] == Decimal("1.5") and got["y"] == (None, Decimal("0")) and got["z"][1] == Decimal("2")
    dropped = clean.coerce(df, [clean.Coercion("d", "date", "drop")])
    assert [r["b"] for r in dropped.collect()] == ["x"]


def test_executive_metrics_on_empty_inputs(spark):
    import datetime as dt

    from safemart.schemas import PUBLISHED_SCHEMAS

    empty = {n: spark.createDataFrame([], PUBLISHED_SCHEMAS[n])
             for n in ("members_safe", "enrollment_safe", "pharmacy_claims_safe")}
    # first-enrollment attribution reads each span's extract position
    empty["enrollment_safe"] = empty["enrollment_safe"].withColumn("source_line", F.lit(None).cast("bigint"))
    as_of = F.lit(dt.datetime(2026, 7, 4, 12, 0)).cast("timestamp_ntz")
    row = marts.executive_metrics(empty["members_safe"], empty["enrollment_safe"], empty["pharmacy_claims_safe"],
                                  None, as_of).collect()[0]
    assert row["month"] == "2026-07" and row["total_pbm_spend"] == 0 and row["claims_count"] == 0
    assert row["total_members"] == 0 and row["data_quality_issue_count"] == 0 and row["compliance_score"] == 91
    assert marts.claims_trend_by_month(empty["pharmacy_claims_safe"]).count() == 0
    assert insights.headline_rows(marts.marts(empty, None, as_of)).count() == 1


def test_answers_say_no_data_for_empty_marts(spark):
    from safemart.schemas import PUBLISHED_SCHEMAS

    built = {n: spark.createDataFrame([], PUBLISHED_SCHEMAS[n]) for n in marts.MART_NAMES}
    answers = {r["intent"]: r for r in insights.answer_table(spark, built).collect()}
    assert set(answers) == {"blocked", "active_members_by_plan", "pbm_spend_by_plan", "rx_spend_by_age_group",
                            "claims_trend_by_month", "executive_summary"}
    for intent, r in answers.items():
        if intent == "blocked":
            assert not r["allowed"] and r["reason"] == "Unsafe query terms detected."
        else:
            assert r["allowed"] and "No " in r["answer"] and r["confidence"] == "High"


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_roster_match_broadcast_and_salted_agree(spark, max_broadcast):
    from safemart.streaming.claims import RosterMatch

    roster = spark.createDataFrame([("M1",), ("M1",), ("",), ("M2",)], "member_id string")
    # one hot member holding most lines, plus blanks and unknown ids
    lines = spark.createDataFrame([("M1", i) for i in range(50)] + [("", 60), ("X9", 61), ("M2", 62), ("m1", 63)],
                                  "member_id string, source_line long")
    match = RosterMatch(roster, max_broadcast=max_broadcast, buckets=4)
    assert match.small == (max_broadcast > 0)
    kept = sorted(r["source_line"] for r in match.keep_known(lines).collect())
    assert kept == list(range(50)) + [60, 62]
    flags = {r["source_line"]: r["_matched"] for r in match.flag_known(lines).collect()}
    assert len(flags) == 54 and flags[61] is False and flags[63] is False and flags[0] is True
    match.release()


def test_spend_forecast_ranks_members_and_ignores_late_knowledge(spark):
    """The forecast orders members well, is near in sum, and does not move with later lines."""
    from safemart.operators.forecast import spend_forecast
    from safemart.plans import jobs

    raw = jobs._raw(spark, data_dir("sf0.01"), ["members", "pharmacy_claims"])
    members = safe_tables.members_safe(raw["members"], "salt")
    lines = safe_tables.claims_with_parsed_fields(raw["pharmacy_claims"], raw["members"], "salt")
    got = spend_forecast(members, lines, "2026-04-01").toPandas().set_index("member_token").sort_index()
    actual = got.actual_spend.astype(float)
    assert got.forecast_spend.rank().corr(actual.rank()) >= 0.5
    assert abs(got.forecast_spend.sum() / actual.sum() - 1) <= 0.4
    known = spend_forecast(members, lines.where("received_at < '2026-04-01'"), "2026-04-01").toPandas()
    known = known.set_index("member_token").sort_index()
    assert (known.forecast_spend - got.forecast_spend).abs().max() < 1e-9
    assert (known.actual_spend == 0).all()
