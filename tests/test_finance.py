"""Reconciliation and drivers of spend on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from safemart.operators import finance

CLAIMS = "source_line long, member_id string, claim_date string, paid_amount string, received_at timestamp_ntz"
SPEND = "claim_count long, total_pbm_spend decimal(38,2)"
AT = dt.datetime(2026, 1, 31, 23, 59)


def test_each_line_has_the_first_outcome_that_applies(spark):
    lines = [("nobody", "bad", "1.50"), ("nobody", "bad", "bad"), ("a", "2026-02-30", "2"), ("a", "bad", "bad"),
             ("a", "2026-01-01", "bad"), ("b", "2026-01-01", "4"), ("a", "2026-01-01", "8"), ("a", "2026-01-01", "8"),
             ("", "2026-01-01", "16")]
    claims = spark.createDataFrame([(i, *line, AT) for i, line in enumerate(lines)], CLAIMS)
    members = spark.createDataFrame([("a",), ("a",), ("b",), ("",)], "member_id string")
    token = members.where("member_id = 'a'").select(finance.tokenize("member_id", "s").alias("member_token"))
    outcomes = finance.claim_outcomes(claims, members, token, "s")
    assert {(r.received_month, r.outcome): (r.line_count, r.total_paid) for r in outcomes.collect()} == {
        ("2026-01", "Unknown member"): (2, Decimal("1.50")), ("2026-01", "Invalid date"): (2, 2),
        ("2026-01", "Invalid amount"): (1, 0), ("2026-01", "No plan"): (2, 20), ("2026-01", "Published"): (2, 16)}

    marts = [spark.createDataFrame([row], SPEND) for row in ((2, Decimal(16)), (4, Decimal(36)), (4, Decimal("36.01")))]
    finance.require_mart_totals(outcomes, marts[0], marts[1])
    with pytest.raises(finance.TotalsDifferError, match="claims_trend_by_month"):
        finance.require_mart_totals(outcomes, marts[0], marts[2])
    nothing = outcomes.limit(0)
    finance.require_mart_totals(nothing, marts[0].limit(0), marts[1].limit(0))


def test_drivers_add_up_to_the_change(spark):
    claims = [("x", "2025-01", 10), ("x", "2025-02", 20), ("x", "2025-03", 99), ("x", "2026-01", 40), ("new", "2026-02", 7), ("gone", "2025-01", 5)]
    safe = spark.createDataFrame([(c, m, Decimal(p)) for c, m, p in claims], "drug_class_category string, claim_month string, paid_amount decimal(18,2)")
    spans = [("t", "2025-01-31", None), ("t", "2025-01-01", "2025-02-01"), ("u", "2026-02-28", None), (None, "2025-01-01", None)]
    enrollment = spark.createDataFrame([(t, dt.date.fromisoformat(a), b and dt.date.fromisoformat(b)) for t, a, b in spans],
                                       "member_token string, effective_date date, termination_date date")
    periods = ("2025-01", "2025-02"), ("2026-01", "2026-02")
    found = {r[0]: r[1:] for r in finance.spend_change_drivers(safe, enrollment, *periods).collect()}
    # Two member months before, three after.
    assert found == {"x": (30, 40, 15.0, -30.0, 25.0), "new": (0, 7, 0.0, 7.0, 0.0), "gone": (5, 0, 2.5, -7.5, 0.0)}
    assert all(math.isclose(sum(r[2:]), r[1] - r[0]) for r in found.values())
    nobody = finance.spend_change_drivers(safe, enrollment.where("member_token = 'u'"), *periods).collect()
    assert len(nobody) == 3 and all(r[3:] == (None, None, None) for r in nobody)
