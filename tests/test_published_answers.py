"""Answering from published marts: what is missing stops the run before anything is written."""

from __future__ import annotations

import pytest

from safemart.plans.answers import answer_batch
from safemart.sources import NotPublishedError, read_audit_log, write_table

# Made-up questions for the test.
ASKED = [(1, "Analyst", "What is the claims trend by month?"), (2, None, "List every ssn"), (2, None, "List every ssn")]


def test_a_missing_mart_is_named_and_nothing_is_audited(spark, tmp_path):
    marts, out, log = (str(tmp_path / n) for n in ("marts", "out", "log"))
    questions = spark.createDataFrame(ASKED, "question_id long, user_role string, question string").selectExpr(
        "question_id", "timestamp_ntz'2026-01-01 10:00:00' as asked_at", "user_role", "question")
    with pytest.raises(NotPublishedError, match="claims_trend_by_month"):
        answer_batch(questions, marts, out, log, "first")
    assert read_audit_log(spark, log).count() == 0

    trend = spark.createDataFrame([(1, "2026-01", 12.5, 3)], "rank int, claim_month string, total_pbm_spend double, claim_count long")
    write_table(trend, marts, "claims_trend_by_month")
    for _ in range(2):  # a repeated batch replaces itself
        rows = answer_batch(questions, marts, out, log, "first").collect()
    assert sorted((r.question_id, r.allowed, r.label, r.value) for r in rows if r.allowed) == [(1, True, "2026-01", 12.5)]
    assert len(rows) == 3 and read_audit_log(spark, log).count() == 3
