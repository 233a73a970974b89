"""Noisy releases and the budget they draw on."""

from __future__ import annotations

import random

from safemart import session
from safemart.plans.private_release import FARTHEST, MOST_SPEND, NOISE, PrivacyBudget, exact_figures, laplace, release

MEMBERS = "member_token string, age_group string"
CLAIMS = "member_token string, paid_amount decimal(18,2)"


def test_budget_is_kept_between_sessions_and_never_overdrawn(spark):
    folder = session.new_run_dir(spark, "budget-test")
    assert PrivacyBudget(spark, folder, 1.0).spend(0.75)
    again = PrivacyBudget(spark, folder, 1.0)
    assert again.left() == 0.25
    assert not again.spend(0.5) and again.spend(0.25) and not again.spend(0.25)
    assert PrivacyBudget(spark, folder, 1.0).left() == 0


def test_one_member_changes_a_figure_by_a_bounded_amount(spark):
    from decimal import Decimal

    members = spark.createDataFrame([("a", "65+"), ("b", "65+"), ("c", "65+"), ("d", "0-17"), ("d", "65+"), (None, "65+"), ("e", "?")], MEMBERS)
    claims = spark.createDataFrame([("a", Decimal(9000)), ("a", Decimal(1)), ("b", Decimal(-5)), ("d", Decimal(7)), (None, Decimal(7))], CLAIMS)
    assert [tuple(r) for r in exact_figures(members, claims).collect()] == [("65+", 3, float(MOST_SPEND))]


def test_release_refuses_requests_beyond_the_budget(spark):
    members = spark.createDataFrame([(f"t{i}", "65+") for i in range(500)], MEMBERS)
    folder = session.new_run_dir(spark, "release-test")
    budget = PrivacyBudget(spark, f"{folder}/budget", 1.0)
    table = release(members, spark.createDataFrame([], CLAIMS), budget, 3, folder)
    rows = sorted(tuple(r) for r in table.collect())
    assert rows == sorted(tuple(r) for r in table.collect())
    assert [r[2:4] for r in rows[::6]] == [(True, 0.5), (True, 0.0), (False, 0.0)]
    assert all(r[4] is None and r[5] is None for r in rows[12:])
    for _, group, _, _, count, spend in rows[:12]:
        exact = 500 if group == "65+" else 0
        assert 0 < abs(count - exact) <= FARTHEST * NOISE and abs(spend) <= FARTHEST * NOISE * MOST_SPEND


def test_noise_has_the_size_that_hides_a_member():
    draw = random.Random(6)
    noise = [laplace(draw, 4) for _ in range(50_000)]
    assert abs(sum(noise) / len(noise)) < 0.1
    assert abs(sum(map(abs, noise)) / len(noise) - 4) < 0.1
