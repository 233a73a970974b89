"""Episodes, retention, combinations and load alerts on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

from safemart.operators.combinations import drug_class_combinations
from safemart.operators.continuity import retention_curves, treatment_continuity

DAY = dt.date(2025, 1, 1)


def test_episodes_end_after_a_long_gap(spark):
    fills = [(0, "Statin"), (0, "STATIN"), (60, "statin"), (121, "statin"), (130, "statin"), (5, "")]
    rows = [("t", c, "Paid", DAY + dt.timedelta(d)) for d, c in reversed(fills)]
    rows += [("t", "statin", "Rejected", DAY + dt.timedelta(90)), (None, "statin", "Paid", DAY)]
    lines = spark.createDataFrame(rows, "member_token string, drug_class_category string, claim_status string, claim_date date")
    found = {(r.drug_class, r.start_month): tuple(r)[2:] for r in treatment_continuity(lines).collect()}
    assert found == {("", "2025-01"): (1, 1, 0, 1.0, None), ("statin", "2025-01"): (1, 2, 0, 61.0, None),
                     ("statin", "2025-05"): (1, 2, 1, 10.0, 61.0)}
    assert treatment_continuity(lines.limit(0)).count() == 0


def test_retention_counts_open_spans_as_long_as_they_are_known(spark):
    spans = [("a", "2026-01-31", "2026-02-01"), ("b", "2026-01-01", "2026-01-31"), ("c", "2026-03-01", None),
             ("d", "2026-02-01", "2027-01-01"), ("d", "2026-02-01", "2027-01-01"), ("e", "2026-07-01", None), ("f", "2026-02-02", "2026-02-01")]
    rows = [(i, "t", "P", dt.date.fromisoformat(s), e and dt.date.fromisoformat(e)) for i, s, e in spans]
    table = spark.createDataFrame(rows, "enrollment_id string, member_token string, plan_id string, effective_date date, termination_date date")
    curve = [tuple(r)[1:] for r in retention_curves(table, "2026-06-30").orderBy("month").collect()]
    assert [c[:3] for c in curve] == [(0, 4, 1), (1, 3, 1), (2, 2, 0), (3, 2, 0), (4, 1, 0)]
    assert all(math.isclose(c[3], want) for c, want in zip(curve, [0.75, 0.5, 0.5, 0.5, 0.5]))


def test_combinations_equal_counts_of_all_subsets(spark):
    draw = random.Random(4)
    members = {f"t{i}": {c for c in "abcdef" if draw.random() < 0.5} for i in range(95)}
    rows = [(t, c.upper() if draw.random() < 0.5 else c) for t, used in members.items() for c in used for _ in range(2)]
    table = spark.createDataFrame(rows + [(None, "a"), ("x", " ")], "member_token string, drug_class_category string")
    found = {tuple(r.drug_classes): (r.member_count, r.lift) for r in drug_class_combinations(table).collect()}
    n = sum(bool(used) for used in members.values())
    want = {}
    for size in range(1, 7):
        for classes in itertools.combinations("abcdef", size):
            count = sum(used >= set(classes) for used in members.values())
            if count >= 11 and 5 * count >= n:
                want[classes] = count
    assert {c: k for c, (k, _) in found.items()} == {c: k for c, k in want.items() if len(c) > 1}
    for classes, (count, lift) in found.items():
        assert math.isclose(lift, count / n / math.prod(want[(c,)] / n for c in classes))
    assert drug_class_combinations(table.limit(0)).count() == 0
