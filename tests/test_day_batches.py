"""Landing claims by received day: stops, restarts and replays neither lose nor repeat a line."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from safemart.schemas import RAW_SCHEMAS
from safemart.streaming import day_batches
from tests.conftest import rows_of


def _claims(spark, rows):
    """Made-up claim lines: (claim id, amount, received day, source line)."""
    return spark.createDataFrame(
        [{"claim_id": c, "member_id": "M1", "drug_class": "Statin", "pharmacy_name": "P", "claim_date": "2025-01-02",
          "paid_amount": amount, "claim_status": "Paid", "received_at": dt.datetime(2025, 1, day, 5), "source_line": line}
         for c, amount, day, line in rows], RAW_SCHEMAS["pharmacy_claims"])


LINES = [("C1", "1.00", 3, 1), ("C2", "2.00", 3, 2), ("C2", "2.00", 3, 3), ("C1", "5.00", 4, 4), ("C3", "7.00", 5, 5)]


def test_append_resumes_after_a_stop(spark, tmp_path):
    members = spark.createDataFrame([("M1",)], "member_id string")
    folder = str(tmp_path / "claims")
    day_batches.append_safe_claims(_claims(spark, LINES[:3]), members, "s", folder)
    partial = tmp_path / "claims" / ("load=2025-01-04.-1.4." + "0" * 32)
    partial.mkdir()  # a day whose job stopped before it was complete
    for _ in range(2):
        landed = day_batches.append_safe_claims(_claims(spark, LINES), members, "s", folder)
        assert sorted((r.claim_id, str(r.paid_amount)) for r in landed.collect()) == [
            ("C1", "1.00"), ("C1", "5.00"), ("C2", "2.00"), ("C2", "2.00"), ("C3", "7.00")]


def test_a_day_can_be_landed_before_it_is_over(spark, tmp_path):
    members = spark.createDataFrame([("M1",)], "member_id string")
    for first in (1, 2, 3, 5):
        landed = day_batches.append_safe_claims(_claims(spark, LINES[:first]), members, "s", str(tmp_path / "all"))
        assert landed.count() == first


@pytest.mark.parametrize("first", [1, 2, 3, 4, 5])
def test_upsert_keeps_the_latest_line(spark, tmp_path, first):
    members = spark.createDataFrame([("M1",)], "member_id string")
    folder = str(tmp_path / "claims")
    day_batches.upsert_current_claims(_claims(spark, LINES[:first]), members, "s", folder)
    once = day_batches.upsert_current_claims(_claims(spark, LINES), members, "s", folder)
    again = day_batches.upsert_current_claims(_claims(spark, LINES), members, "s", folder)
    assert sorted((r.claim_id, str(r.paid_amount)) for r in once.collect()) == [
        ("C1", "5.00"), ("C2", "2.00"), ("C3", "7.00")]
    assert sorted(rows_of(once)) == sorted(rows_of(again))


def test_a_day_reads_only_its_own_lines(spark, tmp_path):
    members = spark.createDataFrame([("M1",)], "member_id string")
    source = str(tmp_path / "source")
    _claims(spark, LINES).write.parquet(source)
    read = []

    def store(day):
        rows = day.select("source_line", F.input_file_name().alias("file")).collect()
        read.append((sorted(r.source_line for r in rows), {r.file.split("/")[-2] for r in rows}))
        return day

    day_batches.land_days(spark.read.parquet(source), lambda lines: lines.join(members, "member_id", "left_semi"), store,
                          str(tmp_path / "claims"))
    assert sorted(read) == [([1, 2, 3], {"period=2025-01-03"}), ([4], {"period=2025-01-04"}), ([5], {"period=2025-01-05"})]


def test_a_later_call_prepares_new_lines_only(spark, tmp_path):
    seen = []

    def prepare(lines):
        seen.append(sorted(r.source_line for r in lines.collect()))
        return lines

    for first in (1, 3, 5, 5):
        day_batches.land_days(_claims(spark, LINES[:first]), prepare, lambda day: day, str(tmp_path / "claims"))
    assert seen == [[1], [2, 3], [4, 5]]


def test_more_days_take_no_more_jobs_to_append(spark, tmp_path):
    members = spark.createDataFrame([("M1",)], "member_id string")

    def jobs_for(days):
        lines = _claims(spark, [(f"C{day}", "1.00" if day != 2 else "none", day, day) for day in range(1, days + 1)])
        before = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        landed = day_batches.append_safe_claims(lines, members, "s", str(tmp_path / f"days-{days}"))
        after = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        assert landed.count() == days - 1  # the line of the second day has no amount
        assert len(day_batches.landed_days(spark, str(tmp_path / f"days-{days}"))) == days
        return after - before

    assert jobs_for(20) == jobs_for(4)
