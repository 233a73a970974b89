"""Quality counters of a claim stream over a stop and a restart."""

from __future__ import annotations

import datetime as dt

from safemart.schemas import RAW_SCHEMAS
from safemart.streaming import claims


def _land(spark, folder, rows):
    """Made-up claim lines: (claim id, member id, claim date, amount)."""
    spark.createDataFrame(
        [{"claim_id": c, "member_id": m, "drug_class": "Statin", "pharmacy_name": "P", "claim_date": day, "paid_amount": amount,
          "claim_status": "Paid", "received_at": dt.datetime(2025, 1, 3), "source_line": i} for i, (c, m, day, amount) in enumerate(rows)],
        RAW_SCHEMAS["pharmacy_claims"]).coalesce(1).write.mode("append").parquet(folder)


def test_quality_counts_repeats_across_batches_without_growing_state(spark, tmp_path):
    members = spark.createDataFrame([("M1",)], "member_id string")
    landing, log, checkpoint = (str(tmp_path / name) for name in ("landing", "log", "checkpoint"))
    good, bad = ("C1", "M1", "2025-01-02", "1.00"), ("C2", "M9", "soon", "")
    for rows in ([good, good, bad], [good, bad], [("C3", "M1", "2025-01-02", "2.00")]):
        _land(spark, landing, rows)
        query = claims.stream_claims_quality(claims.read_claim_stream(spark, landing), members, log, checkpoint)
        assert not query.lastProgress["stateOperators"]
    found = claims.quality_from_log(spark, log).first()
    assert (found.row_count, found.duplicate_rows, found.missing_values, found.invalid_dates, found.unmatched_member_ids,
            found.null_paid_amounts) == (6, 3, 2, 2, 2, 2)
