"""Reversal notices settled over a stop and a restart."""

from __future__ import annotations

import datetime as dt
import glob

from safemart.schemas import RAW_SCHEMAS
from safemart.streaming import claims, settlement


def _land(spark, folder, table, rows):
    filled = [{f.name: row.get(f.name, "") for f in RAW_SCHEMAS[table].fields} for row in rows]
    spark.createDataFrame(filled, RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def test_waiting_notices_are_settled_after_a_restart_without_empty_batches(spark, tmp_path):
    lines, notices, settled, checkpoint = (str(tmp_path / name) for name in ("lines", "notices", "settled", "checkpoint"))
    day = lambda n: dt.datetime(2025, 1, n)
    steps = [  # made-up claims: C1 arrives before its notice, C2 after it, C3 never
        ([("C1", 1, day(2))], [(1, "C1", day(3)), (2, "C2", day(3)), (3, "C3", day(3))]),
        ([("C2", 2, day(9))], [(4, "C2", day(10))]),
    ]
    for received, sent in steps:
        _land(spark, lines, "pharmacy_claims", [{"claim_id": c, "source_line": n, "received_at": t} for c, n, t in received])
        _land(spark, notices, "claim_reversals", [{"reversal_id": n, "claim_id": c, "reversed_at": t} for n, c, t in sent])
        settlement.settle_stream(settlement.read_notice_stream(spark, notices), claims.read_claim_stream(spark, lines), settled, checkpoint)
    found = {r.reversal_id: (r.claim_line, r.outcome) for r in settlement.settlements(spark, settled).collect()}
    assert found == {1: (1, "At once"), 2: (2, "After waiting"), 3: (None, "Given up"), 4: (2, "At once")}
    assert len(glob.glob(f"{checkpoint}/partners/commits/[0-9]*")) == len(steps)
    assert spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled") == "true"
