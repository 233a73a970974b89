"""Reversal notices settled live, whichever of a notice and its claim arrives first.

Notices and claim lines are joined as two streams. Each side is kept only as long as the other
can still bring a partner, so the state stays as large as the lines and notices of one waiting
period. Possible partners are appended to a log, each once, and the log decides: the
latest line received by the time of the notice, else the first one after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safemart.functions import is_blank
from safemart.schemas import RAW_SCHEMAS

WAIT_DAYS = 45
LATENESS = "10 days"
# Nothing comes of a batch without new rows; what can no longer match is dropped in the next batch that has some.
STATE_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
_PARTNER = "reversal_id long, source_line long, received_at timestamp_ntz, reversed_at timestamp_ntz"
_NOTICE = "reversal_id long, claim_id string, reversed_at timestamp_ntz"


def read_notice_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Reversal notices landing under ``landing`` as a stream, oldest files first."""
    return spark.readStream.schema(RAW_SCHEMAS["claim_reversals"]).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for a stream that starts inside; a stream keeps those it started with."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def settle_stream(notices: DataFrame, lines: DataFrame, folder: str, checkpoint: str, wait_days: int = WAIT_DAYS,
                  lateness: str = LATENESS) -> None:
    """Log all notices, and the claim lines that fit them, until both streams are read up to now.

    A line fits a notice of the same claim if they are at most wait_days apart. ``lateness`` is how
    far out of order either stream may be. A further call goes on where the last one stopped.
    """
    log = notices.select("reversal_id", "claim_id", "reversed_at").writeStream.format("parquet").option(
        "checkpointLocation", f"{checkpoint}/notices").trigger(availableNow=True).start(f"{folder}/notices")
    # The watermarks need a time with a zone. One day more covers any change of the clock; the exact
    # limit is on the times as they were recorded.
    sent = notices.where(~is_blank("claim_id")).select(
        "reversal_id", "claim_id", "reversed_at", F.col("reversed_at").cast("timestamp").alias("sent_at")).withWatermark("sent_at", lateness)
    received = lines.where(~is_blank("claim_id")).select(
        F.col("claim_id").alias("line_claim"), "source_line", "received_at",
        F.col("received_at").cast("timestamp").alias("landed_at")).withWatermark("landed_at", lateness)
    fits = F.expr(f"""claim_id = line_claim
        AND landed_at >= sent_at - INTERVAL {wait_days + 1} DAYS AND landed_at <= sent_at + INTERVAL {wait_days + 1} DAYS
        AND received_at >= reversed_at - INTERVAL {wait_days} DAYS AND received_at <= reversed_at + INTERVAL {wait_days} DAYS""")
    partners = sent.join(received, fits).select("reversal_id", "source_line", "received_at", "reversed_at")
    with _settings(lines.sparkSession, STATE_SETTINGS):
        found = partners.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/partners").trigger(
            availableNow=True).start(f"{folder}/partners")
    log.awaitTermination()
    found.awaitTermination()


def settlements(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each notice in the logs, as things stand once both streams have been read to the end."""
    place = F.struct("received_at", "source_line")
    earlier = F.col("received_at") <= F.col("reversed_at")
    best = spark.read.schema(_PARTNER).parquet(f"{folder}/partners").groupBy("reversal_id").agg(
        F.max(F.when(earlier, place)).alias("before"), F.min(F.when(~earlier, place)).alias("after"))
    notices = spark.read.schema(_NOTICE).parquet(f"{folder}/notices").distinct().join(best, "reversal_id", "left")
    at_once, waited = F.col("before").isNotNull(), F.col("after").isNotNull()
    return notices.select(
        "reversal_id", "claim_id", "reversed_at", F.coalesce("before.source_line", "after.source_line").alias("claim_line"),
        F.when(at_once, "At once").when(waited, "After waiting").otherwise("Given up").alias("outcome"),
        F.when(at_once, F.col("reversed_at")).otherwise(F.col("after.received_at")).alias("settled_at"))
