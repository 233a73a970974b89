"""Claim-stream jobs: live trend and quality.

Claim lines arrive as files in a landing folder (for example one folder per
received day). The roster is a fixed, static side: each micro-batch is
semi-joined to its member ids, broadcast when their counted size allows and
otherwise salted so a hot member spreads over several partitions (``RosterMatch``).
No watermark is set, so a line however late still counts in its own month or
day; the aggregation state holds one entry per month (or day and drug class),
so it stays small however long the stream runs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from safemart.functions import is_blank, is_valid_date, is_valid_number, row_digest
from safemart.operators import safe_tables
from safemart.operators.quality import with_issue_status
from safemart.schemas import CLAIM_COLUMNS, RAW_SCHEMAS


def read_claim_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Claim lines landing under ``landing`` as a stream, oldest files first, null text read as ''."""
    raw = (
        spark.readStream.schema(RAW_SCHEMAS["pharmacy_claims"])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )
    return raw.select([F.coalesce(F.col(c), F.lit("")).alias(c) if c in CLAIM_COLUMNS else F.col(c)
                       for c in raw.columns])


MAX_BROADCAST_IDS = 5_000_000
SALT_BUCKETS = 16


def roster_ids(members: DataFrame) -> DataFrame:
    """The roster's distinct member ids, persisted for the life of a stream.

    Every micro-batch semi-joins against them; persisting avoids re-reading the roster
    per batch, and a lost executor's blocks are recomputed from the roster itself.
    """
    return members.select("member_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)


class RosterMatch:
    """Semi-join of streamed lines to the roster ids, chosen once by the roster's size.

    Streaming plans are not re-optimised at run time, so the choice is made up front:
    with at most ``max_broadcast`` ids (counted once), the ids are broadcast to every
    task (a broadcast is rebuilt for each micro-batch, hence the modest bound); above it, each id is replicated into ``buckets`` salt values and each line
    takes one salt from its extract position, so a member holding a large share of
    the lines is spread over ``buckets`` partitions instead of one. Both are exact.
    """

    def __init__(self, members: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS, buckets: int = SALT_BUCKETS):
        self.ids = roster_ids(members)
        self.buckets = buckets
        self.small = self.ids.limit(max_broadcast + 1).count() <= max_broadcast
        if not self.small:
            salts = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
            self.salted = self.ids.select("member_id", salts.alias("_salt"))

    def keep_known(self, lines: DataFrame) -> DataFrame:
        if self.small:
            return lines.join(F.broadcast(self.ids), "member_id", "left_semi")
        salted_lines = lines.withColumn("_salt", F.pmod(F.xxhash64("source_line"), F.lit(self.buckets)).cast("int"))
        return salted_lines.join(self.salted, ["member_id", "_salt"], "left_semi").drop("_salt")

    def flag_known(self, lines: DataFrame) -> DataFrame:
        """``lines`` with boolean ``_matched``: the member id is on the roster."""
        hit = F.lit(True).alias("_hit")
        if self.small:
            joined = lines.join(F.broadcast(self.ids.select("member_id", hit)), "member_id", "left")
        else:
            salted_lines = lines.withColumn("_salt", F.pmod(F.xxhash64("source_line"), F.lit(self.buckets)).cast("int"))
            joined = salted_lines.join(self.salted.select("member_id", "_salt", hit), ["member_id", "_salt"],
                                       "left").drop("_salt")
        return joined.withColumn("_matched", F.col("_hit").isNotNull()).drop("_hit")

    def release(self) -> None:
        self.ids.unpersist()


def _run(writer, checkpoint: str, until_done: bool, persisted: RosterMatch | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if until_done:
        q.awaitTermination()
        if persisted is not None:
            persisted.release()
    return q


# ---- live aggregates -----------------------------------------------------------------------

def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def stream_trend_by_month(stream: DataFrame, members: DataFrame, salt: str, out: str, checkpoint: str,
                          until_done: bool = True) -> StreamingQuery:
    """Spend and claim count per claim month, rewritten in full after each batch (one row per month)."""
    ids = RosterMatch(members)
    safe = safe_tables.pharmacy_claims_safe(ids.keep_known(stream), None, salt)
    agg = safe.groupBy("claim_month").agg(F.sum("paid_amount").cast("decimal(38,2)").alias("total_pbm_spend"),
                                          F.count("*").alias("claim_count"))
    return _run(agg.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out)), checkpoint,
                until_done, ids)


def stream_daily_spend_by_drug_class(stream: DataFrame, members: DataFrame, salt: str, out: str,
                                     checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Spend and claim count per one-day claim-date window and drug class."""
    ids = RosterMatch(members)
    safe = safe_tables.claims_with_parsed_fields(ids.keep_known(stream), None, salt)
    day = F.window(F.col("claim_date").cast("timestamp_ntz"), "1 day")
    agg = safe.groupBy(day.alias("w"), "drug_class_category").agg(
        F.sum("paid_amount").cast("decimal(38,2)").alias("total_paid"), F.count("*").alias("claim_count"))
    shaped = agg.select(F.to_date(F.col("w.start")).alias("claim_date"), "drug_class_category", "total_paid",
                        "claim_count")
    return _run(shaped.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out)), checkpoint,
                until_done, ids)


def stream_claims_quality(stream: DataFrame, members: DataFrame, log: str, checkpoint: str,
                          until_done: bool = True) -> StreamingQuery:
    """Running quality counters of the claim stream, from a log of each line's checks.

    Every batch adds the digest and the check results of its lines to ``log``, in a folder of
    its own that a repeated batch replaces; ``quality_from_log`` turns the log into counters.
    Repeats of a line may be any time apart, so exact counting needs every content seen so far.
    The log holds them, and a batch costs only its own lines however long the stream has run.
    """
    ids = RosterMatch(members)
    flagged = ids.flag_known(stream).select(
        row_digest(CLAIM_COLUMNS).alias("content_key"),
        sum((F.col(c) == "").cast("int") for c in CLAIM_COLUMNS).alias("missing"),
        (~is_blank("claim_date") & ~is_valid_date("claim_date")).cast("int").alias("bad_date"),
        (~F.col("_matched")).cast("int").alias("unmatched"),
        (~is_valid_number("paid_amount")).cast("int").alias("bad_amount"),
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/epoch={epoch}")

    return _run(flagged.writeStream.foreachBatch(write), checkpoint, until_done, ids)


def quality_from_log(spark: SparkSession, log: str) -> DataFrame:
    """Counters equal to the batch profile of the claims seen so far (one row)."""
    checks = ["missing", "bad_date", "unmatched", "bad_amount"]
    contents = spark.read.parquet(log).groupBy("content_key").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in checks])
    counts = contents.agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum("missing").cast("bigint").alias("missing_values"),
        F.sum(F.col("n") - 1).cast("bigint").alias("duplicate_rows"),
        F.sum("bad_date").cast("bigint").alias("invalid_dates"),
        F.sum("unmatched").cast("bigint").alias("unmatched_member_ids"),
        F.lit(0).cast("bigint").alias("invalid_ssns"),
        F.sum("bad_amount").cast("bigint").alias("null_paid_amounts"),
    )
    return with_issue_status(counts)
