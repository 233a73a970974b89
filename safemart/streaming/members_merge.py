"""Insert-only merge of roster batches into members_safe.

The merge key is the member id text, which must not be stored in a safe table,
so the maintained table carries ``_member_key``: the full 64-hex-digit salted
SHA-256 of the id (no practical collisions, and not reversible without the salt).
Each batch's new rows land in the batch's own folder (``batch=k``), replaced if
the batch is run again, and a batch only consults the folders of earlier
batches, so rerunning any batch is idempotent. ``read_merged`` drops the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safemart.sources.raw import path_missing
from safemart.operators import safe_tables
from safemart.operators.clean import keep_first

KEY = "_member_key"


def member_key(salt: str) -> F.Column:
    return F.sha2(F.concat(F.col("member_id"), F.lit("|"), F.lit(salt)), 256)


def _earlier(spark: SparkSession, table: str, batch: int) -> DataFrame | None:
    try:
        df = spark.read.parquet(table)
        df.schema
    except Exception as exc:
        if path_missing(exc):
            return None
        raise
    return df.where(F.col("batch") < batch).select(KEY)


def merge_batch(spark: SparkSession, roster_batch: DataFrame, table: str, batch: int, salt: str,
                token_length: int = 12) -> None:
    """Insert members of ``roster_batch`` not yet in ``table``; existing members stay unchanged."""
    keyed = roster_batch.withColumn(KEY, member_key(salt))
    seen = _earlier(spark, table, batch)
    if seen is not None:
        keyed = keyed.join(seen, KEY, "left_anti")
    first = keep_first(keyed.drop(KEY), ["member_id"], "source_line")
    rows = first.select(member_key(salt).alias(KEY), "source_line").join(
        safe_tables.members_safe(first, salt, token_length), "source_line").drop("source_line")
    rows.write.mode("overwrite").parquet(f"{table}/batch={batch}")


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    return safe_tables.publishable(spark.read.parquet(table), "members_safe")


def batch_bounds(roster: DataFrame, batches: int) -> DataFrame:
    """``(batch, lo, hi)`` source_line ranges splitting the roster into equal consecutive ranges."""
    span = roster.agg(F.min("source_line").alias("lo"), F.max("source_line").alias("hi"))
    width = F.ceil((F.col("hi") - F.col("lo") + 1) / F.lit(batches))
    numbered = span.select(F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"), "lo",
                           width.alias("w"))
    return numbered.select(
        "batch", (F.col("lo") + F.col("batch") * F.col("w")).alias("lo"),
        (F.col("lo") + (F.col("batch") + 1) * F.col("w") - 1).alias("hi"))
