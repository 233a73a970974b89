"""Claim lines landed in batches of one received day, each exactly once.

A call lands what has been received since the last one, also of a day that was not over
then. A restart skips the complete batches and does the others again under new names. New
lines are de-identified and sorted into days in one pass, so a batch reads only its own
day. Rows to append are complete then, and each day's files only move into the table. Days
that need more work do not depend on each other; a few run at the same time, which hides the
fixed cost of small jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safemart.operators import safe_tables
from safemart.schemas import PUBLISHED_SCHEMAS
from safemart.streaming import progress
from safemart.streaming.progress import complete

DAYS_AT_ONCE = 8
SAFE_CLAIMS = PUBLISHED_SCHEMAS["pharmacy_claims_safe"]


def landed_days(spark: SparkSession, folder: str) -> dict[str, str]:
    """The folder of each complete batch under ``folder``, by day and extract positions."""
    return {load.name: path for load, path in progress.finished(spark, folder).items()}


def land_days(lines: DataFrame, prepare: Callable[[DataFrame], DataFrame], store: Callable[[DataFrame], DataFrame],
              folder: str) -> None:
    """Land the lines of every received day that are not landed yet, oldest first.

    ``prepare`` turns raw lines of any days into rows that keep ``received_at``; ``store``
    turns one day's rows into those to store. Lines without a receipt time make up one
    batch of their own.
    """
    loads = progress.open_loads(lines, "yyyy-MM-dd", progress.finished(lines.sparkSession, folder))
    if not loads:
        return
    days = progress.by_period(prepare(progress.lines_of_all(lines, "yyyy-MM-dd", loads)), "yyyy-MM-dd")

    def land(load: progress.Load) -> None:
        store(days.where(F.col("period") == load.period).drop("period")).write.parquet(progress.new_folder(folder, load))

    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        list(pool.map(land, loads))


def append_safe_claims(claims: DataFrame, members: DataFrame, salt: str, folder: str) -> DataFrame:
    """Land new days as ``pharmacy_claims_safe`` rows and return the whole table so far."""
    spark = claims.sparkSession
    loads = progress.open_loads(claims, "yyyy-MM-dd", progress.finished(spark, folder))
    if loads:
        lines = safe_tables.claims_with_parsed_fields(progress.lines_of_all(claims, "yyyy-MM-dd", loads), members, salt)
        stored = f"{folder}/new-{uuid.uuid4().hex}"
        progress.write_by_period(lines.select(*SAFE_CLAIMS.names, progress.period_of("yyyy-MM-dd").alias("period")), stored)
        progress.move_in(spark, stored, folder, loads)
    return spark.read.schema(SAFE_CLAIMS).parquet(*landed_days(spark, folder).values())


def upsert_current_claims(claims: DataFrame, members: DataFrame, salt: str, folder: str) -> DataFrame:
    """Merge new days into the stored table of current claims, one row for each claim id.

    A claim's current row is its line with the greatest (received_at, source_line). Each
    day is reduced to its own latest lines; the days since the last stored table are then
    merged with that table into its next version. Merging a day twice changes nothing.
    """
    spark = claims.sparkSession
    land_days(claims, lambda lines: safe_tables.claims_with_parsed_fields(lines, members, salt).drop("claim_date"),
              latest_lines, f"{folder}/days")
    versions = [p.removesuffix("/_SUCCESS") for p in complete(spark, f"{folder}/current/version=*/_SUCCESS")]
    days = landed_days(spark, f"{folder}/days")
    merged = {r.day for r in spark.read.parquet(_merged_days(versions[-1])).collect()} if versions else set()
    new = sorted(set(days) - merged)
    if new:
        rows = spark.read.parquet(*(days[d] for d in new))
        if versions:
            rows = rows.unionByName(spark.read.parquet(versions[-1]))
        target = f"{folder}/current/version={len(versions):08d}-{uuid.uuid4().hex}"
        spark.createDataFrame([(d,) for d in sorted(days)], "day string").coalesce(1).write.parquet(_merged_days(target))
        latest_lines(rows).write.parquet(target)
        versions.append(target)
    return spark.read.parquet(versions[-1]).drop("source_line")


def _merged_days(version: str) -> str:
    """Where the days that a version of the current table holds are listed."""
    return version.replace("/current/version=", "/merged/version=")


def latest_lines(lines: DataFrame) -> DataFrame:
    """One row for each claim id: its line with the greatest (received_at, source_line)."""
    columns = ["claim_id", "member_token", "drug_class_category", "claim_month", "paid_amount", "claim_status"]
    latest = lines.groupBy("claim_id").agg(F.max(F.struct("received_at", "source_line", *columns[1:])).alias("v"))
    return latest.select("claim_id", *(F.col(f"v.{c}").alias(c) for c in [*columns[1:], "received_at", "source_line"]))
