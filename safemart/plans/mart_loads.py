"""Claim marts kept current load by load, without rebuilding them from all history.

Each load is one calendar month of received claim lines. New lines are read once and reduced to
a few sums per month and mart row, which are stored as that load's share. A load counts once Spark
has marked its share as complete; the published marts are the sums of all complete shares.
So a stopped or repeated load neither loses nor doubles a line, and a late line adds to its
own claim month. A month may be loaded before it is over; the rest becomes a further load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safemart.operators import marts, safe_tables
from safemart.operators.clean import set_aside
from safemart.sources import read_published, write_table
from safemart.streaming import progress


def _share(mart: str, spend: DataFrame, group_1: str, group_2: str | None = None) -> DataFrame:
    second = F.col(group_2) if group_2 else F.lit(None).cast("string")
    return spend.groupBy("period", F.lit(mart).alias("mart"), F.col(group_1).alias("group_1"), second.alias("group_2")).agg(
        F.sum("paid").cast(marts.MONEY_SUM).alias("total_spend"), F.sum("lines").alias("claim_count"))


def finished_loads(spark: SparkSession, folder: str) -> dict[progress.Load, str]:
    """The stored share of each finished load."""
    return progress.finished(spark, f"{folder}/shares")


def publish_marts(spark: SparkSession, folder: str) -> None:
    """Publish the three claim marts over all finished loads."""
    totals = set_aside(spark.read.parquet(*finished_loads(spark, folder).values()).groupBy("mart", "group_1", "group_2").agg(
        F.sum("total_spend").cast(marts.MONEY_SUM).alias("spend"), F.sum("claim_count").alias("claim_count")))

    def of(mart: str, spend: str, *groups: str) -> DataFrame:
        named = [F.col(f"group_{i}").alias(g) for i, g in enumerate(groups, 1)]
        return totals.where(F.col("mart") == mart).select(*named, F.col("spend").alias(spend), "claim_count")

    plans = of("pbm_spend_by_plan", "total_pbm_spend", "plan_name", "plan_type")
    write_table(marts.ranked_plan_spend(plans), folder, "pbm_spend_by_plan")
    ages = of("rx_spend_by_age_group", "total_rx_spend", "age_group")
    write_table(marts.ranked_age_group_spend(ages), folder, "rx_spend_by_age_group")
    months = of("claims_trend_by_month", "total_pbm_spend", "claim_month")
    write_table(marts.ranked_months(months), folder, "claims_trend_by_month")


def fold_in_loads(raw: dict[str, DataFrame], salt: str, folder: str) -> list[str]:
    """Fold the new lines of every received month into the marts, in order; returns these months.

    The marts in ``folder`` are published again after each load. Lines without a receipt
    time are one load, the last.
    """
    claims = raw["pharmacy_claims"]
    spark = claims.sparkSession
    before = finished_loads(spark, folder)
    new = progress.open_loads(claims, "yyyy-MM", before)
    if not new:
        if before:
            publish_marts(spark, folder)
        return []
    lines = safe_tables.claims_with_parsed_fields(progress.lines_of_all(claims, "yyyy-MM", new), raw["members"], salt)
    spend = set_aside(lines.groupBy(progress.period_of("yyyy-MM").alias("period"), "member_token", "claim_month").agg(
        F.sum("paid_amount").cast(marts.MONEY_SUM).alias("paid"), F.count("*").alias("lines")))
    first = marts.first_enrollment(safe_tables.enrollment_safe(raw["enrollment"], raw["members"], salt))
    members = safe_tables.members_safe(raw["members"], salt)
    shares = set_aside(_share("claims_trend_by_month", spend, "claim_month").unionByName(
        _share("pbm_spend_by_plan", marts.join_null_safe(spend, first, "member_token"), "plan_name", "plan_type")).unionByName(
        _share("rx_spend_by_age_group", marts.claims_with_member_attributes(spend, members), "age_group")))
    for load in new:
        share = shares.where(F.col("period") == load.period).drop("period")
        share.coalesce(1).write.parquet(progress.new_folder(f"{folder}/shares", load))
        publish_marts(spark, folder)
    return [load.period for load in new]


def published_spend(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the three published marts in one table."""
    none = F.lit(None).cast("string")

    def rows(mart: str, spend: str, group_1: str, group_2=none) -> DataFrame:
        return read_published(spark, folder, mart).select(
            F.lit(mart).alias("mart"), F.col(group_1).alias("group_1"), group_2.alias("group_2"),
            F.col(spend).alias("total_spend"), "claim_count")

    return rows("pbm_spend_by_plan", "total_pbm_spend", "plan_name", F.col("plan_type")).unionByName(
        rows("rx_spend_by_age_group", "total_rx_spend", "age_group")).unionByName(
        rows("claims_trend_by_month", "total_pbm_spend", "claim_month"))
