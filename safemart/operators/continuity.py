"""How long members stay: treatment episodes by drug class, and enrollments by plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from safemart import presets

LONGEST_GAP_DAYS = 60


def treatment_episodes(lines: DataFrame, longest_gap: int = LONGEST_GAP_DAYS) -> DataFrame:
    """Runs of fills of one member and drug class in which no two neighbours are more than longest_gap days apart.

    lines need member_token, drug_class_category, claim_status and claim_date; only paid lines
    with a token count. A fill is a day, however many lines it has. So a member's fills of one
    class are at most as many as there are days, even if a third of all lines are theirs.
    Each episode has its first_day, last_day, fills, and gap, the days since the episode
    before it, null for the first.
    """
    fills = lines.where((F.col("claim_status") == presets.PAID_STATUS) & F.col("member_token").isNotNull()).select(
        "member_token", F.lower("drug_class_category").alias("drug_class"), "claim_date").distinct()
    in_order = Window.partitionBy("member_token", "drug_class").orderBy("claim_date")
    gap = F.datediff("claim_date", F.lag("claim_date").over(in_order))
    marked = fills.withColumn("gap", gap).withColumn("starts", F.col("gap").isNull() | (F.col("gap") > longest_gap))
    numbered = marked.withColumn("episode", F.count_if("starts").over(in_order))
    return numbered.groupBy("member_token", "drug_class", "episode").agg(
        F.min("claim_date").alias("first_day"), F.max("claim_date").alias("last_day"), F.count("*").alias("fills"),
        F.max(F.when(F.col("starts"), F.col("gap"))).alias("gap"))


def treatment_continuity(lines: DataFrame, longest_gap: int = LONGEST_GAP_DAYS) -> DataFrame:
    """Number, length and restarts of treatment episodes by drug class and starting month."""
    days = F.datediff("last_day", "first_day") + 1
    return treatment_episodes(lines, longest_gap).groupBy(
        "drug_class", F.date_format("first_day", "yyyy-MM").alias("start_month")).agg(
        F.count("*").alias("episodes"), F.sum("fills").alias("fills"), F.count("gap").alias("restarts"),
        F.avg(days).alias("mean_days"), F.avg("gap").alias("mean_gap_days"))


def _months(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def retention_curves(enrollment_safe: DataFrame, report_date: str) -> DataFrame:
    """Share of each plan's enrollments that last longer than each number of months (Kaplan-Meier).

    Enrollments that are open on the report date count as at risk for as long as they are
    known, and never as ended. Repeated spans are one; spans that start after the report date
    or end before they start are left out. Only the counts by plan and length, at most one
    row for each month, are put in order.
    """
    spells = enrollment_safe.select(
        "enrollment_id", "member_token", "plan_id", "effective_date", "termination_date").distinct().withColumn(
        "known_until", F.lit(report_date).cast("date"))
    valid = spells.where("effective_date <= known_until and (termination_date is null or termination_date >= effective_date)")
    is_open = F.expr("termination_date is null or termination_date > known_until")
    measured = valid.select("plan_id", is_open.alias("is_open"), (
        F.when(is_open, _months("known_until")).otherwise(_months("termination_date")) - _months("effective_date")).alias("month"))
    lengths = measured.groupBy("plan_id", "month").agg(F.count("*").alias("spells"), F.count_if(~F.col("is_open")).alias("ended"))
    every_month = lengths.groupBy("plan_id").agg(F.max("month").alias("last")).select(
        "plan_id", F.explode(F.sequence(F.lit(0), "last")).alias("month"), F.lit(0).alias("spells"), F.lit(0).alias("ended"))
    filled = lengths.unionByName(every_month).groupBy("plan_id", "month").agg(
        F.sum("spells").alias("spells"), F.sum("ended").alias("ended"))
    later = Window.partitionBy("plan_id").orderBy(F.desc("month"))
    earlier = Window.partitionBy("plan_id").orderBy("month")
    return filled.withColumn("at_risk", F.sum("spells").over(later)).select(
        "plan_id", "month", "at_risk", "ended",
        F.product(1 - F.col("ended") / F.col("at_risk")).over(earlier).alias("retained_share"))
