"""The plan in force on the date of each claim."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plans_on_claim_dates(lines: DataFrame, enrollment: DataFrame) -> DataFrame:
    """lines with plan_id, the plan in force on claim_date, and plans_in_force, the number of different ones.

    A span covers the days from its start to its end, both included, or all later days without
    an end. Of several, the one that started last counts, then the one that stands last in the
    extract. Lines without a member token or cover have no plan and a count of 0.

    Spans are looked up once for each day on which a member has claims, not for each line. A
    member with very many lines has few such days, and the days' results then meet lines
    that are spread over all of them.
    """
    days = lines.where("member_token is not null").select("member_token", "claim_date").distinct()
    spans = enrollment.where("member_token is not null").groupBy(
        "member_token", "plan_id", "effective_date", "termination_date").agg(F.max("source_line").alias("line")).select(
        F.col("member_token").alias("holder"), "plan_id", "effective_date", "termination_date", "line")
    covers = (F.col("claim_date") >= F.col("effective_date")) & (
        F.col("termination_date").isNull() | (F.col("claim_date") <= F.col("termination_date")))
    by_plan = days.join(spans, (F.col("member_token") == F.col("holder")) & covers).groupBy(
        "member_token", "claim_date", "plan_id").agg(F.max(F.struct("effective_date", "line")).alias("latest"))
    in_force = by_plan.groupBy("member_token", "claim_date").agg(
        F.max_by("plan_id", "latest").alias("plan_id"), F.count("plan_id").alias("plans_in_force"))
    return lines.join(in_force, ["member_token", "claim_date"], "left").fillna(0, ["plans_in_force"])
