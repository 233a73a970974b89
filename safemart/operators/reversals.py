"""Reversal notices matched to the claim lines that they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safemart.functions import is_blank, parse_decimal


def match_reversals(notices: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per notice with the line it cancels and how well the two agree.

    The target is the claim's latest line received by the time of the notice. A claim's
    lines and notices are put in order of time together, so that each notice reads its
    target off the rows before it and no pairs are formed. Blank claim ids, which can be
    many, match nothing and stay out of that step.
    """
    notices = notices.dropDuplicates(["reversal_id"])
    lines = claims.where(~is_blank("claim_id")).select(
        "claim_id", F.col("received_at").alias("at"), F.lit(False).alias("is_notice"), F.col("source_line").alias("number"),
        F.struct("source_line", parse_decimal("paid_amount").alias("paid")).alias("line"))
    sent = notices.where(~is_blank("claim_id")).select(
        "claim_id", F.col("reversed_at").alias("at"), F.lit(True).alias("is_notice"), F.col("reversal_id").alias("number"),
        "reason", parse_decimal("reversed_amount").alias("amount"))
    claim = Window.partitionBy("claim_id")
    so_far = claim.orderBy("at", "is_notice", "number").rowsBetween(Window.unboundedPreceding, 0)
    before = claim.orderBy("at", "is_notice", "number").rowsBetween(Window.unboundedPreceding, -1)
    events = lines.unionByName(sent, allowMissingColumns=True).withColumns({
        "target": F.last("line", ignorenulls=True).over(so_far), "has_lines": F.max(~F.col("is_notice")).over(claim)})
    events = events.withColumn("repeat", F.max(F.col("is_notice") & F.col("target").isNotNull()).over(before))
    agrees = F.coalesce(F.abs("amount") == F.abs("target.paid"), F.lit(False))
    outcome = (F.when(~F.col("has_lines"), "No claim").when(F.col("target").isNull(), "Too early")
               .when(F.col("repeat"), "Repeat").when(~agrees, "Amount differs").otherwise("Matched"))
    matched = events.where("is_notice").select(
        F.col("number").alias("reversal_id"), "claim_id", F.col("target.source_line").alias("claim_line"), "reason",
        F.col("at").alias("reversed_at"), outcome.alias("outcome"))
    blank = notices.where(is_blank("claim_id")).select(
        "reversal_id", "claim_id", F.lit(None).cast("bigint").alias("claim_line"), "reason", "reversed_at",
        F.lit("No claim").alias("outcome"))
    return matched.unionByName(blank)
