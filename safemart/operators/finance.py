"""Accounting for pharmacy spend: where every received line went, and why spend changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safemart.functions import parse_date, parse_decimal, tokenize
from safemart.operators.clean import join_null_safe, set_aside
from safemart.operators.marts import MONEY_SUM, covered_months


class TotalsDifferError(RuntimeError):
    """The reconciled totals are not those of a published mart."""


def claim_outcomes(claims: DataFrame, members: DataFrame, enrollment_safe: DataFrame, salt: str,
                   token_length: int = 12) -> DataFrame:
    """Lines and money of all received claim lines per received month and outcome.

    Each line has the first outcome that applies: its member is unknown, its date or its
    amount is invalid, its member has no surviving enrollment and so no plan, or it is
    published. Invalid amounts add nothing to the money.
    """
    # Lines of one member, month and kind are added up first: all further steps are the same for them.
    paid = parse_decimal("paid_amount", 18, 2)
    lines = claims.groupBy(
        "member_id", F.date_format(F.col("received_at").cast("date"), "yyyy-MM").alias("received_month"),
        parse_date("claim_date").isNotNull().alias("dated"), paid.isNotNull().alias("valued")).agg(
        F.count("*").alias("lines"), F.sum(paid).cast(MONEY_SUM).alias("paid"))
    roster = members.select("member_id").distinct().withColumn("known", F.lit(True))
    lines = lines.join(roster, "member_id", "left").withColumn("member_token", tokenize("member_id", salt, token_length))
    enrolled = set_aside(enrollment_safe.select("member_token").distinct()).withColumn("has_plan", F.lit(True))
    outcome = (F.when(F.col("known").isNull(), "Unknown member").when(~F.col("dated"), "Invalid date")
               .when(~F.col("valued"), "Invalid amount").when(F.col("has_plan").isNull(), "No plan").otherwise("Published"))
    return join_null_safe(lines, enrolled, "member_token", "left").groupBy("received_month", outcome.alias("outcome")).agg(
        F.sum("lines").alias("line_count"), F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY_SUM).alias("total_paid"))


def require_mart_totals(outcomes: DataFrame, plan_spend: DataFrame, trend: DataFrame) -> None:
    """Raise ``TotalsDifferError`` unless the outcomes add up to the claims and spend of both marts."""
    def totals(rows: DataFrame, lines: str, money: str) -> tuple:
        return tuple(rows.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (lines, money)]).first())

    for name, mart, counted in [("pbm_spend_by_plan", plan_spend, ["Published"]),
                                ("claims_trend_by_month", trend, ["Published", "No plan"])]:
        ours = totals(outcomes.where(F.col("outcome").isin(counted)), "line_count", "total_paid")
        theirs = totals(mart, "claim_count", "total_pbm_spend")
        if ours != theirs:
            raise TotalsDifferError(f"{name} has {theirs[0]} claims and {theirs[1]} spend; received lines give {ours[0]} and {ours[1]}")


def spend_change_drivers(claims_safe: DataFrame, enrollment_safe: DataFrame, before: tuple[str, str],
                         after: tuple[str, str]) -> DataFrame:
    """Change in spend per drug class between two periods, split into membership, use and cost per claim.

    Periods are first and last month, ``yyyy-MM``. Membership is what spend would have changed by
    if it had grown like member months; use is the further change in claims at the old cost per
    claim; cost is the change in cost per claim for the new claims. They add up to the whole
    change. All three are null if the first period has no member months.
    """
    def within(month: Column, period: tuple[str, str]) -> Column:
        return month.between(*period)

    first, last = [F.to_date(F.lit(m + "-01")) for m in (min(before[0], after[0]), max(before[1], after[1]))]
    held = covered_months(enrollment_safe, [], first, last).select("member_token", F.date_format("_m", "yyyy-MM").alias("month"))
    old, new = within(F.col("month"), before), within(F.col("month"), after)
    growth = held.where(old | new).distinct().agg(
        (F.count_if(new).cast("double") / F.nullif(F.count_if(old), F.lit(0))).alias("growth")).scalar()

    old, new = within(F.col("claim_month"), before), within(F.col("claim_month"), after)
    spend = claims_safe.where(old | new).groupBy("drug_class_category").agg(
        *[F.coalesce(F.sum(F.when(p, F.col("paid_amount"))), F.lit(0)).cast(MONEY_SUM).alias(name)
          for p, name in ((old, "spend_before"), (new, "spend_after"))],
        F.count_if(old).cast("double").alias("c0"), F.count_if(new).cast("double").alias("c1"),
    ).withColumns({"growth": growth, "s0": F.col("spend_before").cast("double"), "s1": F.col("spend_after").cast("double")})
    p0, p1 = F.expr("s0 / nullif(c0, 0)"), F.expr("s1 / nullif(c1, 0)")
    priced = spend.withColumns({"p0": F.coalesce(p0, p1), "p1": F.coalesce(p1, p0)})
    return priced.select(
        "drug_class_category", "spend_before", "spend_after",
        F.expr("s0 * (growth - 1)").alias("membership_effect"),
        F.expr("p0 * (c1 - c0 * growth)").alias("use_effect"),
        F.expr("if(growth is null, null, c1 * (p1 - p0))").alias("cost_effect"),
    )
