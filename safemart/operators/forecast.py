"""What each member's pharmacy claims will cost in the coming quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safemart.operators.clean import join_null_safe, set_aside

MONEY = "decimal(38,2)"
HISTORY_MONTHS = 12
PEER_YEARS = 0.25
PEER_CLAIMS = 50


def spend_forecast(members_safe: DataFrame, lines: DataFrame, quarter_start: str) -> DataFrame:
    """Forecast and actual spend of the quarter from ``quarter_start`` (``yyyy-MM-01``) per member token.

    The forecast is the number of claims to expect times what one costs. How often a member
    claims shows in a year of history, so peers add only PEER_YEARS of theirs; single costs
    vary widely, so peers add PEER_CLAIMS claims at their mean cost. Peers are members of the
    same age group, with or without a chronic condition. Only lines received before the
    quarter take part in the forecast. ``actual_spend``
    sums the quarter's claims whenever they were received. Null tokens are left out; of
    ids that share a token the first attributes in order count.
    """
    start = F.lit(quarter_start).cast("date")
    past = (F.col("received_at") < start) & (F.col("claim_date") < start) & (
        F.col("claim_date") >= F.add_months(start, -HISTORY_MONTHS))
    quarter = (F.col("claim_date") >= start) & (F.col("claim_date") < F.add_months(start, 3))
    spend = set_aside(lines.where("member_token is not null").groupBy("member_token").agg(
        F.sum(F.when(past, F.col("paid_amount"))).cast(MONEY).alias("paid"), F.count_if(past).alias("claims"),
        F.sum(F.when(quarter, F.col("paid_amount"))).cast(MONEY).alias("actual")))
    groups = ["age_group", "chronic_condition_flag"]
    people = members_safe.where("member_token is not null").groupBy("member_token").agg(
        F.min(F.struct(*groups)).alias("g")).select("member_token", F.struct("g.*").alias("peers"))
    history = set_aside(people.join(spend, "member_token", "left").select(
        "member_token", "peers", F.coalesce("paid", F.lit(0)).cast("double").alias("paid"),
        F.coalesce("claims", F.lit(0)).alias("claims"), F.coalesce("actual", F.lit(0)).cast(MONEY).alias("actual_spend")))
    usual = history.groupBy("peers").agg(
        F.avg("claims").alias("usual_claims"), F.coalesce(F.try_divide(F.sum("paid"), F.sum("claims")), F.lit(0.0)).alias("usual_cost"))
    claims = (F.col("claims") + PEER_YEARS * F.col("usual_claims")) / (1 + PEER_YEARS) * 3 / HISTORY_MONTHS
    cost = (F.col("paid") + PEER_CLAIMS * F.col("usual_cost")) / (F.col("claims") + PEER_CLAIMS)
    return join_null_safe(history, usual, "peers").select(
        "member_token", (claims * cost).alias("forecast_spend"), "actual_spend")
