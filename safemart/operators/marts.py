"""Aggregate marts over the safe tables.

Every mart groups on a few low-cardinality keys, so partial aggregation shrinks
each task's rows to one per group before the shuffle, whatever the skew of the
underlying member keys. Sorted marts carry a 1-based ``rank``; ties always break
on the group keys, ascending, so the order is reproducible. Sums of money stay
decimal, so totals do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from safemart import presets
from safemart.operators.clean import join_null_safe, keep_first

MONEY_SUM = "decimal(38,2)"
MART_NAMES = ["active_members_by_plan", "pbm_spend_by_plan", "rx_spend_by_age_group", "claims_trend_by_month",
              "high_risk_members_by_plan", "executive_metrics"]


def _ranked(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank`` as the 1-based position in ``order``. Used only on aggregated marts."""
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def _money_sum(c: str) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def _mean(sum_col: Column, count_col: Column) -> Column:
    """Exact decimal sum divided by count, as a double (avoids avg's six-place limit)."""
    return (sum_col.cast("double") / count_col.cast("double"))


# ---- joins -------------------------------------------------------------------------------

def first_enrollment(enrollment_safe: DataFrame) -> DataFrame:
    """Each token's enrollment row with the smallest source_line (null tokens as one group)."""
    cols = ["member_token", "source_line", "plan_id", "plan_name", "plan_type"]
    return keep_first(enrollment_safe.select(*cols), ["member_token"], "source_line").drop("source_line")


def claims_with_first_plan(claims_safe: DataFrame, enrollment_safe: DataFrame) -> DataFrame:
    """Claims attributed to the plan of their member's first enrollment; claims without one drop out."""
    return join_null_safe(claims_safe, first_enrollment(enrollment_safe), "member_token")


def claims_with_member_attributes(claims_safe: DataFrame, members_safe: DataFrame) -> DataFrame:
    """Claims joined to every members_safe row of their token (null matching null)."""
    attrs = members_safe.select("member_token", "age_group", "risk_score", "county", "state")
    return join_null_safe(claims_safe, attrs, "member_token")


def enrollment_with_risk(enrollment_safe: DataFrame, members_safe: DataFrame) -> DataFrame:
    """Enrollment rows joined to every members_safe row of their token (null matching null)."""
    return join_null_safe(enrollment_safe.select("member_token", "plan_name"),
                          members_safe.select("member_token", "risk_score"), "member_token")


# ---- the six published marts ---------------------------------------------------------------

def active_members_by_plan(enrollment_safe: DataFrame, active: str = presets.ACTIVE_STATUS) -> DataFrame:
    agg = (
        enrollment_safe.where(F.col("status") == active)
        .groupBy("plan_name", "plan_type")
        .agg(F.count_distinct("member_token").alias("active_members"))
    )
    return _ranked(agg, [F.desc("active_members"), F.asc("plan_name"), F.asc("plan_type")])


def pbm_spend_by_plan(claims_safe: DataFrame, enrollment_safe: DataFrame) -> DataFrame:
    return ranked_plan_spend(
        claims_with_first_plan(claims_safe, enrollment_safe)
        .groupBy("plan_name", "plan_type")
        .agg(_money_sum("paid_amount").alias("total_pbm_spend"), F.count("*").alias("claim_count"))
    )


def ranked_plan_spend(totals: DataFrame) -> DataFrame:
    return _ranked(totals, [F.desc("total_pbm_spend"), F.asc("plan_name"), F.asc("plan_type")])


def rx_spend_by_age_group(claims_safe: DataFrame, members_safe: DataFrame) -> DataFrame:
    return ranked_age_group_spend(
        claims_with_member_attributes(claims_safe, members_safe)
        .groupBy("age_group")
        .agg(_money_sum("paid_amount").alias("total_rx_spend"), F.count("*").alias("claim_count"))
    )


def ranked_age_group_spend(totals: DataFrame) -> DataFrame:
    mean = _mean(F.col("total_rx_spend"), F.col("claim_count")).alias("avg_rx_spend")
    return _ranked(totals.select("age_group", mean, "total_rx_spend", "claim_count"), [F.asc("age_group")])


def claims_trend_by_month(claims_safe: DataFrame) -> DataFrame:
    return ranked_months(claims_safe.groupBy("claim_month").agg(
        _money_sum("paid_amount").alias("total_pbm_spend"), F.count("*").alias("claim_count")))


def ranked_months(totals: DataFrame) -> DataFrame:
    return _ranked(totals, [F.asc("claim_month")])


def high_risk_members_by_plan(enrollment_safe: DataFrame, members_safe: DataFrame,
                              threshold: str = presets.HIGH_RISK_THRESHOLD) -> DataFrame:
    agg = enrollment_with_risk(enrollment_safe, members_safe).groupBy("plan_name").agg(
        F.count_if(F.col("risk_score") >= F.lit(threshold).cast("decimal(18,9)")).alias("high_risk_members"),
        _mean(F.sum("risk_score"), F.count("*")).alias("avg_risk_score"),
    )
    return _ranked(agg, [F.desc("high_risk_members"), F.asc("plan_name")])


def executive_metrics(
    members_safe: DataFrame,
    enrollment_safe: DataFrame,
    claims_safe: DataFrame,
    quality_summary: DataFrame | None,
    as_of: Column | None = None,
    blocked_events: DataFrame | None = None,
    threshold: str = presets.HIGH_RISK_THRESHOLD,
    active: str = presets.ACTIVE_STATUS,
    compliance_score: int = presets.COMPLIANCE_SCORE,
) -> DataFrame:
    """One KPI row.

    Each input is reduced by its own global aggregate (the claims table by plain sums
    and counts, so its rows are never expanded for the distinct counts of the other
    tables); the one-row results are stacked and folded into a single row, with no join.
    ``blocked_query_count`` counts ``Blocked`` rows of ``blocked_events`` when an audit
    frame is given, else 0. ``compliance_score`` is a fixed figure, not measured.
    """
    as_of = as_of if as_of is not None else F.localtimestamp()
    t = F.lit(threshold).cast("decimal(18,9)")
    parts = [
        members_safe.agg(
            F.count_distinct("member_token").alias("total_members"),
            F.sum("risk_score").alias("_risk_sum"),
            F.count("*").alias("_member_rows"),
            F.count_if(F.col("risk_score") >= t).alias("high_risk_members"),
        ),
        enrollment_safe.where(F.col("status") == active).agg(
            F.count_distinct("member_token").alias("active_members")),
        claims_safe.agg(
            F.max("claim_month").alias("_max_month"),
            F.sum("paid_amount").cast(MONEY_SUM).alias("_spend"),
            F.count("*").alias("claims_count"),
        ),
    ]
    if quality_summary is not None:
        parts.append(quality_summary.agg(F.sum(F.col("issue_count").cast("bigint")).alias("_issues")))
    if blocked_events is not None:
        parts.append(blocked_events.agg(
            F.count_if(F.col("allowed_or_blocked") == "Blocked").alias("blocked_query_count")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    names = [c for p in parts for c in p.columns]
    row = stacked.agg(*[F.max(c).alias(c) for c in names])
    cols = set(names)

    def opt(c: str, default):
        return F.coalesce(F.col(c), F.lit(default)) if c in cols else F.lit(default)

    return row.select(
        F.coalesce(F.col("_max_month"), F.date_format(as_of, "yyyy-MM")).alias("month"),
        "total_members",
        "active_members",
        F.coalesce(F.col("_spend"), F.lit(0)).cast(MONEY_SUM).alias("total_pbm_spend"),
        F.bround(_mean(F.col("_risk_sum"), F.col("_member_rows")), 3).alias("avg_risk_score"),
        "high_risk_members",
        "claims_count",
        opt("blocked_query_count", 0).cast("bigint").alias("blocked_query_count"),
        opt("_issues", 0).cast("bigint").alias("data_quality_issue_count"),
        F.lit(compliance_score).cast("int").alias("compliance_score"),
    )


# ---- further marts -------------------------------------------------------------------------

def spend_by_plan_and_month(claims_safe: DataFrame, enrollment_safe: DataFrame) -> DataFrame:
    return (
        claims_with_first_plan(claims_safe, enrollment_safe)
        .groupBy("plan_name", "plan_type", "claim_month")
        .agg(_money_sum("paid_amount").alias("total_pbm_spend"), F.count("*").alias("claim_count"))
    )


def spend_by_drug_class_and_month(claims_safe: DataFrame) -> DataFrame:
    return claims_safe.groupBy("drug_class_category", "claim_month").agg(
        _money_sum("paid_amount").alias("total_pbm_spend"),
        F.count("*").alias("claim_count"),
        F.count_distinct("member_token").alias("member_count"),
    )


def claim_status_mix_by_month(claims_safe: DataFrame) -> DataFrame:
    per = claims_safe.groupBy("claim_month", "claim_status").agg(
        F.count("*").alias("claim_count"), _money_sum("paid_amount").alias("total_paid")
    )
    month_total = F.sum("claim_count").over(Window.partitionBy("claim_month"))
    return per.withColumn("share_of_month", F.col("claim_count").cast("double") / month_total.cast("double"))


def member_spend_profile(claims_safe: DataFrame, paid: str = presets.PAID_STATUS) -> DataFrame:
    month = F.to_date("claim_month", "yyyy-MM")  # a date, unlike text, can be aggregated by hash
    return claims_safe.groupBy("member_token").agg(
        F.count("*").alias("claim_count"),
        _money_sum("paid_amount").alias("total_paid"),
        F.date_format(F.min(month), "yyyy-MM").alias("first_claim_month"),
        F.date_format(F.max(month), "yyyy-MM").alias("last_claim_month"),
        F.count_distinct("drug_class_category").alias("drug_class_count"),
        F.count_if(F.col("claim_status") == paid).alias("paid_claims"),
    )


def top_spending_members(claims_safe: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` non-null tokens with the highest exact spend (a top-k report)."""
    per = (
        claims_safe.where(F.col("member_token").isNotNull())
        .groupBy("member_token")
        .agg(_money_sum("paid_amount").alias("total_paid"), F.count("*").alias("claim_count"))
    )
    top = per.orderBy(F.desc("total_paid"), F.asc("member_token")).limit(k)
    return _ranked(top, [F.desc("total_paid"), F.asc("member_token")]).select(
        "rank", "member_token", "total_paid", "claim_count"
    )


def member_months_by_plan(enrollment_safe: DataFrame, first: str = presets.MEMBER_MONTHS_FROM,
                          last: str = presets.MEMBER_MONTHS_TO) -> DataFrame:
    """Distinct covered tokens per plan and calendar month."""
    months = covered_months(enrollment_safe, ["plan_name", "plan_type"], F.to_date(F.lit(first + "-01")),
                             F.to_date(F.lit(last + "-01")))
    return months.groupBy("plan_name", "plan_type", F.date_format("_m", "yyyy-MM").alias("month")).agg(
        F.count_distinct("member_token").alias("member_months")
    )


def enrollment_movement_by_plan_month(enrollment_safe: DataFrame, first: str = presets.MEMBER_MONTHS_FROM,
                                      last: str = presets.MEMBER_MONTHS_TO) -> DataFrame:
    """Members of each plan and month against the month before: new, switched in or out, left.

    A member's month in a plan counts once for that month and once as the past of the
    next; grouping the two needs no self-join.
    """
    start, end = F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01"))
    held = covered_months(enrollment_safe, ["plan_id"], F.add_months(start, -1), end)
    seen = held.select("plan_id", "member_token", F.explode(F.array(
        F.struct(F.col("_m").alias("m"), F.lit(True).alias("now")),
        F.struct(F.add_months("_m", 1).alias("m"), F.lit(False).alias("now")))).alias("x")).select("plan_id", "member_token", "x.*")
    here = seen.where(F.col("m").between(start, end)).groupBy("member_token", "m", "plan_id").agg(
        F.max("now").alias("now"), F.max(~F.col("now")).alias("before"))
    anywhere = Window.partitionBy("member_token", "m")
    here = here.withColumns({"any_now": F.max("now").over(anywhere), "any_before": F.max("before").over(anywhere)})
    return here.groupBy("plan_id", F.date_format("m", "yyyy-MM").alias("month")).agg(
        F.count_if("before").alias("opening_members"),
        F.count_if(F.expr("now and not before and not any_before")).alias("new_members"),
        F.count_if(F.expr("now and not before and any_before")).alias("switched_in"),
        F.count_if(F.expr("before and not now and any_now")).alias("switched_out"),
        F.count_if(F.expr("before and not now and not any_now")).alias("left_members"),
        F.count_if("now").alias("closing_members"),
    )


def covered_months(enrollment_safe: DataFrame, columns: list[str], lo: Column, hi: Column) -> DataFrame:
    """``columns``, token and first day ``_m`` of each month from ``lo`` to ``hi`` that a span covers.

    A span gives at most one row per month, so the work grows with spans, never with pairs.
    """
    start = F.greatest(F.trunc("effective_date", "month"), lo)
    end = F.least(F.coalesce(F.trunc("termination_date", "month"), hi), hi)
    spans = enrollment_safe.where(F.col("member_token").isNotNull()).select(
        *columns, "member_token", start.alias("_s"), end.alias("_e")
    ).where(F.col("_s") <= F.col("_e"))
    return spans.select(*columns, "member_token",
                        F.explode(F.sequence("_s", "_e", F.expr("interval 1 month"))).alias("_m"))


def pmpm_by_plan_month(spend_by_plan_month: DataFrame, member_months: DataFrame) -> DataFrame:
    spend = spend_by_plan_month.select("plan_name", "plan_type", F.col("claim_month").alias("month"),
                                       "total_pbm_spend")
    mm = member_months.where(F.col("member_months") > 0)
    return spend.join(mm, ["plan_name", "plan_type", "month"], "inner").select(
        "plan_name", "plan_type", "month", "total_pbm_spend", "member_months",
        (F.col("total_pbm_spend").cast("double") / F.col("member_months").cast("double")).alias("pmpm"),
    )


def chronic_condition_prevalence_by_plan(enrollment_safe: DataFrame, members_safe: DataFrame,
                                         active: str = presets.ACTIVE_STATUS) -> DataFrame:
    act = enrollment_safe.where((F.col("status") == active) & F.col("member_token").isNotNull()).select(
        "plan_name", "member_token")
    flags = members_safe.where(F.col("member_token").isNotNull()).select("member_token", "chronic_condition_flag")
    per_member = act.join(flags, "member_token").groupBy("plan_name", "member_token").agg(
        F.max("chronic_condition_flag").alias("with_condition"))
    return per_member.groupBy("plan_name").agg(
        F.count("*").alias("active_members"),
        F.count_if("with_condition").alias("with_condition"),
    ).withColumn("share", F.col("with_condition").cast("double") / F.col("active_members").cast("double"))


def marts(safe: dict[str, DataFrame], quality_summary: DataFrame | None,
          as_of: Column | None = None) -> dict[str, DataFrame]:
    """The six published marts from the safe tables."""
    m, e, c = safe["members_safe"], safe["enrollment_safe"], safe["pharmacy_claims_safe"]
    return {
        "active_members_by_plan": active_members_by_plan(e),
        "pbm_spend_by_plan": pbm_spend_by_plan(c, e),
        "rx_spend_by_age_group": rx_spend_by_age_group(c, m),
        "claims_trend_by_month": claims_trend_by_month(c),
        "high_risk_members_by_plan": high_risk_members_by_plan(e, m),
        "executive_metrics": executive_metrics(m, e, c, quality_summary, as_of),
    }


def by_claim(lines: DataFrame) -> GroupedData:
    """``lines`` grouped by claim id, dealt out by it first.

    Nearly every line has a claim id of its own. Combining lines before they are dealt out would
    save nothing, but each task would sort all that it has read.
    """
    return lines.repartition("claim_id").groupBy("claim_id")


def restatement_by_month(claims_versions: DataFrame) -> DataFrame:
    """Per claim month: spend over every received line against spend over each claim's current version.

    ``claims_versions`` holds safe claim lines with ``received_at`` and ``source_line``.
    A claim's current version is its line with the greatest ``(received_at, source_line)``;
    its month is that version's month. A claim is restated when
    its lines differ in content; an exact re-send is no restatement.
    """
    content = F.xxhash64("member_token", "drug_class_category", "claim_month", "paid_amount", "claim_status")
    latest = by_claim(claims_versions).agg(
        F.max(F.struct("received_at", "source_line", "claim_month", "paid_amount")).alias("v"),
        (F.min(content) != F.max(content)).alias("restated"),
    ).select(F.col("v.claim_month").alias("claim_month"), F.col("v.paid_amount").alias("paid_amount"), "restated")
    current = latest.groupBy("claim_month").agg(
        F.count("*").alias("current_claims"),
        _money_sum("paid_amount").alias("current_spend"),
        F.count_if("restated").alias("restated_claims"),
    )
    lines = claims_versions.groupBy("claim_month").agg(
        F.count("*").alias("line_count"), _money_sum("paid_amount").alias("line_spend"))
    return lines.join(current, "claim_month", "full").select(
        "claim_month",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("line_spend", F.lit(0).cast(MONEY_SUM)).alias("line_spend"),
        F.coalesce("current_claims", F.lit(0)).alias("current_claims"),
        F.coalesce("current_spend", F.lit(0).cast(MONEY_SUM)).alias("current_spend"),
        F.coalesce("restated_claims", F.lit(0)).alias("restated_claims"),
        (F.coalesce("line_spend", F.lit(0)) - F.coalesce("current_spend", F.lit(0))).cast(MONEY_SUM)
        .alias("spend_over_current"),
    )


def pbm_spend_by_plan_current_versions(claims_versions: DataFrame, enrollment_safe: DataFrame) -> DataFrame:
    """Plan spend over each claim's current version instead of every received line.

    The current version of a claim is its line with the greatest ``(received_at,
    source_line)``; restated and re-sent lines then count once. Attribution to the
    member's first enrollment is as in ``pbm_spend_by_plan``.
    """
    cols = ["member_token", "paid_amount"]
    current = by_claim(claims_versions.select("claim_id", "received_at", "source_line", *cols)).agg(
        F.max(F.struct("received_at", "source_line", *cols)).alias("v")
    ).select("claim_id", *[F.col(f"v.{c}").alias(c) for c in cols])
    agg = (
        claims_with_first_plan(current, enrollment_safe)
        .groupBy("plan_name", "plan_type")
        .agg(_money_sum("paid_amount").alias("total_pbm_spend"), F.count("*").alias("claim_count"))
    )
    return _ranked(agg, [F.desc("total_pbm_spend"), F.asc("plan_name"), F.asc("plan_type")])
