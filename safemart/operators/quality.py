"""Data-quality profiling of the raw extracts.

All checks of one table are fused into a single aggregate over one scan, so a
profile costs one pass per table plus the shuffles that duplicate and key checks
inherently need. Checks count; they never remove rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safemart import presets
from safemart.functions import is_blank, is_valid_date, is_valid_number, is_valid_ssn, row_digest
from safemart.operators.clean import drop_matched, set_aside
from safemart.schemas import REQUIRED_COLUMNS, SOURCE_TEXT_COLUMNS


@dataclass(frozen=True)
class QualityRules:
    """Which checks apply to one source table; a check that does not apply reports 0."""

    source_columns: list[str]
    required: list[str]
    date_columns: list[str] = field(default_factory=list)
    check_member_key: bool = False
    ssn_column: str | None = None
    amount_column: str | None = None


PAYER_RULES: dict[str, QualityRules] = {
    "members": QualityRules(SOURCE_TEXT_COLUMNS["members"], REQUIRED_COLUMNS["members"], ssn_column="ssn"),
    "enrollment": QualityRules(
        SOURCE_TEXT_COLUMNS["enrollment"], REQUIRED_COLUMNS["enrollment"],
        date_columns=["effective_date", "termination_date"], check_member_key=True,
    ),
    "pharmacy_claims": QualityRules(
        SOURCE_TEXT_COLUMNS["pharmacy_claims"], REQUIRED_COLUMNS["pharmacy_claims"],
        date_columns=["claim_date"], check_member_key=True, amount_column="paid_amount",
    ),
}


def _missing(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("")) == ""


def _invalid_date(c: str) -> Column:
    return ~is_blank(c) & ~is_valid_date(c)


def unmatched_keys(child: DataFrame, members: DataFrame, by: list[Column] | None = None,
                   key: str = "member_id") -> DataFrame:
    """Lines per child key that no roster line holds (and per ``by``).

    The lines are counted before the join, so that a member with very many of them is a
    single row of each task by then.
    """
    return drop_matched(child.groupBy(key, *(by or [])).agg(F.count("*").alias("line_count")), members, key)


def profile(df: DataFrame, rules: QualityRules, members: DataFrame | None = None) -> DataFrame:
    """One row of counters for one source table: row count, missing, duplicate, date, key, SSN and amount checks."""
    src = rules.source_columns
    if rules.check_member_key and members is None:
        raise ValueError("the member-key check needs the roster")
    zero = F.lit(0).cast("bigint")
    missing = sum((F.count_if(_missing(c)) for c in rules.required), zero)
    dates = sum((F.count_if(_invalid_date(c)) for c in rules.date_columns), zero)
    ssns = F.count_if(~is_valid_ssn(rules.ssn_column)) if rules.ssn_column else zero
    amounts = F.count_if(~is_valid_number(rules.amount_column)) if rules.amount_column else zero
    row = row_digest(src)
    counts = df.agg(
        F.count("*").alias("row_count"),
        missing.cast("bigint").alias("missing_values"),
        (F.count("*") - F.count_distinct(row)).alias("duplicate_rows"),
        dates.cast("bigint").alias("invalid_dates"),
        zero.alias("unmatched_member_ids"),
        ssns.cast("bigint").alias("invalid_ssns"),
        amounts.cast("bigint").alias("null_paid_amounts"),
    )
    if not rules.check_member_key:
        return counts
    unmatched = unmatched_keys(df, members).agg(F.sum("line_count").alias("unmatched_member_ids"))
    return counts.unionByName(unmatched, allowMissingColumns=True).agg(
        *(F.coalesce(F.max(c), zero).alias(c) for c in counts.columns))


def status(issue_count: Column, review_at: int = presets.REVIEW_AT) -> Column:
    return (
        F.when(issue_count == 0, F.lit("Passed"))
        .when(issue_count < review_at, F.lit("Warning"))
        .otherwise(F.lit("Needs Review"))
    )


COUNTERS = ["missing_values", "duplicate_rows", "invalid_dates", "unmatched_member_ids", "invalid_ssns",
            "null_paid_amounts"]


def with_issue_status(df: DataFrame, review_at: int = presets.REVIEW_AT) -> DataFrame:
    issues = sum((F.col(c) for c in COUNTERS[1:]), F.col(COUNTERS[0]))
    with_count = df.withColumn("issue_count", issues.cast("bigint"))
    return with_count.withColumn("status", status(F.col("issue_count"), review_at))


def ingestion_quality_summary(raw: dict[str, DataFrame], rules: dict[str, QualityRules] = PAYER_RULES,
                              file_names: dict[str, str] = presets.QUALITY_FILE_NAMES,
                              review_at: int = presets.REVIEW_AT) -> DataFrame:
    """One row per source table: counters, their sum and a status."""
    rows = None
    for name, r in rules.items():
        p = profile(raw[name], r, raw["members"]).select(F.lit(file_names[name]).alias("file_name"), "*")
        rows = p if rows is None else rows.unionByName(p)
    return with_issue_status(rows, review_at)


# ---- per-check reports -------------------------------------------------------------------

def missing_values_by_column(raw: dict[str, DataFrame], rules: dict[str, QualityRules] = PAYER_RULES) -> DataFrame:
    """Empty cells per required column of each table, one aggregate per table."""
    out = None
    for name, r in rules.items():
        counts = raw[name].agg(*[F.count_if(_missing(c)).alias(c) for c in r.required])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("missing_cells")) for c in r.required
        ])).alias("x")).select(F.lit(name).alias("table_name"), "x.column_name", "x.missing_cells")
        out = stacked if out is None else out.unionByName(stacked)
    return out


def duplicate_rows_by_table(raw: dict[str, DataFrame], rules: dict[str, QualityRules] = PAYER_RULES) -> DataFrame:
    out = None
    for name, r in rules.items():
        row = row_digest(r.source_columns)
        t = raw[name].agg(F.count("*").alias("row_count"), F.count_distinct(row).alias("distinct_rows")).select(
            F.lit(name).alias("table_name"), "row_count", "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"))
        out = t if out is None else out.unionByName(t)
    return out


def invalid_dates_by_column(raw: dict[str, DataFrame], rules: dict[str, QualityRules] = PAYER_RULES) -> DataFrame:
    out = None
    for name, r in rules.items():
        if not r.date_columns:
            continue
        aggs = []
        for c in r.date_columns:
            aggs += [F.count_if(_invalid_date(c)).alias(f"{c}__inv"), F.count_if(is_blank(c)).alias(f"{c}__blank")]
        counts = raw[name].agg(*aggs)
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__inv").cast("bigint").alias("invalid_dates"),
                     F.col(f"{c}__blank").cast("bigint").alias("blank_cells")) for c in r.date_columns
        ])).alias("x")).select(F.lit(name).alias("table_name"), "x.*")
        out = stacked if out is None else out.unionByName(stacked)
    return out


def unmatched_keys_by_table(raw: dict[str, DataFrame], rules: dict[str, QualityRules] = PAYER_RULES) -> DataFrame:
    out = None
    for name, r in rules.items():
        if not r.check_member_key:
            continue
        orphans = raw[name].join(raw["members"].select("member_id"), "member_id", "left_anti")
        t = orphans.agg(F.count("*").alias("unmatched_rows"),
                        F.count_distinct("member_id").alias("unmatched_ids")).select(
            F.lit(name).alias("table_name"), "unmatched_rows", "unmatched_ids")
        out = t if out is None else out.unionByName(t)
    return out


def invalid_ssns(members: DataFrame, column: str = "ssn") -> DataFrame:
    return members.agg(F.count("*").alias("rows_checked"),
                       F.count_if(~is_valid_ssn(column)).alias("invalid_ssns"))


def invalid_numbers(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Blank or non-numeric cells for each ``(table_name, frame, column)``."""
    out = None
    for table, df, c in columns:
        t = df.agg(F.count_if(~is_valid_number(c)).alias("invalid_numbers"),
                   F.count_if(is_blank(c)).alias("blank_cells")).select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "invalid_numbers", "blank_cells")
        out = t if out is None else out.unionByName(t)
    return out


def quality_issue_rows(raw: dict[str, DataFrame], rules: dict[str, QualityRules] = PAYER_RULES) -> DataFrame:
    """Every raw line failing a row-level check, with the ascending list of checks it fails.

    ``duplicate_row`` marks a line equal in all source columns to an earlier line. The
    contents that occur more than once and the member ids that the roster lacks are few
    beside the lines; they are found first, set aside and joined to the lines.
    """
    out = None
    for name, r in rules.items():
        df = raw[name]
        if r.check_member_key:
            unknown = set_aside(unmatched_keys(df, raw["members"]).select(
                F.col("member_id").alias("_unknown_id"), F.lit(True).alias("_unknown")))
            df = df.join(unknown, df["member_id"].eqNullSafe(unknown["_unknown_id"]), "left")
        row = row_digest(r.source_columns)
        df = df.withColumns({"_h1": row["h1"], "_h2": row["h2"]})
        repeated = df.groupBy("_h1", "_h2").agg(F.min("source_line").alias("_first_line"), F.count("*").alias("_n"))
        df = df.join(set_aside(repeated.where("_n > 1").drop("_n")), ["_h1", "_h2"], "left")
        checks = {
            "duplicate_row": F.col("source_line") > F.col("_first_line"),
            "invalid_amount": ~is_valid_number(r.amount_column) if r.amount_column else F.lit(False),
            "invalid_date": _any([_invalid_date(c) for c in r.date_columns]),
            "invalid_ssn": ~is_valid_ssn(r.ssn_column) if r.ssn_column else F.lit(False),
            "missing_value": _any([_missing(c) for c in r.required]),
            "unmatched_member_id": F.col("_unknown") if r.check_member_key else F.lit(False),
        }
        failed = F.filter(F.array(*[F.when(cond, F.lit(k)) for k, cond in sorted(checks.items())]),
                          lambda x: x.isNotNull())
        t = df.select(F.lit(name).alias("table_name"), "source_line", failed.alias("failed_checks")).where(
            F.size("failed_checks") > 0)
        out = t if out is None else out.unionByName(t)
    return out


def _any(conds: list[Column]) -> Column:
    if not conds:
        return F.lit(False)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


# ---- claim-feed monitoring ------------------------------------------------------------------

def duplicate_claims_report(claims: DataFrame) -> DataFrame:
    """Claim ids on two or more lines, with versions, first/last receipt and whether status changed."""
    row = row_digest(SOURCE_TEXT_COLUMNS["pharmacy_claims"])
    return (
        claims.groupBy("claim_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(row).alias("distinct_versions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            (F.min("claim_status") != F.max("claim_status")).alias("status_changed"),
        )
        .where(F.col("line_count") >= 2)
    )


def claims_quality_by_received_day(claims: DataFrame, members: DataFrame,
                                   late_after_days: int = presets.LATE_AFTER_DAYS) -> DataFrame:
    recv = F.to_date("received_at")
    delay = F.datediff(recv, F.try_to_date(F.col("claim_date"), "yyyy-MM-dd"))
    cols = SOURCE_TEXT_COLUMNS["pharmacy_claims"]
    missing = sum((F.count_if(_missing(c)) for c in cols), F.lit(0).cast("bigint"))
    counts = claims.groupBy(recv.alias("received_date")).agg(
        F.count("*").alias("row_count"),
        missing.cast("bigint").alias("missing_values"),
        F.count_if(_invalid_date("claim_date")).alias("invalid_dates"),
        F.lit(0).cast("bigint").alias("unmatched_member_ids"),
        F.count_if(~is_valid_number("paid_amount")).alias("null_paid_amounts"),
        F.count_if(is_valid_date("claim_date") & (delay > late_after_days)).alias("late_lines"),
    )
    unmatched = unmatched_keys(claims, members, [recv.alias("received_date")]).select(
        "received_date", F.col("line_count").alias("unmatched_member_ids"))
    return counts.unionByName(unmatched, allowMissingColumns=True).groupBy("received_date").agg(
        *(F.sum(c).alias(c) for c in counts.columns[1:]))


def late_claims_by_month(claims: DataFrame, late_after_days: int = presets.LATE_AFTER_DAYS) -> DataFrame:
    d = claims.where(is_valid_date("claim_date")).select(
        F.date_format(F.to_date("claim_date", "yyyy-MM-dd"), "yyyy-MM").alias("claim_month"),
        F.datediff(F.to_date("received_at"), F.to_date("claim_date", "yyyy-MM-dd")).alias("delay_days"),
    )
    return d.groupBy("claim_month").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("delay_days") > late_after_days).alias("late_lines"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    ).withColumn("late_share", F.col("late_lines").cast("double") / F.col("line_count").cast("double"))
