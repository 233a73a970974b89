"""Declared schemas of the raw payer extracts and of every published table.

Schemas are declared once and enforced at the boundary: a reader fails early,
naming every missing table and column, instead of meeting a typo mid-job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)
RISK = T.DecimalType(18, 9)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Source text columns of each raw extract, in order (source_line/received_at excluded).
MEMBER_COLUMNS = [
    "member_id", "member_name", "email", "phone", "ssn",
    "age_group", "county", "state", "risk_score", "chronic_condition",
]
ENROLLMENT_COLUMNS = [
    "enrollment_id", "member_id", "plan_id", "plan_name", "plan_type",
    "status", "effective_date", "termination_date",
]
CLAIM_COLUMNS = [
    "claim_id", "member_id", "drug_class", "pharmacy_name",
    "claim_date", "paid_amount", "claim_status",
]

RAW_SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(*[(c, S) for c in MEMBER_COLUMNS], ("source_line", L)),
    "enrollment": _schema(*[(c, S) for c in ENROLLMENT_COLUMNS], ("source_line", L)),
    "pharmacy_claims": _schema(*[(c, S) for c in CLAIM_COLUMNS], ("received_at", TS), ("source_line", L)),
    "claim_reversals": _schema(
        ("reversal_id", L), ("claim_id", S), ("reversed_amount", S), ("reason", S), ("reversed_at", TS),
    ),
    "questions": _schema(("question_id", L), ("asked_at", TS), ("user_role", S), ("question", S)),
    "audit_log": _schema(
        ("event_time", TS), ("user_role", S), ("question_or_action", S), ("allowed_or_blocked", S),
        ("reason", S), ("tables_accessed", S), ("privacy_status", S),
    ),
    "column_policy": _schema(
        ("column_name", S), ("data_type", S), ("risk_level", S), ("action", S), ("rationale", S),
    ),
}

# Text columns that carry source values (null is read as "" in these).
SOURCE_TEXT_COLUMNS: dict[str, list[str]] = {
    "members": MEMBER_COLUMNS,
    "enrollment": ENROLLMENT_COLUMNS,
    "pharmacy_claims": CLAIM_COLUMNS,
}

# Columns that must be filled in each source (used by the missing-value check).
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "members": MEMBER_COLUMNS,
    "enrollment": [c for c in ENROLLMENT_COLUMNS if c != "termination_date"],
    "pharmacy_claims": CLAIM_COLUMNS,
}

PUBLISHED_SCHEMAS: dict[str, T.StructType] = {
    "members_safe": _schema(
        ("member_token", S), ("age_group", S), ("county", S), ("state", S),
        ("risk_score", RISK), ("chronic_condition_flag", B),
    ),
    "enrollment_safe": _schema(
        ("enrollment_id", S), ("member_token", S), ("plan_id", S), ("plan_name", S), ("plan_type", S),
        ("status", S), ("effective_date", DATE), ("termination_date", DATE),
    ),
    "pharmacy_claims_safe": _schema(
        ("claim_id", S), ("member_token", S), ("drug_class_category", S), ("claim_month", S),
        ("paid_amount", MONEY), ("claim_status", S),
    ),
    "active_members_by_plan": _schema(("rank", I), ("plan_name", S), ("plan_type", S), ("active_members", L)),
    "pbm_spend_by_plan": _schema(
        ("rank", I), ("plan_name", S), ("plan_type", S), ("total_pbm_spend", MONEY_SUM), ("claim_count", L),
    ),
    "rx_spend_by_age_group": _schema(
        ("rank", I), ("age_group", S), ("avg_rx_spend", D), ("total_rx_spend", MONEY_SUM), ("claim_count", L),
    ),
    "claims_trend_by_month": _schema(
        ("rank", I), ("claim_month", S), ("total_pbm_spend", MONEY_SUM), ("claim_count", L),
    ),
    "high_risk_members_by_plan": _schema(
        ("rank", I), ("plan_name", S), ("high_risk_members", L), ("avg_risk_score", D),
    ),
    "executive_metrics": _schema(
        ("month", S), ("total_members", L), ("active_members", L), ("total_pbm_spend", MONEY_SUM),
        ("avg_risk_score", D), ("high_risk_members", L), ("claims_count", L), ("blocked_query_count", L),
        ("data_quality_issue_count", L), ("compliance_score", I),
    ),
    "ingestion_quality_summary": _schema(
        ("file_name", S), ("row_count", L), ("missing_values", L), ("duplicate_rows", L), ("invalid_dates", L),
        ("unmatched_member_ids", L), ("invalid_ssns", L), ("null_paid_amounts", L), ("issue_count", L),
        ("status", S),
    ),
    "phi_pii_classification": _schema(
        ("table_name", S), ("column_name", S), ("data_type", S), ("risk_level", S), ("action", S),
        ("rationale", S),
    ),
    "quality_issue_rows": T.StructType([
        T.StructField("table_name", S), T.StructField("source_line", L),
        T.StructField("failed_checks", T.ArrayType(S, True)),
    ]),
    "audit_log": RAW_SCHEMAS["audit_log"],
}

MARTS = [
    "active_members_by_plan",
    "pbm_spend_by_plan",
    "rx_spend_by_age_group",
    "claims_trend_by_month",
    "high_risk_members_by_plan",
    "executive_metrics",
]


def cast_to(df, schema: T.StructType):
    """Select the schema's columns from ``df`` in order, cast to the declared types."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
