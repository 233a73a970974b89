"""Payer preset: the constants and rules of the health-plan job, in one place.

Operators take these as arguments; the jobs pass the preset. Replace any of them
to run the same operators under other rules.
"""

from __future__ import annotations

# Members at or above this risk score count as high risk (inclusive).
HIGH_RISK_THRESHOLD = "0.72"
# Enrollment status text that marks an active span (compared exactly).
ACTIVE_STATUS = "Active"
# chronic_condition text that means "no condition" (compared exactly).
NO_CONDITION = "None"
# Claim status text of a paid claim (compared exactly).
PAID_STATUS = "Paid"
# Quality status: 0 issues pass, fewer than this many warn, more need review.
REVIEW_AT = 80
# Compliance score shown on the KPI row: a fixed figure, not measured.
COMPLIANCE_SCORE = 91
# Minimum group size for published cells (k-anonymity and small-cell suppression).
MIN_CELL_SIZE = 11
# Days after the claim date beyond which a received line counts as late.
LATE_AFTER_DAYS = 14
# Calendar months covered by the member-month denominator.
MEMBER_MONTHS_FROM = "2025-01"
MEMBER_MONTHS_TO = "2026-06"

# Names under which the raw extracts are reported in the quality summary.
QUALITY_FILE_NAMES = {
    "members": "members.csv",
    "enrollment": "enrollment.csv",
    "pharmacy_claims": "pharmacy_claims.csv",
}

# Marts that questions may be answered from, in this order.
ALLOWED_TABLES = [
    "executive_metrics",
    "active_members_by_plan",
    "pbm_spend_by_plan",
    "rx_spend_by_age_group",
    "claims_trend_by_month",
]

# Question screening: lower-cased substrings that block a question outright.
BLOCKED_TERMS = [
    "ssn", "social security", "member name", "member names", "name with", "names with",
    "email", "phone", "address", "dob", "date of birth", "individual", "member m",
    "raw claim", "claim for member", "diabetes members", "members with diabetes", "show me member",
]

# Routing after screening: (all of, any of, intent); the first rule that matches wins.
ROUTING_RULES = [
    ([], ["age"], "rx_spend_by_age_group"),
    ([], ["active", "enrolled", "enrollment"], "active_members_by_plan"),
    (["highest"], ["pbm", "pharmacy", "spend"], "pbm_spend_by_plan"),
    ([], ["pbm", "pharmacy", "spend"], "rx_spend_by_age_group"),
    ([], ["trend", "month", "claims"], "claims_trend_by_month"),
]
DEFAULT_INTENT = "executive_summary"
BLOCKED_INTENT = "blocked"

# Lineage reported with each answer, per intent.
TABLES_USED = {
    "blocked": "None",
    "active_members_by_plan": "enrollment_safe",
    "pbm_spend_by_plan": "pharmacy_claims_safe,enrollment_safe",
    "rx_spend_by_age_group": "pharmacy_claims_safe,members_safe",
    "claims_trend_by_month": "pharmacy_claims_safe",
    "executive_summary": "executive_metrics",
}

# Fixed texts of responses and audit rows.
BLOCKED_ANSWER = (
    "This request was refused: it asks for identifying or member-level information. "
    "Ask for a grouped figure instead, such as spend by plan or by month."
)
NO_SQL = "No SQL executed."
BLOCKED_REASON = "Unsafe query terms detected."
BLOCKED_PRIVACY = "Blocked: potential PHI/PII/member-level request"
ALLOWED_REASON = "Mapped to predefined safe aggregate query."
ALLOWED_PRIVACY = "Allowed: aggregate-only executive-safe data"
AGGREGATE_NOTICE = " Only aggregate figures were used; no member-level data was read."
CONFIDENCE = "High"

# The two events every refresh run adds to the audit log.
RUN_EVENTS = [
    ("System", "Pipeline refresh: raw extracts profiled, de-identified and published"),
    ("Compliance Officer", "Privacy controls applied: identifiers tokenized, direct identifiers removed"),
]
RUN_EVENT_REASON = "Scheduled governed refresh."
RUN_EVENT_PRIVACY = "Safe tables and aggregate marts only"
RUN_EVENT_TABLES = ",".join(
    ["members_safe", "enrollment_safe", "pharmacy_claims_safe"] + ALLOWED_TABLES + ["high_risk_members_by_plan"]
)
