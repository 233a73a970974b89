"""Each job against the independent SQL statement of what it returns, run by DuckDB."""

from __future__ import annotations

import pytest

from safemart.plans import jobs
from safemart.plans import reference_sql as R
from tests.conftest import data_dir, duck, duck_rows, rows_of, same_multiset

CASES = {
    "dedup_keep_first": R.DEDUP_KEEP_FIRST_SQL,
    "coerce_and_filter": R.COERCE_AND_FILTER_SQL,
    "join_token_map": R.JOIN_TOKEN_MAP_SQL,
    "join_first_enrollment": R.JOIN_FIRST_ENROLLMENT_SQL,
    "join_member_attributes": R.JOIN_MEMBER_ATTRIBUTES_SQL,
    "members_safe": R.MEMBERS_SAFE_SQL,
    "enrollment_safe": R.ENROLLMENT_SAFE_SQL,
    "pharmacy_claims_safe": R.PHARMACY_CLAIMS_SAFE_SQL,
    "active_members_by_plan": R.ACTIVE_MEMBERS_BY_PLAN_SQL,
    "pbm_spend_by_plan": R.PBM_SPEND_BY_PLAN_SQL,
    "rx_spend_by_age_group": R.RX_SPEND_BY_AGE_GROUP_SQL,
    "claims_trend_by_month": R.CLAIMS_TREND_BY_MONTH_SQL,
    "high_risk_members_by_plan": R.HIGH_RISK_MEMBERS_BY_PLAN_SQL,
    "executive_metrics": R.EXECUTIVE_METRICS_SQL,
    "headline_rows": R.HEADLINE_ROWS_SQL,
    "spend_by_plan_and_month": R.SPEND_BY_PLAN_AND_MONTH_SQL,
    "spend_by_drug_class_and_month": R.SPEND_BY_DRUG_CLASS_AND_MONTH_SQL,
    "claim_status_mix_by_month": R.CLAIM_STATUS_MIX_BY_MONTH_SQL,
    "member_spend_profile": R.MEMBER_SPEND_PROFILE_SQL,
    "top_spending_members": R.TOP_SPENDING_MEMBERS_SQL,
    "member_months_by_plan": R.MEMBER_MONTHS_BY_PLAN_SQL,
    "pmpm_by_plan_month": R.PMPM_BY_PLAN_MONTH_SQL,
    "chronic_condition_prevalence_by_plan": R.CHRONIC_CONDITION_PREVALENCE_BY_PLAN_SQL,
    "tokenize_ids": R.TOKENIZE_IDS_SQL,
    "mask_names": R.MASK_NAMES_SQL,
    "mask_emails": R.MASK_EMAILS_SQL,
    "mask_phones": R.MASK_PHONES_SQL,
    "apply_policy": R.APPLY_POLICY_SQL,
    "phi_pii_classification": R.PHI_PII_CLASSIFICATION_SQL,
    "token_collision_check": R.TOKEN_COLLISION_CHECK_SQL,
    "k_anonymity_report": R.K_ANONYMITY_REPORT_SQL,
    "small_cell_suppression": R.SMALL_CELL_SUPPRESSION_SQL,
    "reidentification_scan": R.REIDENTIFICATION_SCAN_SQL,
    "dq_missing_values": R.DQ_MISSING_VALUES_SQL,
    "dq_duplicate_rows": R.DQ_DUPLICATE_ROWS_SQL,
    "dq_invalid_dates": R.DQ_INVALID_DATES_SQL,
    "dq_unmatched_keys": R.DQ_UNMATCHED_KEYS_SQL,
    "dq_invalid_ssns": R.DQ_INVALID_SSNS_SQL,
    "dq_invalid_numbers": R.DQ_INVALID_NUMBERS_SQL,
    "quality_issue_rows": R.QUALITY_ISSUE_ROWS_SQL,
    "ingestion_quality_summary": R.INGESTION_QUALITY_SUMMARY_SQL,
    "duplicate_claims_report": R.DUPLICATE_CLAIMS_REPORT_SQL,
    "claims_quality_by_received_day": R.CLAIMS_QUALITY_BY_RECEIVED_DAY_SQL,
    "late_claims_by_month": R.LATE_CLAIMS_BY_MONTH_SQL,
    "route_questions": R.ROUTE_QUESTIONS_SQL,
    "audit_events": R.AUDIT_EVENTS_SQL,
    "audit_recent": R.AUDIT_RECENT_SQL,
    "blocked_questions_by_role_day": R.BLOCKED_QUESTIONS_BY_ROLE_DAY_SQL,
    "question_intent_mix_by_day": R.QUESTION_INTENT_MIX_BY_DAY_SQL,
    "scan_raw_sources": R.SCAN_RAW_SOURCES_SQL,
    "scan_published": R.SCAN_PUBLISHED_SQL,
    "sink_table": R.SINK_TABLE_SQL,
    "sink_table_csv": R.SINK_TABLE_SQL,
    "enrollment_span_overlaps": R.ENROLLMENT_SPAN_OVERLAPS_SQL,
    "claims_restatement_by_month": R.CLAIMS_RESTATEMENT_BY_MONTH_SQL,
    "pbm_spend_by_plan_current_versions": R.PBM_SPEND_BY_PLAN_CURRENT_VERSIONS_SQL,
    "answer_questions": R.ANSWER_QUESTIONS_SQL,
    "governed_refresh": R.GOVERNED_REFRESH_SQL,
    "answer_from_published_marts": R.ANSWER_FROM_PUBLISHED_MARTS_SQL,
    "audit_live_log": R.AUDIT_LIVE_LOG_SQL,
    "claim_reversal_matching": R.CLAIM_REVERSAL_MATCHING_SQL,
    "claims_completion_forecast": R.CLAIMS_COMPLETION_FORECAST_SQL,
    "enrollment_movement_by_plan_month": R.ENROLLMENT_MOVEMENT_BY_PLAN_MONTH_SQL,
    "marts_disclosure_check": R.MARTS_DISCLOSURE_CHECK_SQL,
    "marts_incremental_refresh": R.MARTS_INCREMENTAL_REFRESH_SQL,
    "claim_coverage_check": R.CLAIM_COVERAGE_CHECK_SQL,
    "members_served_by_load": R.MEMBERS_SERVED_BY_LOAD_SQL,
    "treatment_continuity_by_drug_class": R.TREATMENT_CONTINUITY_BY_DRUG_CLASS_SQL,
    "drug_class_combinations": R.DRUG_CLASS_COMBINATIONS_SQL,
    "plan_retention_curves": R.PLAN_RETENTION_CURVES_SQL,
    "claims_reconciliation": R.CLAIMS_RECONCILIATION_SQL,
    "spend_change_drivers": R.SPEND_CHANGE_DRIVERS_SQL,
    "unusual_claim_loads": R.UNUSUAL_CLAIM_LOADS_SQL,
    "enrollment_span_overlaps_blank_ids": R.ENROLLMENT_SPAN_OVERLAPS_BLANK_IDS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale) if scale != "odd" else data_dir("odd")
    got = rows_of(getattr(jobs, name)(spark, folder))
    want = duck_rows(duck(folder), CASES[name])
    assert len(got) == len(want)
    assert same_multiset(got, want)


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_identity_clusters_match_reference_sql(spark, scale):
    folder = data_dir(scale)
    got = rows_of(jobs.member_identity_clusters(spark, folder))
    want = duck_rows(duck(folder), R.MEMBER_IDENTITY_CLUSTERS_SQL)
    assert len(got) > 0
    assert same_multiset(got, want)
