"""Jobs: each reads the source extracts in ``source_dir`` and returns one result frame.

Every job takes ``(spark, source_dir)``. Tokens use the session's configured salt
(``safemart.token.salt``). Jobs that publish write into a fresh run folder inside
the session's shared work folder and return what was read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safemart import presets, session
from safemart.functions import mask_email, mask_name, mask_phone, tokenize
from safemart.operators import clean, marts, quality, safe_tables
from safemart.operators import insights, privacy
from safemart.sources import open_sources, read_published, read_sources, write_table
from safemart.streaming import day_batches

PAYER = ["members", "enrollment", "pharmacy_claims"]


def _raw(spark: SparkSession, source_dir: str, tables=PAYER, fill_blanks: bool = True) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, tables, fill_blanks=fill_blanks)


def _safe(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return safe_tables.safe_tables(_raw(spark, source_dir), session.salt(spark))


def _publish_and_read(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    folder = session.new_run_dir(spark, name)
    write_table(df, folder, name, partition_by=partition_by)
    return read_published(spark, folder, name)


def _marts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    raw = _raw(spark, source_dir)
    safe = safe_tables.safe_tables(raw, session.salt(spark))
    return marts.marts(safe, quality.ingestion_quality_summary(raw))


# ---- cleaning and joins ----------------------------------------------------------------------

def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """First roster line per exact member id, in extract order."""
    return clean.keep_first(_raw(spark, source_dir, ["members"])["members"], ["member_id"], "source_line")


def coerce_and_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim lines with a valid date and amount, both parsed."""
    claims = _raw(spark, source_dir, ["pharmacy_claims"])["pharmacy_claims"]
    rules = [clean.Coercion("claim_date", "date", "drop"), clean.Coercion("paid_amount", "decimal", "drop")]
    return clean.coerce(claims, rules).select("source_line", "claim_id", "claim_date", "paid_amount")


def join_token_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment lines of known members with the raw id swapped for its token."""
    raw = _raw(spark, source_dir, ["members", "enrollment"])
    known = clean.keep_matched(raw["enrollment"], raw["members"], "member_id")
    token = tokenize("member_id", session.salt(spark)).alias("member_token")
    return known.select("source_line", "enrollment_id", token)


def join_first_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each safe claim with the plan of its member's first surviving enrollment."""
    s = _safe(spark, source_dir)
    return marts.claims_with_first_plan(s["pharmacy_claims_safe"], s["enrollment_safe"]).select(
        "source_line", "claim_id", "member_token", "plan_id", "plan_name", "plan_type")


def join_member_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each safe claim with its member's age group and risk score."""
    s = _safe(spark, source_dir)
    return marts.claims_with_member_attributes(s["pharmacy_claims_safe"], s["members_safe"]).select(
        "source_line", "claim_id", "member_token", "age_group", "risk_score")


# ---- safe tables -------------------------------------------------------------------------------

def members_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the de-identified roster: first line per exact id, tokenized, risk parsed, condition as a flag."""
    s = _safe(spark, source_dir)
    return _publish_and_read(spark, safe_tables.publishable(s["members_safe"], "members_safe"), "members_safe")


def enrollment_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish enrollment spans of known members with parsed dates; spans without a valid start are dropped."""
    s = _safe(spark, source_dir)
    return _publish_and_read(spark, safe_tables.publishable(s["enrollment_safe"], "enrollment_safe"),
                             "enrollment_safe")


def pharmacy_claims_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish claim lines of known members with a valid date and amount, by month, pharmacy dropped."""
    s = _safe(spark, source_dir)
    return _publish_and_read(spark, safe_tables.publishable(s["pharmacy_claims_safe"], "pharmacy_claims_safe"),
                             "pharmacy_claims_safe", partition_by=["claim_month"])


# ---- marts -----------------------------------------------------------------------------------

def _mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return _publish_and_read(spark, _marts(spark, source_dir)[name], name)


def active_members_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish distinct active members per plan name and type, ranked."""
    return _mart(spark, source_dir, "active_members_by_plan")


def pbm_spend_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish spend and claim count per plan, claims attributed to each member's first enrollment."""
    return _mart(spark, source_dir, "pbm_spend_by_plan")


def rx_spend_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish mean, total and count of claims per member age group."""
    return _mart(spark, source_dir, "rx_spend_by_age_group")


def claims_trend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish spend and claim count per claim month."""
    return _mart(spark, source_dir, "claims_trend_by_month")


def high_risk_members_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish high-risk enrollment rows and mean risk per plan name."""
    return _mart(spark, source_dir, "high_risk_members_by_plan")


def executive_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the one-row KPI table over the safe tables and the quality profile."""
    return _mart(spark, source_dir, "executive_metrics")


def headline_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The row each mart's answers are made from."""
    from safemart.plans.refresh import publish_safe_and_marts

    folder = session.new_run_dir(spark, "headline_rows")
    return insights.headline_rows(publish_safe_and_marts(spark, _raw(spark, source_dir), folder, session.salt(spark)))


def spend_by_plan_and_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend and claim count per plan and claim month (first-enrollment attribution)."""
    s = _safe(spark, source_dir)
    return marts.spend_by_plan_and_month(s["pharmacy_claims_safe"], s["enrollment_safe"])


def spend_by_drug_class_and_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend, claims and distinct members per drug class and month: drug class only in aggregate."""
    return marts.spend_by_drug_class_and_month(_safe(spark, source_dir)["pharmacy_claims_safe"])


def claim_status_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims and paid amount per month and claim status, with each status's share of the month."""
    return marts.claim_status_mix_by_month(_safe(spark, source_dir)["pharmacy_claims_safe"])


def member_spend_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-token claim count, spend, first and last month, drug classes and paid claims."""
    return marts.member_spend_profile(_safe(spark, source_dir)["pharmacy_claims_safe"])


def top_spending_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 tokens with the highest exact spend."""
    return marts.top_spending_members(_safe(spark, source_dir)["pharmacy_claims_safe"], k=100)


def member_months_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct covered members per plan and calendar month, the denominator of per-member cost."""
    return marts.member_months_by_plan(_safe(spark, source_dir)["enrollment_safe"])


def pmpm_by_plan_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pharmacy cost per member per month for each plan and month."""
    s = _safe(spark, source_dir)
    spend = marts.spend_by_plan_and_month(s["pharmacy_claims_safe"], s["enrollment_safe"])
    return marts.pmpm_by_plan_month(spend, marts.member_months_by_plan(s["enrollment_safe"]))


def chronic_condition_prevalence_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of active members with a chronic condition, per plan."""
    s = _safe(spark, source_dir)
    return marts.chronic_condition_prevalence_by_plan(s["enrollment_safe"], s["members_safe"])


def enrollment_movement_by_plan_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each plan's members per month against the month before: new, switched in or out, left."""
    return marts.enrollment_movement_by_plan_month(_safe(spark, source_dir)["enrollment_safe"])


def claims_completion_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated full cost of each claim month as of March 2026, beside what came in the end."""
    from safemart.operators.completion import completion_forecast

    raw = _raw(spark, source_dir, ["members", "pharmacy_claims"])
    lines = safe_tables.claims_with_parsed_fields(raw["pharmacy_claims"], raw["members"], session.salt(spark))
    return completion_forecast(lines, "2026-03")


def claim_reversal_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match reversal notices to claim lines; those without a clean match also go to a table of their own."""
    from safemart.operators.reversals import match_reversals

    raw = read_sources(spark, source_dir, ["claim_reversals", "pharmacy_claims"], fill_blanks=False)
    folder = session.new_run_dir(spark, "claim_reversal_matching")
    write_table(match_reversals(raw["claim_reversals"], raw["pharmacy_claims"]), folder, "reversals")
    matched = read_published(spark, folder, "reversals")
    write_table(matched.where("outcome != 'Matched'"), folder, "reversals_to_review")
    return matched


def claim_coverage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The plan in force on the date of each claim; claims without cover also go to a table of their own."""
    from safemart.operators.coverage import plans_on_claim_dates

    raw = _raw(spark, source_dir)
    salt = session.salt(spark)
    lines = safe_tables.claims_with_parsed_fields(raw["pharmacy_claims"], raw["members"], salt)
    lines = lines.select("source_line", "claim_id", "member_token", "claim_month", "paid_amount", "claim_date")
    checked = plans_on_claim_dates(lines, safe_tables.enrollment_safe(raw["enrollment"], raw["members"], salt)).select(
        "source_line", "claim_id", "member_token", "claim_month", "paid_amount", "plan_id", "plans_in_force")
    folder = session.new_run_dir(spark, "claim_coverage_check")
    write_table(checked, folder, "claim_coverage")
    covered = read_published(spark, folder, "claim_coverage")
    write_table(covered.where("plans_in_force = 0"), folder, "claims_without_cover")
    return covered


def claims_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish what became of every received claim line and its money; fail if the marts' totals differ."""
    from safemart.operators import finance

    raw, salt = _raw(spark, source_dir), session.salt(spark)
    safe = safe_tables.safe_tables(raw, salt)
    claims = clean.set_aside(safe["pharmacy_claims_safe"].select("member_token", "claim_month", "paid_amount"))
    enrollment = clean.set_aside(safe["enrollment_safe"].select("member_token", "source_line", "plan_id", "plan_name", "plan_type"))
    outcomes = finance.claim_outcomes(raw["pharmacy_claims"], raw["members"], enrollment, salt)
    published = [_publish_and_read(spark, table, name) for name, table in {
        "claims_reconciliation": outcomes,
        "pbm_spend_by_plan": marts.pbm_spend_by_plan(claims, enrollment),
        "claims_trend_by_month": marts.claims_trend_by_month(claims),
    }.items()]
    finance.require_mart_totals(*published)
    return published[0]


def spend_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why spend per drug class changed from the first half of 2025 to that of 2026."""
    from safemart.operators import finance

    s = _safe(spark, source_dir)
    return finance.spend_change_drivers(s["pharmacy_claims_safe"], s["enrollment_safe"],
                                        ("2025-01", "2025-06"), ("2026-01", "2026-06"))


def _parsed_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir, ["members", "pharmacy_claims"])
    return safe_tables.claims_with_parsed_fields(raw["pharmacy_claims"], raw["members"], session.salt(spark))


def treatment_continuity_by_drug_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long members stay on a treatment and how often they restart, by drug class and starting month."""
    from safemart.operators.continuity import treatment_continuity

    return treatment_continuity(_parsed_claims(spark, source_dir))


def drug_class_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drug classes that at least 11 members and a fifth of all use together."""
    from safemart.operators import combinations

    return combinations.drug_class_combinations(_parsed_claims(spark, source_dir))


def plan_retention_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each plan's enrollments that last longer than each number of months, as of the end of June 2026."""
    from safemart.operators.continuity import retention_curves

    raw = _raw(spark, source_dir, ["members", "enrollment"])
    return retention_curves(safe_tables.enrollment_safe(raw["enrollment"], raw["members"], session.salt(spark)), "2026-06-30")


# ---- privacy -----------------------------------------------------------------------------------

def tokenize_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salted token of each roster line's member id."""
    m = _raw(spark, source_dir, ["members"], fill_blanks=False)["members"]
    return m.select("source_line", tokenize("member_id", session.salt(spark), 12).alias("member_token"))


def mask_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initials of each roster line's first and last name words."""
    m = _raw(spark, source_dir, ["members"], fill_blanks=False)["members"]
    return m.select("source_line", mask_name("member_name").alias("masked_name"))


def mask_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each roster email with its local part hidden."""
    m = _raw(spark, source_dir, ["members"], fill_blanks=False)["members"]
    return m.select("source_line", mask_email("email").alias("masked_email"))


def mask_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each roster phone reduced to its last four digits."""
    m = _raw(spark, source_dir, ["members"], fill_blanks=False)["members"]
    return m.select("source_line", mask_phone("phone").alias("masked_phone"))


def apply_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """A masked roster view built from the column policy."""
    raw = read_sources(spark, source_dir, ["members", "column_policy"], fill_blanks=False)
    policy = privacy.load_policy(raw["column_policy"], raw["members"].columns)
    return privacy.apply_policy(raw["members"], policy, session.salt(spark), key_columns=["source_line"])


def phi_pii_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the policy class of every raw column, uncovered columns as Unclassified."""
    policy = read_sources(spark, source_dir, ["column_policy"])["column_policy"]
    tables = open_sources(spark, source_dir, PAYER)
    return _publish_and_read(spark, privacy.classify_columns(spark, tables, policy),
                             "phi_pii_classification")


def token_collision_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens shared by two or more distinct raw ids."""
    raw = _raw(spark, source_dir)
    return privacy.token_collisions([raw[t] for t in PAYER], session.salt(spark), 12)


def k_anonymity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quasi-identifier combinations of the safe roster held by fewer than 11 members."""
    m = _safe(spark, source_dir)["members_safe"]
    return privacy.k_anonymity_report(m, ["age_group", "county", "state"], presets.MIN_CELL_SIZE)


def small_cell_suppression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend by county and age group, cells under 11 members suppressed."""
    s = _safe(spark, source_dir)
    joined = marts.claims_with_member_attributes(s["pharmacy_claims_safe"], s["members_safe"])
    return privacy.small_cell_suppression(joined, ["county", "age_group"], presets.MIN_CELL_SIZE)


def protected_spend_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish spend by county and age group with totals from which no hidden figure can be worked out."""
    from safemart.operators.protection import protected_report

    session.ensure_checkpoint_dir(spark)
    s = _safe(spark, source_dir)
    joined = marts.claims_with_member_attributes(s["pharmacy_claims_safe"], s["members_safe"])
    report = protected_report(joined, "county", "age_group", presets.MIN_CELL_SIZE)
    return _publish_and_read(spark, report, "protected_spend_report")


def private_spend_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five requests for noisy members and spend by age group, on a new budget that covers four."""
    from safemart.plans import private_release

    folder = session.new_run_dir(spark, "private_spend_release")
    budget = private_release.PrivacyBudget(spark, f"{folder}/budget", 2.0)
    s = _safe(spark, source_dir)
    return private_release.release(s["members_safe"], s["pharmacy_claims_safe"], budget, 5, folder)


def marts_disclosure_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart rows that rest on fewer than 11 members."""
    from safemart.plans.refresh import publish_safe

    folder = session.new_run_dir(spark, "marts_disclosure_check")
    return privacy.disclosure_check(publish_safe(spark, _raw(spark, source_dir), folder, session.salt(spark)))


def reidentification_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells of the safe tables that equal a raw identifier value (none when correct)."""
    raw = _raw(spark, source_dir)
    s = safe_tables.safe_tables(raw, session.salt(spark))
    published = {n: safe_tables.publishable(df, n) for n, df in s.items()}
    ids = privacy.identifier_values(raw["members"], ["member_id", "email", "phone", "ssn"])
    return privacy.reidentification_scan(published, ids)


# ---- quality -----------------------------------------------------------------------------------

def dq_missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty cells per required column of each raw table."""
    return quality.missing_values_by_column(_raw(spark, source_dir))


def dq_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, distinct rows and surplus copies per raw table."""
    return quality.duplicate_rows_by_table(_raw(spark, source_dir))


def dq_invalid_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present but invalid, and blank, cells per raw date column."""
    return quality.invalid_dates_by_column(_raw(spark, source_dir, ["enrollment", "pharmacy_claims"]),
                                           {k: v for k, v in quality.PAYER_RULES.items() if k != "members"})


def dq_unmatched_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows and distinct ids with no roster match, per child table."""
    return quality.unmatched_keys_by_table(_raw(spark, source_dir))


def dq_invalid_ssns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster lines whose SSN is not shaped 3-2-4 digits."""
    return quality.invalid_ssns(_raw(spark, source_dir, ["members"], fill_blanks=False)["members"])


def dq_invalid_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blank or non-numeric amounts and risk scores."""
    raw = _raw(spark, source_dir, ["members", "pharmacy_claims"], fill_blanks=False)
    return quality.invalid_numbers([("pharmacy_claims", raw["pharmacy_claims"], "paid_amount"),
                                    ("members", raw["members"], "risk_score")])


def quality_issue_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every raw line that fails a row-level check, with the checks it fails."""
    return _publish_and_read(spark, quality.quality_issue_rows(_raw(spark, source_dir)), "quality_issue_rows")


def ingestion_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish one row of quality counters and a status per raw table."""
    return _publish_and_read(spark, quality.ingestion_quality_summary(_raw(spark, source_dir)),
                             "ingestion_quality_summary")


def duplicate_claims_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim ids on two or more lines, with versions, receipt span and status change."""
    return quality.duplicate_claims_report(_raw(spark, source_dir, ["pharmacy_claims"])["pharmacy_claims"])


def claims_quality_by_received_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counters of claim lines per received day."""
    raw = _raw(spark, source_dir, ["members", "pharmacy_claims"])
    return quality.claims_quality_by_received_day(raw["pharmacy_claims"], raw["members"])


def unusual_claim_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily quality counters far from what the same weekday brought in the eight weeks before."""
    from safemart.operators.load_alerts import unusual_loads

    return unusual_loads(claims_quality_by_received_day(spark, source_dir))


def late_claims_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival delay of claim lines per claim month."""
    return quality.late_claims_by_month(_raw(spark, source_dir, ["pharmacy_claims"])["pharmacy_claims"])


# ---- questions and audit --------------------------------------------------------------------------

def _questions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_sources(spark, source_dir, ["questions"], fill_blanks=False)["questions"]


def route_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each logged question with its screening and routing intent."""
    return insights.route_questions(_questions(spark, source_dir))


def audit_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows for the question log, appended to a copy of the audit history."""
    from safemart.sources import append_audit

    events = insights.question_audit_events(_questions(spark, source_dir))
    log = session.new_run_dir(spark, "audit_log")
    history = read_sources(spark, source_dir, ["audit_log"], fill_blanks=False)["audit_log"]
    append_audit(history, log, "history")
    path = append_audit(events, log, "questions")
    return spark.read.parquet(path)


def audit_recent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit log newest first, numbered."""
    session.ensure_checkpoint_dir(spark)
    log = read_sources(spark, source_dir, ["audit_log"], fill_blanks=False)["audit_log"]
    return insights.audit_recent(log)


def blocked_questions_by_role_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allowed and blocked audit events per day and role."""
    log = read_sources(spark, source_dir, ["audit_log"], fill_blanks=False)["audit_log"]
    return insights.blocked_questions_by_role_day(log)


def question_intent_mix_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct requests per day and routed intent."""
    return insights.question_intent_mix_by_day(_questions(spark, source_dir))


def answer_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the marts, answer the question log from the published marts only, audit every question."""
    from safemart.plans.refresh import publish_safe_and_marts
    from safemart.sources import append_audit

    run = session.new_run_dir(spark, "answers")
    published = publish_safe_and_marts(spark, _raw(spark, source_dir), run + "/published", session.salt(spark))
    answers = insights.answer_table(spark, published)
    responses = insights.answer_questions(_questions(spark, source_dir), answers)
    write_table(responses, run, "responses")
    out = spark.read.parquet(run + "/responses")
    append_audit(insights.audit_events(out), run + "/audit_log", "questions")
    return out.select(*insights.ANSWER_COLUMNS)


def answer_from_published_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the marts, then answer the question log in a run that reads nothing but them."""
    from safemart.plans.answers import answer_batch
    from safemart.plans.refresh import publish_safe_and_marts

    run = session.new_run_dir(spark, "published_answers")
    publish_safe_and_marts(spark, _raw(spark, source_dir), run + "/published", session.salt(spark))
    answers = answer_batch(_questions(spark, source_dir), run + "/published", run, run + "/audit_log", "questions")
    return answers.select("question_id", "asked_at", "user_role", "intent", "allowed", "tables_used", "label", "value", "answer")


def audit_live_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit each month's questions in a run of its own, then show the stored log newest first."""
    from safemart.sources import append_audit, read_audit_log

    session.ensure_checkpoint_dir(spark)
    log = session.new_run_dir(spark, "audit_live_log")
    append_audit(read_sources(spark, source_dir, ["audit_log"], fill_blanks=False)["audit_log"], log, "history")
    month = F.coalesce(F.date_format("asked_at", "yyyy-MM"), F.lit("undated"))
    questions = _questions(spark, source_dir).withColumn("month", month)
    for row in questions.select("month").distinct().orderBy("month").collect():
        events = insights.question_audit_events(questions.where(F.col("month") == row.month))
        append_audit(events, log, f"questions-{row.month}")
    return insights.audit_recent(read_audit_log(spark, log))


# ---- sources and sinks --------------------------------------------------------------------------

def scan_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw claim extract with its declared schema, after checking all three sources."""
    return _raw(spark, source_dir)["pharmacy_claims"]


def scan_published(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the monthly trend, then read it back by name with its declared types."""
    folder = session.new_run_dir(spark, "published")
    write_table(_marts(spark, source_dir)["claims_trend_by_month"], folder, "claims_trend_by_month")
    return read_published(spark, folder, "claims_trend_by_month").select(
        "claim_month", "total_pbm_spend", "claim_count")


def sink_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the safe claims table twice (the second write replaces the first) and read it back."""
    df = safe_tables.publishable(_safe(spark, source_dir)["pharmacy_claims_safe"], "pharmacy_claims_safe")
    folder = session.new_run_dir(spark, "sink")
    write_table(df, folder, "pharmacy_claims_safe")
    write_table(df, folder, "pharmacy_claims_safe")
    return read_published(spark, folder, "pharmacy_claims_safe")


def sink_table_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``sink_table``, in headed CSV."""
    df = safe_tables.publishable(_safe(spark, source_dir)["pharmacy_claims_safe"], "pharmacy_claims_safe")
    folder = session.new_run_dir(spark, "sink")
    write_table(df, folder, "pharmacy_claims_safe", fmt="csv")
    write_table(df, folder, "pharmacy_claims_safe", fmt="csv")
    return read_published(spark, folder, "pharmacy_claims_safe", fmt="csv")


# ---- spans, sketches, identity and risk model -----------------------------------------------------

def enrollment_span_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of one member's enrollment spans that overlap in time."""
    from safemart.operators.spans import overlapping_spans

    session.ensure_checkpoint_dir(spark)
    return overlapping_spans(_safe(spark, source_dir)["enrollment_safe"])


def enrollment_span_overlaps_blank_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment spans without a member id that overlap others of their kind."""
    from safemart.operators.spans import overlapping_unowned_spans

    return overlapping_unowned_spans(_safe(spark, source_dir)["enrollment_safe"])


def approx_distinct_members_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active members per plan."""
    from safemart.operators.approx import approx_active_members_by_plan

    return approx_active_members_by_plan(_safe(spark, source_dir)["enrollment_safe"])


def approx_paid_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of paid amounts per drug class."""
    from safemart.operators.approx import approx_paid_quantiles

    return approx_paid_quantiles(_safe(spark, source_dir)["pharmacy_claims_safe"])


def member_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster ids linked by a shared valid SSN or email, grouped into clusters of tokens."""
    from safemart.operators.identity import identity_clusters

    session.ensure_checkpoint_dir(spark)
    members = _raw(spark, source_dir, ["members"])["members"]
    return identity_clusters(members, session.salt(spark))


def high_risk_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of high risk per member token from safe attributes and claims, with held-out flag."""
    from safemart.operators.classifier import high_risk_scores

    session.ensure_checkpoint_dir(spark)
    s = _safe(spark, source_dir)
    return high_risk_scores(s["members_safe"], s["pharmacy_claims_safe"])


def member_spend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast pharmacy spend per member for the second quarter of 2026, beside what it came to."""
    from safemart.operators.forecast import spend_forecast

    raw = _raw(spark, source_dir, ["members", "pharmacy_claims"])
    salt = session.salt(spark)
    lines = safe_tables.claims_with_parsed_fields(raw["pharmacy_claims"], raw["members"], salt)
    return spend_forecast(safe_tables.members_safe(raw["members"], salt), lines, "2026-04-01")


# ---- the whole run ---------------------------------------------------------------------------------

def governed_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the governed refresh into a fresh folder, with the audit history carried over.

    The run is stamped as of the latest receipt time in the claim extract, so the same
    extracts always give the same manifest and audit events.
    """
    from safemart.plans import refresh
    from safemart.sources import append_audit

    run = session.new_run_dir(spark, "refresh")
    history = read_sources(spark, source_dir, ["audit_log"], fill_blanks=False)["audit_log"]
    append_audit(history, run + "/audit_log", "history")
    claims = _raw(spark, source_dir, ["pharmacy_claims"])["pharmacy_claims"]
    latest = claims.agg(F.max("received_at").alias("t")).first()["t"]
    as_of = F.lit(latest).cast("timestamp_ntz")
    return refresh.run(spark, source_dir, run + "/published", run + "/audit_log", session.salt(spark), as_of)


def marts_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three claim marts, kept current by folding in one month of received lines after another."""
    from safemart.plans import mart_loads

    folder = session.new_run_dir(spark, "marts_incremental_refresh")
    mart_loads.fold_in_loads(_raw(spark, source_dir), session.salt(spark), folder)
    return mart_loads.published_spend(spark, folder)


def members_served_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members using each drug class after every month of received claims."""
    from safemart.plans import served_members

    raw = _raw(spark, source_dir, ["members", "pharmacy_claims"])
    return served_members.fold_in_loads(raw["pharmacy_claims"], raw["members"], session.salt(spark),
                                        session.new_run_dir(spark, "members_served_by_load"))


def members_safe_merge(spark: SparkSession, source_dir: str, batches: int = 10) -> DataFrame:
    """Merge the roster into members_safe in consecutive source_line batches, insert-only."""
    from safemart.streaming import members_merge

    members = _raw(spark, source_dir, ["members"])["members"]
    table = session.new_run_dir(spark, "members_safe_merge") + "/members_safe"
    bounds = members_merge.batch_bounds(members, batches).orderBy("batch").collect()
    for b in bounds:
        part = members.where(F.col("source_line").between(b["lo"], b["hi"]))
        members_merge.merge_batch(spark, part, table, b["batch"], session.salt(spark))
    return members_merge.read_merged(spark, table)


def claims_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend over all received lines against spend over current claim versions, per claim month."""
    raw = _raw(spark, source_dir, ["members", "pharmacy_claims"])
    lines = safe_tables.claims_with_parsed_fields(raw["pharmacy_claims"], raw["members"], session.salt(spark))
    return marts.restatement_by_month(lines)


def pbm_spend_by_plan_current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan spend and claim count over current claim versions, first-enrollment attribution."""
    raw = _raw(spark, source_dir)
    salt = session.salt(spark)
    lines = safe_tables.claims_with_parsed_fields(raw["pharmacy_claims"], raw["members"], salt)
    enrollment = safe_tables.enrollment_safe(raw["enrollment"], raw["members"], salt)
    return marts.pbm_spend_by_plan_current_versions(lines, enrollment)


def claims_incremental_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Safe claims landed in batches of one received day, each exactly once."""
    raw = read_sources(spark, source_dir, ["members", "pharmacy_claims"])
    return day_batches.append_safe_claims(raw["pharmacy_claims"], raw["members"], session.salt(spark),
                                          session.new_run_dir(spark, "claims_incremental_append"))


def claims_current_version_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per claim, merged from batches of one received day."""
    raw = read_sources(spark, source_dir, ["members", "pharmacy_claims"])
    return day_batches.upsert_current_claims(raw["pharmacy_claims"], raw["members"], session.salt(spark),
                                             session.new_run_dir(spark, "claims_current_version_upsert"))
