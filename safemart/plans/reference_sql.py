"""Reference SQL (DuckDB dialect) stating what each job returns, for the test suite.

Each constant computes the same result as the job of the same name, written
independently as plain SQL over the raw tables registered as views under their
own names. Tokens use the example salt of the bundled extracts.
"""

from __future__ import annotations

SALT = "test-salt"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR regexp_full_match({x}, '\\s*'))"


def _valid_date(x: str) -> str:
    return (f"coalesce(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND try_strptime({x}, '%Y-%m-%d') IS NOT NULL, false)")


def _date(x: str) -> str:
    return f"(CASE WHEN {_valid_date(x)} THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"


NUMBER_RE = r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*"


def _valid_num(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{NUMBER_RE}'), false)"


def _num(x: str, p: int, s: int) -> str:
    return (f"(CASE WHEN {_valid_num(x)} THEN TRY_CAST(regexp_extract({x}, '^{NUMBER_RE}$', 1) "
            f"AS DECIMAL({p},{s})) END)")


def _token(x: str) -> str:
    return f"(CASE WHEN NOT {_blank(x)} THEN 'tok_' || left(sha256({x} || '|{SALT}'), 12) END)"


def _ssn_ok(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}'), false)"


MEMBER_COLS = ["member_id", "member_name", "email", "phone", "ssn", "age_group", "county", "state",
               "risk_score", "chronic_condition"]
ENROLLMENT_COLS = ["enrollment_id", "member_id", "plan_id", "plan_name", "plan_type", "status",
                   "effective_date", "termination_date"]
CLAIM_COLS = ["claim_id", "member_id", "drug_class", "pharmacy_name", "claim_date", "paid_amount", "claim_status"]


def _filled(cols: list[str]) -> str:
    return ", ".join(f"coalesce({c}, '') AS {c}" for c in cols)


# Raw tables with null text read as '' (the same boundary rule the readers apply).
RAW_CTES = f"""
m AS (SELECT {_filled(MEMBER_COLS)}, source_line FROM members),
e AS (SELECT {_filled(ENROLLMENT_COLS)}, source_line FROM enrollment),
c AS (SELECT {_filled(CLAIM_COLS)}, received_at, source_line FROM pharmacy_claims)"""

# The three safe tables, each with source_line kept for first-row rules.
SAFE_CTES = RAW_CTES + f""",
m_first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY source_line) AS rn FROM m)
            WHERE rn = 1),
ms AS (SELECT {_token('member_id')} AS member_token, age_group, county, state,
              coalesce({_num('risk_score', 18, 9)}, CAST(0 AS DECIMAL(18,9))) AS risk_score,
              chronic_condition <> 'None' AS chronic_condition_flag, source_line FROM m_first),
es AS (SELECT enrollment_id, {_token('member_id')} AS member_token, plan_id, plan_name, plan_type, status,
              {_date('effective_date')} AS effective_date, {_date('termination_date')} AS termination_date,
              source_line
       FROM e WHERE member_id IN (SELECT member_id FROM m) AND {_valid_date('effective_date')}),
cs AS (SELECT claim_id, {_token('member_id')} AS member_token, drug_class AS drug_class_category,
              strftime({_date('claim_date')}, '%Y-%m') AS claim_month,
              {_num('paid_amount', 18, 2)} AS paid_amount, claim_status, source_line,
              {_date('claim_date')} AS claim_date, received_at
       FROM c WHERE member_id IN (SELECT member_id FROM m) AND {_valid_date('claim_date')}
            AND {_num('paid_amount', 18, 2)} IS NOT NULL),
first_enr AS (SELECT member_token, plan_id, plan_name, plan_type FROM (
                SELECT *, row_number() OVER (PARTITION BY member_token ORDER BY source_line) AS rn FROM es) WHERE rn = 1),
c_plan AS (SELECT cs.*, f.plan_id, f.plan_name, f.plan_type FROM cs JOIN first_enr f
           ON cs.member_token IS NOT DISTINCT FROM f.member_token),
c_mem AS (SELECT cs.*, ms.age_group, ms.risk_score, ms.county, ms.state FROM cs JOIN ms
          ON cs.member_token IS NOT DISTINCT FROM ms.member_token)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


DEDUP_KEEP_FIRST_SQL = _with(RAW_CTES + ",\nmf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY source_line) rn FROM members) WHERE rn = 1)",
                             f"SELECT {', '.join(MEMBER_COLS)}, source_line FROM mf")

COERCE_AND_FILTER_SQL = _with(RAW_CTES, f"""
SELECT source_line, claim_id, {_date('claim_date')} AS claim_date, {_num('paid_amount', 18, 2)} AS paid_amount
FROM c WHERE {_valid_date('claim_date')} AND {_num('paid_amount', 18, 2)} IS NOT NULL""")

JOIN_TOKEN_MAP_SQL = _with(RAW_CTES, f"""
SELECT source_line, enrollment_id, {_token('member_id')} AS member_token
FROM e WHERE member_id IN (SELECT member_id FROM m)""")

JOIN_FIRST_ENROLLMENT_SQL = _with(SAFE_CTES, """
SELECT source_line, claim_id, member_token, plan_id, plan_name, plan_type FROM c_plan""")

JOIN_MEMBER_ATTRIBUTES_SQL = _with(SAFE_CTES, """
SELECT source_line, claim_id, member_token, age_group, risk_score FROM c_mem""")

MEMBERS_SAFE_SQL = _with(SAFE_CTES, """
SELECT member_token, age_group, county, state, risk_score, chronic_condition_flag FROM ms""")

ENROLLMENT_SAFE_SQL = _with(SAFE_CTES, """
SELECT enrollment_id, member_token, plan_id, plan_name, plan_type, status, effective_date, termination_date FROM es""")

PHARMACY_CLAIMS_SAFE_SQL = _with(SAFE_CTES, """
SELECT claim_id, member_token, drug_class_category, claim_month, paid_amount, claim_status FROM cs""")

ACTIVE_MEMBERS_BY_PLAN_SQL = _with(SAFE_CTES, """
SELECT CAST(row_number() OVER (ORDER BY active_members DESC, plan_name, plan_type) AS INTEGER) AS rank,
       plan_name, plan_type, active_members
FROM (SELECT plan_name, plan_type, count(DISTINCT member_token) AS active_members
      FROM es WHERE status = 'Active' GROUP BY plan_name, plan_type)""")

PBM_SPEND_BY_PLAN_SQL = _with(SAFE_CTES, """
SELECT CAST(row_number() OVER (ORDER BY total_pbm_spend DESC, plan_name, plan_type) AS INTEGER) AS rank,
       plan_name, plan_type, total_pbm_spend, claim_count
FROM (SELECT plan_name, plan_type, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_pbm_spend,
             count(*) AS claim_count FROM c_plan GROUP BY plan_name, plan_type)""")

RX_SPEND_BY_AGE_GROUP_SQL = _with(SAFE_CTES, """
SELECT CAST(row_number() OVER (ORDER BY age_group) AS INTEGER) AS rank, age_group,
       CAST(total_rx_spend AS DOUBLE) / claim_count AS avg_rx_spend, total_rx_spend, claim_count
FROM (SELECT age_group, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_rx_spend, count(*) AS claim_count
      FROM c_mem GROUP BY age_group)""")

CLAIMS_TREND_BY_MONTH_SQL = _with(SAFE_CTES, """
SELECT CAST(row_number() OVER (ORDER BY claim_month) AS INTEGER) AS rank, claim_month, total_pbm_spend, claim_count
FROM (SELECT claim_month, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_pbm_spend, count(*) AS claim_count
      FROM cs GROUP BY claim_month)""")

HIGH_RISK_MEMBERS_BY_PLAN_SQL = _with(SAFE_CTES, """,
em AS (SELECT es.plan_name, ms.risk_score FROM es JOIN ms ON es.member_token IS NOT DISTINCT FROM ms.member_token)
SELECT CAST(row_number() OVER (ORDER BY high_risk_members DESC, plan_name) AS INTEGER) AS rank,
       plan_name, high_risk_members, avg_risk_score
FROM (SELECT plan_name, count(*) FILTER (WHERE risk_score >= 0.72) AS high_risk_members,
             CAST(sum(risk_score) AS DOUBLE) / count(*) AS avg_risk_score FROM em GROUP BY plan_name)""".replace(
    "\n,\nem", ",\nem"))

QUALITY_SUMMARY_SQL_BODY = f""",
mid AS (SELECT DISTINCT member_id FROM m),
qm AS (SELECT 'members.csv' AS file_name, count(*) AS row_count,
              {' + '.join(f"count(*) FILTER (WHERE {c} = '')" for c in MEMBER_COLS)} AS missing_values,
              count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(MEMBER_COLS)} FROM m)) AS duplicate_rows,
              0 AS invalid_dates, 0 AS unmatched_member_ids,
              count(*) FILTER (WHERE NOT {_ssn_ok('ssn')}) AS invalid_ssns, 0 AS null_paid_amounts FROM m),
qe AS (SELECT 'enrollment.csv' AS file_name, count(*) AS row_count,
              {' + '.join(f"count(*) FILTER (WHERE {c} = '')" for c in ENROLLMENT_COLS if c != 'termination_date')} AS missing_values,
              count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(ENROLLMENT_COLS)} FROM e)) AS duplicate_rows,
              count(*) FILTER (WHERE NOT {_blank('effective_date')} AND NOT {_valid_date('effective_date')})
              + count(*) FILTER (WHERE NOT {_blank('termination_date')} AND NOT {_valid_date('termination_date')}) AS invalid_dates,
              count(*) FILTER (WHERE member_id NOT IN (SELECT member_id FROM mid)) AS unmatched_member_ids,
              0 AS invalid_ssns, 0 AS null_paid_amounts FROM e),
qc AS (SELECT 'pharmacy_claims.csv' AS file_name, count(*) AS row_count,
              {' + '.join(f"count(*) FILTER (WHERE {c} = '')" for c in CLAIM_COLS)} AS missing_values,
              count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(CLAIM_COLS)} FROM c)) AS duplicate_rows,
              count(*) FILTER (WHERE NOT {_blank('claim_date')} AND NOT {_valid_date('claim_date')}) AS invalid_dates,
              count(*) FILTER (WHERE member_id NOT IN (SELECT member_id FROM mid)) AS unmatched_member_ids,
              0 AS invalid_ssns,
              count(*) FILTER (WHERE NOT {_valid_num('paid_amount')}) AS null_paid_amounts FROM c),
q AS (SELECT *, missing_values + duplicate_rows + invalid_dates + unmatched_member_ids + invalid_ssns
                + null_paid_amounts AS issue_count FROM (SELECT * FROM qm UNION ALL SELECT * FROM qe UNION ALL SELECT * FROM qc))"""

INGESTION_QUALITY_SUMMARY_SQL = _with(RAW_CTES + QUALITY_SUMMARY_SQL_BODY, """
SELECT file_name, CAST(row_count AS BIGINT) AS row_count, CAST(missing_values AS BIGINT) AS missing_values,
       CAST(duplicate_rows AS BIGINT) AS duplicate_rows, CAST(invalid_dates AS BIGINT) AS invalid_dates,
       CAST(unmatched_member_ids AS BIGINT) AS unmatched_member_ids, CAST(invalid_ssns AS BIGINT) AS invalid_ssns,
       CAST(null_paid_amounts AS BIGINT) AS null_paid_amounts, CAST(issue_count AS BIGINT) AS issue_count,
       CASE WHEN issue_count = 0 THEN 'Passed' WHEN issue_count < 80 THEN 'Warning' ELSE 'Needs Review' END AS status
FROM q""")

EXECUTIVE_METRICS_SQL = _with(SAFE_CTES + QUALITY_SUMMARY_SQL_BODY, """
SELECT coalesce((SELECT max(claim_month) FROM cs), strftime(localtimestamp, '%Y-%m')) AS month,
       (SELECT count(DISTINCT member_token) FROM ms) AS total_members,
       (SELECT count(DISTINCT member_token) FROM es WHERE status = 'Active') AS active_members,
       CAST(coalesce((SELECT sum(paid_amount) FROM cs), 0) AS DECIMAL(38,2)) AS total_pbm_spend,
       round_even((SELECT CAST(sum(risk_score) AS DOUBLE) / count(*) FROM ms), 3) AS avg_risk_score,
       (SELECT count(*) FROM ms WHERE risk_score >= 0.72) AS high_risk_members,
       (SELECT count(*) FROM cs) AS claims_count,
       CAST(0 AS BIGINT) AS blocked_query_count,
       CAST((SELECT sum(issue_count) FROM q) AS BIGINT) AS data_quality_issue_count,
       CAST(91 AS INTEGER) AS compliance_score""")

SPEND_BY_PLAN_AND_MONTH_SQL = _with(SAFE_CTES, """
SELECT plan_name, plan_type, claim_month, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_pbm_spend,
       count(*) AS claim_count FROM c_plan GROUP BY plan_name, plan_type, claim_month""")

SPEND_BY_DRUG_CLASS_AND_MONTH_SQL = _with(SAFE_CTES, """
SELECT drug_class_category, claim_month, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_pbm_spend,
       count(*) AS claim_count, count(DISTINCT member_token) AS member_count
FROM cs GROUP BY drug_class_category, claim_month""")

CLAIM_STATUS_MIX_BY_MONTH_SQL = _with(SAFE_CTES, """
SELECT claim_month, claim_status, claim_count, total_paid,
       CAST(claim_count AS DOUBLE) / sum(claim_count) OVER (PARTITION BY claim_month) AS share_of_month
FROM (SELECT claim_month, claim_status, count(*) AS claim_count, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_paid
      FROM cs GROUP BY claim_month, claim_status)""")

MEMBER_SPEND_PROFILE_SQL = _with(SAFE_CTES, """
SELECT member_token, count(*) AS claim_count, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_paid,
       min(claim_month) AS first_claim_month, max(claim_month) AS last_claim_month,
       count(DISTINCT drug_class_category) AS drug_class_count,
       count(*) FILTER (WHERE claim_status = 'Paid') AS paid_claims
FROM cs GROUP BY member_token""")

TOP_SPENDING_MEMBERS_SQL = _with(SAFE_CTES, """
SELECT CAST(row_number() OVER (ORDER BY total_paid DESC, member_token) AS INTEGER) AS rank, member_token,
       total_paid, claim_count
FROM (SELECT member_token, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_paid, count(*) AS claim_count
      FROM cs WHERE member_token IS NOT NULL GROUP BY member_token)
ORDER BY total_paid DESC, member_token LIMIT 100""")

MEMBER_MONTHS_CTE = """,
months AS (SELECT strftime(d, '%Y-%m') AS month, CAST(d AS DATE) AS m_start,
                  CAST(last_day(d) AS DATE) AS m_end
           FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(d)),
mm AS (SELECT es.plan_name, es.plan_type, months.month, count(DISTINCT es.member_token) AS member_months
       FROM es JOIN months ON es.effective_date <= months.m_end
            AND (es.termination_date IS NULL OR es.termination_date >= months.m_start)
       WHERE es.member_token IS NOT NULL
       GROUP BY es.plan_name, es.plan_type, months.month)"""

MEMBER_MONTHS_BY_PLAN_SQL = _with(SAFE_CTES + MEMBER_MONTHS_CTE, """
SELECT plan_name, plan_type, month, member_months FROM mm""")

PMPM_BY_PLAN_MONTH_SQL = _with(SAFE_CTES + MEMBER_MONTHS_CTE + """,
sp AS (SELECT plan_name, plan_type, claim_month AS month, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_pbm_spend
       FROM c_plan GROUP BY plan_name, plan_type, claim_month)""", """
SELECT sp.plan_name, sp.plan_type, sp.month, sp.total_pbm_spend, mm.member_months,
       CAST(sp.total_pbm_spend AS DOUBLE) / mm.member_months AS pmpm
FROM sp JOIN mm ON sp.plan_name = mm.plan_name AND sp.plan_type = mm.plan_type AND sp.month = mm.month
WHERE mm.member_months > 0""")

CHRONIC_CONDITION_PREVALENCE_BY_PLAN_SQL = _with(SAFE_CTES, """
SELECT plan_name, count(DISTINCT es.member_token) AS active_members,
       count(DISTINCT CASE WHEN ms.chronic_condition_flag THEN es.member_token END) AS with_condition,
       CAST(count(DISTINCT CASE WHEN ms.chronic_condition_flag THEN es.member_token END) AS DOUBLE)
         / count(DISTINCT es.member_token) AS share
FROM es JOIN ms ON es.member_token = ms.member_token
WHERE es.status = 'Active' AND es.member_token IS NOT NULL
GROUP BY plan_name""")

HEADLINE_ROWS_SQL = _with(SAFE_CTES + """,
a AS (SELECT plan_name, plan_type, count(DISTINCT member_token) AS v FROM es WHERE status = 'Active'
      GROUP BY plan_name, plan_type),
p AS (SELECT plan_name, plan_type, sum(paid_amount) AS v FROM c_plan GROUP BY plan_name, plan_type),
r AS (SELECT age_group, CAST(sum(paid_amount) AS DOUBLE) / count(*) AS v FROM c_mem GROUP BY age_group),
t AS (SELECT claim_month, sum(paid_amount) AS v FROM cs GROUP BY claim_month)""", """
SELECT * FROM (SELECT 'active_members_by_plan' AS mart, plan_name AS label, CAST(v AS DOUBLE) AS value FROM a
               ORDER BY v DESC, plan_name, plan_type LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'pbm_spend_by_plan', plan_name, CAST(v AS DOUBLE) FROM p
               ORDER BY v DESC, plan_name, plan_type LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'rx_spend_by_age_group', age_group, v FROM r ORDER BY v DESC, age_group LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'claims_trend_by_month', claim_month, CAST(v AS DOUBLE) FROM t
               ORDER BY claim_month DESC LIMIT 1)
UNION ALL SELECT 'executive_metrics', coalesce((SELECT max(claim_month) FROM cs), strftime(localtimestamp, '%Y-%m')),
                 CAST(coalesce((SELECT sum(paid_amount) FROM cs), 0) AS DOUBLE)""")

TOKENIZE_IDS_SQL = f"SELECT source_line, {_token('member_id')} AS member_token FROM members"

MASK_NAMES_SQL = """
SELECT source_line,
       CASE WHEN member_name IS NULL OR len(w) = 0 THEN ''
            WHEN len(w) = 1 THEN left(w[1], 1) || '***'
            ELSE left(w[1], 1) || '*** ' || left(w[-1], 1) || '***' END AS masked_name
FROM (SELECT source_line, member_name, regexp_extract_all(member_name, '[^\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+') AS w FROM members)"""

MASK_EMAILS_SQL = """
SELECT source_line, CASE WHEN contains(email, '@') THEN 'm***@' || split_part(email, '@', -1) ELSE '' END AS masked_email
FROM members"""

MASK_PHONES_SQL = """
SELECT source_line,
       CASE WHEN phone IS NULL THEN ''
            WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 4
              THEN '***-***-' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 4)
            ELSE '***' END AS masked_phone
FROM members"""

APPLY_POLICY_SQL = f"""
SELECT source_line, {_token('member_id')} AS member_token,
       (SELECT masked_name FROM ({MASK_NAMES_SQL}) mn WHERE mn.source_line = members.source_line LIMIT 1) AS member_name,
       CASE WHEN contains(email, '@') THEN 'm***@' || split_part(email, '@', -1) ELSE '' END AS email,
       CASE WHEN phone IS NULL THEN ''
            WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 4
              THEN '***-***-' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 4)
            ELSE '***' END AS phone,
       age_group, county
FROM members"""

PHI_PII_CLASSIFICATION_SQL = """
WITH cols AS (
  SELECT 'members' AS table_name, column_name FROM (DESCRIBE members)
  UNION ALL SELECT 'enrollment', column_name FROM (DESCRIBE enrollment)
  UNION ALL SELECT 'pharmacy_claims', column_name FROM (DESCRIBE pharmacy_claims))
SELECT cols.table_name, cols.column_name, coalesce(p.data_type, 'Unclassified') AS data_type,
       p.risk_level, p.action, p.rationale
FROM cols LEFT JOIN column_policy p ON cols.column_name = p.column_name"""

TOKEN_COLLISION_CHECK_SQL = f"""
WITH ids AS (SELECT DISTINCT member_id FROM (
    SELECT coalesce(member_id, '') AS member_id FROM members UNION ALL
    SELECT coalesce(member_id, '') FROM enrollment UNION ALL
    SELECT coalesce(member_id, '') FROM pharmacy_claims) WHERE NOT {_blank('member_id')})
SELECT {_token('member_id')} AS member_token, count(*) AS id_count FROM ids
GROUP BY 1 HAVING count(*) >= 2"""

K_ANONYMITY_REPORT_SQL = _with(SAFE_CTES, """
SELECT age_group, county, state, count(*) AS member_count FROM ms GROUP BY age_group, county, state
HAVING count(*) < 11""")

SMALL_CELL_SUPPRESSION_SQL = _with(SAFE_CTES, """
SELECT county, age_group,
       CASE WHEN n >= 11 THEN n END AS member_count,
       CASE WHEN n >= 11 THEN k END AS claim_count,
       CASE WHEN n >= 11 THEN s END AS total_rx_spend,
       n < 11 AS suppressed
FROM (SELECT county, age_group, count(DISTINCT member_token) AS n, count(*) AS k,
             CAST(sum(paid_amount) AS DECIMAL(38,2)) AS s FROM c_mem GROUP BY county, age_group)""")

REIDENTIFICATION_SCAN_SQL = _with(SAFE_CTES + """,
ids AS (SELECT DISTINCT value, kind FROM (
    SELECT member_id AS value, 'member_id' AS kind FROM m UNION ALL
    SELECT email, 'email' FROM m UNION ALL SELECT phone, 'phone' FROM m UNION ALL SELECT ssn, 'ssn' FROM m)
    WHERE NOT regexp_full_match(value, '\\s*')),
cells AS (
    SELECT 'members_safe' AS table_name, 'member_token' AS column_name, member_token AS value FROM ms
    UNION ALL SELECT 'members_safe', 'age_group', age_group FROM ms
    UNION ALL SELECT 'members_safe', 'county', county FROM ms
    UNION ALL SELECT 'members_safe', 'state', state FROM ms
    UNION ALL SELECT 'enrollment_safe', 'enrollment_id', enrollment_id FROM es
    UNION ALL SELECT 'enrollment_safe', 'member_token', member_token FROM es
    UNION ALL SELECT 'enrollment_safe', 'plan_id', plan_id FROM es
    UNION ALL SELECT 'enrollment_safe', 'plan_name', plan_name FROM es
    UNION ALL SELECT 'enrollment_safe', 'plan_type', plan_type FROM es
    UNION ALL SELECT 'enrollment_safe', 'status', status FROM es
    UNION ALL SELECT 'pharmacy_claims_safe', 'claim_id', claim_id FROM cs
    UNION ALL SELECT 'pharmacy_claims_safe', 'member_token', member_token FROM cs
    UNION ALL SELECT 'pharmacy_claims_safe', 'drug_class_category', drug_class_category FROM cs
    UNION ALL SELECT 'pharmacy_claims_safe', 'claim_month', claim_month FROM cs
    UNION ALL SELECT 'pharmacy_claims_safe', 'claim_status', claim_status FROM cs)""", """
SELECT table_name, column_name, kind, count(*) AS hit_count
FROM cells JOIN ids USING (value) GROUP BY table_name, column_name, kind""")

DQ_MISSING_VALUES_SQL = " UNION ALL ".join(
    [f"SELECT 'members' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE coalesce({c}, '') = '') AS missing_cells FROM members" for c in MEMBER_COLS]
    + [f"SELECT 'enrollment', '{c}', count(*) FILTER (WHERE coalesce({c}, '') = '') FROM enrollment" for c in ENROLLMENT_COLS if c != "termination_date"]
    + [f"SELECT 'pharmacy_claims', '{c}', count(*) FILTER (WHERE coalesce({c}, '') = '') FROM pharmacy_claims" for c in CLAIM_COLS])

DQ_DUPLICATE_ROWS_SQL = _with(RAW_CTES, f"""
SELECT 'members' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT {', '.join(MEMBER_COLS)} FROM m)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(MEMBER_COLS)} FROM m)) AS duplicate_rows FROM m
UNION ALL
SELECT 'enrollment', count(*), (SELECT count(*) FROM (SELECT DISTINCT {', '.join(ENROLLMENT_COLS)} FROM e)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(ENROLLMENT_COLS)} FROM e)) FROM e
UNION ALL
SELECT 'pharmacy_claims', count(*), (SELECT count(*) FROM (SELECT DISTINCT {', '.join(CLAIM_COLS)} FROM c)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(CLAIM_COLS)} FROM c)) FROM c""")

DQ_INVALID_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{col}' AS column_name, "
    f"count(*) FILTER (WHERE NOT {_blank(col)} AND NOT {_valid_date(col)}) AS invalid_dates, "
    f"count(*) FILTER (WHERE {_blank(col)}) AS blank_cells FROM {t}"
    for t, col in [("enrollment", "effective_date"), ("enrollment", "termination_date"), ("pharmacy_claims", "claim_date")])

DQ_UNMATCHED_KEYS_SQL = _with(RAW_CTES, """
SELECT 'enrollment' AS table_name, count(*) AS unmatched_rows, count(DISTINCT member_id) AS unmatched_ids
FROM e WHERE member_id NOT IN (SELECT member_id FROM m)
UNION ALL
SELECT 'pharmacy_claims', count(*), count(DISTINCT member_id) FROM c WHERE member_id NOT IN (SELECT member_id FROM m)""")

DQ_INVALID_SSNS_SQL = f"""
SELECT count(*) AS rows_checked, count(*) FILTER (WHERE NOT {_ssn_ok('ssn')}) AS invalid_ssns FROM members"""

DQ_INVALID_NUMBERS_SQL = f"""
SELECT 'pharmacy_claims' AS table_name, 'paid_amount' AS column_name,
       count(*) FILTER (WHERE NOT {_valid_num('paid_amount')}) AS invalid_numbers,
       count(*) FILTER (WHERE {_blank('paid_amount')}) AS blank_cells FROM pharmacy_claims
UNION ALL
SELECT 'members', 'risk_score', count(*) FILTER (WHERE NOT {_valid_num('risk_score')}),
       count(*) FILTER (WHERE {_blank('risk_score')}) FROM members"""


def _issue_rows(table: str, alias: str, cols: list[str], required: list[str], dates: list[str],
                member_key: bool, ssn: bool, amount: bool) -> str:
    checks = [
        ("duplicate_row", f"source_line > min(source_line) OVER (PARTITION BY {', '.join(cols)})"),
        ("invalid_amount", f"NOT {_valid_num('paid_amount')}" if amount else "false"),
        ("invalid_date", " OR ".join(f"(NOT {_blank(d)} AND NOT {_valid_date(d)})" for d in dates) or "false"),
        ("invalid_ssn", f"NOT {_ssn_ok('ssn')}" if ssn else "false"),
        ("missing_value", " OR ".join(f"{c} = ''" for c in required)),
        ("unmatched_member_id", "member_id NOT IN (SELECT member_id FROM m)" if member_key else "false"),
    ]
    arr = "list_filter([" + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks) + "], lambda x: x IS NOT NULL)"
    return f"SELECT '{table}' AS table_name, source_line, {arr} AS failed_checks FROM {alias}"


QUALITY_ISSUE_ROWS_SQL = _with(RAW_CTES, "SELECT * FROM (" + " UNION ALL ".join([
    _issue_rows("members", "m", MEMBER_COLS, MEMBER_COLS, [], False, True, False),
    _issue_rows("enrollment", "e", ENROLLMENT_COLS, [c for c in ENROLLMENT_COLS if c != "termination_date"],
                ["effective_date", "termination_date"], True, False, False),
    _issue_rows("pharmacy_claims", "c", CLAIM_COLS, CLAIM_COLS, ["claim_date"], True, False, True),
]) + ") WHERE len(failed_checks) > 0")

DUPLICATE_CLAIMS_REPORT_SQL = _with(RAW_CTES, f"""
SELECT claim_id, count(*) AS line_count,
       count(DISTINCT ({', '.join(CLAIM_COLS)})) AS distinct_versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT claim_status) > 1 AS status_changed
FROM c GROUP BY claim_id HAVING count(*) >= 2""")

CLAIMS_QUALITY_BY_RECEIVED_DAY_SQL = _with(RAW_CTES, f"""
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS row_count,
       {' + '.join(f"count(*) FILTER (WHERE {c} = '')" for c in CLAIM_COLS)} AS missing_values,
       count(*) FILTER (WHERE NOT {_blank('claim_date')} AND NOT {_valid_date('claim_date')}) AS invalid_dates,
       count(*) FILTER (WHERE member_id NOT IN (SELECT member_id FROM m)) AS unmatched_member_ids,
       count(*) FILTER (WHERE NOT {_valid_num('paid_amount')}) AS null_paid_amounts,
       count(*) FILTER (WHERE {_valid_date('claim_date')}
                        AND CAST(received_at AS DATE) - {_date('claim_date')} > 14) AS late_lines
FROM c GROUP BY 1""")

LATE_CLAIMS_BY_MONTH_SQL = _with(RAW_CTES, f""",
d AS (SELECT strftime({_date('claim_date')}, '%Y-%m') AS claim_month,
             CAST(received_at AS DATE) - {_date('claim_date')} AS delay_days
      FROM c WHERE {_valid_date('claim_date')})
SELECT claim_month, count(*) AS line_count, count(*) FILTER (WHERE delay_days > 14) AS late_lines,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days,
       CAST(count(*) FILTER (WHERE delay_days > 14) AS DOUBLE) / count(*) AS late_share
FROM d GROUP BY claim_month""".replace("\n,\nd AS", ",\nd AS"))

LATE_CLAIMS_BY_MONTH_SQL = LATE_CLAIMS_BY_MONTH_SQL.replace("c)\n,\nd AS", "c),\nd AS")

BLOCKED_TERMS_SQL = ["ssn", "social security", "member name", "member names", "name with", "names with", "email",
                     "phone", "address", "dob", "date of birth", "individual", "member m", "raw claim",
                     "claim for member", "diabetes members", "members with diabetes", "show me member"]


def _any_sql(terms: list[str]) -> str:
    return "(" + " OR ".join(f"contains(q, '{t}')" for t in terms) + ")"


INTENT_SQL = (
    f"CASE WHEN {_any_sql(BLOCKED_TERMS_SQL)} THEN 'blocked' "
    f"WHEN contains(q, 'age') THEN 'rx_spend_by_age_group' "
    f"WHEN {_any_sql(['active', 'enrolled', 'enrollment'])} THEN 'active_members_by_plan' "
    f"WHEN contains(q, 'highest') AND {_any_sql(['pbm', 'pharmacy', 'spend'])} THEN 'pbm_spend_by_plan' "
    f"WHEN {_any_sql(['pbm', 'pharmacy', 'spend'])} THEN 'rx_spend_by_age_group' "
    f"WHEN {_any_sql(['trend', 'month', 'claims'])} THEN 'claims_trend_by_month' "
    f"ELSE 'executive_summary' END"
)

ROUTE_QUESTIONS_SQL = f"""
SELECT question_id, asked_at, user_role, question, {INTENT_SQL} AS intent
FROM (SELECT *, lower(coalesce(question, '')) AS q FROM questions)"""

TABLES_USED_SQL = """CASE intent WHEN 'blocked' THEN 'None' WHEN 'active_members_by_plan' THEN 'enrollment_safe'
  WHEN 'pbm_spend_by_plan' THEN 'pharmacy_claims_safe,enrollment_safe'
  WHEN 'rx_spend_by_age_group' THEN 'pharmacy_claims_safe,members_safe'
  WHEN 'claims_trend_by_month' THEN 'pharmacy_claims_safe' ELSE 'executive_metrics' END"""

AUDIT_EVENTS_SQL = f"""
SELECT date_trunc('second', asked_at) AS event_time, user_role, coalesce(question, '') AS question_or_action,
       CASE WHEN intent = 'blocked' THEN 'Blocked' ELSE 'Allowed' END AS allowed_or_blocked,
       CASE WHEN intent = 'blocked' THEN 'Unsafe query terms detected.'
            ELSE 'Mapped to predefined safe aggregate query.' END AS reason,
       {TABLES_USED_SQL} AS tables_accessed,
       CASE WHEN intent = 'blocked' THEN 'Blocked: potential PHI/PII/member-level request'
            ELSE 'Allowed: aggregate-only executive-safe data' END AS privacy_status
FROM ({ROUTE_QUESTIONS_SQL})"""

AUDIT_RECENT_SQL = """
SELECT row_number() OVER (ORDER BY event_time DESC, user_role ASC NULLS FIRST, question_or_action ASC NULLS FIRST,
         allowed_or_blocked ASC NULLS FIRST, reason ASC NULLS FIRST, tables_accessed ASC NULLS FIRST,
         privacy_status ASC NULLS FIRST) AS position, *
FROM audit_log"""

BLOCKED_QUESTIONS_BY_ROLE_DAY_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, user_role,
       count(*) FILTER (WHERE allowed_or_blocked = 'Allowed') AS allowed_events,
       count(*) FILTER (WHERE allowed_or_blocked = 'Blocked') AS blocked_events
FROM audit_log GROUP BY 1, 2"""

QUESTION_INTENT_MIX_BY_DAY_SQL = f"""
SELECT CAST(asked_at AS DATE) AS asked_date, intent, count(DISTINCT question_id) AS requests
FROM ({ROUTE_QUESTIONS_SQL}) GROUP BY 1, 2"""

SCAN_RAW_SOURCES_SQL = f"SELECT {_filled(CLAIM_COLS)}, received_at, source_line FROM pharmacy_claims"

SCAN_PUBLISHED_SQL = _with(SAFE_CTES, """
SELECT claim_month, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_pbm_spend, count(*) AS claim_count
FROM cs GROUP BY claim_month""")

SINK_TABLE_SQL = PHARMACY_CLAIMS_SAFE_SQL

APPROX_DISTINCT_GROUPS_SQL = _with(SAFE_CTES, """
SELECT plan_name, plan_type, count(DISTINCT member_token) AS approx_active_members
FROM es WHERE status = 'Active' GROUP BY plan_name, plan_type""")

ENROLLMENT_SPAN_OVERLAPS_SQL = _with(SAFE_CTES + """,
sp AS (SELECT DISTINCT member_token, enrollment_id, plan_id, effective_date AS s, termination_date AS e
       FROM es WHERE member_token IS NOT NULL)""", """
SELECT x.member_token, x.enrollment_id AS enrollment_id_a, y.enrollment_id AS enrollment_id_b,
       x.plan_id AS plan_id_a, y.plan_id AS plan_id_b, greatest(x.s, y.s) AS overlap_start
FROM sp x JOIN sp y ON x.member_token = y.member_token AND x.enrollment_id < y.enrollment_id
WHERE greatest(x.s, y.s) <= least(coalesce(x.e, DATE '9999-12-31'), coalesce(y.e, DATE '9999-12-31'))""")

MEMBER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE
ids AS (SELECT coalesce(member_id, '') AS member_id, coalesce(ssn, '') AS ssn, coalesce(email, '') AS email
        FROM members WHERE NOT {_blank('member_id')}),
keys AS (SELECT DISTINCT member_id AS id, 'ssn:' || ssn AS value FROM ids
         WHERE {_ssn_ok('ssn')} AND ssn <> '000-00-0000'
         UNION SELECT DISTINCT member_id, 'email:' || lower(trim(email)) FROM ids WHERE contains(lower(trim(email)), '@')),
pairs AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM keys a JOIN keys b ON a.value = b.value AND a.id <> b.id),
reach(id, r) AS (SELECT DISTINCT src, src FROM pairs
                 UNION SELECT reach.id, pairs.dst FROM reach JOIN pairs ON reach.r = pairs.src),
comp AS (SELECT id, min(r) AS label FROM reach GROUP BY id),
tok AS (SELECT label, {_token('id')} AS member_token FROM comp)
SELECT member_token, min(member_token) OVER (PARTITION BY label) AS cluster_token,
       count(*) OVER (PARTITION BY label) AS cluster_size
FROM tok"""

CLAIMS_RESTATEMENT_BY_MONTH_SQL = _with(SAFE_CTES + """,
contents AS (SELECT claim_id, count(*) AS kinds FROM (
               SELECT DISTINCT claim_id, member_token, drug_class_category, claim_month, paid_amount, claim_status
               FROM cs) GROUP BY claim_id),
cur AS (SELECT claim_id, claim_month, paid_amount, kinds FROM (
          SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC, source_line DESC) AS rn
          FROM cs) JOIN contents USING (claim_id) WHERE rn = 1),
cm AS (SELECT claim_month, count(*) AS current_claims, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS current_spend,
              count(*) FILTER (WHERE kinds > 1) AS restated_claims FROM cur GROUP BY claim_month),
lm AS (SELECT claim_month, count(*) AS line_count, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS line_spend
       FROM cs GROUP BY claim_month)""", """
SELECT coalesce(lm.claim_month, cm.claim_month) AS claim_month, coalesce(line_count, 0) AS line_count,
       coalesce(line_spend, 0) AS line_spend, coalesce(current_claims, 0) AS current_claims,
       coalesce(current_spend, 0) AS current_spend, coalesce(restated_claims, 0) AS restated_claims,
       CAST(coalesce(line_spend, 0) - coalesce(current_spend, 0) AS DECIMAL(38,2)) AS spend_over_current
FROM lm FULL JOIN cm ON lm.claim_month = cm.claim_month""")

PBM_SPEND_BY_PLAN_CURRENT_VERSIONS_SQL = _with(SAFE_CTES + """,
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC,
                                                    source_line DESC) AS rn FROM cs) WHERE rn = 1),
cp AS (SELECT cur.paid_amount, f.plan_name, f.plan_type FROM cur JOIN first_enr f
       ON cur.member_token IS NOT DISTINCT FROM f.member_token)""", """
SELECT CAST(row_number() OVER (ORDER BY total_pbm_spend DESC, plan_name, plan_type) AS INTEGER) AS rank,
       plan_name, plan_type, total_pbm_spend, claim_count
FROM (SELECT plan_name, plan_type, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_pbm_spend,
             count(*) AS claim_count FROM cp GROUP BY plan_name, plan_type)""")


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _answers_sql() -> str:
    from safemart import presets
    from safemart.operators.insights import NO_DATA, SQL_USED

    notice = _q(presets.AGGREGATE_NOTICE)

    def count(x: str) -> str:
        return f"format('{{:,}}', CAST({x} AS BIGINT))"

    def money(x: str) -> str:
        return f"'$' || format('{{:,.2f}}', CAST({x} AS DOUBLE))"

    facts = f""",
a AS (SELECT plan_name, count(DISTINCT member_token) AS v FROM es WHERE status = 'Active'
      GROUP BY plan_name, plan_type ORDER BY v DESC, plan_name, plan_type LIMIT 1),
p AS (SELECT plan_name, sum(paid_amount) AS v FROM c_plan GROUP BY plan_name, plan_type
      ORDER BY v DESC, plan_name, plan_type LIMIT 1),
r AS (SELECT age_group, CAST(sum(paid_amount) AS DOUBLE) / count(*) AS v FROM c_mem GROUP BY age_group
      ORDER BY v DESC, age_group LIMIT 1),
t AS (SELECT claim_month, sum(paid_amount) AS v, count(*) AS n FROM cs GROUP BY claim_month
      ORDER BY claim_month DESC LIMIT 1),
k AS (SELECT coalesce((SELECT max(claim_month) FROM cs), strftime(localtimestamp, '%Y-%m')) AS month,
             (SELECT count(DISTINCT member_token) FROM es WHERE status = 'Active') AS active,
             coalesce((SELECT sum(paid_amount) FROM cs), 0) AS spend,
             (SELECT count(*) FROM ms WHERE risk_score >= 0.72) AS high),
texts AS (
  SELECT 'active_members_by_plan' AS intent,
         (SELECT plan_name || ' has the most active members: ' || {count('v')} || '.' || {notice} FROM a) AS answer
  UNION ALL SELECT 'pbm_spend_by_plan',
         (SELECT plan_name || ' has the highest pharmacy spend: ' || {money('v')} || '.' || {notice} FROM p)
  UNION ALL SELECT 'rx_spend_by_age_group',
         (SELECT 'Spend per claim peaks in age group ' || age_group || ', at ' || {money('v')} || ' on average.'
                 || {notice} FROM r)
  UNION ALL SELECT 'claims_trend_by_month',
         (SELECT 'In ' || claim_month || ', the latest month, pharmacy spend was ' || {money('v')} || ' across '
                 || {count('n')} || ' claims.' || {notice} FROM t)
  UNION ALL SELECT 'executive_summary',
         (SELECT 'Pharmacy spend up to ' || month || ': ' || {money('spend')} || '. Members: ' || {count('active')}
                 || ' active, ' || {count('high')} || ' high-risk. Compliance score: {presets.COMPLIANCE_SCORE}.'
                 || {notice} FROM k)),
meta AS ({" UNION ALL ".join(
        f"SELECT {_q(i)} AS intent, {_q(SQL_USED[i])} AS sql_used, {_q(NO_DATA[i])} AS no_data" for i in SQL_USED)}),
routed AS ({ROUTE_QUESTIONS_SQL})"""
    body = f"""
SELECT q.question_id, q.asked_at, q.question, q.intent, q.intent <> 'blocked' AS allowed,
       CASE WHEN q.intent = 'blocked' THEN {_q(presets.BLOCKED_ANSWER)}
            ELSE coalesce(texts.answer, meta.no_data) END AS answer,
       CASE WHEN q.intent = 'blocked' THEN {_q(presets.NO_SQL)} ELSE meta.sql_used END AS sql_used,
       {TABLES_USED_SQL.replace('CASE intent', 'CASE q.intent')} AS tables_used,
       CASE WHEN q.intent = 'blocked' THEN {_q(presets.BLOCKED_PRIVACY)} ELSE {_q(presets.ALLOWED_PRIVACY)} END
         AS privacy_status,
       {_q(presets.CONFIDENCE)} AS confidence,
       CASE WHEN q.intent = 'blocked' THEN {_q(presets.BLOCKED_REASON)} ELSE {_q(presets.ALLOWED_REASON)} END
         AS reason
FROM routed q LEFT JOIN texts ON q.intent = texts.intent LEFT JOIN meta ON q.intent = meta.intent"""
    return _with(SAFE_CTES + facts, body)


ANSWER_QUESTIONS_SQL = _answers_sql()


ANSWER_FROM_PUBLISHED_MARTS_SQL = f"""
WITH answers AS ({ANSWER_QUESTIONS_SQL}), headlines AS ({HEADLINE_ROWS_SQL}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY question_id, asked_at, question) AS n FROM answers),
asked AS (SELECT *, row_number() OVER (PARTITION BY question_id, asked_at, question) AS n FROM questions)
SELECT asked.question_id, asked.asked_at, asked.user_role, intent, allowed, tables_used, label, value, answer
FROM asked JOIN numbered ON asked.question_id = numbered.question_id AND asked.n = numbered.n
     AND asked.asked_at IS NOT DISTINCT FROM numbered.asked_at AND asked.question IS NOT DISTINCT FROM numbered.question
LEFT JOIN headlines ON mart = CASE intent WHEN 'executive_summary' THEN 'executive_metrics' ELSE intent END"""

AUDIT_LIVE_LOG_SQL = f"""
WITH log AS (SELECT event_time, user_role, question_or_action, allowed_or_blocked, reason, tables_accessed, privacy_status
             FROM audit_log UNION ALL
             SELECT event_time, user_role, question_or_action, allowed_or_blocked, reason, tables_accessed, privacy_status
             FROM ({AUDIT_EVENTS_SQL}))
SELECT row_number() OVER (ORDER BY event_time DESC, user_role NULLS FIRST, question_or_action NULLS FIRST,
                          allowed_or_blocked NULLS FIRST, reason NULLS FIRST, tables_accessed NULLS FIRST,
                          privacy_status NULLS FIRST) AS position, log.* FROM log"""

CLAIM_REVERSAL_MATCHING_SQL = f"""
WITH n AS (SELECT DISTINCT reversal_id, claim_id, reversed_amount, reason, reversed_at FROM claim_reversals),
l AS (SELECT claim_id, received_at, source_line, paid_amount FROM pharmacy_claims WHERE NOT {_blank('claim_id')}),
t AS (SELECT * FROM (
        SELECT n.reversal_id, l.source_line AS claim_line, l.paid_amount,
               row_number() OVER (PARTITION BY n.reversal_id ORDER BY l.received_at DESC, l.source_line DESC) AS rn
        FROM n JOIN l ON n.claim_id = l.claim_id AND l.received_at <= n.reversed_at) WHERE rn = 1),
j AS (SELECT n.*, t.claim_line, {_num('n.reversed_amount', 18, 2)} AS a, {_num('t.paid_amount', 18, 2)} AS b,
             count(t.claim_line) OVER (PARTITION BY n.claim_id ORDER BY n.reversed_at, n.reversal_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
      FROM n LEFT JOIN t ON n.reversal_id = t.reversal_id)
SELECT reversal_id, claim_id, claim_line, reason, reversed_at,
       CASE WHEN claim_id IS NULL OR claim_id NOT IN (SELECT claim_id FROM l) THEN 'No claim'
            WHEN claim_line IS NULL THEN 'Too early' WHEN earlier > 0 THEN 'Repeat'
            WHEN a IS NULL OR b IS NULL OR abs(a) <> abs(b) THEN 'Amount differs' ELSE 'Matched' END AS outcome FROM j"""

CLAIMS_COMPLETION_FORECAST_SQL = _with(SAFE_CTES + """,
x AS (SELECT claim_month, year(claim_date) * 12 + month(claim_date) AS m, paid_amount,
             greatest(year(received_at) * 12 + month(received_at) - year(claim_date) * 12 - month(claim_date), 0) AS lag
      FROM cs WHERE claim_month <= '2026-03'),
ks AS (SELECT unnest(range(0, 60)) AS k),
p AS (SELECT x.m, k, sum(CASE WHEN lag <= k THEN paid_amount ELSE 0 END) AS now,
             sum(CASE WHEN lag <= k + 1 THEN paid_amount ELSE 0 END) AS later FROM x, ks GROUP BY x.m, k),
f AS (SELECT k, CASE WHEN sum(now) > 0 THEN CAST(sum(later) AS DOUBLE) / CAST(sum(now) AS DOUBLE) ELSE 1 END AS f
      FROM p WHERE m + k + 1 <= 2026 * 12 + 3 GROUP BY k)""", """
SELECT claim_month, CAST(sum(CASE WHEN lag <= 2026 * 12 + 3 - m THEN paid_amount ELSE 0 END) AS DECIMAL(38,2)) AS paid_to_date,
       CAST(sum(CASE WHEN lag <= 2026 * 12 + 3 - m THEN paid_amount ELSE 0 END) AS DOUBLE)
         * coalesce((SELECT product(f) FROM f WHERE k >= 2026 * 12 + 3 - x.m), 1) AS estimated_total,
       CAST(sum(paid_amount) AS DECIMAL(38,2)) AS actual_total
FROM x GROUP BY claim_month, m""")

ENROLLMENT_MOVEMENT_BY_PLAN_MONTH_SQL = _with(SAFE_CTES + """,
d AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2024-12-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(d)),
p AS (SELECT DISTINCT member_token AS t, plan_id, d FROM es JOIN d ON effective_date <= last_day(d)
      AND (termination_date IS NULL OR termination_date >= d) WHERE member_token IS NOT NULL),
b AS (SELECT t, plan_id, CAST(d + INTERVAL 1 MONTH AS DATE) AS d FROM p),
g AS (SELECT t, plan_id, d FROM p UNION SELECT t, plan_id, d FROM b),
s AS (SELECT g.plan_id, g.d, p.t IS NOT NULL AS now, b.t IS NOT NULL AS before,
             (g.t, g.d) IN (SELECT (t, d) FROM p) AS any_now, (g.t, g.d) IN (SELECT (t, d) FROM b) AS any_before
      FROM g LEFT JOIN p ON g.t = p.t AND g.plan_id = p.plan_id AND g.d = p.d
             LEFT JOIN b ON g.t = b.t AND g.plan_id = b.plan_id AND g.d = b.d
      WHERE g.d BETWEEN DATE '2025-01-01' AND DATE '2026-06-01')""", """
SELECT plan_id, strftime(d, '%Y-%m') AS month, count(*) FILTER (WHERE before) AS opening_members,
       count(*) FILTER (WHERE now AND NOT before AND NOT any_before) AS new_members,
       count(*) FILTER (WHERE now AND NOT before AND any_before) AS switched_in,
       count(*) FILTER (WHERE before AND NOT now AND any_now) AS switched_out,
       count(*) FILTER (WHERE before AND NOT now AND NOT any_now) AS left_members,
       count(*) FILTER (WHERE now) AS closing_members
FROM s GROUP BY plan_id, d""")

MARTS_DISCLOSURE_CHECK_SQL = _with(SAFE_CTES, """
SELECT * FROM (
  SELECT 'active_members_by_plan' AS mart, plan_name AS group_1, plan_type AS group_2, count(DISTINCT member_token) AS member_count
  FROM es WHERE status = 'Active' GROUP BY plan_name, plan_type
  UNION ALL SELECT 'pbm_spend_by_plan', plan_name, plan_type, count(DISTINCT member_token) FROM c_plan GROUP BY plan_name, plan_type
  UNION ALL SELECT 'rx_spend_by_age_group', age_group, NULL, count(DISTINCT member_token) FROM c_mem GROUP BY age_group
  UNION ALL SELECT 'claims_trend_by_month', claim_month, NULL, count(DISTINCT member_token) FROM cs GROUP BY claim_month
  UNION ALL SELECT 'high_risk_members_by_plan', plan_name, NULL, count(DISTINCT es.member_token)
  FROM es JOIN ms ON es.member_token IS NOT DISTINCT FROM ms.member_token GROUP BY plan_name)
WHERE member_count < 11""")


def _policy_list(action: str) -> str:
    return (f"coalesce((SELECT list(column_name ORDER BY column_name) FROM column_policy "
            f"WHERE action = {_q(action)}), [])")


GOVERNED_REFRESH_SQL = _with(SAFE_CTES, f"""
SELECT (SELECT max(received_at) FROM pharmacy_claims) AS generated_at,
       (SELECT count(*) FROM members) AS raw_members,
       (SELECT count(*) FROM enrollment) AS raw_enrollment,
       (SELECT count(*) FROM pharmacy_claims) AS raw_pharmacy_claims,
       (SELECT count(*) FROM ms) AS members_safe_rows,
       (SELECT count(*) FROM es) AS enrollment_safe_rows,
       (SELECT count(*) FROM cs) AS pharmacy_claims_safe_rows,
       true AS tokenized_member_id,
       {_policy_list('Mask')} AS masked_columns,
       {_policy_list('Block')} AS blocked_columns,
       {_policy_list('Aggregate only')} AS aggregate_only_columns,
       ['executive_metrics', 'active_members_by_plan', 'pbm_spend_by_plan', 'rx_spend_by_age_group',
        'claims_trend_by_month'] AS allowed_tables""")

ENROLLMENT_SPAN_OVERLAPS_BLANK_IDS_SQL = _with(SAFE_CTES + """,
sp AS (SELECT row_number() OVER () AS i, *, coalesce(termination_date, DATE '9999-12-31') AS last FROM (
         SELECT DISTINCT enrollment_id, plan_id, effective_date, termination_date FROM es WHERE member_token IS NULL)),
ok AS (SELECT * FROM sp WHERE effective_date <= last)""", """
SELECT x.enrollment_id, x.plan_id, x.effective_date, x.termination_date, count(*) AS overlapping_spans,
       count(*) FILTER (WHERE x.plan_id = y.plan_id) AS same_plan_spans
FROM ok x JOIN ok y ON x.i <> y.i AND greatest(x.effective_date, y.effective_date) <= least(x.last, y.last)
GROUP BY ALL""")

MARTS_INCREMENTAL_REFRESH_SQL = _with(SAFE_CTES, """
SELECT 'pbm_spend_by_plan' AS mart, plan_name AS group_1, plan_type AS group_2,
       CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_spend, count(*) AS claim_count FROM c_plan GROUP BY ALL
UNION ALL SELECT 'rx_spend_by_age_group', age_group, NULL, CAST(sum(paid_amount) AS DECIMAL(38,2)), count(*) FROM c_mem GROUP BY ALL
UNION ALL SELECT 'claims_trend_by_month', claim_month, NULL, CAST(sum(paid_amount) AS DECIMAL(38,2)), count(*) FROM cs GROUP BY ALL""")

QUESTIONS_ANSWERED_PER_ROLE_DAY_SQL = f"""
SELECT CAST(asked_at AS DATE) AS event_date, user_role, count(*) AS requests,
       count(*) FILTER (WHERE intent <> 'blocked') AS allowed_requests,
       count(*) FILTER (WHERE intent = 'blocked') AS blocked_requests
FROM (SELECT DISTINCT question_id, asked_at, user_role, intent FROM ({ROUTE_QUESTIONS_SQL})) GROUP BY 1, 2"""

CLAIM_COVERAGE_CHECK_SQL = _with(SAFE_CTES, """
SELECT c.source_line, c.claim_id, c.member_token, c.claim_month, c.paid_amount,
       arg_max(e.plan_id, (e.effective_date, e.source_line)) AS plan_id, count(DISTINCT e.plan_id) AS plans_in_force
FROM cs c LEFT JOIN es e ON c.member_token = e.member_token AND c.claim_date >= e.effective_date
     AND (e.termination_date IS NULL OR c.claim_date <= e.termination_date)
GROUP BY ALL""")

MEMBERS_SERVED_BY_LOAD_SQL = _with(SAFE_CTES + """,
used AS (SELECT drug_class_category, member_token, min(strftime(received_at, '%Y-%m')) AS load_month FROM cs GROUP BY ALL),
loads AS (SELECT DISTINCT strftime(received_at, '%Y-%m') AS load_month FROM pharmacy_claims),
classes AS (SELECT drug_class_category, min(load_month) AS first_month FROM used GROUP BY ALL)""", """
SELECT l.load_month, c.drug_class_category, count(member_token) AS members_so_far,
       count(member_token) FILTER (u.load_month = l.load_month) AS new_members
FROM loads l JOIN classes c ON first_month <= l.load_month
     JOIN used u ON u.drug_class_category = c.drug_class_category AND u.load_month <= l.load_month
GROUP BY l.load_month, c.drug_class_category""")

REVERSAL_SETTLEMENT_SQL = _with("""
fits AS (SELECT n.reversal_id, c.source_line, c.received_at, c.received_at <= n.reversed_at AS earlier
         FROM (SELECT DISTINCT reversal_id, claim_id, reversed_at FROM claim_reversals) n JOIN pharmacy_claims c USING (claim_id)
         WHERE NOT regexp_full_match(claim_id, '\\s*')
               AND c.received_at BETWEEN n.reversed_at - INTERVAL 1080 HOUR AND n.reversed_at + INTERVAL 1080 HOUR),
best AS (SELECT reversal_id, max((received_at, source_line)) FILTER (earlier) AS last_before,
                min((received_at, source_line)) FILTER (NOT earlier) AS first_after FROM fits GROUP BY reversal_id)""", """
SELECT DISTINCT n.reversal_id, n.claim_id, n.reversed_at, coalesce(last_before[2], first_after[2]) AS claim_line,
       CASE WHEN last_before IS NOT NULL THEN 'At once' WHEN first_after IS NOT NULL THEN 'After waiting' ELSE 'Given up' END AS outcome,
       CASE WHEN last_before IS NOT NULL THEN n.reversed_at ELSE first_after[1] END AS settled_at
FROM claim_reversals n LEFT JOIN best USING (reversal_id)""")

TREATMENT_CONTINUITY_BY_DRUG_CLASS_SQL = _with(SAFE_CTES + """,
f AS (SELECT DISTINCT member_token AS t, lower(drug_class_category) AS drug_class, claim_date AS d
      FROM cs WHERE claim_status = 'Paid' AND member_token IS NOT NULL),
firsts AS (SELECT t, drug_class, d, d - (SELECT max(d) FROM f b WHERE b.t = a.t AND b.drug_class = a.drug_class AND b.d < a.d) AS gap
           FROM f a WHERE NOT EXISTS (FROM f b WHERE b.t = a.t AND b.drug_class = a.drug_class AND b.d < a.d AND a.d - b.d <= 60)),
ep AS (SELECT s.t, s.drug_class, s.d, s.gap, count(*) AS fills, max(f.d - s.d) + 1 AS days
       FROM f ASOF JOIN firsts s ON f.t = s.t AND f.drug_class = s.drug_class AND f.d >= s.d GROUP BY ALL)""", """
SELECT drug_class, strftime(d, '%Y-%m') AS start_month, count(*) AS episodes, CAST(sum(fills) AS BIGINT) AS fills,
       count(gap) AS restarts, avg(days) AS mean_days, avg(gap) AS mean_gap_days
FROM ep GROUP BY ALL""")

DRUG_CLASS_COMBINATIONS_SQL = _with(SAFE_CTES, f"""
, u AS (SELECT DISTINCT member_token AS t, lower(drug_class_category) AS c FROM cs
        WHERE member_token IS NOT NULL AND NOT {_blank('drug_class_category')}),
s AS (SELECT t, [c] AS drug_classes FROM u UNION ALL SELECT s.t, list_append(drug_classes, c) FROM s JOIN u ON s.t = u.t AND c > drug_classes[-1]),
n AS (SELECT drug_classes, count(*) AS member_count, count(*) / (SELECT count(DISTINCT t) FROM u) AS share FROM s GROUP BY ALL)
SELECT drug_classes, member_count, share,
       share / (SELECT product(x.share) FROM n x WHERE len(x.drug_classes) = 1 AND list_contains(n.drug_classes, x.drug_classes[1])) AS lift
FROM n WHERE len(drug_classes) > 1 AND member_count >= 11 AND share >= 0.2""").replace("WITH ", "WITH RECURSIVE ", 1)

PLAN_RETENTION_CURVES_SQL = _with(SAFE_CTES + """,
sp AS (SELECT plan_id, termination_date <= DATE '2026-06-30' AS over,
              datediff('month', effective_date, least(termination_date, DATE '2026-06-30')) AS months
       FROM (SELECT DISTINCT enrollment_id, member_token, plan_id, effective_date, termination_date FROM es)
       WHERE effective_date <= DATE '2026-06-30' AND (termination_date IS NULL OR termination_date >= effective_date)),
g AS (SELECT plan_id, CAST(unnest(range(max(months) + 1)) AS INTEGER) AS month FROM sp GROUP BY plan_id),
r AS (SELECT g.plan_id, month, count(*) AS at_risk, count(*) FILTER (over AND months = month) AS ended
      FROM g JOIN sp ON g.plan_id = sp.plan_id AND months >= month GROUP BY ALL)""", """
SELECT plan_id, month, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY plan_id ORDER BY month) AS retained_share
FROM r""")

UNUSUAL_CLAIM_LOADS_SQL = f"""
WITH v AS (UNPIVOT ({CLAIMS_QUALITY_BY_RECEIVED_DAY_SQL})
           ON row_count, missing_values, invalid_dates, unmatched_member_ids, null_paid_amounts, late_lines INTO NAME counter VALUE value),
h AS (SELECT a.received_date, a.counter, a.value, list(b.value ORDER BY b.received_date DESC)[:8] AS history
      FROM v a JOIN v b ON a.counter = b.counter AND b.received_date < a.received_date
           AND dayofweek(a.received_date) = dayofweek(b.received_date) GROUP BY ALL HAVING count(*) >= 8),
m AS (SELECT *, list_median(history) AS usual FROM h)
SELECT received_date, counter, value, usual, greatest(1, list_median(list_transform(history, lambda x: abs(x - usual)))) AS spread
FROM m WHERE abs(value - usual) > 6 * spread"""

CLAIMS_RECONCILIATION_SQL = _with(SAFE_CTES, f"""
SELECT strftime(received_at, '%Y-%m') AS received_month,
       CASE WHEN member_id NOT IN (SELECT member_id FROM m) THEN 'Unknown member'
            WHEN NOT {_valid_date('claim_date')} THEN 'Invalid date'
            WHEN {_num('paid_amount', 18, 2)} IS NULL THEN 'Invalid amount'
            WHEN source_line NOT IN (SELECT source_line FROM c_plan) THEN 'No plan' ELSE 'Published' END AS outcome,
       count(*) AS line_count, CAST(coalesce(sum({_num('paid_amount', 18, 2)}), 0) AS DECIMAL(38,2)) AS total_paid
FROM c GROUP BY ALL""")

SPEND_CHANGE_DRIVERS_SQL = _with(SAFE_CTES + MEMBER_MONTHS_CTE + """,
held AS (SELECT DISTINCT month, member_token FROM es JOIN months ON effective_date <= m_end
              AND (termination_date IS NULL OR termination_date >= m_start) WHERE member_token IS NOT NULL),
n AS (SELECT count(*) FILTER (month <= '2025-06') AS m0, count(*) FILTER (month >= '2026-01') AS m1 FROM held),
t AS (SELECT drug_class_category, claim_month >= '2026-01' AS late, count(*) AS c, sum(paid_amount) AS s FROM cs
      WHERE claim_month BETWEEN '2025-01' AND '2025-06' OR claim_month BETWEEN '2026-01' AND '2026-06' GROUP BY ALL),
d AS (SELECT drug_class_category, coalesce(sum(s) FILTER (NOT late), 0) AS s0, coalesce(sum(s) FILTER (late), 0) AS s1,
             coalesce(sum(c) FILTER (NOT late), 0) AS c0, coalesce(sum(c) FILTER (late), 0) AS c1 FROM t GROUP BY ALL),
p AS (SELECT *, CASE WHEN c0 > 0 THEN s0::DOUBLE / c0 ELSE s1::DOUBLE / c1 END AS p0,
             CASE WHEN c1 > 0 THEN s1::DOUBLE / c1 ELSE s0::DOUBLE / c0 END AS p1 FROM d)""", """
SELECT drug_class_category, CAST(s0 AS DECIMAL(38,2)) AS spend_before, CAST(s1 AS DECIMAL(38,2)) AS spend_after,
       CASE WHEN m0 > 0 THEN s0::DOUBLE * (m1::DOUBLE / m0 - 1) END AS membership_effect,
       CASE WHEN m0 > 0 THEN p0 * (c1::DOUBLE - c0::DOUBLE * m1 / m0) END AS use_effect,
       CASE WHEN m0 > 0 THEN c1::DOUBLE * (p1 - p0) END AS cost_effect
FROM p, n""")
