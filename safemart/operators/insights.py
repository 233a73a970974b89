"""Question screening, answers from the marts, and audit events, over tables of questions.

A question log ``(question_id, asked_at, user_role, question)`` is routed by an ordered
``CASE`` of substring rules. Answers are built once per intent from the marts' headline
rows (a table of at most one row per intent), then attached to every question by a
broadcast join on intent: the broadcast side is bounded by the number of intents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safemart import presets
from safemart.functions import to_whole_second
from safemart.operators.clean import with_position


def _contains_any(text: Column, terms: list[str]) -> Column:
    cond = F.lit(False)
    for t in terms:
        cond = cond | text.contains(t)
    return cond


def route(question: Column, blocked_terms: list[str] = presets.BLOCKED_TERMS,
          rules=presets.ROUTING_RULES, default: str = presets.DEFAULT_INTENT,
          blocked: str = presets.BLOCKED_INTENT) -> Column:
    """Intent of a question: blocked terms first, then the first matching rule, else ``default``.

    Text is lower-cased (Unicode rules, no trimming) and null is treated as ``""``.
    """
    text = F.lower(F.coalesce(question, F.lit("")))
    expr = F.when(_contains_any(text, blocked_terms), F.lit(blocked))
    for all_of, any_of, intent in rules:
        cond = _contains_any(text, any_of)
        for term in all_of:
            cond = cond & text.contains(term)
        expr = expr.when(cond, F.lit(intent))
    return expr.otherwise(F.lit(default))


def route_questions(questions: DataFrame) -> DataFrame:
    return questions.select("question_id", "asked_at", "user_role", "question",
                            route(F.col("question")).alias("intent"))


# ---- headline rows -------------------------------------------------------------------------

def _top_rows(marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The row of each given mart that its answer is made from (ties to the smallest key)."""
    order = {
        "active_members_by_plan": [F.desc("active_members"), F.asc("plan_name"), F.asc("plan_type")],
        "pbm_spend_by_plan": [F.desc("total_pbm_spend"), F.asc("plan_name"), F.asc("plan_type")],
        "rx_spend_by_age_group": [F.desc("avg_rx_spend"), F.asc("age_group")],
        "claims_trend_by_month": [F.desc("claim_month")],
        "executive_metrics": [F.desc("month")],
    }
    return {name: marts[name].orderBy(*keys).limit(1) for name, keys in order.items() if name in marts}


HEADLINES = {  # label and value of each mart's headline
    "active_members_by_plan": ("plan_name", "active_members"),
    "pbm_spend_by_plan": ("plan_name", "total_pbm_spend"),
    "rx_spend_by_age_group": ("age_group", "avg_rx_spend"),
    "claims_trend_by_month": ("claim_month", "total_pbm_spend"),
    "executive_metrics": ("month", "total_pbm_spend"),
}


def _headline(mart: str) -> list[Column]:
    label, value = HEADLINES[mart]
    return [F.col(label).cast("string").alias("label"), F.col(value).cast("double").alias("value")]


def headline_rows(marts: dict[str, DataFrame]) -> DataFrame:
    """The row each answer is made from: one per given mart that is not empty."""
    rows = [df.select(F.lit(name).alias("mart"), *_headline(name)) for name, df in _top_rows(marts).items()]
    return reduce(DataFrame.unionByName, rows)


# ---- answers ---------------------------------------------------------------------------------

def _count(c: Column) -> Column:
    return F.format_number(c.cast("double"), 0)


def _money(c: Column) -> Column:
    return F.concat(F.lit("$"), F.format_number(c.cast("double"), 2))


SQL_USED = {
    "active_members_by_plan": "SELECT plan_name, plan_type, active_members FROM active_members_by_plan "
                              "ORDER BY active_members DESC, plan_name, plan_type LIMIT 1",
    "pbm_spend_by_plan": "SELECT plan_name, plan_type, total_pbm_spend FROM pbm_spend_by_plan "
                         "ORDER BY total_pbm_spend DESC, plan_name, plan_type LIMIT 1",
    "rx_spend_by_age_group": "SELECT age_group, avg_rx_spend FROM rx_spend_by_age_group "
                             "ORDER BY avg_rx_spend DESC, age_group LIMIT 1",
    "claims_trend_by_month": "SELECT claim_month, total_pbm_spend, claim_count FROM claims_trend_by_month "
                             "ORDER BY claim_month DESC LIMIT 1",
    "executive_summary": "SELECT month, active_members, total_pbm_spend, high_risk_members, compliance_score "
                         "FROM executive_metrics LIMIT 1",
}

NO_DATA = {
    "active_members_by_plan": "No enrollment figures are available yet.",
    "pbm_spend_by_plan": "No plan spend figures are available yet.",
    "rx_spend_by_age_group": "No age-group spend figures are available yet.",
    "claims_trend_by_month": "No monthly claim figures are available yet.",
    "executive_summary": "No headline metrics are available yet.",
}


def _sentence(mart: str) -> Column:
    """The answer text, from the mart's headline row."""
    parts = {
        "active_members_by_plan": [F.col("plan_name"), F.lit(" has the most active members: "), _count(F.col("active_members"))],
        "pbm_spend_by_plan": [F.col("plan_name"), F.lit(" has the highest pharmacy spend: "), _money(F.col("total_pbm_spend"))],
        "rx_spend_by_age_group": [F.lit("Spend per claim peaks in age group "), F.col("age_group"), F.lit(", at "),
                                  _money(F.col("avg_rx_spend")), F.lit(" on average")],
        "claims_trend_by_month": [F.lit("In "), F.col("claim_month"), F.lit(", the latest month, pharmacy spend was "),
                                  _money(F.col("total_pbm_spend")), F.lit(" across "), _count(F.col("claim_count")), F.lit(" claims")],
        "executive_metrics": [F.lit("Pharmacy spend up to "), F.col("month"), F.lit(": "), _money(F.col("total_pbm_spend")),
                              F.lit(". Members: "), _count(F.col("active_members")), F.lit(" active, "),
                              _count(F.col("high_risk_members")), F.lit(" high-risk. Compliance score: "),
                              F.col("compliance_score").cast("string")],
    }
    return F.concat(*parts[mart], F.lit("."), F.lit(presets.AGGREGATE_NOTICE))


def mart_of(intent: str) -> str:
    """The mart that answers an intent."""
    return "executive_metrics" if intent == "executive_summary" else intent


def answer_table(spark: SparkSession, marts: dict[str, DataFrame]) -> DataFrame:
    """One row per intent with its answer text, SQL, lineage and privacy fields.

    An intent whose mart is not given, or is empty, says that there are no figures.
    """
    top = _top_rows(marts)
    found = spark.createDataFrame([], "intent string, label string, value double, answer string")
    for intent in SQL_USED:
        mart = mart_of(intent)
        if mart in top:
            found = found.unionByName(top[mart].select(F.lit(intent).alias("intent"), *_headline(mart), _sentence(mart).alias("answer")))
    intents = spark.createDataFrame(
        [(i, SQL_USED[i], presets.TABLES_USED[i], NO_DATA[i]) for i in SQL_USED]
        + [(presets.BLOCKED_INTENT, presets.NO_SQL, presets.TABLES_USED[presets.BLOCKED_INTENT], None)],
        "intent string, sql_used string, tables_used string, no_data string",
    )
    blocked = F.col("intent") == presets.BLOCKED_INTENT
    return intents.join(found, "intent", "left").select(
        "intent",
        (~blocked).alias("allowed"),
        F.when(blocked, F.lit(presets.BLOCKED_ANSWER)).otherwise(F.coalesce("answer", "no_data")).alias("answer"),
        "sql_used",
        "tables_used",
        F.when(blocked, F.lit(presets.BLOCKED_PRIVACY))
        .otherwise(F.lit(presets.ALLOWED_PRIVACY)).alias("privacy_status"),
        F.lit(presets.CONFIDENCE).alias("confidence"),
        F.when(blocked, F.lit(presets.BLOCKED_REASON)).otherwise(F.lit(presets.ALLOWED_REASON)).alias("reason"),
        "label",
        "value",
    )


ANSWER_COLUMNS = ["question_id", "asked_at", "question", "intent", "allowed", "answer", "sql_used",
                  "tables_used", "privacy_status", "confidence", "reason"]


def answer_questions(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """One response per question row (repeats included), joined to its intent's answer."""
    routed = questions.withColumn("intent", route(F.col("question")))
    return routed.join(F.broadcast(answers), "intent", "left").select(*ANSWER_COLUMNS, "user_role", "label", "value")


# ---- audit ---------------------------------------------------------------------------------

def audit_events(responses: DataFrame) -> DataFrame:
    """Audit rows for answered questions: one per response, allowed or blocked."""
    return responses.select(
        to_whole_second(F.col("asked_at").cast("timestamp_ntz")).alias("event_time"),
        "user_role",
        F.coalesce(F.col("question"), F.lit("")).alias("question_or_action"),
        F.when(F.col("allowed"), F.lit("Allowed")).otherwise(F.lit("Blocked")).alias("allowed_or_blocked"),
        "reason",
        F.col("tables_used").alias("tables_accessed"),
        "privacy_status",
    )


def question_audit_events(questions: DataFrame) -> DataFrame:
    """Audit rows straight from a question log (routing decides allowed/blocked and lineage)."""
    intent = route(F.col("question"))
    blocked = intent == presets.BLOCKED_INTENT
    lineage = F.create_map(*[x for k, v in presets.TABLES_USED.items() for x in (F.lit(k), F.lit(v))])
    return questions.select(
        to_whole_second(F.col("asked_at").cast("timestamp_ntz")).alias("event_time"),
        "user_role",
        F.coalesce(F.col("question"), F.lit("")).alias("question_or_action"),
        F.when(blocked, F.lit("Blocked")).otherwise(F.lit("Allowed")).alias("allowed_or_blocked"),
        F.when(blocked, F.lit(presets.BLOCKED_REASON)).otherwise(F.lit(presets.ALLOWED_REASON)).alias("reason"),
        F.element_at(lineage, intent).alias("tables_accessed"),
        F.when(blocked, F.lit(presets.BLOCKED_PRIVACY))
        .otherwise(F.lit(presets.ALLOWED_PRIVACY)).alias("privacy_status"),
    )


def run_events(spark: SparkSession, as_of: Column) -> DataFrame:
    """The two audit events of one refresh run (roles System and Compliance Officer)."""
    rows = spark.createDataFrame(presets.RUN_EVENTS, "user_role string, question_or_action string")
    return rows.select(
        to_whole_second(as_of.cast("timestamp_ntz")).alias("event_time"),
        "user_role",
        "question_or_action",
        F.lit("Allowed").alias("allowed_or_blocked"),
        F.lit(presets.RUN_EVENT_REASON).alias("reason"),
        F.lit(presets.RUN_EVENT_TABLES).alias("tables_accessed"),
        F.lit(presets.RUN_EVENT_PRIVACY).alias("privacy_status"),
    )


AUDIT_ORDER = ["user_role", "question_or_action", "allowed_or_blocked", "reason", "tables_accessed", "privacy_status"]


def audit_recent(audit_log: DataFrame, limit: int | None = None) -> DataFrame:
    """The log newest first, numbered from 1; ``limit`` keeps only the newest rows when given.

    The whole log is numbered by a distributed sort (see ``with_position``); with a
    ``limit`` only the newest rows are taken first, as a top-k.
    """
    order = [F.desc_nulls_last("event_time")] + [F.asc_nulls_first(c) for c in AUDIT_ORDER]
    if limit:
        top = audit_log.orderBy(*order).limit(limit)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
                          *audit_log.columns)
    return with_position(audit_log, order)


def blocked_questions_by_role_day(audit_log: DataFrame) -> DataFrame:
    return audit_log.groupBy(F.to_date("event_time").alias("event_date"), "user_role").agg(
        F.count_if(F.col("allowed_or_blocked") == "Allowed").alias("allowed_events"),
        F.count_if(F.col("allowed_or_blocked") == "Blocked").alias("blocked_events"),
    )


def requests_by_role_day(audit_log: DataFrame) -> DataFrame:
    """Audited requests per day and role, and how many of them were allowed and blocked."""
    return blocked_questions_by_role_day(audit_log).select(
        "event_date", "user_role", (F.col("allowed_events") + F.col("blocked_events")).alias("requests"),
        F.col("allowed_events").alias("allowed_requests"), F.col("blocked_events").alias("blocked_requests"))


def question_intent_mix_by_day(questions: DataFrame) -> DataFrame:
    return questions.groupBy(F.to_date("asked_at").alias("asked_date"),
                             route(F.col("question")).alias("intent")).agg(
        F.count_distinct("question_id").alias("requests"))
