"""The three de-identified payer tables built from the raw extracts.

Each builder returns the published columns plus ``source_line`` (the extract
position), which later joins need for "first row" rules; ``publishable`` drops it.
Child rows are kept only when their member id equals a roster id exactly, as a
semi-join: Spark's adaptive execution broadcasts the roster ids when they are
small at run time and splits a hot member's partition when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safemart import presets
from safemart.functions import parse_date, parse_decimal, tokenize
from safemart.operators.clean import keep_first, keep_matched
from safemart.schemas import PUBLISHED_SCHEMAS


def publishable(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of published table ``name``, in order."""
    return df.select([f.name for f in PUBLISHED_SCHEMAS[name].fields])


def members_safe(members: DataFrame, salt: str, token_length: int = 12,
                 no_condition: str = presets.NO_CONDITION) -> DataFrame:
    """First roster line per exact member id, tokenized, risk parsed (0 when invalid), condition as a flag."""
    first = keep_first(members, ["member_id"], "source_line")
    return first.select(
        tokenize("member_id", salt, token_length).alias("member_token"),
        "age_group",
        "county",
        "state",
        F.coalesce(parse_decimal("risk_score", 18, 9), F.lit(0).cast("decimal(18,9)")).alias("risk_score"),
        (F.col("chronic_condition") != F.lit(no_condition)).alias("chronic_condition_flag"),
        "source_line",
    )


def enrollment_safe(enrollment: DataFrame, members: DataFrame, salt: str, token_length: int = 12) -> DataFrame:
    """Spans of known members with a valid start date; a bad end date becomes null. No dedup."""
    known = keep_matched(enrollment, members, "member_id")
    return (
        known.withColumn("effective", parse_date("effective_date"))
        .where(F.col("effective").isNotNull())
        .select(
            "enrollment_id",
            tokenize("member_id", salt, token_length).alias("member_token"),
            "plan_id",
            "plan_name",
            "plan_type",
            "status",
            F.col("effective").alias("effective_date"),
            parse_date("termination_date").alias("termination_date"),
            "source_line",
        )
    )


def claims_with_parsed_fields(claims: DataFrame, members: DataFrame | None, salt: str,
                              token_length: int = 12) -> DataFrame:
    """Surviving claim lines with the parsed claim date and received time kept alongside the safe columns.

    ``members=None`` means the lines were already restricted to known members.
    """
    known = claims if members is None else keep_matched(claims, members, "member_id")
    return (
        known.withColumn("_date", parse_date("claim_date"))
        .withColumn("_paid", parse_decimal("paid_amount", 18, 2))
        .where(F.col("_date").isNotNull() & F.col("_paid").isNotNull())
        .select(
            "claim_id",
            tokenize("member_id", salt, token_length).alias("member_token"),
            F.col("drug_class").alias("drug_class_category"),
            F.date_format("_date", "yyyy-MM").alias("claim_month"),
            F.col("_paid").alias("paid_amount"),
            "claim_status",
            "source_line",
            F.col("_date").alias("claim_date"),
            "received_at",
        )
    )


def pharmacy_claims_safe(claims: DataFrame, members: DataFrame | None, salt: str,
                         token_length: int = 12) -> DataFrame:
    """Claim lines of known members with a valid date and amount, coarsened to month, pharmacy dropped."""
    return claims_with_parsed_fields(claims, members, salt, token_length).drop("claim_date", "received_at")


def safe_tables(raw: dict[str, DataFrame], salt: str, token_length: int = 12) -> dict[str, DataFrame]:
    """All three safe tables (with ``source_line``) from the raw extracts."""
    m = raw["members"]
    return {
        "members_safe": members_safe(m, salt, token_length),
        "enrollment_safe": enrollment_safe(raw["enrollment"], m, salt, token_length),
        "pharmacy_claims_safe": pharmacy_claims_safe(raw["pharmacy_claims"], m, salt, token_length),
    }
