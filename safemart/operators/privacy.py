"""Column policy, masked views and checks that published data cannot single anyone out.

The column policy is a small table (one row per governed column). It is read
as a DataFrame for reports; to build a projection the rows for the table's own
columns are fetched to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safemart import presets
from safemart.functions import is_blank, mask_email, mask_name, mask_phone, tokenize
from safemart.operators import marts

MASKS = {"member_name": mask_name, "email": mask_email, "phone": mask_phone}


class PolicyViolation(PermissionError):
    """Raised when a caller asks for a column the policy blocks."""


@dataclass(frozen=True)
class ColumnRule:
    column_name: str
    data_type: str
    risk_level: str
    action: str
    rationale: str


def load_policy(policy: DataFrame, columns: list[str]) -> dict[str, ColumnRule]:
    """The policy rows of the given columns, keyed by column name."""
    rows = policy.where(F.col("column_name").isin(columns)).collect()
    return {r["column_name"]: ColumnRule(**r.asDict()) for r in rows}


def classify_columns(spark: SparkSession, tables: dict[str, DataFrame], policy: DataFrame) -> DataFrame:
    """One row per column of each table with its policy class; uncovered columns are ``Unclassified``.

    Only schemas are read, never data values.
    """
    cols = [(t, f.name) for t, df in tables.items() for f in df.schema.fields]
    catalog = spark.createDataFrame(cols, "table_name string, column_name string")
    joined = catalog.join(policy, "column_name", "left")
    return joined.select(
        "table_name",
        "column_name",
        F.coalesce(F.col("data_type"), F.lit("Unclassified")).alias("data_type"),
        "risk_level",
        "action",
        "rationale",
    )


def apply_policy(
    df: DataFrame,
    policy: dict[str, ColumnRule],
    salt: str,
    keep: list[str] | None = None,
    key_columns: list[str] | None = None,
    token_length: int = 12,
) -> DataFrame:
    """De-identify ``df`` in one projection driven by the policy.

    ``Tokenize`` columns become ``<name minus _id>_token``; ``Mask`` columns keep their
    names, masked; ``Allow grouped`` columns are copied. ``Block``, ``Aggregate only``
    and ``Allow aggregated`` columns (fit only for sums, not for a row-level view) and
    columns without a rule are dropped.
    ``key_columns`` pass through unchanged, so the policy may not govern them except by
    ``Allow grouped``. ``keep`` restricts the output further; asking either way for a
    column that the policy does not let through raises :class:`PolicyViolation`.
    """
    key_columns = key_columns or []
    refused = [c for c in keep or [] if c in policy and policy[c].action in ("Block", "Aggregate only")]
    refused += [c for c in key_columns if c in policy and policy[c].action != "Allow grouped"]
    if refused:
        raise PolicyViolation("the column policy forbids emitting: " + ", ".join(refused))
    out = [F.col(c) for c in key_columns]
    for c in df.columns:
        if c in key_columns or c not in policy or (keep is not None and c not in keep):
            continue
        action = policy[c].action
        if action == "Tokenize":
            name = c[:-3] + "_token" if c.endswith("_id") else c + "_token"
            out.append(tokenize(c, salt, token_length).alias(name))
        elif action == "Mask":
            if c not in MASKS:
                raise PolicyViolation(f"no mask is defined for column {c!r}")
            out.append(MASKS[c](c).alias(c))
        elif action == "Allow grouped":
            out.append(F.col(c))
    return df.select(out)


def token_collisions(id_columns: list[DataFrame], salt: str, token_length: int = 12) -> DataFrame:
    """Tokens shared by two or more distinct non-blank ids, with how many ids share each."""
    ids = None
    for df in id_columns:
        part = df.select(F.col("member_id"))
        ids = part if ids is None else ids.unionByName(part)
    distinct = ids.where(~is_blank("member_id")).distinct()
    return (
        distinct.select(tokenize("member_id", salt, token_length).alias("member_token"))
        .groupBy("member_token")
        .agg(F.count("*").alias("id_count"))
        .where(F.col("id_count") >= 2)
    )


def k_anonymity_report(members_safe: DataFrame, quasi: list[str], k: int = presets.MIN_CELL_SIZE) -> DataFrame:
    """Quasi-identifier combinations held by fewer than ``k`` rows."""
    return members_safe.groupBy(*quasi).agg(F.count("*").alias("member_count")).where(F.col("member_count") < k)


def small_cell_suppression(claims_with_members: DataFrame, cells: list[str],
                           k: int = presets.MIN_CELL_SIZE) -> DataFrame:
    """Spend per cell, with every figure nulled where fewer than ``k`` distinct members stand behind it."""
    agg = claims_with_members.groupBy(*cells).agg(
        F.count_distinct("member_token").alias("_members"),
        F.count("*").alias("_claims"),
        F.sum("paid_amount").cast("decimal(38,2)").alias("_spend"),
    )
    ok = F.col("_members") >= k
    return agg.select(
        *cells,
        F.when(ok, F.col("_members")).alias("member_count"),
        F.when(ok, F.col("_claims")).alias("claim_count"),
        F.when(ok, F.col("_spend")).alias("total_rx_spend"),
        (~ok).alias("suppressed"),
    )


def disclosure_check(safe: dict[str, DataFrame], k: int = presets.MIN_CELL_SIZE,
                     active: str = presets.ACTIVE_STATUS) -> DataFrame:
    """Rows of the published marts that rest on fewer than ``k`` distinct members."""
    m, e, c = safe["members_safe"], safe["enrollment_safe"], safe["pharmacy_claims_safe"]
    behind = {
        "active_members_by_plan": (e.where(F.col("status") == active), ["plan_name", "plan_type"]),
        "pbm_spend_by_plan": (marts.claims_with_first_plan(c, e), ["plan_name", "plan_type"]),
        "rx_spend_by_age_group": (marts.claims_with_member_attributes(c, m), ["age_group"]),
        "claims_trend_by_month": (c, ["claim_month"]),
        "high_risk_members_by_plan": (marts.enrollment_with_risk(e, m), ["plan_name"]),
    }
    out = None
    for name, (rows, keys) in behind.items():
        small = rows.groupBy(*keys).agg(F.count_distinct("member_token").alias("member_count")).where(F.col("member_count") < k)
        group_2 = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        part = small.select(F.lit(name).alias("mart"), F.col(keys[0]).alias("group_1"), group_2.alias("group_2"), "member_count")
        out = part if out is None else out.unionByName(part)
    return out


def identifier_values(members: DataFrame, kinds: list[str]) -> DataFrame:
    """Distinct non-blank raw identifier texts, tagged with their kind."""
    out = None
    for k in kinds:
        part = members.where(~is_blank(k)).select(F.col(k).alias("value"), F.lit(k).alias("kind"))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def reidentification_scan(published: dict[str, DataFrame], identifiers: DataFrame) -> DataFrame:
    """Cells of published tables that equal a raw identifier value exactly.

    Every string cell is unpivoted to ``(table, column, value)`` and counted per distinct
    value first (combined map-side, so a value repeated in millions of cells, such as a
    status or month label, becomes one row per task), then equi-joined to the identifier
    values: one shuffle join whatever the number of columns.
    """
    cells = None
    for name, df in published.items():
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not text_cols:
            continue
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols
        ])).alias("x")).select(F.lit(name).alias("table_name"), "x.column_name", "x.value").where(
            F.col("value").isNotNull())
        cells = stacked if cells is None else cells.unionByName(stacked)
    counted = cells.groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))
    hits = counted.join(identifiers, "value", "inner")
    return hits.groupBy("table_name", "column_name", "kind").agg(F.sum("n").cast("bigint").alias("hit_count"))


class ReidentificationRisk(RuntimeError):
    """Raised when a published table holds a raw identifier value."""


def assert_no_identifiers(scan: DataFrame) -> None:
    """Fail the publication when the scan found any raw identifier in published data."""
    found = scan.collect()  # one row for each column and kind of identifier at most
    if found:
        listed = ", ".join(f"{r['table_name']}.{r['column_name']} ({r['kind']}: {r['hit_count']})" for r in found)
        raise ReidentificationRisk("raw identifiers found in published tables: " + listed)

