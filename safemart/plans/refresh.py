"""The governed refresh: profile, de-identify, aggregate, publish, audit, describe.

One run reads the three raw extracts and the column policy with their declared
schemas (failing first, naming every missing table and column), then publishes:

1. ``ingestion_quality_summary`` and ``phi_pii_classification``;
2. ``members_safe``, ``enrollment_safe`` and ``pharmacy_claims_safe`` (claims
   partitioned by month);
3. the six marts, computed from the published safe tables read back, so the
   expensive de-identification runs once and the marts start from short lineage;
4. a re-identification scan of everything published, which aborts the run if a
   raw identifier value appears anywhere;
5. two audit events appended to the log as their own batch;
6. the manifest, written last as the completion marker.

Re-running replaces every published table and appends the run's audit events
again under the new run's id; earlier audit batches are never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safemart import presets
from safemart.operators import insights, marts, privacy, quality, safe_tables
from safemart.schemas import PUBLISHED_SCHEMAS
from safemart.sources import append_audit, open_sources, read_published, read_sources, write_table
from safemart.session import new_run_dir

SAFE_PARTITIONS = {"pharmacy_claims_safe": ["claim_month"]}


def _counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Row counts of several frames as one row with one column per name (one global aggregate)."""
    parts = None
    for name, df in frames.items():
        p = df.select(F.lit(name).alias("name"))
        parts = p if parts is None else parts.unionByName(p)
    return parts.agg(*[F.count_if(F.col("name") == n).alias(n) for n in frames])


def manifest(counts: DataFrame, policy: DataFrame, as_of: Column,
             allowed_tables: list[str] = presets.ALLOWED_TABLES) -> DataFrame:
    """The run manifest: one row of counts, policy column lists and the allowed tables."""
    def cols_with(action: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("action") == action, F.col("column_name"))))

    lists = policy.agg(
        cols_with("Mask").alias("masked_columns"),
        cols_with("Block").alias("blocked_columns"),
        cols_with("Aggregate only").alias("aggregate_only_columns"),
    )
    both = counts.unionByName(lists.select([F.lit(None).cast("bigint").alias(c) for c in counts.columns] +
                                           [F.col(c) for c in lists.columns]), allowMissingColumns=True)
    cnt = [F.max(c).alias(c) for c in counts.columns]
    lst = [F.first(c, ignorenulls=True).alias(c) for c in lists.columns]
    row = both.agg(*cnt, *lst)
    return row.select(
        as_of.cast("timestamp_ntz").alias("generated_at"),
        F.col("members").alias("raw_members"),
        F.col("enrollment").alias("raw_enrollment"),
        F.col("pharmacy_claims").alias("raw_pharmacy_claims"),
        F.col("members_safe").alias("members_safe_rows"),
        F.col("enrollment_safe").alias("enrollment_safe_rows"),
        F.col("pharmacy_claims_safe").alias("pharmacy_claims_safe_rows"),
        F.lit(True).alias("tokenized_member_id"),
        "masked_columns",
        "blocked_columns",
        "aggregate_only_columns",
        F.array(*[F.lit(t) for t in allowed_tables]).alias("allowed_tables"),
    )


def publish_safe(spark: SparkSession, payer: dict[str, DataFrame], out_dir: str, salt: str,
                 token_length: int = 12) -> dict[str, DataFrame]:
    """Publish the three safe tables and return them read back.

    First-enrollment attribution needs each span's extract position, which is not
    published; the returned enrollment comes from an unpublished work table that has it.
    """
    built = safe_tables.safe_tables(payer, salt, token_length)
    ordered = spark.read.parquet(write_table(built["enrollment_safe"], out_dir, "_enrollment_with_order"))
    built["enrollment_safe"] = ordered
    for name, df in built.items():
        write_table(safe_tables.publishable(df, name), out_dir, name, partition_by=SAFE_PARTITIONS.get(name))
    return {name: read_published(spark, out_dir, name) for name in built} | {"enrollment_safe": ordered}


def publish_safe_and_marts(spark: SparkSession, payer: dict[str, DataFrame], out_dir: str, salt: str,
                           as_of: Column | None = None, token_length: int = 12,
                           summary: DataFrame | None = None) -> dict[str, DataFrame]:
    """Publish the three safe tables, then the six marts computed from them; return the marts read back.

    The safe tables are built once and written; the marts start from the written
    tables, so de-identification is not repeated per mart. Without a quality
    summary the raw tables are profiled here.
    """
    safe = publish_safe(spark, payer, out_dir, salt, token_length)
    if summary is None:
        summary = quality.ingestion_quality_summary(payer)
    for name, df in marts.marts(safe, summary, as_of).items():
        write_table(df, out_dir, name)
    return {name: read_published(spark, out_dir, name) for name in marts.MART_NAMES}


def run(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    audit_log: str,
    salt: str,
    as_of: Column | None = None,
    run_id: str | None = None,
    token_length: int = 12,
) -> DataFrame:
    """Run the whole governed refresh and return its manifest (one row), as written.

    Without ``as_of``, the session's local time is read once at the start, so the
    audit events, the KPI month label and the manifest all carry the same instant.

    The manifest marks a complete refresh: it is emptied first and written last. Tables are
    built in a work folder and replace the published ones only after the scan for raw
    identifiers has passed, so a failed run leaves the earlier tables in place.
    """
    if as_of is None:
        now = spark.range(1).select(F.localtimestamp().alias("t")).first()["t"]
        as_of = F.lit(now).cast("timestamp_ntz")
    run_id = run_id or uuid.uuid4().hex
    raw = read_sources(spark, source_dir, ["members", "enrollment", "pharmacy_claims", "column_policy"])
    payer = {k: raw[k] for k in ("members", "enrollment", "pharmacy_claims")}

    write_table(spark.createDataFrame([], "generated_at timestamp_ntz"), out_dir, "manifest")
    staging = new_run_dir(spark, "refresh")
    write_table(quality.ingestion_quality_summary(payer), staging, "ingestion_quality_summary")
    sources = open_sources(spark, source_dir, list(payer))
    write_table(privacy.classify_columns(spark, sources, raw["column_policy"]), staging, "phi_pii_classification")
    summary = read_published(spark, staging, "ingestion_quality_summary")
    publish_safe_and_marts(spark, payer, staging, salt, as_of, token_length, summary)

    names = [n for n in PUBLISHED_SCHEMAS if n not in ("audit_log", "quality_issue_rows")]
    published = {n: read_published(spark, staging, n) for n in names}
    ids = privacy.identifier_values(payer["members"], ["member_id", "member_name", "email", "phone", "ssn"])
    privacy.assert_no_identifiers(privacy.reidentification_scan(published, ids))

    for name, df in published.items():
        write_table(df, out_dir, name, partition_by=SAFE_PARTITIONS.get(name))
    published = {n: read_published(spark, out_dir, n) for n in names}

    append_audit(insights.run_events(spark, as_of), audit_log, f"refresh-{run_id}")

    safe = {n: published[n] for n in ("members_safe", "enrollment_safe", "pharmacy_claims_safe")}
    counts = _counts({**payer, **safe})
    write_table(manifest(counts, raw["column_policy"], as_of).coalesce(1), out_dir, "manifest", fmt="parquet")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/manifest")
