"""Members using each drug class, kept current with every load of claims.

The stored state is one row for each pair of member token and drug class, under the load
that brought the pair first. A load's own pairs are compared with it, and only new ones are
added and counted, so no claim line is read twice and a repeated load changes nothing. Raw
member ids are never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safemart.operators import safe_tables
from safemart.sources import read_published, write_table
from safemart.streaming import progress

TABLE = "members_served_by_load"


def _count_new(spark: SparkSession, folder: str) -> dict[progress.Load, str]:
    """Count the pairs of each finished load that is not counted yet; returns the folders of all counts."""
    counted = progress.finished(spark, f"{folder}/counts")
    for load, pairs in progress.finished(spark, f"{folder}/pairs").items():
        if load not in counted:
            new = spark.read.parquet(pairs).groupBy("drug_class_category").agg(F.count("member_token").alias("new_members"))
            new.coalesce(1).write.parquet(progress.new_folder(f"{folder}/counts", load))
    return progress.finished(spark, f"{folder}/counts")


def publish_counts(spark: SparkSession, folder: str) -> None:
    """Publish the figures of all finished loads, one row for each load and class known by then."""
    parts = [spark.read.parquet(path).withColumn("load_month", F.lit(load.period)) for load, path in _count_new(spark, folder).items()]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    classes = counts.groupBy("drug_class_category").agg(F.min("load_month").alias("first"))
    months = F.array(*(F.lit(m) for m in sorted({load.period for load in progress.finished(spark, f"{folder}/counts")})))
    due = classes.withColumn("load_month", F.explode(months)).where("load_month >= first").select(
        "drug_class_category", "load_month", F.lit(0).cast("long").alias("new_members"))
    by_month = counts.unionByName(due).groupBy("load_month", "drug_class_category").agg(F.sum("new_members").alias("new_members"))
    so_far = F.sum("new_members").over(Window.partitionBy("drug_class_category").orderBy("load_month"))
    write_table(by_month.select("load_month", "drug_class_category", so_far.alias("members_so_far"), "new_members"), folder, TABLE)


def fold_in_loads(claims: DataFrame, members: DataFrame, salt: str, folder: str) -> DataFrame:
    """Count the members whom new lines add to each drug class, one received month at a time.

    A class whose lines all lack a member has a row with no members. The figures in ``folder``
    are published after each load and returned after the last.
    """
    spark = claims.sparkSession
    pairs_folder = f"{folder}/pairs"
    done = progress.finished(spark, pairs_folder)
    for load in progress.open_loads(claims, "yyyy-MM", done):
        lines = safe_tables.pharmacy_claims_safe(progress.lines_of(claims, load), members, salt)
        pairs = lines.select("drug_class_category", "member_token").distinct()
        if done:
            known = spark.read.parquet(*done.values())
            pairs = pairs.join(known, (pairs.drug_class_category == known.drug_class_category)
                               & pairs.member_token.eqNullSafe(known.member_token), "left_anti")
        pairs.write.parquet(progress.new_folder(pairs_folder, load))
        publish_counts(spark, folder)
        done = progress.finished(spark, pairs_folder)
    return read_published(spark, folder, TABLE)
