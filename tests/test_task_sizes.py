"""What one task holds does not grow with the tables."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from safemart import session
from safemart.operators import clean
from safemart.operators.classifier import MEMBERS_PER_TASK, tasks_for
from safemart.sources import published, write_table


def test_training_tasks_grow_with_the_members():
    assert tasks_for(0) == 8
    assert all(n / tasks_for(n) <= MEMBERS_PER_TASK for n in (1, 400_001, 22_000_000))


def test_partitioned_tables_are_dealt_out_before_they_are_written(spark, tmp_path):
    rows = spark.range(0, 800, 1, 8).select("id", F.format_string("2025-%02d", F.col("id") % 4 + 1).alias("claim_month"))
    path = write_table(rows, str(tmp_path), "claims", partition_by=["claim_month"])
    assert len(glob.glob(f"{path}/*/*.parquet")) == 4  # not one for each month and task that read it
    assert spark.read.parquet(path).count() == 800


def test_a_limit_for_hot_keys_is_set_only_where_there_is_none(spark):
    before = spark.conf.get(session.SKEW_CONF, None)
    try:
        spark.conf.unset(session.SKEW_CONF)
        session.split_hot_keys(spark)
        assert spark.conf.get(session.SKEW_CONF) == "64m"
        spark.conf.set(session.SKEW_CONF, "100m")
        session.split_hot_keys(spark)
        assert spark.conf.get(session.SKEW_CONF) == "100m"
    finally:
        spark.conf.set(session.SKEW_CONF, before) if before else spark.conf.unset(session.SKEW_CONF)


def test_a_hot_members_lines_are_joined_without_sorting_them(spark):
    lines = spark.range(20_000).select("id", F.expr("if(id % 2 = 0, 'hot', string(id))").alias("member_id"))
    roster = spark.range(0, 20_000, 5).select(F.expr("if(id = 0, 'hot', string(id))").alias("member_id"))
    small = "spark.sql.autoBroadcastJoinThreshold"
    names = [small, session.PARTITION_CONF, session.HASH_JOIN_CONF]
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name in names:
            spark.conf.unset(name)
        spark.conf.set(small, "-1")
        session.split_hot_keys(spark)
        assert spark.conf.get(session.PARTITION_CONF) == "32m"
        known = clean.keep_matched(lines, roster, "member_id")
        assert len(known.collect()) == 12_000
        plan = known._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_large_files_are_read_in_pieces(spark, tmp_path):
    path = write_table(spark.range(0, 5_000_000, 1, 1).select(F.rand(7).alias("x")), str(tmp_path), "numbers")  # 40 MB
    names = [session.SCAN_CONF, "spark.sql.files.minPartitionNum"]
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        spark.conf.unset(session.SCAN_CONF)
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        session.split_hot_keys(spark)
        assert spark.read.parquet(path).rdd.getNumPartitions() == 2
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)


def test_csv_tables_are_written_in_files_of_limited_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(published, "CSV_ROWS_PER_FILE", 100)
    path = write_table(spark.range(250).coalesce(1), str(tmp_path), "ids", fmt="csv")
    assert len(glob.glob(f"{path}/*.csv")) == 3
    assert spark.read.csv(path, header=True).count() == 250
