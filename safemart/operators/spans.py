"""Overlapping enrollment spans of one member.

Pairs are enumerated without comparing every pair of a member's spans, and
without gathering any member's spans into one task:

1. Spans get global positions ``g`` in ``(token, start, ...)`` order by a
   distributed sort (``with_position``), so one token's spans are consecutive.
2. For each span, the number of span starts up to its end date (in the same
   global order) is read off a second distributed numbering of start and end
   events: a span's end event at event position ``p`` that is the ``q``-th end
   event has exactly ``p - q`` starts before it. That is the last position
   ``hi`` whose span starts on or before this span's end. An open end sorts after
   every day of its token.
3. Exploding ``(g, hi]`` and equi-joining on the unique key ``g`` yields exactly
   the candidate pairs; the work is proportional to real overlaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from safemart.operators.clean import set_aside, with_position

OPEN_END = "9999-12-31"


def overlapping_spans(enrollment_safe: DataFrame) -> DataFrame:
    """Pairs of distinct enrollment ids of one token whose day ranges intersect.

    A span runs from ``effective_date`` to ``termination_date`` inclusive, open-ended
    when the end is null. Exact copies are one span; null tokens are ignored.
    Needs a checkpoint folder (the numbering is checkpointed).
    """
    spans = (
        enrollment_safe.where(F.col("member_token").isNotNull())
        .select("member_token", "enrollment_id", "plan_id",
                F.col("effective_date").alias("s"), F.col("termination_date").alias("e"))
        .distinct()
    )
    sp = with_position(spans, [F.col("member_token"), F.col("s"), F.col("enrollment_id"), F.col("plan_id"),
                               F.asc_nulls_last("e")], "g")

    starts = sp.select("member_token", F.col("s").alias("d"), F.lit(0).alias("kind"), "g")
    ends = sp.select("member_token", F.col("e").alias("d"), F.lit(1).alias("kind"), "g")
    event_order = [F.col("member_token"), F.asc_nulls_last("d"), F.col("kind"), F.col("g")]
    events = with_position(starts.unionByName(ends), event_order, "p")
    end_rank = with_position(ends, [F.col("member_token"), F.asc_nulls_last("d"), F.col("g")], "q")
    hi = events.where(F.col("kind") == 1).select("g", "p").join(end_rank.select("g", "q"), "g").select(
        "g", (F.col("p") - F.col("q")).alias("hi"))

    cand = sp.join(hi, "g").where(F.col("hi") > F.col("g")).select(
        "member_token",
        F.col("enrollment_id").alias("id_x"), F.col("plan_id").alias("plan_x"),
        F.explode(F.sequence(F.col("g") + 1, F.col("hi"))).alias("g"),
    )
    b = sp.select("g", F.col("member_token").alias("tok_y"), F.col("enrollment_id").alias("id_y"),
                  F.col("plan_id").alias("plan_y"), F.col("s").alias("s_y"), F.col("e").alias("e_y"))
    pairs = cand.join(b, "g").where(
        (F.col("member_token") == F.col("tok_y")) & (F.col("id_x") != F.col("id_y"))
        & (F.col("e_y").isNull() | (F.col("e_y") >= F.col("s_y")))
    )
    x_first = F.col("id_x") < F.col("id_y")
    out = pairs.select(
        "member_token",
        F.when(x_first, F.col("id_x")).otherwise(F.col("id_y")).alias("enrollment_id_a"),
        F.when(x_first, F.col("id_y")).otherwise(F.col("id_x")).alias("enrollment_id_b"),
        F.when(x_first, F.col("plan_x")).otherwise(F.col("plan_y")).alias("plan_id_a"),
        F.when(x_first, F.col("plan_y")).otherwise(F.col("plan_x")).alias("plan_id_b"),
        F.col("s_y").alias("overlap_start"),
    )
    # One row per id pair even if an id carries several distinct spans.
    key = ["member_token", "enrollment_id_a", "enrollment_id_b"]
    best = F.min(F.struct("overlap_start", "plan_id_a", "plan_id_b")).alias("f")
    return out.groupBy(*key).agg(best).select(*key, "f.plan_id_a", "f.plan_id_b", "f.overlap_start")


def _with_overlap_count(spans: DataFrame, group: Column, name: str) -> DataFrame:
    """Add how many other spans of its group each span meets, counted by calendar day.

    A span meets all spans of its group but those that end before it starts and those that
    start after it ends. So two running totals per day are enough, and no pair is formed.
    """
    spans = spans.withColumn("_group", group)
    events = spans.select("_group", F.col("first").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")).unionByName(
        spans.select("_group", F.col("last").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    by_day = Window.partitionBy("_group").orderBy("day")
    days = set_aside(events.groupBy("_group", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")).select(
        "_group", "day", F.sum("starts").over(by_day).alias("_begun"), (F.sum("ends").over(by_day) - F.col("ends")).alias("_over")))
    begun = days.select("_group", F.col("day").alias("last"), "_begun")
    over = days.select("_group", F.col("day").alias("first"), "_over")
    counted = spans.join(begun, ["_group", "last"]).join(over, ["_group", "first"])
    return counted.withColumn(name, F.col("_begun") - F.col("_over") - 1).drop("_group", "_begun", "_over")


def overlapping_unowned_spans(enrollment_safe: DataFrame) -> DataFrame:
    """Spans without a member token that overlap others without one, with how many they overlap.

    Repeated lines are one span; an open end is later than any date; a span that ends
    before it starts overlaps nothing.
    """
    columns = ["enrollment_id", "plan_id", "effective_date", "termination_date"]
    spans = enrollment_safe.where(F.col("member_token").isNull()).select(*columns).distinct().withColumns({
        "first": F.col("effective_date"), "last": F.coalesce("termination_date", F.lit(OPEN_END).cast("date"))})
    spans = spans.where(F.col("first") <= F.col("last"))
    counted = _with_overlap_count(spans, F.struct(F.lit(0)), "overlapping_spans")
    counted = _with_overlap_count(counted.where("overlapping_spans > 0"), F.struct("plan_id"), "same_plan_spans")
    return counted.select(*columns, "overlapping_spans", "same_plan_spans")
