"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is counted in blocks of equally many words. Each block goes to the source with the
highest quotient target / (2 * blocks so far + 1), and a source's blocks go to its shards in
the same way. So every shard knows its quota beforehand and selects its blocks alone: its
documents lie in a seeded order, as a circle of words, and the quota is read off from a
seeded block on. At most two documents of a shard are cut by that; all others are taken
whole, once or more often, or not at all.
"""

from __future__ import annotations

import heapq
import zlib
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safemart.llm.joins import stored

BLOCK = 64
SHARDS = 4096
SHARD_WORDS = 256 * BLOCK


def n_words(text: Column) -> Column:
    """Number of maximal runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: list[int], weights: list[int], total: Fraction, most: int) -> list[Fraction]:
    """total shared by weight, no share above most * size; what exceeds that is shared among the others."""
    target = [Fraction(0)] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda i: Fraction(most * sizes[i], weights[i]))
    left, weight = Fraction(total), sum(weights)
    for i in order:
        target[i] = min(Fraction(most * sizes[i]), left * weights[i] / weight)
        left, weight = left - target[i], weight - weights[i]
    return target


def apportion(votes: list[Fraction], seats: int, most: list[int]) -> list[int]:
    """Seats by highest quotients votes / (2 * seats + 1), no party above its most; ties to the earlier party.

    Rounded shares are at most one seat for each party away from the result, and single
    seats are then added or taken back in the order of quotients.
    """
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    got = [min(m, int(v * seats / total + Fraction(1, 2))) for v, m in zip(votes, most)]
    missing = seats - sum(got)
    if missing < 0:
        heap = [(v / (2 * g - 1), -i) for i, (v, g) in enumerate(zip(votes, got)) if g]
        heapq.heapify(heap)
        for _ in range(-missing):
            i = -heapq.heappop(heap)[1]
            got[i] -= 1
            if got[i]:
                heapq.heappush(heap, (votes[i] / (2 * got[i] - 1), -i))
        return got
    heap = [(-v / (2 * g + 1), i) for i, (v, g, m) in enumerate(zip(votes, got, most)) if v and g < m]
    heapq.heapify(heap)
    while missing and heap:
        i = heapq.heappop(heap)[1]
        got[i] += 1
        missing -= 1
        if got[i] < most[i]:
            heapq.heappush(heap, (-votes[i] / (2 * got[i] + 1), i))
    return got


def _blocks(size: int, most: int, block: int) -> int:
    return -(-most * size // block)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), percent: int = 150, most: int = 2,
                seed: int = 0, block: int = BLOCK) -> DataFrame:
    """doc_id, source, size, source_size, target, taken, copies and parts of every row of docs.

    Sources, by code point and null last, have the weights in turn. The mix holds percent of
    all words; no document and no source is taken more than ``most`` times. size counts words,
    target is the source's share of the mix and source_size its own words. The mix takes the
    document ``copies`` times whole and each of its ``parts``, as (start, end) in words, once
    more; taken counts all these words. The same rows and seed always give the same mix.

    A null or blank text has no words and is never taken. Repeated rows count like others;
    other columns are left out. The driver handles one number for each source and for each
    shard, of which there are at most SHARDS and one more for each source.
    """
    spark = docs.sparkSession
    rows = stored(docs.select("doc_id", docs.source.cast("string").alias("source"), n_words(docs.text).alias("size"),
                              F.xxhash64(docs.doc_id, docs.text, F.lit(seed)).alias("place")))
    sources = sorted((tuple(r) for r in rows.groupBy("source").agg(F.sum("size")).collect()),
                     key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in sources]
    cycle = [weights[i % len(weights)] for i in range(len(sources))]
    mixed = min(Fraction(percent * sum(sizes), 100), Fraction(most * sum(sizes)))
    targets = source_targets(sizes, cycle, mixed, most)
    quotas = apportion(targets, round(mixed / block), [_blocks(s, most, block) for s in sizes])

    shard_words = max(SHARD_WORDS, sum(sizes) // SHARDS)
    about = [(name, i, size, float(t), size // shard_words + 1) for i, ((name, size), t) in enumerate(zip(sources, targets))]
    about = spark.createDataFrame(about, "name string, number int, source_size long, target double, shards int")
    placed = rows.join(F.broadcast(about), rows.source.eqNullSafe(about.name)).withColumn(
        "shard", F.pmod("place", "shards").cast("int"))
    shards: dict[int, list[tuple[int, int]]] = {}
    for number, shard, size in placed.groupBy("number", "shard").agg(F.sum("size")).orderBy("number", "shard").collect():
        shards.setdefault(number, []).append((shard, size))
    plan = []
    for number, held in shards.items():
        caps = [_blocks(size, most, block) for _, size in held]
        for (shard, size), quota in zip(held, apportion([Fraction(size) for _, size in held], quotas[number], caps)):
            copies, rest = divmod(min(quota * block, most * size), max(size, 1))
            first = zlib.crc32(f"{seed}:{sources[number][0]}:{shard}".encode()) % (size // block + 1) * block
            plan.append((number, shard, size, copies, rest, first))
    plan = spark.createDataFrame(plan, "number int, shard int, shard_size long, copies long, rest long, first long")

    # The rest is the arc of `rest` words from `first` on; beyond the circle's end it goes on at its start.
    before = F.sum("size").over(Window.partitionBy("number", "shard").orderBy("place", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    laid = placed.join(F.broadcast(plan), ["number", "shard"]).withColumn("before", before)

    def part(first: Column) -> Column:
        return F.struct(F.greatest(first - F.col("before"), F.lit(0)).alias("start"),
                        F.least(first + F.col("rest") - F.col("before"), F.col("size")).alias("end"))

    parts = F.filter(F.array(part(F.col("first") - F.col("shard_size")), part(F.col("first"))), lambda p: p.start < p.end)
    taken = F.col("copies") * F.col("size") + F.reduce("parts", F.lit(0).cast("long"), lambda n, p: n + p.end - p.start)
    return laid.withColumn("parts", parts).select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "copies", "parts")


def document_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of 150 % of all words takes."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("source", "copies", "parts")
