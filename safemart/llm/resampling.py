"""Importance resampling of documents towards a target distribution.

Runs of words are hashed into buckets. How much more frequent a bucket is in the target
texts than in all documents is its gain, and a document's weight is the mean gain of its
features. Seeded Gumbel noise turns the highest scores into a sample without replacement
in proportion to exp(weight).

Exact ranks come from parallel sorting by regular sampling: every task sorts its own rows,
regular samples of these runs give the splitters, the segments between two splitters are
exchanged and merged, and the sizes of the segments before it give each one's first rank.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safemart.llm.joins import stored
from safemart.llm.words import numbered, runs, slices, text_bytes

BUCKETS = 10_000
SCALE = 1000
SAMPLES = 32
MIN_FEATURES = 20

_IN_FEATURE = np.zeros(256, bool)
_IN_FEATURE[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_IN_FEATURE[128:] = True


def _features(column: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and CRC-32 of all runs of 1, then 2, up to ``longest`` words, joined by one space.

    Words are made of letters and digits, with A-Z in lower case, and of all characters beyond ASCII.
    """
    data, bounds = text_bytes(column)
    inside = _IN_FEATURE[data]
    start, end = runs(inside, bounds)
    text = np.searchsorted(bounds, start, "right") - 1
    number, distinct = numbered(data, inside, end - start, lower=True)
    words = distinct.to_pylist()
    crc = np.fromiter(map(zlib.crc32, words), np.int64, len(words))[number]
    yield text, crc
    for n in range(2, longest + 1):
        # A checksum continues from that of the words before, so each different pair is worked out once.
        pair, which = np.unique(crc[:-1] << 31 | number[n - 1 :], return_inverse=True)
        crc = np.fromiter((zlib.crc32(b" " + words[p & (1 << 31) - 1], p >> 31) for p in pair.tolist()), np.int64, len(pair))[which]
        within = text[: len(crc)] == text[n - 1 :]
        yield text[: len(crc)][within], crc[within]


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task counts its own texts first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                for _, crc in _features(part.column("text"), longest):
                    counts += np.bincount(crc % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Floored SCALE * log ratio of each bucket's frequency in the target to that in the source, one added to all counts."""
    t_all, s_all = float(target.sum() + len(target)), float(source.sum() + len(source))
    return np.array([math.floor(SCALE * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for t, s in zip(target.tolist(), source.tolist())], np.int64)


def _noise(doc_id: int | None, seed: int) -> int:
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int, longest: int = 1) -> DataFrame:
    """doc_id, n_features, weight and score of every row of docs; a text without features has weight 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                count, total = np.zeros((2, part.num_rows), np.int64)
                for text, crc in _features(part.column("text"), longest):
                    count += np.bincount(text, minlength=part.num_rows)
                    total += np.bincount(text, gains[crc % len(gains)], part.num_rows).astype(np.int64)
                weight = total // np.maximum(count, 1)
                noise = np.array([_noise(d, seed) for d in part.column("doc_id").to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, (count, weight, weight + noise))], schema.names)

    schema = T.StructType().add("doc_id", "long").add("n_features", "long").add("weight", "long").add("score", "long")
    return docs.select(docs.doc_id.cast("long"), "text").mapInArrow(run, schema)


def _before(score: np.ndarray, doc_id: np.ndarray, splitter: tuple[int, int]) -> int:
    """How many entries of a sorted run come before a splitter."""
    first, last = np.searchsorted(-score, -splitter[0], "left"), np.searchsorted(-score, -splitter[0], "right")
    return int(first + np.searchsorted(doc_id[first:last], splitter[1]))


def with_ranks(rows: DataFrame, segments: int) -> DataFrame:
    """rows with rank: 1 for the highest score, then 2 and so on; ties go to the smaller doc_id, null last.

    ``segments`` is the number of parts that are merged independently. The driver sees
    SAMPLES rows of each run and one number for each segment.
    """
    last_id = np.iinfo(np.int64).max
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    sorted_runs = stored(rows.sortWithinPartitions(*order))
    placed = sorted_runs.select("score", "doc_id", F.spark_partition_id().alias("run"),
                                F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"))
    sizes = F.broadcast(sorted_runs.groupBy(F.spark_partition_id().alias("run")).agg(F.count(F.lit(1)).alias("n")))
    regular = placed.join(sizes, "run").where(F.col("place") * SAMPLES % F.col("n") < SAMPLES)
    # A sample stands for an equal part of its own run, so short runs weigh less than long ones.
    sample = sorted((-r.score, last_id if r.doc_id is None else r.doc_id, max(1.0, r.n / SAMPLES))
                    for r in regular.select("score", "doc_id", "n").collect())
    rows_up_to = list(accumulate(weight for _, _, weight in sample))
    at = np.searchsorted(rows_up_to, np.arange(1, segments) * (rows_up_to[-1] / segments)) if sample else []
    splitters = [(-sample[i][0], sample[i][1]) for i in np.unique(at)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, doc_id = batch.column("score").to_numpy(), batch.column("doc_id").fill_null(last_id).to_numpy()
            bounds = [_before(score, doc_id, s) for s in splitters]
            segment = np.searchsorted(np.array(bounds, np.int64), np.arange(batch.num_rows), "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], schema.names)

    schema = T.StructType([*rows.schema.fields]).add("segment", "long")
    exchanged = sorted_runs.mapInArrow(cut, schema)
    held = exchanged.groupBy("segment").count().orderBy("segment").collect()
    earlier = accumulate((r["count"] for r in held), initial=0)
    first = F.broadcast(rows.sparkSession.createDataFrame([(r.segment, n) for r, n in zip(held, earlier)], "segment long, earlier long"))
    merged = exchanged.withColumn("place", F.row_number().over(Window.partitionBy("segment").orderBy(*order)))
    return merged.join(first, "segment").select(*rows.columns, (F.col("earlier") + F.col("place")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, min_features: int = MIN_FEATURES,
             longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of docs.

    Of the documents with at least min_features features, percent are drawn: those with the
    highest scores, ranked from 1. The others have a null rank. Null and blank texts, of docs
    or of the target, have no features. Repeated rows have equal scores and ranks of their
    own. Other columns are left out.
    """
    gains = bucket_gains(bucket_counts(target, longest, buckets), bucket_counts(docs, longest, buckets))
    scored = stored(score_documents(docs, gains, seed, longest))
    able = scored.where(F.col("n_features") >= min_features)
    drawn = percent * able.count() // 100
    ranked = with_ranks(able, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    others = scored.where(F.col("n_features") < min_features).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*scored.columns, rank).unionByName(others)


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of all documents, drawn to resemble the benchmark texts, with every document's score."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
