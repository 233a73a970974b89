"""Exact n-gram Jaccard join of all documents, by vertical partitioning.

A document is the sorted set of its n-gram hashes. Each step cuts the global order of
n-grams into fragments, lets every fragment count on its own and sums the counts:

1. The first n-grams of each set are counted. A link leaves only a few n-grams of a set
   without a partner, so most sets drop out here for having too few shared ones.
2. The rest is counted whole. Ordered by rarity, two linked sets share one of their first
   n-grams; sets that do so, directly or in a chain, form a cell.
3. Cells are cut into blocks. Each pair of blocks counts partial overlaps in every
   fragment; their sums decide which sets are linked.

Documents with equal sets are one set throughout, and a pair of blocks returns its links
as one row for each set, so a large group of copies never becomes a list of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safemart.llm.batches import in_small_batches
from safemart.llm.joins import broadcast_if_small, stored
from safemart.llm.words import mix, ngrams, slices, split_words, text_bytes
from safemart.operators.identity import connected_components
from safemart.session import new_run_dir

BLOCK = 256
OVERLAP_FRAGMENTS = 4
_COLUMNS = 4096


def _spare(n, percent: int):
    """How many n-grams of a set of n can be missing from a set that it is linked with."""
    return n - (percent * n + 99) // 100


def _gram_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct 48-bit hashes of each text's n-grams; a shorter text has its whole word sequence."""
    words = split_words(text_bytes(column), lower=True)
    first, hashed = ngrams(words, size)
    key = np.concatenate([hashed >> np.uint64(16)])
    text = words.text[first]
    count = np.bincount(words.text, minlength=len(column))
    bounds = np.searchsorted(text, np.arange(len(column) + 1))
    sets = [np.unique(key[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    start = np.cumsum(count) - count
    for i in np.flatnonzero((count > 0) & (count < size)):
        value = np.uint64(count[i])
        for h in words.hash[start[i] : start[i] + count[i]]:
            value = mix(np.array([value ^ h]))[0]
        sets[i] = np.array([value >> np.uint64(16)], np.uint64)
    return sets


def _pack(grams: np.ndarray) -> bytes:
    return grams.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    wide = np.zeros((len(raw) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64)[:, 0]


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = _gram_sets(part.column("text"), size)
                ids = [int(np.bitwise_xor.reduce(mix(s + np.uint64(len(s)))).view(np.int64)) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(ids, pa.int64()), pa.array([_pack(s) for s in sets], pa.binary())],
                    ["doc_id", "text_key", "n_shingles", "set_id", "grams"])

    rows = docs.select(docs.doc_id.cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return in_small_batches(rows).mapInArrow(run, "doc_id long, text_key long, n_shingles long, set_id long, grams binary")


def _dealt(sets: DataFrame, fragments: int, first) -> DataFrame:
    """The first(n) n-grams of every set as (fragment, grams, sets): equally long packed arrays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [_unpack(g) for g in batch.column("grams").to_pylist()]
            grams = [g[: first(len(g))] for g in grams]
            if not grams:
                continue
            owner = np.repeat(batch.column("set_id").to_numpy(), [len(g) for g in grams])
            flat = np.concatenate(grams)
            fragment = (mix(flat) % np.uint64(fragments)).astype(np.int32)
            order = np.argsort(fragment, kind="stable")
            present, start = np.unique(fragment[order], return_index=True)
            cuts = list(zip(start, [*start[1:], len(order)]))
            flat, owner = flat[order], owner[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(present), pa.array([_pack(flat[a:b]) for a, b in cuts], pa.binary()),
                 pa.array([owner[a:b].tobytes() for a, b in cuts], pa.binary())], ["fragment", "grams", "sets"])

    rows = sets.where("set_id is not null").select("set_id", "grams")
    return rows.mapInArrow(run, "fragment int, grams binary, sets binary")


def _frequencies(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of one fragment: set, n-gram and number of sets for each n-gram that different sets hold."""
    grams = np.concatenate([_unpack(g) for g in table.column("grams").to_pylist()])
    owner = np.concatenate([np.frombuffer(s, np.int64) for s in table.column("sets").to_pylist()])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    start = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    size = np.diff(np.append(start, len(grams)))
    several = np.minimum.reduceat(owner, start) != np.maximum.reduceat(owner, start)
    shared = np.repeat(several, size)
    return owner[shared], grams[shared], np.repeat(size, size)[shared]


def _count_shared(table: pa.Table) -> pa.Table:
    owner, _, _ = _frequencies(table)
    ids, count = np.unique(owner, return_counts=True)
    return pa.table({"set_id": ids, "shared": count})


def _rank_shared(buckets: int):
    """Packed shared n-grams of a fragment as numbers that sort by rarity, then by hash; dealt to buckets of sets."""
    def run(table: pa.Table) -> pa.Table:
        owner, grams, count = _frequencies(table)
        rank = (np.minimum(count, 65535).astype(np.uint64) << np.uint64(48)) | grams
        bucket = (owner % buckets).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        present, start = np.unique(bucket[order], return_index=True)
        cuts = list(zip(start, [*start[1:], len(order)]))
        owner, rank = owner[order], rank[order]
        return pa.table({"bucket": present, "sets": pa.array([owner[a:b].tobytes() for a, b in cuts], pa.binary()),
                         "ranks": pa.array([rank[a:b].tobytes() for a, b in cuts], pa.binary())})

    return run


def _rare_grams(percent: int):
    """(set_id, gram) for the n-grams of which two linked sets must share one, for a bucket of sets."""
    def run(ranked: pa.Table, sizes: pa.Table) -> pa.Table:
        owner = np.frombuffer(b"".join(ranked.column("sets").to_pylist()), np.int64)
        rank = np.frombuffer(b"".join(ranked.column("ranks").to_pylist()), np.uint64)
        order = np.lexsort((rank, owner))
        owner, rank = owner[order], rank[order]
        ids, start, shared = np.unique(owner, return_index=True, return_counts=True)
        n = pd.Series(sizes.column("n").to_numpy(), sizes.column("set_id").to_numpy()).reindex(ids).to_numpy()
        needed = _spare(n, percent) + 1 - (n - shared)  # n-grams of no other set come first
        kept = np.arange(len(owner)) - np.repeat(start, shared) < np.repeat(needed, shared)
        grams = rank[kept] & np.uint64((1 << 48) - 1)
        return pa.table({"set_id": owner[kept], "gram": grams.astype(np.int64)})

    return run


def _cells(rare: DataFrame) -> DataFrame:
    """(set_id, cell, block, blocks): small cells share a block, large ones are cut into several."""
    stars = rare.groupBy("gram").agg(F.min("set_id").alias("rep"), F.max("set_id").alias("last")).where("rep < last")
    edges = rare.join(stars, "gram").where("set_id != rep").select(F.col("set_id").alias("id"), "rep").distinct()
    joined = connected_components(edges)
    sizes = joined.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    total = sizes.agg(F.sum(F.when(F.col("size") <= BLOCK, F.col("size")))).first()[0] or 0
    small = F.col("size") <= BLOCK
    shared = F.pmod(F.xxhash64("label"), F.lit(total // BLOCK + 1))
    placed = joined.join(sizes, "label").withColumn("blocks", F.when(small, 1).otherwise(F.ceil(F.col("size") / BLOCK)).cast("int"))
    return placed.select(F.col("id").alias("set_id"), F.when(small, shared).otherwise(F.col("label")).alias("cell"),
                         F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), "blocks")


def _segments(sets: DataFrame) -> DataFrame:
    """Every set once for each fragment, with its n-grams there."""
    names = ["set_id", "n", "copies", "cell", "block", "blocks"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = np.arange(1, OVERLAP_FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 48) // OVERLAP_FRAGMENTS)
        for batch in batches:
            parts = [np.split(g, np.searchsorted(g, cuts)) for g in map(_unpack, batch.column("grams").to_pylist())]
            for f in range(OVERLAP_FRAGMENTS):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in names), pa.array(np.full(len(parts), f, np.int32)),
                     pa.array([_pack(p[f]) for p in parts], pa.binary())], [*names, "fragment", "grams"])

    return sets.select(*names, "grams").mapInArrow(
        run, "set_id long, n long, copies long, cell long, block int, blocks int, fragment int, grams binary")


def _partial_overlaps(table: pa.Table) -> pa.Table:
    """Shared n-grams of one fragment for all pairs of sets from two blocks (or within one)."""
    table = table.sort_by("set_id")
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    block = table.column("block").to_numpy()
    rows = [np.flatnonzero(block == b) for b in (low, high)]
    grams = [_unpack(g) for g in table.column("grams").to_pylist()]
    column, _ = pd.factorize(np.concatenate(grams))
    seen = np.bincount(column)
    place = np.cumsum(seen > 1) - 1
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[seen[column] > 1]
    column = place[column[seen[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(rows[0]), len(rows[1])), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        held = np.zeros((len(grams), _COLUMNS), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        overlap += held[rows[0]] @ held[rows[1]].T
    pair = np.flatnonzero(overlap)
    sides = [np.stack([table.column(c).to_numpy()[r] for c in ("set_id", "n", "copies")]).tobytes() for r in rows]
    return pa.table({"cell": table.column("cell")[:1], "low": [low], "high": [high], "left": [sides[0]], "right": [sides[1]],
                     "pair": [pair.tobytes()], "overlap": [overlap.ravel()[pair].astype(np.int64).tobytes()]},
                    schema=_PARTIAL)


_PARTIAL = pa.schema([("cell", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("left", pa.binary()),
                      ("right", pa.binary()), ("pair", pa.binary()), ("overlap", pa.binary())])


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Sum the fragments' overlaps; each linked set with one set of its group here, and its number of links."""
        left, right = (np.frombuffer(table.column(c)[0].as_py(), np.int64).reshape(3, -1) for c in ("left", "right"))
        m, k = left.shape[1], right.shape[1]
        total = np.zeros(m * k, np.int64)
        for pair, overlap in zip(table.column("pair").to_pylist(), table.column("overlap").to_pylist()):
            total[np.frombuffer(pair, np.int64)] += np.frombuffer(overlap, np.int64)
        total = total.reshape(m, k)
        linked = 100 * total >= percent * (left[1][:, None] + right[1] - total)
        linked &= left[0][:, None] != right[0]
        same = table.column("low")[0].as_py() == table.column("high")[0].as_py()
        ids = left[0] if same else np.concatenate([left[0], right[0]])
        degree = linked @ right[2] if same else np.concatenate([linked @ right[2], linked.T @ left[2]])
        a, b = np.nonzero(linked)
        b = b if same else b + m
        group = np.arange(len(ids))
        while len(a):
            new = group.copy()
            np.minimum.at(new, a, group[b])
            np.minimum.at(new, b, group[a])
            new = new[new]
            if (new == group).all():
                break
            group = new
        kept = degree > 0
        return pa.table({"id": ids[kept], "rep": ids[group[kept]], "links": degree[kept].astype(np.int64)})

    return run


def join_ngrams(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, component_id, n_links, text_key and group of every row of docs.

    Words are split at white space and compared without the case of A-Z. Two texts are
    linked when their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100. component_id is the smallest doc_id that links reach, n_links the
    number of other rows linked directly. A text of fewer words is one shingle; a null or
    blank text has none and is linked with nothing. Repeated rows are linked with each
    other. text_key is a hash of the text, and rows of one component have the same group,
    which is null for texts without words. Other columns are left out.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_run_dir(spark, "ngram_join")
    _sets(docs, size).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    classes = sets.where("set_id is not null").groupBy("set_id").agg(
        F.first("n_shingles").alias("n"), F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))

    # Of the first 2 * spare + 1 n-grams of a set, linked sets have at least spare + 1 in common.
    first = _dealt(sets, 4 * parts, lambda n: 2 * _spare(n, percent) + 1)
    shared = first.groupBy("fragment").applyInArrow(_count_shared, "set_id long, shared long").groupBy("set_id").agg(
        F.sum("shared").alias("shared"))
    smallest = F.ceil(F.col("n") * percent / 100)
    needed = smallest - F.ceil(smallest * percent / 100) + 1
    likely = stored(classes.join(shared, "set_id").where(F.col("shared") >= needed).select("set_id", "n", "copies"))
    one_each = sets.select("set_id", "grams").join(broadcast_if_small(likely), "set_id").dropDuplicates(["set_id"])
    one_each.write.parquet(f"{folder}/likely")
    likely = spark.read.parquet(f"{folder}/likely")

    ranked = _dealt(likely, parts, lambda n: n).groupBy("fragment").applyInArrow(
        _rank_shared(parts), "bucket int, sets binary, ranks binary")
    sizes = likely.select("set_id", "n", F.pmod("set_id", F.lit(parts)).cast("int").alias("bucket"))
    rare = ranked.groupBy("bucket").cogroup(sizes.groupBy("bucket")).applyInArrow(_rare_grams(percent), "set_id long, gram long")
    cells = stored(_cells(stored(rare)))

    segments = _segments(likely.join(cells, "set_id")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    paired = segments.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    partial = paired.drop("other", "blocks").groupBy("cell", "low", "high", "fragment").applyInArrow(
        _partial_overlaps, "cell long, low int, high int, left binary, right binary, pair binary, overlap binary")
    links = stored(partial.groupBy("cell", "low", "high").applyInArrow(_links(percent), "id long, rep long, links long"))

    groups = connected_components(links.where("id != rep").select("id", "rep")).withColumnRenamed("id", "set_id")
    degrees = links.groupBy(F.col("id").alias("set_id")).agg(F.sum("links").alias("links"))
    grouped = classes.join(groups, "set_id", "left").join(degrees, "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("label", "set_id").alias("group"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    lowest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = stored(grouped.drop("doc_id").join(lowest, "group"))
    return sets.drop("grams").join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_key", "group")


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of docs with one row of each group of linked texts: that of the smallest doc_id.

    Texts without words all stay. Of equal rows with the smallest doc_id one stays.
    """
    members = stored(join_ngrams(docs, size, percent).where("group is not null").groupBy("group", "doc_id", "text_key").agg(
        F.count(F.lit(1)).alias("times")))
    key = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    best = stored(members.groupBy("group").agg(F.min(key).alias("best"), F.sum("times").alias("rows")).where("rows > 1"))
    marked = members.join(broadcast_if_small(best), "group").select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), "times", (key == F.col("best")).alias("stays"))
    marked = stored(marked.where("not stays or times > 1"))
    keyed = docs.withColumn("_key", F.xxhash64("text"))

    def same(rows: DataFrame):
        return (keyed["_key"] == rows["_text_key"]) & keyed["doc_id"].eqNullSafe(rows["_doc_id"])

    others = broadcast_if_small(marked)
    alone = keyed.join(others, same(others), "left_anti")
    repeated = broadcast_if_small(marked.where("stays"))
    once = keyed.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "_key"])
    return alone.unionByName(once).drop("_key")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of every document under links of at least 85 % similarity in 4-word shingles."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return join_ngrams(docs, 4, 85).drop("text_key", "group")
