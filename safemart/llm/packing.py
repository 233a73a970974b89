"""Packing token ids into training sequences by Karmarkar-Karp multiway differencing.

Every document gives as many full sequences as it fills. The rest of each document is cut
into a few pieces, and the pieces of some thousand documents at a time are divided into
windows of nearly equal size: two partial partitions are merged by joining the largest
windows of one with the smallest of the other, those with the greatest imbalance first.
If a window exceeds the capacity, the pieces are divided again among more windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from safemart.llm.batches import in_small_batches
from safemart.llm.tokens import Encoder, crc32, default_tokenizer, gather
from safemart.llm.words import slices

SEQUENCE = 1024
GROUP_WINDOWS = 512
PIECE = 256

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
])


def equal_windows(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, so that the windows' sums are nearly equal.

    Differencing starts from blocks of as many items as there are windows, in falling size.
    """
    blocks = -(-len(sizes) // windows)
    items = np.full(blocks * windows, -1)
    items[: len(sizes)] = np.argsort(-sizes, kind="stable")
    amount = np.append(sizes, 0)
    heap = []
    for i, block in enumerate(items.reshape(blocks, windows)):
        sums = amount[block] - amount[block[-1]]
        heap.append((-int(sums[0]), i, sums, block[None]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, sums, block = heapq.heappop(heap)
        _, i, others, their_block = heap[0]
        sums = sums + others[::-1]
        order = np.argsort(-sums, kind="stable")
        block = np.concatenate([block, their_block[:, ::-1]])[:, order]
        sums = sums[order] - sums[order[-1]]
        heapq.heapreplace(heap, (-int(sums[0]), i, sums, block))
    window = np.zeros(len(sizes) + 1, np.int64)
    for _, _, _, block in heap:
        window[block] = np.arange(windows)
    return window[:-1]


def pack_sizes(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item; windows are as few as differencing can fill within the capacity."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = equal_windows(sizes, windows)
        excess = int(np.bincount(window, sizes).max(initial=0)) - capacity
        if excess <= 0:
            return window
        windows += max(1, windows * excess // (4 * capacity))


def _pieces(sizes: np.ndarray, capacity: int, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of every piece: full sequences first, then near-equal parts of the rest."""
    full, rest = sizes // capacity, sizes % capacity
    parts = -(-rest // piece)
    count = full + parts
    doc = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    part = place - full[doc]
    share, more = np.divmod(rest, np.maximum(parts, 1))
    length = np.where(part < 0, capacity, share[doc] + (part < more[doc]))
    start = np.where(part < 0, place * capacity, full[doc] * capacity + part * share[doc] + np.minimum(part, more[doc]))
    return doc, start, length


class _Group:
    """Documents of one task that are packed together."""

    def __init__(self, capacity: int, piece: int, sequence: int):
        self.capacity, self.piece, self.sequence = capacity, piece, sequence
        self.doc_ids, self.ids, self.sizes = [], [], []
        self.rest = 0

    def add(self, doc_ids: list, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.doc_ids += doc_ids
        self.ids.append(ids)
        self.sizes.append(sizes)
        self.rest += int((sizes % self.capacity).sum())

    def pack(self) -> Iterator[pa.RecordBatch]:
        """Rows of the group in the order of sequences; the next group starts after them, empty."""
        sizes, ids = np.concatenate(self.sizes), np.concatenate(self.ids)
        doc, start, length = _pieces(sizes, self.capacity, self.piece)
        window = np.zeros(len(doc), np.int64)
        full = length == self.capacity
        window[full] = np.arange(full.sum())
        window[~full] = full.sum() + pack_sizes(length[~full], self.capacity)
        order = np.argsort(window, kind="stable")
        doc, start, length = doc[order], start[order], length[order]
        window = np.unique(window[order], return_inverse=True)[1]
        before = np.cumsum(length) - length
        offset = before - before[np.searchsorted(window, window)]
        where = (np.cumsum(sizes) - sizes)[doc] + start
        doc_ids = pa.array(self.doc_ids, pa.int64())
        for a in range(0, len(doc), 8192):
            b = min(a + 8192, len(doc))
            flat = gather(ids, where[a:b], length[a:b]).astype(np.int32)
            bounds = np.concatenate([[0], np.cumsum(length[a:b])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                doc_ids.take(pa.array(doc[a:b])), pa.array(start[a:b]), pa.ListArray.from_arrays(bounds, flat),
                pa.array(sizes[doc[a:b]]), pa.array(self.sequence + window[a:b]), pa.array(offset[a:b]),
            ], PIECES.names)
        self.__init__(self.capacity, self.piece, self.sequence + int(window[-1]) + 1)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = SEQUENCE,
                   piece: int = PIECE, group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """One row for each piece of a document, with its ids, its sequence and its offset there.

    A document's ids are those of its text and then end_id; a null or empty text has only
    end_id. Each id lies in one piece, and a sequence's pieces fill it without gaps from
    offset 0. Repeated rows and null doc_ids are packed like others; other columns are left
    out. Each task packs its own rows, so nothing is shuffled; sequence_id is unique
    across tasks, and a task that is run again numbers its sequences as before.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer)
        group = _Group(capacity, piece, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part in slices(batch):
                ids, sizes = encoder.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                group.add(part.column("doc_id").to_pylist(), ids, sizes + 1)
                if group.rest >= group_windows * capacity:
                    yield from group.pack()
        if group.doc_ids:
            yield from group.pack()

    return in_small_batches(docs.select(docs.doc_id.cast("long"), "text")).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length and checksum of every piece of the packed documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return piece_checksums(pack_documents(docs, default_tokenizer()))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with the length and unsigned CRC-32 of their ids in place of the ids."""
    schema = T.StructType([*PIECES[:2], T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
                           *PIECES[3:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            bounds = lists.offsets.to_numpy()
            flat = lists.values.to_numpy()
            sums = [crc32(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            columns = {**dict(zip(batch.schema.names, batch.columns)), "length": pa.array(np.diff(bounds).astype(np.int64)),
                       "ids_crc32": pa.array(sums, pa.int64())}
            yield pa.RecordBatch.from_arrays([columns[c] for c in schema.names], schema.names)

    return pieces.mapInArrow(run, schema)
