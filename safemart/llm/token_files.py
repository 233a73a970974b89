"""Token ids as flat binary files that a trainer can map into memory.

Each part has three files, all little-endian and without headers: ``.ids`` (unsigned 16-bit
ids, or 32-bit for a larger vocabulary), ``.offsets`` (unsigned 64-bit, one more than
documents: where each document starts in the part) and ``.docs`` (signed 64-bit document
ids). Parts follow each other in the order of document ids; the ids and documents before a
part are prefix sums over the parts.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safemart.llm.tokens import Encoder, crc32, default_tokenizer
from safemart.llm.words import slices
from safemart.session import new_run_dir

END_ID = 2
NO_DOC_ID = np.iinfo(np.int64).min


class Part(NamedTuple):
    """A part's path without extension, its rows, and the documents and ids in the parts before it."""

    path: str
    n_docs: int
    n_tokens: int
    first_doc: int
    first_token: int


class TokenFiles(NamedTuple):
    parts: list[Part]
    dtype: str


def local_path(folder: str) -> str:
    """The path under which every machine mounts a shared folder given as a path or file URI."""
    path = re.sub(r"^file:/+", "/", folder)
    if re.match(r"\w+:", path):
        raise ValueError(f"token files are memory-mapped and need a mounted folder, not {folder}")
    return path


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> TokenFiles:
    """Write all documents in ascending doc_id order; end_id closes each of them.

    A null text is empty, and a null doc_id comes first. Rows with equal doc_id are all
    kept, next to each other in an order that their texts decide. Other columns are left out.
    A task writes under names of its own attempt, and only those of finished tasks are listed.
    """
    target, spark = local_path(folder), docs.sparkSession
    dtype = "<u2" if Encoder.of(tokenizer).dtype == np.uint16 else "<u4"
    rows = docs.select(docs.doc_id.cast("long"), "text").withColumn("tie", F.xxhash64("text"))
    dealt = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id", "tie")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(target, exist_ok=True)
        path, offsets, first = os.path.join(target, uuid.uuid4().hex), [np.zeros(1, np.int64)], None
        encoder = Encoder.of(tokenizer)
        with open(f"{path}.ids", "wb") as ids_file, open(f"{path}.docs", "wb") as docs_file:
            for batch in batches:
                for part in slices(batch):
                    ids, sizes = encoder.encode(part.column("text"))
                    ends = np.cumsum(sizes)
                    ids_file.write(np.insert(ids, ends, end_id).astype(dtype).tobytes())
                    offsets.append(offsets[-1][-1] + ends + np.arange(1, len(ends) + 1))
                    docs_file.write(part.column("doc_id").fill_null(NO_DOC_ID).to_numpy().astype("<i8").tobytes())
                    first = (part.column("doc_id")[0].as_py(), part.column("tie")[0].as_py()) if first is None else first
        bounds = np.concatenate(offsets)
        bounds.astype("<u8").tofile(f"{path}.offsets")
        if first is not None:
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "n_docs": len(bounds) - 1, "n_tokens": int(bounds[-1]), "doc": first[0], "tie": first[1]}],
                pa.schema([("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()),
                           ("doc", pa.int64()), ("tie", pa.int64())]))

    written = dealt.sortWithinPartitions("doc_id", "tie").mapInArrow(
        write, "path string, n_docs long, n_tokens long, doc long, tie long")
    parts, n_docs, n_tokens = [], 0, 0
    for row in sorted(written.collect(), key=lambda r: (r.doc is not None, r.doc or 0, r.tie)):  # one row for each part
        parts.append(Part(row.path, row.n_docs, row.n_tokens, n_docs, n_tokens))
        n_docs, n_tokens = n_docs + row.n_docs, n_tokens + row.n_tokens
    return TokenFiles(parts, dtype)


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every document in the files."""
    parts, dtype = files

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column("id").to_pylist():
                part = parts[i]
                ids = np.memmap(f"{part.path}.ids", dtype, "r")
                bounds = np.fromfile(f"{part.path}.offsets", "<u8").astype(np.int64)
                doc_ids = np.fromfile(f"{part.path}.docs", "<i8")
                sums = [crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64(), mask=doc_ids == NO_DOC_ID), pa.array(bounds[:-1] + part.first_token),
                    pa.array(np.diff(bounds)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files in the shared work folder and read every document's ids back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    files = write_token_files(docs, new_run_dir(spark, "token_files"), default_tokenizer())
    return read_token_files(spark, files)
