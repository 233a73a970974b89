"""Words and n-grams of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words and n-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Python workers keep the memory that their largest slice took, from one job to the next.
SLICE_BYTES = 1 << 20
# Sums of powers modulo 2**64 can be equal for different ranges of some thousand bytes.
_LONG_RANGE = 255

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the life of the process up to one slice."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class TextBytes(NamedTuple):
    """Texts end to end: text i is data[bounds[i]:bounds[i + 1]]. Null texts are empty."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """One entry per word: its text's index, its byte range in the data and its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers live from one job to the next beside the executor's heap, and would
    otherwise keep what each job's largest slices took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each part holds about max_bytes of text, or one longer text.

    Memory that the parts took is released after the last one.
    """
    i = batch.schema.get_field_index(column)
    size = text_bytes(batch.column(i)).bounds
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(size, size[first] + max_bytes, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last
    release_memory()


def text_bytes(column: pa.Array) -> TextBytes:
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return TextBytes(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return TextBytes(raw[bounds[0] : bounds[-1]], bounds - bounds[0])


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; no run crosses from one text into the next."""
    continues = np.zeros(len(inside) + 1, bool)
    continues[1:-1] = inside[1:] & inside[:-1]
    continues[bounds] = False
    return np.flatnonzero(inside & ~continues[:-1]), np.flatnonzero(inside & ~continues[1:]) + 1


class RangeHash:
    """Hashes of any byte ranges of some texts; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        code = _BYTE_CODE[_LOWER] if lower else _BYTE_CODE
        self._data, self._lower = data, lower
        self._total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(code[data] * _power_table(_BASE, len(data)), out=self._total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _power_table(_INVERSE, len(self._total))[start]
        hashed = mix((self._total[end] - self._total[start]) * shift)
        for i in np.flatnonzero(end - start > _LONG_RANGE):
            part = self._data[start[i] : end[i]]
            digest = hashlib.blake2b(_LOWER[part] if self._lower else part, digest_size=8)
            hashed[i] = int.from_bytes(digest.digest(), "little")
        return hashed


def split_words(texts: TextBytes, lower: bool = False, hasher: RangeHash | None = None) -> Words:
    """All words of all texts in order. lower folds A-Z before hashing."""
    start, end = runs(~IS_SPACE[texts.data], texts.bounds)
    text = np.searchsorted(texts.bounds, start, "right") - 1
    return Words(text.astype(np.int64), start, end, (hasher or RangeHash(texts.data, lower))(start, end))


def numbered(data: np.ndarray, inside: np.ndarray, size: np.ndarray, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """A number for each of the words that the bytes marked as inside make up, and the different words.

    size has the words' lengths. Words have equal numbers only if all their bytes are equal.
    """
    raw = data[inside]
    bounds = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(bounds), pa.py_buffer(_LOWER[raw] if lower else raw)])
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word's index and hash of every n-word window that lies within one text."""
    last = len(words.hash) - n + 1
    if last < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashed = np.zeros(last, np.uint64)
    for k in range(n):
        hashed = hashed * np.uint64(_BASE) + words.hash[k : k + last]
    first = np.flatnonzero(words.text[:last] == words.text[n - 1 :])
    return first, mix(hashed[first])
