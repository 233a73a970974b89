"""Quality rules on repetition: how much of a text lies inside n-grams and lines that it repeats.

Rolling hashes find the repeated windows of several lengths at once, and every measure
is a count of words or characters covered by them, so one long repeated passage and many
short ones weigh the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safemart.llm.batches import in_small_batches
from safemart.llm.words import RangeHash, Words, mix, ngrams, slices, split_words, text_bytes

BASE_NGRAM = 5
COLUMN = "repetition"
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_LONGS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of a text worth keeping.

    min_words and max_repeat_percent decide the base rules. max_ngram_chars gives, for an
    n-gram length, the largest share of word characters inside n-grams found twice or
    more; max_line_chars the share inside lines equal to an earlier one; max_symbols the
    symbols for each word.

    Any long text repeats most of its short n-grams. So those of up to max_windowed_ngram
    words count as repeated only within the same window_words words, and the share is the
    mean of all these windows, each weighted by its characters.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_ngram_chars: dict[int, float] = field(default_factory=lambda: {2: 0.65, 3: 0.4, 8: 0.25, 12: 0.22})
    max_line_chars: float = 0.4
    max_symbols: float = 0.3
    max_windowed_ngram: int = 3
    window_words: int = 10_000


def _repeated(text: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Whether each entry's hash occurs again in the same text."""
    key = hashed ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.sort(key)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(key), bool)
    return twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key


def _covered(first: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Words that lie in any of the n-word windows starting at first."""
    edge = np.zeros(n_words + 1, np.int32)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + n, -1)
    return np.cumsum(edge[:-1]) > 0


def _measure(column: pa.Array, rules: RepetitionRules) -> dict[str, np.ndarray]:
    texts, n = text_bytes(column), len(column)
    data, bounds = texts
    hasher = RangeHash(data)
    words = split_words(texts, hasher=hasher)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = points[words.end] - points[words.start]

    def per_text(text: np.ndarray, amount: np.ndarray) -> np.ndarray:
        return np.bincount(text, amount, n).astype(np.int64)

    breaks = np.flatnonzero(data == 10)
    start, end = np.sort(np.concatenate([bounds[:-1], breaks + 1])), np.sort(np.concatenate([breaks, bounds[1:]]))
    filled = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end = start[filled], end[filled]
    line_text = np.searchsorted(bounds, start, "right") - 1
    key = hasher(start, end) ^ mix(line_text.astype(np.uint64) + np.uint64(1))
    again = np.ones(len(key), bool)
    again[np.unique(key, return_index=True)[1]] = False

    out = {
        "n_words": np.bincount(words.text, minlength=n),
        "word_chars": per_text(words.text, chars),
        "n_symbols": np.diff(np.concatenate([[0], np.cumsum(_SYMBOLS[data])])[bounds]),
        "n_dup_lines": per_text(line_text, again),
    }
    whole = np.maximum(out["word_chars"], 1)
    rejected = per_text(line_text, again * (points[end] - points[start])) > rules.max_line_chars * whole
    rejected |= out["n_symbols"] > rules.max_symbols * out["n_words"]
    place = np.arange(len(words.text)) - (np.cumsum(out["n_words"]) - out["n_words"])[words.text]
    windowed = words._replace(text=np.cumsum(place % rules.window_words == 0))

    def covered(parts: Words, length: int) -> np.ndarray:
        first, hashed = ngrams(parts, length)
        return _covered(first[_repeated(parts.text[first], hashed)], length, len(parts.text))

    out["n_repeat_words"] = per_text(words.text, covered(words, BASE_NGRAM))
    for length, share in rules.max_ngram_chars.items():
        parts = windowed if length <= rules.max_windowed_ngram else words
        rejected |= per_text(words.text, covered(parts, length) * chars) > share * whole
    out["base_failed"] = (out["n_words"] < rules.min_words) | (
        100 * out["n_repeat_words"] > rules.max_repeat_percent * out["n_words"]
    )
    out["kept"] = ~(out["base_failed"] | rejected)
    return out


def measure_repetition(docs: DataFrame, rules: RepetitionRules | None = None) -> DataFrame:
    """All rows and columns of docs, with the struct column ``repetition`` added or replaced.

    Its fields: n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier one), n_repeat_words (words in 5-word windows found
    twice or more), base_failed and kept. A null or blank text has no words and fails the
    base rules. Rows are judged one by one, so repeated rows get equal results.
    """
    rules = rules or RepetitionRules()
    docs = docs.select([docs[f"`{c}`"] for c in docs.columns if c != COLUMN])
    added = T.StructType([T.StructField(c, T.LongType()) for c in _LONGS])
    added.add("base_failed", T.BooleanType()).add("kept", T.BooleanType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = _measure(part.column("text"), rules)
                struct = pa.StructArray.from_arrays([pa.array(found[f.name]) for f in added], [f.name for f in added])
                yield pa.RecordBatch.from_arrays([*part.columns, struct], [*part.schema.names, COLUMN])

    return in_small_batches(docs).mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(COLUMN, added)]))


def document_repetition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return measure_repetition(docs).select("doc_id", *(F.col(f"{COLUMN}.{c}") for c in (*_LONGS, "base_failed", "kept")))
