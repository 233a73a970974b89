"""Language identification by prediction with partial matching over bytes.

For each language a tree of byte contexts is counted once and then frozen. A byte's code
length in a language comes from the longest context that has seen it; each shorter step
pays the escape probability of the context it leaves. The language that codes a text in
the fewest bits is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safemart.llm.labelled import fit, held_out, labelled_sample
from safemart.llm.words import slices, text_bytes

ORDER = 4
DOCS_PER_LANGUAGE = 1500
UNDETERMINED = "und"
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True


class Level(NamedTuple):
    """Contexts of one length with the byte after them, as sorted keys.

    bits has each key's code length by language, leave what it costs to escape from the
    key, taken as a context, by language.
    """

    keys: np.ndarray
    bits: np.ndarray
    leave: np.ndarray


class LanguageModel(NamedTuple):
    languages: list[str]
    levels: list[Level]


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte the ORDER bytes before it and itself as one number; and each text's range of them."""
    padding, nothing = pa.scalar("\n" * ORDER, pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(padding, pc.fill_null(column.cast(pa.large_string()), ""), nothing)
    data, bounds = text_bytes(padded)
    data = _FOLD[data]
    keys = np.zeros(max(0, len(data) - ORDER), np.uint64)
    for k in range(ORDER + 1):
        keys = (keys << np.uint64(8)) | data[k : k + len(keys)]
    inside = np.ones(len(keys), bool)
    for k in range(1, ORDER + 1):  # keys that end in the next text's padding
        edge = bounds[1:-1] - k
        inside[edge] = False
    return keys[inside], bounds - ORDER * np.arange(len(bounds))


def _place(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _shorter(keys: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of each key."""
    return keys & np.uint64((1 << (8 * length)) - 1)


def train(texts: pd.Series, languages: pd.Series) -> LanguageModel:
    """Count the context trees of all languages and freeze their code lengths (escape method C)."""
    names = sorted(languages.unique())
    if not names:
        return LanguageModel([], [])
    grams = [_keys(pa.array(texts[languages == name], pa.string()))[0] for name in names]
    levels: list[Level] = []
    for length in range(1, ORDER + 2):
        counted = [np.unique(_shorter(g, length), return_counts=True) for g in grams]
        keys = np.unique(np.concatenate([k for k, _ in counted]))
        count = np.zeros((len(keys), len(names)))
        for i, (k, c) in enumerate(counted):
            count[np.searchsorted(keys, k), i] = c
        context, start = np.unique(keys >> np.uint64(8), return_index=True)
        total = np.add.reduceat(count, start)
        kinds = np.add.reduceat(count > 0, start, dtype=float)
        seen = total > 0
        space = np.where(seen, total + kinds, 1)
        escape = np.where(seen, -np.log2(np.where(seen, kinds, 1) / space), 0)
        row = np.searchsorted(context, keys >> np.uint64(8))
        if levels:
            lower = levels[-1]
            fallback = lower.bits[_place(lower.keys, _shorter(keys, length - 1))[0]]
            at, found = _place(lower.keys, context)
            lower.leave[at[found]] = escape[found]
        else:
            fallback = np.full((1, len(names)), 8.0)
            levels.append(Level(np.zeros(1, np.uint64), fallback, escape))
        with np.errstate(divide="ignore"):
            bits = np.where(count > 0, -np.log2(count / space[row]), escape[row] + fallback)
        levels.append(Level(keys, bits, np.zeros_like(bits)))
    return LanguageModel(names, levels)


def _code_bits(model: LanguageModel, keys: np.ndarray) -> np.ndarray:
    """Code length of each key's last byte in every language."""
    bits = np.zeros((len(keys), len(model.languages)))
    left = np.arange(len(keys))
    for length in range(ORDER + 1, -1, -1):
        level = model.levels[length]
        at, found = _place(level.keys, _shorter(keys[left], length))
        bits[left[found]] += level.bits[at[found]]
        left = left[~found]
        if not len(left):
            break
        at, found = _place(model.levels[length - 1].keys, _shorter(keys[left], length) >> np.uint64(8))
        bits[left[found]] += model.levels[length - 1].leave[at[found]]
    return bits


def _has_letter(column: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(column)
    count = np.concatenate([[0], np.cumsum(_IS_LETTER[data])])
    found = np.diff(count[bounds]) > 0
    for i in np.flatnonzero(~found & (np.diff(bounds) > 0)):
        found[i] = any(map(str.isalpha, column[int(i)].as_py()))
    return found


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns of docs with lang_pred and score; columns of those names are replaced.

    score is the share of the predicted language when each is weighted by the probability
    it gives to the text. A null text, or one without a letter, is ``und`` with score 0; so
    is every text if the model has learned no language. Equal code lengths go to the
    language first in the alphabet.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select([docs[f"`{c}`"] for c in names])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch):
                column = part.column("text")
                known = _has_letter(column) if model.languages else np.zeros(len(column), bool)
                best, score = np.zeros(len(column), int), np.zeros(len(column))
                if known.any():
                    keys, bounds = _keys(column)
                    which, unique = pd.factorize(keys)
                    table = _code_bits(model, unique).astype(np.float32)
                    total = np.stack([np.diff(np.concatenate([[0], np.cumsum(t[which], dtype=np.float64)])[bounds])
                                      for t in table.T], axis=1)
                    best = total.argmin(axis=1)
                    score = 1 / np.exp2(np.maximum(total.min(axis=1, keepdims=True) - total, -1000)).sum(axis=1)
                labels = np.where(known, np.array([*model.languages, UNDETERMINED], object)[best], UNDETERMINED)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(labels, pa.string()), pa.array(np.where(known, score, 0.0))],
                    [*names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    hidden = held_out(F.col("doc_id"), 3, 1)
    sample = labelled_sample(docs, docs.where(~hidden), "lang", DOCS_PER_LANGUAGE)
    model = fit(sample, train)
    return predict_language(docs.select("doc_id", hidden.alias("held_out"), "text"), model).drop("text")
