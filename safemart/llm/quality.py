"""Document quality by attention over passages.

A document is a bag of passages. Each passage is encoded by a small network, a gated
attention layer learns from the document labels alone how much each passage should count,
and the weighted mean of the encoded passages gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safemart.llm.labelled import fit, held_out, labelled_sample
from safemart.llm.words import RangeHash, mix, slices, split_words, text_bytes

DOCS_PER_LABEL = 1000
PASSAGE_WORDS = 60
HIDDEN = 16
STEPS = 300
RATE = 0.02
THRESHOLD = 0.7

_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?",
            b"|", b"#*$%&<>=_~^@/\\+{}[]", b"\n"]
_CLASS = np.full(256, len(_CLASSES), np.int64)
_CLASS[[9, 11, 12, 13, 32]] = len(_CLASSES) + 1
for _i, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _i
_N_CLASSES = len(_CLASSES) + 2
FEATURES = _N_CLASSES + 5


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of all texts, and each passage's text; a text without words is one empty passage."""
    texts = text_bytes(column)
    data, bounds = texts
    hasher = RangeHash(data, lower=True)
    words = split_words(texts, hasher=hasher)
    n_words = np.bincount(words.text, minlength=len(column))
    first_word = np.cumsum(n_words) - n_words
    count = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    owner = np.repeat(np.arange(len(column)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    begin = first_word[owner] + number * PASSAGE_WORDS
    end = np.minimum(begin + PASSAGE_WORDS, first_word[owner] + n_words[owner])
    size = np.maximum(end - begin, 1)

    edges = np.append(words.start, len(data))
    left = np.where(number == 0, bounds[owner], edges[np.minimum(begin, len(words.start))])
    right = np.where(number == count[owner] - 1, bounds[owner + 1], edges[np.minimum(end, len(words.start))])
    kinds = _CLASS[data]
    out = np.zeros((len(owner), FEATURES))
    length = np.maximum(right - left, 1)
    for k in range(_N_CLASSES):
        total = np.concatenate([[0], np.cumsum(kinds == k)])
        out[:, k] = np.sqrt((total[right] - total[left]) / length)

    def share(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return (total[end] - total[begin]) / size

    again = np.zeros(len(words.hash), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    pair = mix(words.hash + np.uint64(3) * np.roll(words.hash, 1) + words.text.astype(np.uint64))
    wide = words.end - words.start
    out[:, _N_CLASSES] = share(again)
    out[:, _N_CLASSES + 1] = share(pd.Series(pair).duplicated().to_numpy())
    out[:, _N_CLASSES + 2] = share(wide) / 10
    out[:, _N_CLASSES + 3] = share(wide <= 3)
    out[:, _N_CLASSES + 4] = np.log1p(n_words[owner]) / 8
    return out, owner


class Attention:
    """The network: passages to hidden values, gated attention over them, and a logistic output."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.center, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.w = {"encode": draw.normal(0, 0.3, (FEATURES + 1, HIDDEN)), "look": draw.normal(0, 0.3, (HIDDEN, HIDDEN)),
                  "gate": draw.normal(0, 0.3, (HIDDEN, HIDDEN)), "attend": np.zeros(HIDDEN), "out": np.zeros(HIDDEN + 1)}

    def forward(self, x: np.ndarray, start: np.ndarray) -> dict[str, np.ndarray]:
        """Values of every layer; start holds each document's first passage."""
        w, sizes = self.w, np.diff(np.append(start, len(x)))
        x = np.append(np.clip((x - self.center) / self.scale, -8, 8), np.ones((len(x), 1)), axis=1)
        hidden = np.tanh(x @ w["encode"])
        look, gate = np.tanh(hidden @ w["look"]), 1 / (1 + np.exp(-(hidden @ w["gate"])))
        weight = np.exp(np.clip((look * gate) @ w["attend"], -30, 30))
        weight /= np.repeat(np.add.reduceat(weight, start), sizes)
        mean = np.add.reduceat(hidden * weight[:, None], start)
        logit = mean @ w["out"][:-1] + w["out"][-1]
        return {"x": x, "hidden": hidden, "look": look, "gate": gate, "weight": weight, "mean": mean,
                "score": 1 / (1 + np.exp(-np.clip(logit, -30, 30)))}

    def gradients(self, x: np.ndarray, start: np.ndarray, y: np.ndarray, amount: np.ndarray) -> dict[str, np.ndarray]:
        w, v, sizes = self.w, self.forward(x, start), np.diff(np.append(start, len(x)))
        error = (v["score"] - y) * amount
        to_mean = np.repeat(error[:, None] * w["out"][:-1], sizes, axis=0)
        own = (to_mean * (v["hidden"] - np.repeat(v["mean"], sizes, axis=0))).sum(axis=1) * v["weight"]
        seen = v["look"] * v["gate"]
        to_look = own[:, None] * w["attend"] * v["gate"] * (1 - v["look"] ** 2)
        to_gate = own[:, None] * w["attend"] * seen * (1 - v["gate"])
        to_hidden = to_mean * v["weight"][:, None] + to_look @ w["look"].T + to_gate @ w["gate"].T
        return {"encode": v["x"].T @ (to_hidden * (1 - v["hidden"] ** 2)), "look": v["hidden"].T @ to_look,
                "gate": v["hidden"].T @ to_gate, "attend": seen.T @ own,
                "out": np.append(v["mean"].T @ error, error.sum())}


def train(texts: pd.Series, quality: pd.Series) -> Attention:
    """Fit the network to labelled texts (1: good) by full-batch Adam steps, both labels weighing the same."""
    model, y = Attention(), quality.to_numpy(float)
    if not len(texts):
        return model
    x, owner = passages(pa.array(texts, pa.string()))
    start = np.searchsorted(owner, np.arange(len(texts)))
    model.center, model.scale = x.mean(axis=0), x.std(axis=0) + 0.02
    share = np.where(y == 1, y.mean(), 1 - y.mean())
    amount = 1 / share / len(y) / len(set(y))
    first = {k: np.zeros_like(v) for k, v in model.w.items()}
    second = {k: np.zeros_like(v) for k, v in model.w.items()}
    for step in range(1, STEPS + 1):
        for k, g in model.gradients(x, start, y, amount).items():
            g = g + 1e-4 * model.w[k]
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            size = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
            model.w[k] -= size * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def score_quality(docs: DataFrame, model: Attention) -> DataFrame:
    """All rows and columns of docs with score (0 to 1) and predicted; columns of those names are replaced.

    A null or blank text is scored as one empty passage. An untrained model gives every
    text 0.5.
    """
    names = [c for c in docs.columns if c not in ("score", "predicted")]
    docs = docs.select([docs[f"`{c}`"] for c in names])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch):
                x, owner = passages(part.column("text"))
                score = model.forward(x, np.searchsorted(owner, np.arange(part.num_rows)))["score"]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))], [*names, "score", "predicted"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields]).add("score", "double").add("predicted", "integer"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the documents is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    hidden = held_out(F.col("doc_id"), 4, 2)
    sample = labelled_sample(docs, labels.where(~hidden), "quality", DOCS_PER_LABEL)
    return score_quality(docs.select("doc_id", hidden.alias("held_out"), "text"), fit(sample, train)).drop("text")
