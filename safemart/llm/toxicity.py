"""Toxicity by a support vector machine on a gap-weighted subsequence kernel.

The kernel compares two words by the letter triples they share in order, each weighted by
how far its letters lie apart, so an insult keeps its likeness when letters are inserted,
marks are put between them or an ending is added. A Nystroem map over landmark words turns
the kernel into a few numbers, on which a linear machine is trained: in each sentence of a
toxic text the word that it finds most toxic is the example, in other texts every word is.

Abuse can also be made of ordinary words. So a second machine compares runs of a few words by
the pairs of words they share in order, weighted by their distance in the same way. Its
examples are the run of each text that it finds most toxic.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safemart.llm.labelled import fit, held_out, labelled_sample
from safemart.llm.words import RangeHash, slices, split_words, text_bytes

DOCS_PER_LABEL = 1500
LANDMARKS = 96
DECAY = 0.6
MAX_SPAN = 7
WINDOW = 20
TURNS = 4
THRESHOLD = 0.3
REMEMBERED_WORDS = 2_000_000
RUN = 6
PAIRS = 128

_CODES = 32
_CHUNK = 4000
_LETTERS = np.full(1 << 16, 27, np.int64)
_LETTERS[97:123] = np.arange(1, 27)
_LETTERS[0xDF:0x180] = 27 + np.arange(0x180 - 0xDF) % 5
_MARKS = re.compile(r"[\W_]+")


class Model(NamedTuple):
    """weights of all letter triples and the machine's offset; the same for telling word pairs, given
    by sorted keys; and the slopes and shift that make a probability of both machines' scores."""

    weights: np.ndarray
    offset: float
    pairs: np.ndarray
    pair_weights: np.ndarray
    run_offset: float
    slopes: np.ndarray

    def probability(self, word_score: np.ndarray, run_score: np.ndarray) -> np.ndarray:
        logit = np.stack([word_score, run_score, np.ones(len(word_score))], 1) @ self.slopes
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@cache
def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the letter triples of a word, and the weight of each by its span."""
    found = [c for c in combinations(range(length), 3) if c[2] - c[0] < MAX_SPAN]
    places = np.array(found, np.int64).reshape(-1, 3)
    return places, DECAY ** (places[:, 2] - places[:, 0] - 2.0)


def _kernel_entries(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, triple, weight) of all words, each word's weights having length one."""
    by_length: dict[int, list[tuple[int, str]]] = {}
    for i, word in enumerate(words):
        for first in range(0, max(1, len(word) - WINDOW // 2), WINDOW // 2):
            part = word[first : first + WINDOW]
            by_length.setdefault(len(part), []).append((i, part))
    owners, codes, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    for length, rows in by_length.items():
        if length < 3:
            continue
        points = np.frombuffer("".join(w for _, w in rows).encode("utf-32-le"), "<u4")
        letters = _LETTERS[np.minimum(points, 65535)].reshape(-1, length)
        places, weight = _triples(length)
        code = letters[:, places[:, 0]]
        for k in (1, 2):
            code = code * _CODES + letters[:, places[:, k]]
        owners.append(np.repeat([i for i, _ in rows], len(places)))
        codes.append(code.ravel())
        weights.append(np.tile(weight, len(rows)))
    key = np.concatenate(owners) * _CODES**3 + np.concatenate(codes)
    which, unique = pd.factorize(key)
    weight = np.bincount(which, np.concatenate(weights), len(unique))
    owner, code = np.divmod(unique, _CODES**3)
    norm = np.sqrt(np.bincount(owner, weight**2, len(words)))
    return owner, code, weight / norm[owner]


def _word_scores(words: list[str], weights: np.ndarray, offset: float) -> np.ndarray:
    owner, code, weight = _kernel_entries(words)
    return np.bincount(owner, weight * weights[code], len(words)) + offset


def _plain(text: str) -> str:
    return _MARKS.sub("", text.lower())


def _spelled(raw: bytes) -> list[str]:
    """Words spelled letter by letter with white space between."""
    return [_plain(m) for m in re.findall(r"(?<!\S)(?:\S\s+){2,}\S(?!\S)", raw.decode())]


def _sentences(text: str) -> list[list[str]]:
    """Different words of every sentence; letters spelled one by one count as a word."""
    parts = []
    for sentence in re.split(r"[.!?]\s+|\n", text):
        words = {_plain(w) for w in sentence.split()} | set(_spelled(sentence.encode()))
        parts.append([w for w in words if len(w) > 2])
    return [p for p in parts if p]


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 20.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last column is constant."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        inside = y * (x @ w) < 1
        scaled = x[inside] * (cost * weight[inside])[:, None]
        new = np.linalg.solve(np.eye(x.shape[1]) + scaled.T @ x[inside], scaled.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(scores: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """A slope for each kind of score, and the shift, that turn scores into probabilities of y."""
    x = np.stack([*scores, np.ones(len(y))], 1)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(len(w)), x.T @ (y - p) - 1e-3 * w)
        w += step
    return w


def _codes(words: list[str]) -> np.ndarray:
    return np.array([zlib.crc32(w.encode()) for w in words], np.uint64)


def _pair_keys(text: np.ndarray, code: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """First word's index and key of all pairs of words of one text that lie gap words apart."""
    first = np.flatnonzero(text[:-gap] == text[gap:])
    return first, code[first] << np.uint64(32) | code[first + gap]


def _run_entries(text: np.ndarray, code: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, run, pair, weight) of the given pairs in all runs of RUN words; runs are numbered across the texts."""
    parts = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
    # Most words begin none of the pairs; a table of half a code finds the few that may.
    begins = np.zeros(1 << 16, bool)
    begins[pairs >> np.uint64(32) & np.uint64(0xFFFF)] = True
    may_begin = np.flatnonzero(begins[code & np.uint64(0xFFFF)])
    for gap in range(1, RUN) if len(pairs) else ():
        first = may_begin[may_begin + gap < len(text)]
        first = first[text[first] == text[first + gap]]
        key = code[first] << np.uint64(32) | code[first + gap]
        pair = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
        found = pairs[pair] == key
        first, pair = first[found], pair[found]
        for before in range(RUN - gap):
            parts.append((text[first], first + (text[first] + 1) * RUN - before, pair, np.full(len(first), DECAY ** (gap - 1.0))))
    return tuple(map(np.concatenate, zip(*parts)))


def _worst_runs(entries: tuple[np.ndarray, ...], weights: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's highest sum of weights in a run, 0 at least, and whether an entry lies in the run that has it."""
    text, run, pair, weight = entries
    which, runs = pd.factorize(run)
    total = np.bincount(which, weight * weights[pair], len(runs))
    best, owner = np.zeros(n_texts), np.zeros(len(runs), np.int64)
    owner[which] = text
    np.maximum.at(best, owner, total)
    chosen = np.full(n_texts, -1)
    top = np.flatnonzero((total == best[owner]) & (total > 0))
    chosen[owner[top]] = top
    return best, chosen[text] == which


def _train_runs(texts: pd.Series, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
    """Telling word pairs with their weights, the offset, and the score of every text."""
    codes = [_codes([_plain(w) for w in t.split()]) for t in texts]
    text, code = np.repeat(np.arange(len(codes)), [len(c) for c in codes]), np.concatenate(codes)
    held = [np.unique(np.concatenate([_pair_keys(np.zeros(len(c)), c, gap)[1] for gap in range(1, RUN)])) for c in codes]

    def telling(toxic: list[np.ndarray], clean: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        none = [np.zeros(0, np.uint64)]
        keys, count = np.unique(np.concatenate(none + toxic), return_counts=True)
        keys, count = keys[count > 2], count[count > 2]
        others = np.sort(np.concatenate(none + clean))
        in_clean = np.searchsorted(others, keys, "right") - np.searchsorted(others, keys)
        odds = np.log(count + 0.1) - np.log(in_clean + 0.5) + np.log(max(len(clean), 1)) - np.log(max(len(toxic), 1))
        return keys, odds * np.sqrt(count)

    toxic, clean = ([h for h, label in zip(held, y) if label == k] for k in (1, 0))
    part = min(len(toxic), len(clean) // 2)
    chance = telling(clean[:part], clean[part:])[1].max(initial=0.0)
    keys, score = telling(toxic, clean)
    best = np.argsort(-score, kind="stable")[:PAIRS]
    best = np.sort(best[score[best] > chance])
    pairs, weights, offset = keys[best], score[best], 0.0
    entries = _run_entries(text, code, pairs)
    for _ in range(TURNS if len(pairs) else 0):
        _, inside = _worst_runs(entries, weights, len(y))
        x = np.zeros((len(y), len(pairs) + 1))
        np.add.at(x, (entries[0][inside], entries[2][inside]), entries[3][inside])
        x[:, -1] = 1
        share = np.where(y == 1, y.mean(), 1 - y.mean())
        w = _machine(x, 2.0 * y - 1, 1 / share / len(y), cost=100.0)
        weights, offset = w[:-1], float(w[-1])
    return pairs, weights, offset, _worst_runs(entries, weights, len(y))[0] + offset


def _telling(toxic: list[set[str]], clean: list[set[str]]) -> tuple[dict[str, float], Counter, Counter]:
    """How much each word of the toxic texts speaks for them, and in how many texts of either kind words occur."""
    in_toxic, in_clean = Counter(w for b in toxic for w in b), Counter(w for b in clean for w in b)
    scale = np.log(max(len(clean), 1)) - np.log(max(len(toxic), 1))
    odds = {w: np.log(c + 0.1) - np.log(in_clean[w] + 0.5) + scale for w, c in in_toxic.items()}
    return {w: odds[w] * np.sqrt(c) for w, c in in_toxic.items()}, in_toxic, in_clean


def train(texts: pd.Series, toxic: pd.Series) -> Model:
    """Fit the machine to labelled texts (1: toxic); without both labels every score is the label's share."""
    y = toxic.to_numpy(int)
    bags = [_sentences(t) for t in texts]
    if len(set(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return Model(np.zeros(_CODES**3), 0.0, np.zeros(0, np.uint64), np.zeros(0), 0.0,
                     np.array([0.0, 0.0, np.log(share / (1 - share))]))
    bag_words = [{w for s in bag for w in s} for bag in bags]
    toxic_bags, clean_bags = ([b for b, label in zip(bag_words, y) if label == k] for k in (1, 0))
    telling_score, in_toxic, in_clean = _telling(toxic_bags, clean_bags)
    # What words reach by chance: the same measure for an arbitrary part of the clean texts.
    part = min(len(toxic_bags), len(clean_bags) // 2)
    chance = max(_telling(clean_bags[:part], clean_bags[part:])[0].values(), default=0.0)
    telling = sorted(telling_score, key=lambda w: (-telling_score[w], w))[: LANDMARKS * 3 // 4]
    common = [w for w, _ in sorted(in_clean.items(), key=lambda x: (-x[1], x[0])) if w not in telling]
    landmarks = telling + common[: LANDMARKS - len(telling)]

    table = np.zeros((_CODES**3, len(landmarks)))
    owner, code, weight = _kernel_entries(landmarks)
    table[code, owner] = weight
    values, vectors = np.linalg.eigh(table.T @ table)
    kept = values > 1e-4
    table = (table @ (vectors[:, kept] / np.sqrt(values[kept]))).astype(np.float32)
    w = np.zeros(table.shape[1] + 1)

    def mapped(words: list[str]) -> np.ndarray:
        out = np.ones((len(words), table.shape[1] + 1), np.float32)
        for first in range(0, len(words), _CHUNK):
            part = words[first : first + _CHUNK]
            owner, code, weight = _kernel_entries(part)
            order = np.argsort(owner, kind="stable")
            present, start = np.unique(owner[order], return_index=True)
            if len(present):
                values = table[code[order]] * weight[order, None].astype(np.float32)
                out[first : first + len(part), :-1] = 0
                out[first + present, :-1] = np.add.reduceat(values, start)
        return out

    negatives = sorted(in_clean)
    clean, clean_weight = mapped(negatives), np.ones(len(negatives))
    sentences = [s for label, bag in zip(y, bags) if label for s in bag]
    words = sorted({w for s in sentences for w in s})
    place, features = {w: i for i, w in enumerate(words)}, mapped(words)
    score, limit = np.array([telling_score[w] for w in words]), chance
    n_toxic, n_clean = len(toxic_bags), len(clean_bags)
    for _ in range(TURNS):
        witness = Counter()
        for bag in (bag for label, bag in zip(y, bags) if label):
            best = [max(s, key=lambda w: score[place[w]]) for s in bag]
            witness.update({w for w in best if score[place[w]] > limit})
        toxic_words = [w for w in witness if in_clean[w] * n_toxic < witness[w] * n_clean]
        if not toxic_words:
            break
        count = np.array([witness[w] for w in toxic_words], float)
        x = np.concatenate([features[[place[w] for w in toxic_words]], clean])
        target = np.concatenate([np.ones(len(toxic_words)), -np.ones(len(clean))])
        amount = np.concatenate([count / count.sum() * len(clean) / 4, clean_weight])
        w = _machine(x, target, amount / len(clean) * 1000)
        score, limit = features @ w, 0.0
    weights = table.astype(float) @ w[:-1]
    best = [max((s for s in _word_scores([w for p in bag for w in p], weights, w[-1])), default=-1.0) for bag in bags]
    pairs, pair_weights, run_offset, run_score = _train_runs(texts, y)
    return Model(weights, float(w[-1]), pairs, pair_weights, run_offset, _logistic([np.array(best), run_score], y))


class _Scorer:
    """Scores columns of texts and keeps the scores of the words it has seen."""

    def __init__(self, model: Model):
        self.model = model
        self.known = pd.DataFrame({"score": np.zeros(0), "code": np.zeros(0, np.uint64)}, pd.Index([], dtype=np.uint64))

    def __call__(self, column: pa.Array) -> np.ndarray:
        texts, model = text_bytes(column), self.model
        words = split_words(texts, lower=True, hasher=RangeHash(texts.data, lower=True))
        which, keys = pd.factorize(words.hash)
        if len(self.known) > REMEMBERED_WORDS:
            self.known = self.known.iloc[:0]
        new = self.known.index.get_indexer(keys) < 0
        if new.any():
            anywhere = np.zeros(len(keys), np.int64)
            anywhere[which] = np.arange(len(which))
            raw, where = texts.data.tobytes(), anywhere[new]
            plain = [_plain(raw[a:b].decode()) for a, b in zip(words.start[where], words.end[where])]
            scored = pd.DataFrame({"score": _word_scores(plain, model.weights, model.offset), "code": _codes(plain)}, keys[new])
            self.known = pd.concat([self.known, scored])
        rows = self.known.index.get_indexer(keys)
        score, code = (self.known[c].to_numpy()[rows][which] for c in ("score", "code"))
        best = np.full(len(column), model.offset)
        np.maximum.at(best, words.text, score)
        short = (words.end - words.start) == 1
        spelled = np.unique(words.text[:-2][short[:-2] & short[1:-1] & short[2:]]) if len(short) > 2 else []
        for i in spelled:
            found = _spelled(texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes())
            if found:
                best[i] = max(best[i], _word_scores(found, model.weights, model.offset).max())
        run_score, _ = _worst_runs(_run_entries(words.text, code, model.pairs), model.pair_weights, len(column))
        return model.probability(best, run_score + model.run_offset)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """All rows and columns of docs with score (0 to 1) and predicted; columns of those names are replaced.

    A text is as toxic as its most toxic word and its most toxic run of words make it. Null and empty texts get the score of a text
    in which nothing is found.
    """
    names = [c for c in docs.columns if c not in ("score", "predicted")]
    docs = docs.select([docs[f"`{c}`"] for c in names])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            for part in slices(batch):
                score = scorer(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))], [*names, "score", "predicted"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields]).add("score", "double").add("predicted", "integer"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    hidden = held_out(F.col("doc_id"), 4, 2)
    sample = labelled_sample(docs, labels.where(~hidden), "toxic", DOCS_PER_LABEL)
    return score_toxicity(docs.select("doc_id", hidden.alias("held_out"), "text"), fit(sample, train)).drop("text")
