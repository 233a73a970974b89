"""Runs of words that repeat with a fixed period, found by seeds and their extension.

A run of period q and exponent e agrees with itself, q words further on, over at least
(e - 1) * q words. So for each range of lags from 2**j up to 2**(j + 1), the shortest such
overlap has (e - 1) * 2**j words, and every run has a window of that many words twice, one
period apart. Each pair of neighbouring occurrences is a seed; it is extended over all
words that agree at its lag. A table of how far each lag is covered keeps the other seeds
of a run from being extended again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safemart.llm.words import IS_SPACE, numbered, runs, slices, text_bytes

MIN_EXPONENT = 4
MIN_LENGTH = 6
RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries of a and b are equal."""
    n = min(len(a), len(b))
    a, b = a[:n], b[:n]
    done, step = 0, 32
    while done < n:
        differ = np.flatnonzero(a[done : done + step] != b[done : done + step])
        if len(differ):
            return done + int(differ[0])
        done += step
        step *= 2
    return n


def _seeds(words: np.ndarray, exponent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First positions and lags of neighbouring occurrences, for one range of lags after another."""
    size, lowest = exponent - 1, 1
    name = np.full(len(words) + 1, -1)
    name[:-1] = words
    place = np.arange(len(words) - size + 1)
    gram = words[place]
    for k in range(1, size):
        gram = pd.factorize(gram * (len(words) + 1) + pd.factorize(words[place + k])[0])[0]
    while len(place):
        order = np.argsort(gram, kind="stable")
        again = gram[order[1:]] == gram[order[:-1]]
        first, second = place[order[:-1][again]], place[order[1:][again]]
        lag = second - first
        near = (lag >= lowest) & (lag < 2 * lowest)
        yield first[near], lag[near]
        # A longer window can only occur twice where this one does.
        kept = np.zeros(len(place), bool)
        kept[order[:-1][again]] = kept[order[1:][again]] = True
        name[:] = -1
        name[place[kept]] = gram[kept]
        place = place[kept]
        place = place[name[np.minimum(place + size, len(words))] >= 0]
        gram = pd.factorize(name[place] * (len(words) + 1) + name[place + size])[0]
        size, lowest = 2 * size, 2 * lowest


def find_runs(words: np.ndarray, exponent: int = MIN_EXPONENT, length: int = MIN_LENGTH) -> np.ndarray:
    """(start, length, period) of every run in an array of word numbers, by start and period.

    A run is as long as its smallest period q allows, and at least exponent * q and length
    words long. exponent is 3 or more.
    """
    found = []
    if len(words) >= exponent:
        for first, lag in _seeds(words, exponent):
            order = np.lexsort((first, lag))
            first, lag = first[order], lag[order]
            inner = np.zeros(len(first), bool)
            inner[1:] = (np.diff(first) == 1) & (np.diff(lag) == 0)
            covered: dict[int, int] = {}
            for i, q in zip(first[~inner].tolist(), lag[~inner].tolist()):
                if i < covered.get(q, 0):
                    continue
                start = i - _agreement(words[:i][::-1], words[: i + q][::-1])
                covered[q] = i + _agreement(words[i:], words[i + q :])
                if covered[q] + q - start >= max(length, exponent * q):
                    found.append((start, covered[q] + q - start, q))
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _collapsed(data: np.ndarray, bounds: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Each text's given words, joined by one space."""
    follows = np.zeros(len(text), bool)
    follows[1:] = text[1:] == text[:-1]
    data = data.copy()
    data[start[follows] - 1] = 32
    edge = np.zeros(len(data) + 1, np.int8)
    np.add.at(edge, start - follows, 1)
    np.add.at(edge, end, -1)
    kept = np.cumsum(edge[:-1], dtype=np.int8) > 0
    size = np.concatenate([[0], np.cumsum(kept)])[bounds].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(size), pa.py_buffer(data[kept])])


def _scan(column: pa.Array, exponent: int, length: int) -> list[pa.Array]:
    """The runs, number of words and collapsed text of every text."""
    data, bounds = text_bytes(column)
    inside = ~IS_SPACE[data]
    start, end = runs(inside, bounds)
    text = np.searchsorted(bounds, start, "right") - 1
    number, distinct = numbered(data, inside, end - start)
    # A word differs from those of other texts, so no run can cross from one text into the next.
    words = pd.factorize(text * (len(distinct) + 1) + number)[0]
    found = find_runs(words, exponent, length)
    first, size, period = found.T
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, first + period, 1)
    np.add.at(dropped, first + size, -1)
    stays = np.cumsum(dropped[:-1]) == 0
    in_text = np.searchsorted(text, np.arange(len(column) + 1))
    owner = text[first]
    places = pa.StructArray.from_arrays([pa.array(first - in_text[owner]), pa.array(size), pa.array(period)], RUN.names)
    listed = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(column) + 1)).astype(np.int32), places)
    return [pa.array(np.diff(in_text)), listed, _collapsed(data, bounds, text[stays], start[stays], end[stays])]


def find_periodic_runs(docs: DataFrame, exponent: int = MIN_EXPONENT, length: int = MIN_LENGTH) -> DataFrame:
    """doc_id, n_words, runs and collapsed of every row of docs.

    runs has (start, length, period) in words, numbered from 0, by start and then period.
    collapsed is the text without the words that repeat a run's first period, joined by one
    space. A null or blank text has no runs and collapses to an empty one; repeated rows give
    equal results. Other columns are left out.
    """
    schema = T.StructType([docs.schema["doc_id"]]).add("n_words", "long").add("runs", T.ArrayType(RUN)).add("collapsed", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *_scan(part.column("text"), exponent, length)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def strongest_run(found: Column) -> Column:
    """The run with the greatest exact length / period; of equal ones the first. Null without runs."""
    return F.reduce(found, F.get(found, F.lit(0)),
                    lambda best, r: F.when(r.length * best.period > best.length * r.period, r).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest run and digests of all runs and of the collapsed text, for every row of docs."""
    found = find_periodic_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in RUN.names)), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *(F.col(f"best.{c}").alias(c) for c in RUN.names),
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
