"""Mixing, resampling and periodic runs against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from safemart.llm import mixing, periodic_runs, resampling

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FEATURE = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(words: list[str], exponent: int, length: int) -> list[tuple[int, int, int]]:
    """All maximal runs, each tried at every lag and checked for a smaller period."""
    found = []
    for q in range(1, len(words) // exponent + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i : j + q]
            smaller = any(run[: len(run) - p] == run[p:] for p in range(1, q))
            if j > i and len(run) >= max(length, exponent * q) and not smaller:
                found.append((i, len(run), q))
            i = max(j, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _collapsed(words: list[str], found: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_and_collapsed_texts_match_brute_force(spark):
    draw = random.Random(2)
    texts = [None, "", " \n ", "one", "a a a a a a", "a a a a a", "é b\té b \n é b é b é", " x" * 40]
    for letters in ("ab", "abc", "abcdefgh"):
        for _ in range(60):
            words = draw.choices(letters, k=draw.randint(1, 60))
            cut = draw.randrange(len(words))
            words[cut:cut] = draw.choices(letters, k=draw.randint(1, 9)) * draw.randint(1, 7)
            texts.append("  ".join(words))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    for exponent, length in ((4, 6), (3, 1)):
        rows = periodic_runs.find_periodic_runs(docs, exponent, length).collect()
        assert len(rows) == len(texts)
        for row in rows:
            words = WORD.findall(texts[row.doc_id] or "")
            want = _runs(words, exponent, length)
            assert ([tuple(r) for r in row.runs], row.n_words) == (want, len(words)), texts[row.doc_id]
            assert row.collapsed == _collapsed(words, want)
    for row in periodic_runs.run_digests(docs).collect():
        want = _runs(words := WORD.findall(texts[row.doc_id] or ""), 4, 6)
        best = max(want, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        assert tuple(row)[1:5] == (len(want), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if want else None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in want)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(_collapsed(words, want).encode()).hexdigest()
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def test_a_very_long_run_is_found_once():
    words = np.concatenate([np.arange(1000), np.tile(np.arange(2000, 2777), 200), np.arange(1000)])
    assert periodic_runs.find_runs(words).tolist() == [[1000, 777 * 200, 777]]


def test_seats_follow_the_highest_quotients():
    draw = random.Random(4)
    for _ in range(200):
        votes = [Fraction(draw.choice([0, 1, 5, 5, draw.randint(1, 900)])) for _ in range(draw.randint(1, 7))]
        most = [draw.randint(0, 40) for _ in votes]
        seats, got = draw.randint(0, 60), [0] * len(votes)
        for _ in range(seats):
            open_to = [i for i, v in enumerate(votes) if v and got[i] < most[i]]
            if open_to:
                got[max(open_to, key=lambda i: (votes[i] / (2 * got[i] + 1), -i))] += 1
        assert mixing.apportion(votes, seats, most) == got


def _mix_rows():
    draw = random.Random(5)
    sources = ["big"] * 60 + ["b", "Z", "é", "\U0001F600", "￮"] * 8 + [None] * 5 + ["empty"] * 3
    rows = [(i, " ".join(["w"] * draw.randint(1, 900)) if s != "empty" else draw.choice([None, "", "\n"]), s, 7.5)
            for i, s in enumerate(sources)]
    return [*rows, rows[3], rows[3]]


def test_mix_comes_near_its_targets(spark):
    rows = _mix_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    found = mixing.mix_sources(docs).collect()
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_to = {}, Fraction(3 * sum(sizes.values()), 2), set(names)
    while True:
        share = {s: left * weight[s] / sum(weight[t] for t in open_to) for s in open_to}
        full = [s for s in open_to if share[s] >= 2 * sizes[s]]
        if not full:
            break
        for s in full:
            target[s] = Fraction(2 * sizes[s])
            left -= target[s]
            open_to.remove(s)
    target |= share
    taken = Counter()
    assert len(found) == len(rows)
    for row in found:
        assert (row.source_size, row.target) == (sizes[row.source], pytest.approx(float(target[row.source])))
        assert row.taken == row.copies * row.size + sum(p.end - p.start for p in row.parts) <= 2 * row.size
        taken[row.source] += row.taken
    for source in names:
        assert abs(taken[source] - target[source]) <= mixing.BLOCK
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_large_sources_are_split_into_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 500)
    docs = spark.createDataFrame(_mix_rows(), "doc_id long, text string, source string, target double")
    taken = mixing.mix_sources(docs).groupBy("source", "target").agg({"taken": "sum"}).collect()
    assert all(abs(r["sum(taken)"] - r.target) <= mixing.BLOCK for r in taken)


def _resampled(docs, target, longest):
    """n_features, weight, score and rank by document, as plain Python works them out."""
    def buckets(text):
        words = FEATURE.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in (docs.values(), target))
    s_all, t_all = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + 10000) / ((s[b] + 1) * (t_all + 10000)))) for b in range(10000)]
    found = {}
    for i, text in docs.items():
        features = buckets(text)
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        found[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in found if found[i][0] >= 20), key=lambda i: (-found[i][2], i))
    for rank, i in enumerate(able[: 10 * len(able) // 100], 1):
        found[i][3] = rank
    return found


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_plain_python(spark, longest):
    draw = random.Random(6)
    vocabulary = ["Word", "it's", "straße", "x9", "naïve", "end.", "Ärger", "a-b", "z_z", *map(str, range(90))]
    texts = [None, "", "...", "Ünï `q` {r} @s"] + [" ".join(draw.choices(vocabulary, k=draw.randint(1, 60))) for _ in range(700)]
    target = [" ".join(draw.choices(vocabulary[:20], k=40)) for _ in range(9)] + [None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, rank int").repartition(7)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest).collect()
    assert {r.doc_id: list(r)[1:] for r in found} == _resampled(dict(enumerate(texts)), target, longest) and len(found) == len(texts)


def test_ranks_are_exact_with_ties_and_repeats(spark):
    draw = random.Random(7)
    rows = [(draw.choice([1, 1, 1, -5, draw.randint(-99, 99)]), draw.choice([None, draw.randint(1, 4000)])) for _ in range(3000)]
    ranked = resampling.with_ranks(spark.createDataFrame(rows, "score long, doc_id long").repartition(9), 13).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or 0))
    assert [tuple(r)[:2] for r in sorted(ranked, key=lambda r: r.rank)] == want and {r.rank for r in ranked} == set(range(1, 3001))
    assert resampling.with_ranks(spark.createDataFrame([], "score long, doc_id long"), 13).count() == 0
