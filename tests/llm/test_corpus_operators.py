"""Corpus operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from safemart.llm import (
    contamination,
    identifiers,
    language,
    near_duplicates,
    packing,
    quality,
    repetition,
    token_files,
    toxicity,
    url_rules,
)
from safemart.llm.tokens import default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _texts() -> list[str | None]:
    """Random texts with near copies, exact copies, repeats and odd white space."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(40)]
    for text in texts[:15]:
        words = text.split()
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[20], texts[20].translate(UPPER), texts[20]]
    return texts + [None, "", " \n ", "one two", "One  TWO", "a\n\nb \t c  d  e <|endoftext|> f\n", "x y " * 400]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "no id here", "kept")], "doc_id long, text string, score string").cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_ngram_join_links_what_brute_force_links(docs, nothing):
    for size, percent in ((4, 85), (2, 60)):
        sets = {}
        for i, text in enumerate(_texts()):
            words = [w.translate(LOWER) for w in WORD.findall(text or "")]
            windows = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
            sets[i] = windows or ({tuple(words)} if words else set())
        linked = {i: {j for j in sets if i != j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])}
                  for i in sets}
        component = {i: i for i in sets}
        for _ in sets:
            component = {i: min([component[i], *(component[j] for j in linked[i])]) for i in sets}
        want = {(i, len(sets[i]), component[i], len(linked[i])) for i in sets}
        got = near_duplicates.join_ngrams(docs, size, percent).drop("text_key", "group").where("doc_id is not null").collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert near_duplicates.join_ngrams(nothing, 4, 85).count() == 0


def test_one_document_of_each_group_stays(docs):
    twice = docs.unionByName(docs.where("doc_id = 20"))
    kept = near_duplicates.drop_near_duplicates(twice)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[20] == 1 and not {55, 56, 57} & set(ids) and {58, 59, 60, None} <= set(ids)


def _encoded(end_id):
    from tokenizers import Tokenizer

    encoded = Tokenizer.from_file(default_tokenizer()).encode_batch([t or "" for t in _texts()], add_special_tokens=False)
    return {i: [*e.ids, end_id] for i, e in enumerate(encoded)}


def test_token_files_round_trip(spark, docs, nothing, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path / "ids"), default_tokenizer())
    rows = sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r.start)
    assert rows[0].doc_id is None
    start = rows[0].n_tokens
    for row, (doc_id, ids) in zip(rows[1:], _encoded(token_files.END_ID).items(), strict=True):
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(nothing, str(tmp_path / "none"), default_tokenizer())
    assert token_files.read_token_files(spark, empty).count() == 0


def test_packing_places_every_id_once(docs, nothing):
    rows = packing.pack_documents(docs.where("doc_id is not null"), default_tokenizer(), capacity=64, piece=16).collect()
    found, filled = {}, Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += len(row.ids)
        found.setdefault(row.doc_id, []).append((row.start, row.ids))
    assert {d: [i for _, ids in sorted(p) for i in ids] for d, p in found.items()} == _encoded(0)
    assert max(filled.values()) <= 64
    assert packing.pack_documents(nothing, default_tokenizer()).count() == 0


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(1).integers(1, 200, 500)
    sums = np.bincount(packing.equal_windows(sizes, 40), sizes)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 3


def test_repetition_counts(docs, nothing):
    for row in repetition.measure_repetition(docs).where("doc_id is not null").collect():
        text = _texts()[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        found = row.repetition
        assert (found.n_words, found.word_chars, found.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.score == "kept" and not (found.base_failed and found.kept)
    assert repetition.measure_repetition(nothing).count() == 0


def test_long_natural_texts_are_kept(docs):
    """Word frequencies fall as in natural prose; the words are numbers."""
    draw = np.random.default_rng(4)
    book = " ".join(map(str, (draw.pareto(0.9, 400_000) * 20).astype(np.int64)))
    few_words = " ".join(map(str, draw.integers(0, 60, 30_000)))
    rows = docs.sparkSession.createDataFrame([(1, book), (2, few_words)], "doc_id long, text string")
    found = {r.doc_id: r.repetition for r in repetition.measure_repetition(rows).collect()}
    assert not found[1].base_failed and not found[2].base_failed
    assert found[1].kept and not found[2].kept


def test_contained_items_are_found_in_long_documents(spark, docs, nothing):
    item = " ".join(f"w{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, item + " other words that are nowhere " * 3)],
                                      "item_id long, text string")
    long_text = "filler text " * 3000 + item.replace("w3 ", "W3, ") + " and more" * 2000
    more = spark.createDataFrame([(900, long_text, "a"), (901, " ".join(item.split()[:10]), "a")], docs.schema)
    found = contamination.find_contained_items(docs.unionByName(more), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.n_shingles, r.n_contained) for r in found] == [(900, 1, 16, 16)]
    assert contamination.drop_contaminated(more, benchmark).select("doc_id").collect() == [(901,)]
    assert contamination.find_contained_items(docs, benchmark.limit(0)).count() == 0
    assert contamination.find_contained_items(nothing, benchmark).count() == 0


def test_contained_items_equal_brute_force(spark):
    """Items of 1 to 80 words, cut into documents with changed words."""
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefg", k=3)) for _ in range(400)]
    items = [draw.choices(vocabulary, k=k) for k in [1, 2, 3, 3, 4, 4, 5, 6, 7, 9, 12, 17, 25, 33, 50, 80] * 2]
    texts = []
    for i in range(160):
        item = list(items[i % len(items)])
        for _ in range(i % 3):
            item[draw.randrange(len(item))] = draw.choice(vocabulary)
        texts.append(draw.choices(vocabulary, k=draw.randint(0, 60)) + item + draw.choices(vocabulary, k=draw.randint(0, 60)))
    texts += [texts[3]] * 3

    def shingles(words, k):
        return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)}

    want = set()
    for i, item in enumerate(items):
        k = min(len(item), 5)
        mine = shingles(item, k)
        for d, text in enumerate(texts):
            both = len(mine & shingles(text, k))
            if k >= 3 and both * 5 >= len(mine) * 4:
                want.add((d, i, len(mine), both))
    docs = spark.createDataFrame([(d, " ".join(t).upper()) for d, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)] + [(99, None), (98, "")], "item_id long, text string")
    found = [(r.doc_id, r.item_id, r.n_shingles, r.n_contained) for r in contamination.find_contained_items(docs, benchmark).collect()]
    assert len(want) > 60 and len(found) == len(set(found)) and set(found) == want
    clashing = docs.selectExpr("*", "doc_id as text_key", "1 as row", "2 as width").unionByName(docs.selectExpr("*", "doc_id as text_key", "1 as row", "2 as width"))
    kept = contamination.drop_contaminated(clashing, benchmark)
    assert kept.columns == clashing.columns
    dirty = {d for d, *_ in want}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(2 * [d for d in [*range(len(texts)), 900, 901] if d not in dirty])


def test_items_are_found_in_scripts_without_spaces(spark):
    docs = spark.createDataFrame([(1, "昨日は東京の天気がとても良かったです"), (2, "昨日は大阪にいました")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "東京の天気がとても"), (2, "大阪に")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in contamination.find_contained_items(docs, benchmark).collect()) == [(1, 1), (2, 2)]


def test_contexts_teach_identifiers_without_a_fixed_form(spark):
    """Addresses and numbers are made up for the test."""
    texts = [f"please write to user{i}@mail.example today" for i in range(12)] + ["please write to user77[at]mail today", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in identifiers.find_identifiers(docs).collect()}
    assert [tuple(s) for s in rows[0].spans] == [("email", 16, 34)]
    assert rows[12].spans == [] and [tuple(s) for s in rows[12].all_spans] == [("email", 16, 30)]
    assert rows[13].all_spans == []
    redacted = {r.doc_id: r.text for r in identifiers.redact_identifiers(docs).collect()}
    assert redacted[12] == redacted[0] == "please write to <email> today" and redacted[13] is None


def test_contexts_teach_identifiers_without_digits(spark):
    """Addresses and names are made up for the test."""
    texts = [f"please write to user{i}@mail.example today" for i in range(20)]
    texts += [f"of all {w} things" for w in ("office", "small", "other")]
    cases = ["please write to jane[at]mail today", "ask jane[at]mail first", "please write to office today"]
    mixed = [f"sent from user{i}@mail.example again" for i in range(6)] + [f"sent from {w} again" for w in ("here", "home", "work")]
    docs = spark.createDataFrame(list(enumerate([*cases, *texts, *mixed])), "doc_id long, text string")
    redacted = [r.text for r in identifiers.redact_identifiers(docs).orderBy("doc_id").collect()]
    assert redacted[:2] == ["please write to <email> today", "ask <email> first"]
    assert redacted[-3:] == [f"sent from {w} again" for w in ("here", "home", "work")]
    office = spark.createDataFrame([(i, f"the office {i} opens") for i in range(100, 105)], docs.schema)
    redacted = {r.doc_id: r.text for r in identifiers.redact_identifiers(docs.unionByName(office)).collect()}
    assert redacted[2] == "please write to <email> today" and redacted[100] == "the office 100 opens"


def test_url_rules_prefer_the_longest_host(spark):
    urls = [None, "example.org/es/1", "http://A.example.org/es/1?x", "http://badexample.org/es/1", "ftp://org", "http://x.org/#a"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in
             url_rules.judge_urls(pages, spark.createDataFrame(url_rules.RULES), default="unknown").collect()}
    assert found == {0: ("", None, "unknown"), 1: ("", None, "unknown"), 2: ("a.example.org", "example.org/es/", "block"),
                     3: ("badexample.org", "org/", "allow"), 4: ("org", None, "unknown"), 5: ("x.org", "org/", "allow")}


def test_language_model_tells_languages_apart(docs, nothing):
    texts = pd.Series(["the thing with that " * 5, "this and the other " * 5, "der und die nicht " * 5, "ich und das auch " * 5])
    model = language.train(texts, pd.Series(["en", "en", "de", "de"]))
    sample = docs.sparkSession.createDataFrame([(1, "that and this"), (2, "und das nicht"), (3, None), (4, "12 !"), (5, "é")],
                                               "doc_id long, text string")
    assert [r.lang_pred for r in language.predict_language(sample, model).orderBy("doc_id").collect()][:4] == ["en", "de", "und", "und"]
    assert language.predict_language(nothing, model).count() == 0


def test_toxicity_tolerates_inserted_letters(docs, nothing):
    """Insults and texts are made up for the test."""
    draw = random.Random(5)
    plain = ["".join(draw.choices("etaoinshr", k=6)) for _ in range(400)]
    texts = [" ".join(draw.choices(plain, k=30)) for _ in range(200)]
    labels = [int(i % 4 == 0) for i in range(200)]
    texts = [f"{t} {draw.choice(['grumpkin', 'blockwit'])}" if label else t for t, label in zip(texts, labels)]
    model = toxicity.train(pd.Series(texts), pd.Series(labels))
    cases = ["you grumpkin", "you gr.um-pkin", "you grumxpkins", "b l o c k w i t", "you are here", "", None]
    rows = docs.sparkSession.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_toxicity(rows, model).orderBy("doc_id").collect()] == [1, 1, 1, 1, 0, 0, 0]
    assert toxicity.score_toxicity(nothing, model).count() == 0


def test_toxicity_finds_abuse_made_of_ordinary_words(docs):
    """The texts are made up for the test; every word of the phrase is as common in harmless texts."""
    draw = random.Random(8)
    phrase = "you people should not exist".split()
    plain = ["".join(draw.choices("etaoinshr", k=draw.randint(2, 7))) for _ in range(300)] + phrase * 12
    labels = [int(i % 4 == 0) for i in range(600)]
    texts = [" ".join([*draw.choices(plain, k=15), *phrase * label, *draw.choices(plain, k=15)]) for label in labels]
    model = toxicity.train(pd.Series(texts), pd.Series(labels))
    cases = ["you people should not exist", "you people should really not exist", "exist not should people you", "people should exist", ""]
    rows = docs.sparkSession.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_toxicity(rows, model).orderBy("doc_id").collect()] == [1, 1, 0, 0, 0]


def test_quality_learns_from_document_labels(docs, nothing):
    draw = random.Random(6)
    good = [" ".join(draw.choices(["plain", "words", "make", "a", "text."], k=90)) for _ in range(40)]
    bad = [" | ".join(draw.choices(["cell", "table", "99"], k=60)) for _ in range(40)]
    model = quality.train(pd.Series(good[:30] + bad[:30]), pd.Series([1] * 30 + [0] * 30))
    rows = docs.sparkSession.createDataFrame(list(enumerate([*good[30:], *bad[30:], None])), "doc_id long, text string")
    scored = quality.score_quality(rows, model).orderBy("doc_id").collect()
    assert [r.predicted for r in scored][:20] == [1] * 10 + [0] * 10 and 0 <= scored[20].score <= 1
    assert quality.score_quality(nothing, model).count() == 0
