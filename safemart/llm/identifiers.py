"""Personal identifiers in texts, found by patterns and then by the contexts the patterns teach.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone numbers. These
seeds mark the words around them as contexts. Spark then scores the graph of contexts and
values in turns: a context is trusted when known identifiers of one kind fill most of its
places, and any other word is an identifier where trusted contexts hold it. Newly found
values are identifiers wherever they stand and count as known in the next turn, except
words that may be ordinary ones: no digit or at sign, and mostly in other contexts.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safemart.llm.batches import in_small_batches
from safemart.llm.joins import BROADCAST_ROWS, broadcast_if_small, has_at_most, stored
from safemart.session import ensure_checkpoint_dir

KINDS = ["email", "ip", "card", "phone"]
MIN_KNOWN = 5
MIN_TRUST = 0.8
FILTER_SIZE = 1 << 22
REMEMBERED_WORDS = 500_000
REMEMBERED_CONTEXTS = 1_000_000
FIRST_PART = 16

_MAYBE = re.compile("[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only: no match can begin inside one that has failed.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_VALUE = re.compile(r"\S+")
_WORD = re.compile(r"\w+")

SPAN = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")
SPANS = T.ArrayType(SPAN)
_VALUES = T.ArrayType(T.StructType([*SPAN, T.StructField("value", T.StringType()),
                                    T.StructField("contexts", T.ArrayType(T.StringType()))]))
_PLACE = {"text_key": pa.int64(), "start": pa.int32(), "end": pa.int32(), "value": pa.string(), "formed": pa.bool_(),
          "contexts": pa.list_(pa.string())}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while domain and start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _is_ip(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(c.isdigit() for c in match) <= 15


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all identifiers with a fixed form, by kind and then start."""
    if not text or not _MAYBE.search(text):
        return []
    spans = [("email", *s) for s in _emails(text)]
    for kind, pattern, fits in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if fits(m[0])]
    return spans


def _words_before(text: str, end: int) -> list[str]:
    """The two words that end last before a place, however long they are."""
    size = 64
    while True:
        first = max(0, end - size)
        words = _WORD.findall(text[first:end])
        if len(words) > 2 or not first:  # the first word found may be cut
            return words[-2:]
        size *= 8


def _contexts(text: str, start: int, end: int) -> list[str]:
    """The two words before a value, and the word on each side of it."""
    before = [w.lower() for w in _words_before(text, start)]
    after = _WORD.search(text, end)
    return [" ".join(before) + " _"] * (len(before) == 2) + [f"{w} _ {after[0].lower()}" for w in before[-1:] if after]


def _digest(value: str) -> str:
    return hashlib.md5(value.encode()).hexdigest()


def _trimmed(word: str) -> tuple[int, int]:
    """Where a word begins and ends without the marks around it."""
    return len(word) - len(word.lstrip("\"'([{#*$%&")), len(word.rstrip(".,;:!?\"')]}#*$%&"))


class _Wanted(dict):
    """For a word as written: 1 if a wanted context may follow it, plus 2 if it may be a wanted value.

    marks has one byte for each CRC-32 modulo its length. Other keys can share a byte with a
    wanted one, so what passes is joined with the wanted keys afterwards.
    """

    def __init__(self, marks: bytes):
        super().__init__()
        self.marks = marks

    def has(self, key: str) -> bool:
        return self.marks[zlib.crc32(key.encode()) % len(self.marks)] > 0

    def __missing__(self, word: str) -> int:
        inner = _WORD.findall(word)
        start, end = _trimmed(word)
        found = int(not inner or len(word) > 40 or self.has(inner[-1].lower())) + 2 * (bool(inner) and self.has(_digest(word[start:end])))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found
        return found


def _places(text: str | None, wanted: _Wanted) -> Iterator[tuple[int, int, str, bool, list[str]]]:
    """(start, end, value, whether it has a digit or at sign, contexts) of the words outside the
    patterns' spans that are wanted or stand in a wanted context."""
    flags = list(map(wanted.__getitem__, (text or "").split()))
    if not any(flags):
        return
    taken = sorted((a, b) for _, a, b in pattern_spans(text))
    follows, i = 0, 0
    for match, flag in zip(_VALUE.finditer(text), flags):
        if follows or flag > 1:
            word = match[0]
            first, last = _trimmed(word)
            start, end = match.start() + first, match.start() + last
            while i < len(taken) and taken[i][1] <= start:
                i += 1
            if _WORD.search(word) and not (i < len(taken) and taken[i][0] < end):
                contexts = _contexts(text, start, end)
                if flag > 1 or any(map(wanted.has, contexts)):
                    value = text[start:end]
                    yield start, end, _digest(value), bool(_MAYBE.search(value)), contexts
        follows = flag & 1


def _marks(keys: DataFrame) -> bytes:
    """One byte for each CRC-32 modulo FILTER_SIZE: whether one of keys (a column ``key``) has it."""
    marks = np.zeros(FILTER_SIZE, np.uint8)
    # At most FILTER_SIZE numbers, however many keys there are.
    marks[keys.select((F.crc32("key") % FILTER_SIZE).cast("int").alias("at")).distinct().toArrow()["at"].to_numpy()] = 1
    return marks.tobytes()


def _find_places(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Places of the words that may have one of keys as value or context."""
    shared = texts.sparkSession.sparkContext.broadcast(_marks(keys))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _Wanted(shared.value)
        for batch in batches:
            rows = [(key.as_py(), *place) for key, text in zip(batch.column("text_key"), batch.column("text"))
                    for place in _places(text.as_py(), wanted)]
            columns = zip(*rows) if rows else [[]] * len(_PLACE)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PLACE.values())], list(_PLACE))

    return in_small_batches(texts).mapInArrow(run, "text_key long, start int, end int, value string, formed boolean, contexts array<string>")


def scan_identifiers(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, spans and values of every row; text_key is a hash of the text."""
    schema = T.StructType([docs.schema["doc_id"]]).add("text_key", "long").add("spans", SPANS).add("values", _VALUES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        for batch in batches:
            spans, values = [], []
            for text in batch.column("text"):
                text = text.as_py()
                spans.append(pattern_spans(text))
                values.append([{"kind": k, "start": a, "end": b, "value": _digest(text[a:b]), "contexts": _contexts(text, a, b)}
                               for k, a, b in spans[-1]])
            as_dicts = [[dict(zip(SPAN.names, s)) for s in row] for row in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(as_dicts, to_arrow_type(SPANS)),
                 pa.array(values, to_arrow_type(_VALUES))], schema.names)

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, schema)


def _context_keys(contexts: DataFrame) -> DataFrame:
    """The contexts and the words that stand right before their values, as ``key``."""
    parts = F.split("context", " ")  # "a b _" or "b _ c"; a word can itself be "_"
    before = F.when(parts[1] == "_", F.slice(parts, 1, 2)).otherwise(F.slice(parts, 2, 1))
    return contexts.select(F.explode(F.concat(F.array("context"), before)).alias("key"))


def _count_places(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """(context, places): how many words outside the patterns' spans stand in each of the contexts."""
    shared = texts.sparkSession.sparkContext.broadcast(_marks(_context_keys(contexts)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, counts = _Wanted(shared.value), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["context", "places"])

        for batch in batches:
            for text in batch.column("text"):
                for _, _, _, _, around in _places(text.as_py(), wanted):
                    counts.update(filter(wanted.has, around))
            if len(counts) > REMEMBERED_CONTEXTS:
                yield counted()
                counts.clear()
        yield counted()

    found = in_small_batches(texts.select("text")).mapInArrow(run, "context string, places long")
    # Contexts that share a filter place with a wanted one drop out here.
    return found.groupBy("context").agg(F.sum("places").alias("places")).join(contexts.select("context"), "context", "left_semi")


def _trusted_contexts(texts: DataFrame, seeds: DataFrame, known: DataFrame, min_known: int, min_trust: float) -> DataFrame:
    """context, kind and trust of the contexts in whose places known values of one kind prevail over all other words.

    Everyday contexts are given up after a part of the texts, when other words already fill
    more places there than the known values of all texts allow.
    """
    counts = known.groupBy("context", "kind").agg(F.count(F.lit(1)).alias("n"), F.sum("times").alias("held"))
    likely = counts.groupBy("context").agg(F.max(F.struct("n", "held", "kind")).alias("best")).where(
        F.col("best.n") >= min_known).select("context", "best.*")
    by_pattern = seeds.groupBy("context").agg(F.sum("times").alias("by_pattern"))
    likely = stored(likely.join(by_pattern, "context", "left").fillna(0, ["by_pattern"]))
    all_places = F.coalesce("places", F.lit(0)) + F.col("by_pattern")
    for part in (texts.where(F.pmod("text_key", F.lit(FIRST_PART)) == 0), texts):
        if likely.isEmpty():
            return likely.withColumn("trust", F.lit(0.0))
        places = _count_places(part, likely)
        likely = stored(likely.drop("trust").join(places, "context", "left").where(F.col("held") >= min_trust * all_places)
                        .withColumn("trust", F.col("held") / (all_places + 1)).drop("places"))
    return likely.select("context", "kind", "trust")


def learned_spans(docs: DataFrame, scanned: DataFrame, min_known: int = MIN_KNOWN, min_trust: float = MIN_TRUST) -> DataFrame:
    """text_key with the spans that contexts add to those of the fixed patterns, which scanned has for docs.

    A context is trusted for a kind when it holds at least min_known different known values
    of that kind and they fill min_trust of all its places. Turns follow each
    other until one finds no new value. docs is read again for every question about its words,
    as their contexts are far larger than the texts.
    """
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    seeds = scanned.select(F.explode("values").alias("v")).select("v.value", "v.kind", F.explode("v.contexts").alias("context"))
    seeds = known = stored(seeds.groupBy("value", "kind", "context").agg(F.count(F.lit(1)).alias("times")))
    span = ["text_key", *SPAN.names]
    here = everywhere = docs.sparkSession.createDataFrame([], T.StructType([T.StructField("text_key", T.LongType()), *SPAN]))
    while True:
        trusted = _trusted_contexts(texts, seeds, known, min_known, min_trust)
        if trusted.isEmpty():
            break
        held = _find_places(texts, _context_keys(trusted)).withColumn("context", F.explode("contexts")).drop("contexts")
        held = stored(held.join(broadcast_if_small(trusted), "context").join(known.select("value"), "value", "left_anti").distinct())
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        scored = held.select("value", "kind", "context", "trust").distinct().groupBy("value", "kind").agg(doubt.alias("doubt"))
        found = stored(scored.groupBy("value").agg(F.min_by("kind", F.struct("doubt", "kind")).alias("kind"), F.min("doubt").alias("doubt"))
                       .where(F.col("doubt") <= 1 - min_trust).select("value", "kind"))
        if found.isEmpty():
            break
        places = stored(held.select("text_key", "start", "end", "value", "formed").distinct().join(found, "value"))
        here = places.select(span)
        uses = _find_places(texts, found.select(F.col("value").alias("key"))).select("value", "text_key", "start").distinct()
        new = stored(places.groupBy("value", "kind", "formed").agg(F.count(F.lit(1)).alias("n"))
                     .join(uses.groupBy("value").agg(F.count(F.lit(1)).alias("all")), "value")
                     .where(F.col("formed") | (2 * F.col("n") >= F.col("all"))).select("value", "kind"))
        if new.isEmpty():
            break
        more = stored(_find_places(texts, new.select(F.col("value").alias("key"))).join(new, "value").distinct())
        everywhere = everywhere.unionByName(more.select(span))
        known = stored(known.unionByName(more.select("value", "kind", F.explode("contexts").alias("context"))
                                         .groupBy("value", "kind", "context").agg(F.count(F.lit(1)).alias("times"))))
    spans = stored(here.unionByName(everywhere).distinct())
    by_text = stored(spans.groupBy("text_key").agg(F.collect_list(F.struct(*SPAN.names)).alias("learned")))
    return F.broadcast(by_text) if has_at_most(spans, BROADCAST_ROWS) else by_text


def _by_kind(spans):
    """Spans by kind as listed in KINDS, then by start."""
    listed = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(listed, s.kind).alias("k"), s.start.alias("start"),
                                                  s.end.alias("end"), s.kind.alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """doc_id, spans of the fixed patterns and all_spans with the learned ones, for every row.

    Spans count characters, end exclusive. A null or empty text has none; repeated texts
    get equal spans. Other columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    scanned = scan_identifiers(docs).checkpoint()
    every = F.concat("spans", F.coalesce("learned", F.expr("array()").cast(SPANS)))
    return scanned.join(learned_spans(docs, scanned), "text_key", "left").select("doc_id", "spans", _by_kind(every).alias("all_spans"))


def redact_identifiers(docs: DataFrame) -> DataFrame:
    """All rows and columns of docs, each identifier in text replaced by its kind in angle brackets."""
    ensure_checkpoint_dir(docs.sparkSession)
    learned = learned_spans(docs, scan_identifiers(docs.select(F.lit(0).alias("doc_id"), "text")))
    names = docs.columns
    rows = docs.select(*(F.col(f"`{c}`") for c in names), F.xxhash64("text").alias("_text_key")).join(
        learned.select(F.col("text_key").alias("_text_key"), F.col("learned").alias("_learned")), "_text_key", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, more in zip(batch.column("text"), batch.column("_learned")):
                text = text.as_py()
                spans = pattern_spans(text) + [tuple(s.values()) for s in more.as_py() or []]
                texts.append(_replaced(text, spans) if spans else text)
            columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(texts, batch.column("text").type)}
            yield pa.RecordBatch.from_arrays([columns[c] for c in names], names)

    return rows.select(*(F.col(f"`{c}`") for c in names), "_learned").mapInArrow(run, docs.schema)


def _replaced(text: str, spans: list[tuple[str, int, int]]) -> str:
    """text with its spans replaced; of overlapping spans the earlier covers the later."""
    parts, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= free:
            parts += [text[free:start], f"<{kind}>"]
        free = max(free, end)
    return "".join([*parts, text[free:]])


def _joined(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def document_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of identifiers by kind and all their spans, for every document."""
    found = find_identifiers(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined("spans"), 256).alias("base_sha256"),
                        _joined("all_spans").alias("spans"))
