"""URL filters: block and allow rules on hosts and paths, applied by a sort-merge range join.

A host's characters are reversed and closed with a dot, so a host and all its subdomains
are one interval of the sorted keys: ``org.`` reads ``gro.`` and opens the interval that
holds ``gro.elpmaxe.``. Keys and rules are cut at the same boundaries, sorted together and
swept once; a stack holds the rules whose interval is open, the innermost on top.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]

ADDED = T.StructType().add("host", "string").add("path", "string").add("rule", "string").add("verdict", "string")
_SAMPLE_PER_PART = 100


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column) -> Column:
    return F.concat(F.reverse(host), F.lit("."))


def _bounds(keys: DataFrame, parts: int) -> list[str]:
    """parts - 1 keys that deal the rows out evenly; a frequent key is named more than once.

    They come from a fixed number of sampled rows and decide only where the work is cut.
    """
    order = F.xxhash64("key", F.monotonically_increasing_id())
    sample = sorted(r.key for r in keys.select(F.substring("key", 1, 200).alias("key"), order.alias("o"))
                    .orderBy("o").limit(_SAMPLE_PER_PART * parts).collect())
    return [sample[len(sample) * i // parts] for i in range(1, parts)] if sample else []


def _sweep(default: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        stack: list[tuple[str, dict[str, str]]] = []
        for batch in batches:
            found, keep = [], []
            columns = (batch.column(c).to_pylist() for c in ("_part", "_key", "_verdict", "_host", "_path"))
            for i, (p, k, verdict, host, path) in enumerate(zip(*columns)):
                if p != part:
                    part, stack = p, []
                while stack and not k.startswith(stack[-1][0]):
                    stack.pop()
                if verdict is not None:
                    if not stack or stack[-1][0] != k:
                        stack.append((k, {}))
                    rules = stack[-1][1]
                    # equal rules with different verdicts: "block" wins
                    rules[path] = max(rules.get(path, verdict), verdict)
                    continue
                open_rule = _innermost(stack, path)
                keep.append(i)
                if open_rule is None:
                    found.append((host, path, None, default))
                else:
                    prefix, rule_path, verdict = open_rule
                    found.append((host, path, prefix[-2::-1] + rule_path, verdict))
            kept = batch.take(pa.array(keep, pa.int64()))
            new = [pa.array(c, pa.string()) for c in zip(*found)] if found else [pa.array([], pa.string())] * 4
            yield pa.RecordBatch.from_arrays([*(kept.column(c) for c in names), *new], [*names, *ADDED.names])

    return run


def _innermost(stack: list[tuple[str, dict[str, str]]], path: str) -> tuple[str, str, str] | None:
    """The rule of the longest host, and then of the longest path, that fits."""
    for prefix, rules in reversed(stack):
        if len(rules) <= len(path):
            fits = max((p for p in rules if path.startswith(p)), key=len, default=None)
        else:
            fits = next((path[:n] for n in range(len(path), -1, -1) if path[:n] in rules), None)
        if fits is not None:
            return prefix, fits, rules[fits]
    return None


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """All rows of pages with host, path, rule and verdict; columns of those names are replaced.

    rules has the columns verdict, host and path. A rule fits its host and subdomains where
    the url's path starts with the rule's; the longest host wins, then the longest path. A
    url that no rule fits, a null url and one without ``://`` get a null rule and the
    default verdict. Repeated rows stay. Rows with one frequent host are dealt to several
    parts, each of which gets the rules whose interval reaches it.
    """
    spark = pages.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    names = [c for c in pages.columns if c not in ADDED.names]
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = pages.select(*(F.col(f"`{c}`") for c in names), host.alias("_host"), path.alias("_path"))
    urls = urls.withColumn("_key", _key(F.col("_host")))
    bounds = F.array(*map(F.lit, _bounds(urls.select(F.col("_key").alias("key")), parts))).cast("array<string>")

    def count(test) -> Column:
        return F.size(F.filter(bounds, test))

    # a key equal to some bounds may lie in any of the parts between them
    low, high = count(lambda b: b < F.col("_key")), count(lambda b: b <= F.col("_key"))
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), high - low + 1)
    dealt = urls.withColumns({"_part": (low + spread).cast("int"), "_verdict": F.lit(None).cast("string")})
    rule_key = _key(F.lower("host"))
    last = count(lambda b: (b < F.col("_key")) | b.startswith(F.col("_key")))
    opened = (
        rules.select("verdict", F.lower("host").alias("_host"), F.col("path").alias("_path"), rule_key.alias("_key"))
        .withColumnRenamed("verdict", "_verdict")
        .where("_host is not null and _path is not null and _verdict is not null")
        .withColumn("_part", F.explode(F.sequence(low.cast("int"), last.cast("int"))))
    )
    both = dealt.unionByName(opened, allowMissingColumns=True)
    swept = both.repartition(parts, "_part").sortWithinPartitions("_part", "_key", F.col("_verdict").isNull())
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in urls.select(*names).schema), *ADDED])
    return swept.mapInArrow(_sweep(default, names), schema)


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(RULES)).drop("url")
