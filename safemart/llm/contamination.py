"""Benchmark decontamination: test items found inside documents of any length.

An item lies in a document if the document holds at least 80 % of the item's shingles. So
at least one of the item's smallest min-hashes, as many as may be missing and one more,
is in the document. Items are partitioned by size. Each partition has its own hash limit,
above which no shingle can matter to it, and is probed only by documents long enough to
hold its smallest item. Found pairs are verified on the words themselves.

Items of three or four words are one shingle of their own length. Shorter ones would be found
in most texts and are not searched. Scripts without spaces are cut into characters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safemart.llm.joins import broadcast_if_small, stored

SHINGLE = 5
FEWEST_WORDS = 3
MIN_CONTAINED_PERCENT = 80
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
PARTITION = ["width", "magnitude"]


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case; each character of a script without spaces is a word."""
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    return F.filter(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(word_list: str, width: int, made_of) -> Column:
    """made_of(words) for each window of width words; null or shorter lists have none."""
    last = F.size(word_list) - width
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: made_of(*(F.get(F.col(word_list), i + k) for k in range(width))))


def _hashes(word_list: str, width: int) -> Column:
    return F.array_distinct(_shingles(word_list, width, F.xxhash64))


def _texts(word_list: str, width: int) -> Column:
    return F.array_distinct(_shingles(word_list, width, lambda *w: F.concat_ws(" ", *w)))


def _shingled_items(benchmark: DataFrame, size: int, shingles) -> DataFrame:
    """(item_id, item_key, width, shingles) of each item; width is size, or the item's length if that is less."""
    items = benchmark.select("item_id", F.xxhash64("text").alias("item_key"), words(F.col("text")).alias("w")).distinct()
    width = F.least(F.size("w"), F.lit(size))
    return reduce(DataFrame.unionByName, (
        items.where(width == k).select("item_id", "item_key", F.lit(k).alias("width"), shingles("w", k).alias("shingles"))
        for k in range(min(FEWEST_WORDS, size), size + 1)))


def _signatures(benchmark: DataFrame, size: int, percent: int) -> DataFrame:
    """The smallest hashes of each item's shingles, by partition: width, and magnitude of the number of shingles."""
    n = F.size("shingles")
    fewest = F.ceil(n * percent / 100).cast("int")
    return _shingled_items(benchmark, size, _hashes).select(
        "item_id", "item_key", "width", F.floor(F.log2(n)).cast("int").alias("magnitude"), fewest.alias("fewest"),
        F.explode(F.slice(F.array_sort("shingles"), F.lit(1), n - fewest + 1)).alias("hash"))


def _probes_of(partition) -> Column:
    """(width, magnitude, hash) of a document's shingles that can matter to a partition; none if it is too short."""
    hashes = F.col(f"h{partition.width}")
    fitting = F.when(F.size(hashes) >= partition.fewest, F.filter(hashes, lambda h: h <= partition.limit)).otherwise(
        F.array().cast("array<bigint>"))
    return F.transform(fitting, lambda h: F.struct(
        F.lit(partition.width).alias("width"), F.lit(partition.magnitude).alias("magnitude"), h.alias("hash")))


def _probes(hashed: DataFrame, partitions: list) -> DataFrame:
    none = F.array().cast("array<struct<width:int,magnitude:int,hash:bigint>>")
    return hashed.select("doc_id", "text_key", F.inline(F.concat(none, *map(_probes_of, partitions))))


def find_contained_items(docs: DataFrame, benchmark: DataFrame, size: int = SHINGLE,
                         percent: int = MIN_CONTAINED_PERCENT) -> DataFrame:
    """doc_id, text_key, item_id, n_shingles and n_contained of every item that lies in a document.

    text_key is a hash of the document's text; rows with equal doc_id and text give one row
    for an item. Items of fewer than FEWEST_WORDS words are found nowhere; null texts hold
    nothing, and an empty table on either side gives no rows. Other columns are left out.
    """
    signatures = stored(_signatures(benchmark, size, percent))
    # One row for each doubling of the items' size.
    partitions = signatures.groupBy(*PARTITION).agg(F.max("hash").alias("limit"), F.min("fewest").alias("fewest")).collect()
    widths = sorted({p.width for p in partitions} | {size})
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    hashed = rows.select("doc_id", "text_key", words(F.col("text")).alias("w")).select(
        "doc_id", "text_key", *(_hashes("w", k).alias(f"h{k}") for k in widths))
    candidates = stored(_probes(hashed, partitions).join(broadcast_if_small(signatures), [*PARTITION, "hash"])
                        .select("doc_id", "text_key", "item_id", "item_key", "width").distinct())

    # Each different text is verified once, however many copies it has.
    wanted = stored(candidates.drop("doc_id").distinct().join(
        _shingled_items(benchmark, size, _texts), ["item_id", "item_key", "width"]).groupBy("text_key", "width").agg(
        F.collect_list(F.struct("item_id", "item_key", "shingles")).alias("items")))
    keys = broadcast_if_small(stored(wanted.select("text_key").distinct()))
    texts = rows.select("text_key", "text").join(keys, "text_key", "left_semi").dropDuplicates(["text_key"])
    held = texts.select("text_key", words(F.col("text")).alias("w")).select("text_key", F.inline(F.array(*(
        F.struct(F.lit(k).alias("width"), _texts("w", k).alias("held")) for k in widths))))
    counted = wanted.join(held, ["text_key", "width"]).select("text_key", F.inline(F.transform("items", lambda i: F.struct(
        i.item_id.alias("item_id"), i.item_key.alias("item_key"), F.size(i.shingles).alias("n_shingles"),
        F.size(F.array_intersect(i.shingles, F.col("held"))).alias("n_contained")))))
    verified = stored(counted.where(F.col("n_contained") * 100 >= F.col("n_shingles") * percent))
    return candidates.join(broadcast_if_small(verified), ["text_key", "item_id", "item_key"]).select(
        "doc_id", "text_key", "item_id", "n_shingles", "n_contained")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs, with all their columns, whose text holds no benchmark item.

    Repeated rows stay repeated, and rows with null or empty texts are kept.
    """
    found = find_contained_items(docs, benchmark).select("text_key").distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    return keyed.join(broadcast_if_small(stored(found)), "text_key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contained_items(docs, benchmark).drop("text_key")
