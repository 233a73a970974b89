"""From raw documents to packed training sequences, in five stages.

Every stage works on all documents that the one before it kept. Its result is written as
Parquet to the shared work folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from safemart.llm.contamination import drop_contaminated
from safemart.llm.identifiers import redact_identifiers
from safemart.llm.near_duplicates import drop_near_duplicates
from safemart.llm.packing import pack_documents
from safemart.llm.repetition import COLUMN, measure_repetition
from safemart.llm.tokens import default_tokenizer
from safemart.session import new_run_dir


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the repetition rules reject."""
    return measure_repetition(docs).where(f"{COLUMN}.kept").drop(COLUMN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal identifiers in the texts by their kind."""
    return redact_identifiers(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_readable),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal data", hide_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents in ``sf_dir`` after all stages."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
