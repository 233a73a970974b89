"""Which rows a classifier may learn from, and a bounded sample of them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SAMPLE_CHARS = 100_000
Model = TypeVar("Model")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text leaves ``fold`` modulo ``folds``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Different (text, label) rows, of about max_rows documents for each value of ``label``.

    The documents are chosen by a hash of their ids from ``labels`` alone, so only the texts
    of chosen ones are gathered and a large group of copies weighs no more than its share.
    Null labels, and texts that are null or of more than MAX_SAMPLE_CHARS characters, are no
    examples. The sample trains a model in one task, so its size has a fixed bound.
    """
    usable = labels.select("doc_id", F.col(label).alias("label")).dropna()
    sizes = usable.groupBy("label").count().collect()  # one row for each label value
    if not sizes:
        return docs.select("text", F.lit(None).cast(usable.schema["label"].dataType).alias("label")).limit(0)
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["label"], min(1.0, max_rows / r["count"]))))
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    chosen = usable.where(place < share[F.col("label")])
    rows = docs.select("doc_id", "text").where(F.length("text") <= MAX_SAMPLE_CHARS).join(F.broadcast(chosen), "doc_id")
    return rows.select("text", "label").distinct()


def fit(sample: DataFrame, train: Callable[[pd.Series, pd.Series], Model]) -> Model:
    """What ``train`` makes of the texts and labels of a bounded sample, in a task of its own.

    Only the model comes to the driver. Rows are sorted first, so the model does not depend
    on how they were dealt.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches]).sort_values(["label", "text"], ignore_index=True)
        yield pd.DataFrame({"model": [pickle.dumps(train(rows.text, rows.label))]})

    models = sample.repartition(1).mapInPandas(run, "model binary").collect()
    return pickle.loads(models[0].model) if models else train(pd.Series([], dtype=object), pd.Series([], dtype=object))
