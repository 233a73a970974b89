"""Texts handed to Python workers a few MB at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_BYTES = 4 << 20
_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(texts: DataFrame) -> DataFrame:
    """The same rows, in a session that limits the bytes of each batch.

    By default a batch has 10,000 rows whatever their length, and both the executor, outside
    its heap, and the worker hold it. A limit that the session has already is kept.
    """
    conf = texts.sparkSession.conf
    if conf.get(_LIMIT, None) is None:
        conf.set(_LIMIT, str(BATCH_BYTES))
    return texts
