"""Answering questions continuously as they arrive.

The marts are built and published beforehand; their answer table (one row per
intent) is written once and broadcast into every micro-batch. Re-delivered
requests are dropped by Spark's stateful ``dropDuplicates`` on the request id,
so each id is answered once across restarts. Each batch writes its responses
and its audit rows into folders named by the batch id, replaced if the batch
is replayed, so nothing is answered or audited twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from safemart.operators import insights
from safemart.schemas import RAW_SCHEMAS
from safemart.sources import append_audit


def read_question_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(RAW_SCHEMAS["questions"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _each_request_once(stream: DataFrame, handle: Callable[[DataFrame, str], None], checkpoint: str,
                       until_done: bool) -> StreamingQuery:
    """Hand every micro-batch's new request ids to ``handle``, with a name for the batch.

    Batches are named for the id that Spark keeps in the stream's checkpoint. A retried
    batch has its old name; another stream, or one that starts anew, has new ones.
    """
    spark = stream.sparkSession

    def handle_epoch(batch: DataFrame, epoch: int) -> None:
        stream_id = json.loads(spark.read.text(f"{checkpoint}/metadata").first().value)["id"]
        handle(batch, f"{stream_id}-{epoch}")

    q = stream.dropDuplicates(["question_id"]).writeStream.foreachBatch(handle_epoch).option("checkpointLocation", checkpoint)
    if until_done:
        q = q.trigger(availableNow=True)
    query = q.start()
    if until_done:
        query.awaitTermination()
    return query


def answer_stream(stream: DataFrame, answers_path: str, responses: str, audit_log: str, checkpoint: str,
                  until_done: bool = True) -> StreamingQuery:
    """Answer each new request id once, appending one audit row per id."""
    spark = stream.sparkSession
    answers = spark.read.parquet(answers_path)

    def answer(batch: DataFrame, name: str) -> None:
        path = f"{responses}/batch={name}"
        insights.answer_questions(batch, answers).write.mode("overwrite").parquet(path)
        append_audit(insights.audit_events(spark.read.parquet(path)), audit_log, f"stream-{name}")

    return _each_request_once(stream, answer, checkpoint, until_done)


def audit_stream(stream: DataFrame, audit_log: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Screen and route each new request id once, appending its audit row; needs no marts."""
    def audit(batch: DataFrame, name: str) -> None:
        append_audit(insights.question_audit_events(batch), audit_log, f"stream-{name}")

    return _each_request_once(stream, audit, checkpoint, until_done)


def read_responses(spark: SparkSession, responses: str) -> DataFrame:
    return spark.read.parquet(responses).select(
        "question_id", "asked_at", "user_role", "intent", "allowed", "tables_used")


def publish_answer_table(spark: SparkSession, marts: dict[str, DataFrame], path: str) -> str:
    """Write the per-intent answer table built from the published marts."""
    insights.answer_table(spark, marts).write.mode("overwrite").parquet(path)
    return path
