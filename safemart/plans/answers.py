"""Questions answered in runs of their own, from marts that an earlier run published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safemart import presets
from safemart.operators import insights
from safemart.sources import append_audit, read_published, write_table


def answer_batch(questions: DataFrame, marts_dir: str, out_dir: str, audit_log: str, batch_id: str) -> DataFrame:
    """Answer each question from the marts under ``marts_dir``; audit them as batch ``batch_id``.

    Reads no raw and no safe table. If a mart that an allowed question needs was never
    published, the run fails naming it before anything is written. A batch that is run
    again replaces its own answers and audit rows.
    """
    spark = questions.sparkSession
    intents = questions.select(insights.route(F.col("question")).alias("intent")).distinct().collect()
    needed = sorted({insights.mart_of(r.intent) for r in intents if r.intent != presets.BLOCKED_INTENT})
    answers = insights.answer_table(spark, {name: read_published(spark, marts_dir, name) for name in needed})
    written = spark.read.parquet(write_table(insights.answer_questions(questions, answers), out_dir, f"answers-{batch_id}"))
    append_audit(insights.audit_events(written), audit_log, batch_id)
    return written
