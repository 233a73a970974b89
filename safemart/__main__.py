"""Command line: run the governed refresh or one job, answer questions, show the audit log.

    python -m safemart refresh SOURCE_DIR OUT_DIR AUDIT_LOG_DIR
    python -m safemart job NAME SOURCE_DIR OUT_DIR
    python -m safemart answer QUESTIONS_DIR PUBLISHED_DIR AUDIT_LOG_DIR OUT_DIR
    python -m safemart audit AUDIT_LOG_DIR OUT_DIR

The token salt is read from the SAFEMART_SALT environment variable (or the
session's ``safemart.token.salt``); the shared work and checkpoint folder from
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import os
import sys
import uuid

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("safemart").getOrCreate()
    salt = os.environ.get("SAFEMART_SALT")
    if salt:
        spark.conf.set("safemart.token.salt", salt)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="safemart")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="profile, de-identify, publish marts, audit the run, write the manifest")
    r.add_argument("source_dir")
    r.add_argument("out_dir")
    r.add_argument("audit_log")
    j = sub.add_parser("job", help="run one job and write its result as Parquet")
    j.add_argument("name")
    j.add_argument("source_dir")
    j.add_argument("out_dir")
    a = sub.add_parser("answer", help="answer questions.parquet from published marts and audit every question")
    a.add_argument("questions_dir")
    a.add_argument("published_dir")
    a.add_argument("audit_log")
    a.add_argument("out_dir")
    a.add_argument("--batch-id", default=uuid.uuid4().hex, help="repeat a batch under its id to replace it")
    g = sub.add_parser("audit", help="write the audit log, newest first and numbered, as Parquet")
    g.add_argument("audit_log")
    g.add_argument("out_dir")
    args = parser.parse_args(argv)

    spark = _session()
    from safemart import session
    from safemart.operators import insights
    from safemart.plans import answers, jobs, refresh
    from safemart.sources import read_audit_log, read_sources

    if args.command == "refresh":
        manifest = refresh.run(spark, args.source_dir, args.out_dir, args.audit_log, session.salt(spark))
        print(manifest.toJSON().first())
        return 0
    if args.command == "answer":
        questions = read_sources(spark, args.questions_dir, ["questions"], fill_blanks=False)["questions"]
        answers.answer_batch(questions, args.published_dir, args.out_dir, args.audit_log, args.batch_id)
        return 0
    if args.command == "audit":
        session.ensure_checkpoint_dir(spark)
        log = insights.audit_recent(read_audit_log(spark, args.audit_log))
        log.write.mode("overwrite").parquet(args.out_dir)
        return 0
    fn = getattr(jobs, args.name, None)
    if fn is None or args.name.startswith("_") or not callable(fn):
        print(f"unknown job {args.name!r}", file=sys.stderr)
        return 2
    fn(spark, args.source_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
