"""Publishing tables and reading them back by name.

Published tables are folders: Parquet by default, headed CSV on request. A write
replaces the earlier version. Reads apply the declared schema, so a table reads
back with the same types whatever its format, and an unpublished name fails with
an error naming it instead of yielding an empty frame.

The audit log is append-only: each batch of events lands in its own
``batch_id=...`` folder, so re-running a batch replaces that batch instead of
adding its rows twice, and no earlier batch is ever rewritten.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safemart.schemas import PUBLISHED_SCHEMAS, RAW_SCHEMAS, cast_to

# CSV settings that keep values intact: '' stays '', nulls get their own marker,
# spaces around values survive and embedded quotes are doubled, not backslashed.
CSV_NULL = "\\N"
# Empty strings are written quoted (Spark's default), so they read back as '' while
# an unquoted \N reads back as null.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Quoted values may hold line breaks, so a CSV file is read by one task, whatever its size.
CSV_ROWS_PER_FILE = 1_000_000

AUDIT_COLUMNS = [f.name for f in RAW_SCHEMAS["audit_log"].fields]


class NotPublishedError(LookupError):
    """Raised when a published table is read before it was written."""

    def __init__(self, name: str, path: str):
        super().__init__(f"table {name!r} has not been published (no data at {path})")
        self.name = name
        self.path = path


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> str:
    """Publish ``df`` as table ``name`` under ``folder``, replacing any earlier version.

    With ``partition_by``, rows are first dealt out by these columns in pieces of limited
    size: Spark sorts what each task writes, and a task would else sort all that it has read.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")
    if fmt == "csv":
        nested = [f.name for f in df.schema.fields
                  if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
        if nested:
            raise ValueError(f"CSV cannot hold nested columns: {', '.join(nested)}; publish {name!r} as Parquet")
    path = table_path(folder, name)
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_published(
    spark: SparkSession,
    folder: str,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read published table ``name`` with its declared schema; fail if it was never written."""
    schema = schema or PUBLISHED_SCHEMAS.get(name)
    path = table_path(folder, name)
    try:
        if fmt == "csv":
            if schema is None:
                raise ValueError(f"no declared schema for CSV table {name!r}")
            df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
        else:
            df = spark.read.parquet(path)
        if schema is not None:
            df = cast_to(df, schema)
        df.schema  # resolves the path now, so a missing table fails here
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            raise NotPublishedError(name, path) from exc
        raise
    return df


_BATCH_ID = re.compile(r"^[A-Za-z0-9_.-]+$")


def append_audit(events: DataFrame, log_path: str, batch_id: str) -> str:
    """Append ``events`` to the audit log at ``log_path`` as batch ``batch_id``.

    Writing the same batch id again replaces only that batch, so a retried job adds
    its events once. Other batches are never touched.
    """
    if not _BATCH_ID.match(batch_id):
        raise ValueError(f"batch id {batch_id!r} must be letters, digits, '_', '.' or '-'")
    path = f"{log_path.rstrip('/')}/batch_id={batch_id}"
    cast_to(events, RAW_SCHEMAS["audit_log"]).write.mode("overwrite").parquet(path)
    return path


def read_audit_log(spark: SparkSession, log_path: str) -> DataFrame:
    """All audit rows appended under ``log_path``; empty when nothing was appended yet."""
    schema = RAW_SCHEMAS["audit_log"]
    try:
        df = spark.read.option("basePath", log_path).parquet(log_path)
        df.schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.select([F.col(c) for c in AUDIT_COLUMNS])
