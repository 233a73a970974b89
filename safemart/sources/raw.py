"""Declared-schema reads of the raw extracts.

Every requested table is checked before any data is read: existence, then the
declared columns against the file footer. One error names every missing table
and column. Source text columns are returned exactly as stored, with null read
as ``""`` so that blanks behave the same whatever wrote the extract.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safemart import session
from safemart.schemas import RAW_SCHEMAS, SOURCE_TEXT_COLUMNS


class MissingSourceError(ValueError):
    """Raised when source tables or declared columns are absent."""

    def __init__(self, missing_tables: list[str], missing_columns: dict[str, list[str]]):
        self.missing_tables = missing_tables
        self.missing_columns = missing_columns
        parts = []
        if missing_tables:
            parts.append("missing tables: " + ", ".join(missing_tables))
        for table, cols in missing_columns.items():
            parts.append(f"table {table} lacks columns: " + ", ".join(cols))
        super().__init__("; ".join(parts))


def source_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of source table ``name`` inside ``folder`` (one ``name.fmt`` entry per table)."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def path_missing(exc: Exception) -> bool:
    """True when a read failed because the path does not exist (or holds no files yet)."""
    text = str(exc)
    return isinstance(exc, AnalysisException) and (
        "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text)


def _open(spark: SparkSession, path: str, fmt: str) -> DataFrame | None:
    try:
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.options(header=True, multiLine=True, escape='"', inferSchema=False, ignoreLeadingWhiteSpace=False,
                                    ignoreTrailingWhiteSpace=False)
        return reader.load(path)
    except AnalysisException as exc:
        if path_missing(exc):
            return None
        raise


def open_sources(spark: SparkSession, folder: str, tables: Iterable[str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """``tables`` as they lie in ``folder``, undeclared columns included."""
    opened = {name: _open(spark, source_path(folder, name, fmt), fmt) for name in tables}
    missing = [name for name, df in opened.items() if df is None]
    if missing:
        raise MissingSourceError(missing, {})
    return opened


def read_sources(
    spark: SparkSession,
    folder: str,
    tables: Iterable[str],
    fmt: str = "parquet",
    fill_blanks: bool = True,
) -> dict[str, DataFrame]:
    """Read ``tables`` from ``folder`` with their declared schemas.

    Raises :class:`MissingSourceError` naming every absent table and column before
    any data is scanned. With ``fill_blanks``, null source text is read as ``""``.
    Columns beyond the declared ones are ignored; declared ones are cast to their type.
    """
    session.split_hot_keys(spark)
    tables = list(tables)
    missing_tables: list[str] = []
    missing_columns: dict[str, list[str]] = {}
    opened: dict[str, DataFrame] = {}
    for name in tables:
        declared = RAW_SCHEMAS[name]
        df = _open(spark, source_path(folder, name, fmt), fmt)
        if df is None:
            missing_tables.append(name)
            continue
        present = set(df.columns)
        lacking = [f.name for f in declared.fields if f.name not in present]
        if lacking:
            missing_columns[name] = lacking
            continue
        opened[name] = df
    if missing_tables or missing_columns:
        raise MissingSourceError(missing_tables, missing_columns)

    out = {}
    for name, df in opened.items():
        declared = RAW_SCHEMAS[name]
        text_cols = set(SOURCE_TEXT_COLUMNS.get(name, [])) if fill_blanks else set()
        cols = []
        for f in declared.fields:
            c = F.col(f.name).cast(f.dataType)
            if f.name in text_cols:
                c = F.coalesce(c, F.lit(""))
            cols.append(c.alias(f.name))
        out[name] = df.select(cols)
    return out
