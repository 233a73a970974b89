"""Broadcasts behind a check of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safemart.session import ensure_checkpoint_dir

BROADCAST_ROWS = 1_000_000


def stored(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def has_at_most(rows: DataFrame, n: int) -> bool:
    return rows.limit(n + 1).count() <= n


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Stored rows of a few numbers each, marked for a broadcast if there are at most max_rows.

    Beyond that Spark shuffles both sides of the join and splits its skewed partitions.
    """
    return F.broadcast(rows) if has_at_most(rows, max_rows) else rows
