"""General cleaning operators: keep-first dedup, parsing with per-column failure rules, key joins.

Keep-first is written as a grouped ``min`` over a struct that leads with the order
column. That aggregate combines map-side, so a key holding a large share of the
rows (a blank id, a mail-order member) is reduced to one row per task before the
shuffle instead of landing whole in one task, as a window would.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from safemart.functions.text import parse_date, parse_decimal
from safemart.session import new_run_dir


def keep_first(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """One row per distinct ``keys``: the row with the smallest ``order_by``.

    Keys compare exactly; null keys form one group. Ties on ``order_by`` are broken
    by the remaining columns, so the result never depends on storage order.
    """
    rest = [c for c in df.columns if c not in keys and c != order_by]
    best = F.min(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("_first")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in [order_by, *rest]]
    ).select(*df.columns)


@dataclass(frozen=True)
class Coercion:
    """How one text column is parsed and what happens when parsing fails.

    ``kind`` is ``date`` or ``decimal``; ``on_fail`` is ``drop`` (remove the row),
    ``null`` (keep it with a null) or ``default`` (use ``default``).
    """

    column: str
    kind: Literal["date", "decimal"]
    on_fail: Literal["drop", "null", "default"] = "null"
    default: object = None
    precision: int = 18
    scale: int = 2
    date_format: str = "yyyy-MM-dd"
    alias: str | None = None

    def parsed(self) -> Column:
        c = F.col(self.column)
        if self.kind == "date":
            return parse_date(c, self.date_format)
        return parse_decimal(c, self.precision, self.scale)


def coerce(df: DataFrame, rules: list[Coercion]) -> DataFrame:
    """Parse columns per ``rules``; rows failing a ``drop`` rule are removed."""
    out = df
    drops = []
    for r in rules:
        name = r.alias or r.column
        val = r.parsed()
        if r.on_fail == "drop":
            drops.append(name)
        elif r.on_fail == "default":
            fallback = F.lit(r.default)
            if r.kind == "decimal":
                fallback = fallback.cast(f"decimal({r.precision},{r.scale})")
            else:
                fallback = fallback.cast("date")
            val = F.coalesce(val, fallback)
        out = out.withColumn(name, val)
    for name in drops:
        out = out.where(F.col(name).isNotNull())
    return out


def keep_matched(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``key`` equals some parent ``key`` exactly; parent repeats never multiply rows."""
    return child.join(parent.select(key), on=key, how="left_semi")


def drop_matched(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``key`` equals no parent ``key``."""
    return child.join(parent.select(key), on=key, how="left_anti")


def set_aside(rows: DataFrame) -> DataFrame:
    """The rows, written to the session's work folder and read back.

    A join with them is planned from their true size: broadcast when small, else shuffled
    with hot keys split, which Spark cannot do for a side that it is still aggregating.
    """
    path = new_run_dir(rows.sparkSession, "set_aside")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def join_null_safe(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` with null matching null; the key column appears once."""
    r = right.withColumnRenamed(key, "_rk")
    return left.join(r, left[key].eqNullSafe(r["_rk"]), how).drop("_rk")


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows from 1 in ``order`` without moving all rows into one task.

    The frame is range-partitioned and sorted by Spark; each row's index inside its
    sorted partition comes from ``monotonically_increasing_id`` (partition id in the
    high bits), and a per-partition row count, one small row per partition,
    gives each partition's starting offset. The sorted frame is checkpointed so both
    passes see the same partitioning.
    """
    sorted_df = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint()
    counts = sorted_df.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .select((F.col("_off") + local + 1).cast("bigint").alias(name), *df.columns)
    )
