"""How far each day or month of a growing table has been loaded.

A load covers the lines of one period from one extract position to another and is written
to a folder of its own, which counts once Spark has marked it as complete. The folder's
name says what it covers. So a period can be loaded before it is over: its later lines
become a further load. A stop at any point neither loses nor repeats a line.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safemart.session import new_run_dir

NOTHING = -1
UNDATED = "undated"
_NAME = re.compile(r"/load=([^/.]*)\.(-?\d+)\.(\d+)\.[0-9a-f]{32}/_SUCCESS$")


class Load(NamedTuple):
    """The lines of a period with ``after`` < source_line <= ``upto``."""

    period: str
    after: int
    upto: int

    @property
    def name(self) -> str:
        return f"{self.period}.{self.after}.{self.upto}"


def complete(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the success marks that match a file pattern, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def new_folder(folder: str, load: Load) -> str:
    return f"{folder}/load={load.name}.{uuid.uuid4().hex}"


def finished(spark: SparkSession, folder: str) -> dict[Load, str]:
    """The folder of each finished load by period and position; of loads that overlap only the longest counts."""
    paths = {Load(m[1], int(m[2]), int(m[3])): p.removesuffix("/_SUCCESS")
             for p in complete(spark, f"{folder}/load=*/_SUCCESS") if (m := _NAME.search(p))}
    found, reached = {}, {}
    for load in sorted(paths, key=lambda x: (x.period, x.after, -x.upto)):
        if load.after == reached.get(load.period, NOTHING):
            found[load], reached[load.period] = paths[load], load.upto
    return found


def period_of(fmt: str) -> Column:
    """The period in which a line was received, such as yyyy-MM; lines without a receipt time have their own."""
    return F.coalesce(F.date_format("received_at", fmt), F.lit(UNDATED))


def open_loads(lines: DataFrame, fmt: str, done: dict[Load, str]) -> list[Load]:
    """What is left to load, one load for each period that has new lines, in order."""
    reached = {load.period: load.upto for load in done}
    newest = lines.groupBy(period_of(fmt).alias("period")).agg(F.max("source_line").alias("upto")).orderBy("period").collect()
    loads = [Load(r.period, reached.get(r.period, NOTHING), r.upto) for r in newest]
    return [load for load in loads if load.upto > load.after]


def lines_of(lines: DataFrame, load: Load) -> DataFrame:
    """The load's lines, by conditions that reach the scan. The period is a day or a month."""
    if load.period == UNDATED:
        received = F.col("received_at").isNull()
    else:
        whole_month = len(load.period) == len("yyyy-MM")
        start = F.lit(f"{load.period}-01" if whole_month else load.period).cast("date")
        end = F.add_months(start, 1) if whole_month else F.date_add(start, 1)
        received = (F.col("received_at") >= start) & (F.col("received_at") < end)
    return lines.where(received & (F.col("source_line") > load.after) & (F.col("source_line") <= load.upto))


def lines_of_all(lines: DataFrame, fmt: str, loads: list[Load]) -> DataFrame:
    """The lines of several loads together."""
    if loads[-1].period != UNDATED and fmt == "yyyy-MM-dd":  # loads are in order; the scan can skip what is older
        lines = lines.where(F.col("received_at") >= F.lit(loads[0].period).cast("date"))
    wanted = lines.sparkSession.createDataFrame(loads, "period string, after long, upto long")
    inside = (period_of(fmt) == F.col("period")) & (F.col("source_line") > F.col("after")) & (F.col("source_line") <= F.col("upto"))
    return lines.join(F.broadcast(wanted), inside, "left_semi")


def by_period(rows: DataFrame, fmt: str) -> DataFrame:
    """``rows`` with their ``period``, stored by it, so that reading one period touches no other."""
    dated = rows.withColumn("period", period_of(fmt))
    path = new_run_dir(rows.sparkSession, "by_period")
    write_by_period(dated, path)
    return rows.sparkSession.read.schema(dated.schema).parquet(path)


def write_by_period(dated: DataFrame, path: str) -> None:
    """Store rows that have their ``period``, each period in a folder of its own.

    Spark deals the rows out by period and splits large periods, so no task holds a whole one.
    """
    dated.hint("rebalance", F.col("period")).write.partitionBy("period").parquet(path)


def move_in(spark: SparkSession, stored: str, folder: str, loads: list[Load]) -> None:
    """Add each load to ``folder`` from what ``write_by_period`` stored, in order.

    A load is moved, not copied, and marked as complete after that. Loads without rows are
    marked too. ``stored`` must be in the same file system.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for load in loads:
        source, target = hadoop.Path(f"{stored}/period={load.period}"), hadoop.Path(new_folder(folder, load))
        if files.exists(source) and not files.rename(source, target):
            raise OSError(f"could not move {source} to {target}")
        files.create(hadoop.Path(target, "_SUCCESS")).close()
