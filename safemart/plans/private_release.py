"""Members and spend by age group, released with noise under a privacy budget.

Each release is differentially private: one member changes the number of members of one group
by 1 and its spend by at most MOST_SPEND, and Laplace noise of NOISE times that hides the
difference. What a release costs is recorded in the budget's folder before any figure is
drawn, so a stop at any point can waste budget but never overdraw it.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safemart.sources import read_published, write_table

AGE_GROUPS = ["0-17", "18-34", "35-44", "45-54", "55-64", "65+"]
MOST_SPEND = 5_000
NOISE = 4
COST = 2 / NOISE
FARTHEST = 25
COLUMNS = "request int, age_group string, granted boolean, budget_left double, noisy_members double, noisy_spend double"
TABLE = "private_spend_release"


class PrivacyBudget:
    """A total that requests draw on, kept as one numbered file for each granted request.

    A file can be created only once, so of two sessions that spend at the same time one takes
    the next number. A file that a crash left without its cost counts as the whole budget.
    The folder must be on a file system that creates files atomically, such as HDFS.
    """

    def __init__(self, spark: SparkSession, folder: str, total: float):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder, self._total = folder, total
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(self._path(folder))

    def _cost(self, status) -> float:
        if not status.getLen():
            return self._total
        stored = self._files.open(status.getPath())
        try:
            return stored.readDouble()
        finally:
            stored.close()

    def _spent(self) -> list[float]:
        return [self._cost(s) for s in self._files.listStatus(self._path(self._folder))]

    def left(self) -> float:
        return max(0.0, self._total - sum(self._spent()))

    def spend(self, cost: float) -> bool:
        """Record the cost and return True, or return False if too little is left."""
        if cost <= 0:
            raise ValueError("a release must cost something")
        while sum(spent := self._spent()) + cost <= self._total:
            entry = self._path(f"{self._folder}/{len(spent) + 1:06}")
            try:
                record = self._files.create(entry, False)
            except Exception:
                if not self._files.exists(entry):
                    raise
                continue
            record.writeDouble(float(cost))
            record.close()
            return True
        return False


def exact_figures(members_safe: DataFrame, claims_safe: DataFrame) -> DataFrame:
    """Members and their bounded spend by age group, for use inside a release only.

    Tokens that stand for several roster members are left out, since one person could then
    change more than one group. Spend is summed by member before it meets the roster.
    """
    members = members_safe.where("member_token is not null").groupBy("member_token").agg(
        F.count("*").alias("rows"), F.first("age_group").alias("age_group")).where("rows = 1")
    spend = claims_safe.groupBy("member_token").agg(F.sum("paid_amount").cast("double").alias("spend"))
    bounded = F.greatest(F.lit(0.0), F.least(F.lit(float(MOST_SPEND)), F.coalesce("spend", F.lit(0.0))))
    return members.where(F.col("age_group").isin(AGE_GROUPS)).join(spend, "member_token", "left").groupBy("age_group").agg(
        F.count("*").alias("members"), F.sum(bounded).alias("spend"))


def laplace(draw: random.Random, scale: float) -> float:
    """Noise with mean 0 and the given mean size, cut off where one draw in 10^10 would lie."""
    noise = draw.expovariate(1) - draw.expovariate(1)
    return scale * max(-FARTHEST, min(FARTHEST, noise))


def release(members_safe: DataFrame, claims_safe: DataFrame, budget: PrivacyBudget, requests: int, folder: str) -> DataFrame:
    """Answer requests 1, 2, ... in order and publish the answers; beyond the budget they are refused.

    The six exact pairs of figures stay in memory. Noise comes from the operating system's
    secure source and is drawn once for each figure: reading the table again shows the same.
    """
    spark = members_safe.sparkSession
    draw = random.SystemRandom()
    exact, rows = None, []
    for request in range(1, requests + 1):
        granted = budget.spend(COST)
        left = budget.left()
        if granted and exact is None:
            exact = {r.age_group: (r.members, r.spend) for r in exact_figures(members_safe, claims_safe).collect()}
        for group in AGE_GROUPS:
            noisy = (None, None)
            if granted:
                members, spend = exact.get(group, (0, 0.0))
                noisy = (members + laplace(draw, NOISE), spend + laplace(draw, NOISE * MOST_SPEND))
            rows.append((request, group, granted, left, *noisy))
    write_table(spark.createDataFrame(rows, COLUMNS), folder, TABLE)
    return read_published(spark, folder, TABLE)
