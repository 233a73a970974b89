"""What a claim month will cost once its late claims are in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _month_number(c: str) -> Column:
    return F.year(c) * 12 + F.month(c)


def completion_forecast(lines: DataFrame, as_of_month: str) -> DataFrame:
    """Spend to date, estimated and actual total per claim month up to ``as_of_month`` (``yyyy-MM``).

    The growth from one month of age to the next is measured over all claim months that
    are old enough to show it, and carries the younger months on to their full age. Lines
    are summed per claim month and age first; the rest works on that small table.
    """
    year, month = map(int, as_of_month.split("-"))
    last = year * 12 + month
    age = F.greatest(_month_number("received_at") - _month_number("claim_date"), F.lit(0))
    cells = lines.groupBy("claim_month", _month_number("claim_date").alias("m"), age.alias("age")).agg(
        F.sum("paid_amount").cast(MONEY).alias("paid"))
    months = cells.where(F.col("m") <= last).groupBy("claim_month", "m").agg(
        F.collect_list(F.struct("age", "paid")).alias("cells"), F.sum("paid").cast(MONEY).alias("actual_total"))

    def paid_by(k: Column) -> Column:
        return F.aggregate("cells", F.lit(0).cast(MONEY),
                           lambda total, x: F.when(x["age"] <= k, (total + x["paid"]).cast(MONEY)).otherwise(total))

    reached = F.lit(last) - F.col("m")
    steps = months.where(reached > 0).select("cells", F.explode(F.sequence(F.lit(0), reached - 1)).alias("k")).select(
        "k", paid_by(F.col("k")).alias("paid"), paid_by(F.col("k") + 1).alias("later"))
    growth = steps.groupBy("k").agg(
        F.when(F.sum("paid") > 0, F.sum("later").cast("double") / F.sum("paid").cast("double")).otherwise(1.0).alias("f"))
    to_come = growth.select(F.explode(F.sequence(F.lit(0), "k")).alias("reached"), "f").groupBy("reached").agg(
        F.product("f").alias("growth"))
    now = months.select("claim_month", reached.alias("reached"), paid_by(reached).alias("paid_to_date"), "actual_total")
    return now.join(to_come, "reached", "left").select(
        "claim_month", "paid_to_date",
        (F.col("paid_to_date").cast("double") * F.coalesce("growth", F.lit(1.0))).alias("estimated_total"), "actual_total")
