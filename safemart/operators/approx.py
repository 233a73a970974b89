"""Approximate aggregates for dashboards over very large tables.

Both are single-pass sketches merged map-side (HyperLogLog++ and the
Greenwald-Khanna quantile summary behind ``percentile_approx``), so their cost
does not depend on how the keys are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safemart import presets


def approx_active_members_by_plan(enrollment_safe: DataFrame, rsd: float = 0.01,
                                  active: str = presets.ACTIVE_STATUS) -> DataFrame:
    """Estimated distinct non-null tokens of active spans per plan name and type."""
    return (
        enrollment_safe.where(F.col("status") == active)
        .groupBy("plan_name", "plan_type")
        .agg(F.approx_count_distinct("member_token", rsd).alias("approx_active_members"))
    )


def approx_paid_quantiles(claims_safe: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate 50th, 90th and 99th percentile of paid_amount per drug class.

    ``accuracy`` bounds the rank error at ``1/accuracy`` of the group size.
    """
    q = F.percentile_approx(F.col("paid_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return claims_safe.groupBy("drug_class_category").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "drug_class_category", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )
