"""Drug classes that members use together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safemart import presets
from safemart.functions import is_blank
from safemart.operators.clean import set_aside

MIN_SHARE_PERCENT = 20


def drug_class_combinations(claims_safe: DataFrame, min_members: int = presets.MIN_CELL_SIZE,
                            min_percent: int = MIN_SHARE_PERCENT) -> DataFrame:
    """Every set of two or more drug classes that enough members use, with its share and lift.

    Frequent sets are grown from a tree of the members' sets of classes, which Spark splits by
    class, so rare sets are never counted. The lift compares the share with what independent
    use of the classes would give. Lines without a member token or a class are left out.
    """
    uses = claims_safe.where(F.col("member_token").isNotNull() & ~is_blank("drug_class_category")).select(
        "member_token", F.lower("drug_class_category").alias("drug_class")).distinct()
    baskets = set_aside(uses.groupBy("member_token").agg(F.collect_list("drug_class").alias("items")).select("items"))
    members = baskets.count()
    # The threshold lies half a member lower, so that no rounding loses a set; the exact rule follows.
    fewest = max(min_members, -(-members * min_percent // 100))
    support = min(1.0, (fewest - 0.5) / max(members, 1))
    frequent = set_aside(FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets.where(F.col("freq") >= fewest))
    share = F.col("freq") / F.lit(max(members, 1))
    single = frequent.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("drug_class"), share.alias("single_share"))
    sets = frequent.where(F.size("items") > 1).select(F.array_sort("items").alias("drug_classes"), "freq", share.alias("share"))
    by_chance = sets.withColumn("drug_class", F.explode("drug_classes")).join(single, "drug_class").groupBy(
        "drug_classes", "freq", "share").agg(F.product("single_share").alias("by_chance"))
    return by_chance.select("drug_classes", F.col("freq").alias("member_count"), "share",
                            (F.col("share") / F.col("by_chance")).alias("lift"))
