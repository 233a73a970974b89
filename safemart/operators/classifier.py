"""A high-risk flag learned from safe attributes and claim history.

The label is ``risk_score >= threshold``; the score itself is never a feature.
Features per member token: age band, state and county (hashed), the chronic
condition flag, claim count, total and mean paid amount, the number of
distinct drug classes, the share of paid claims, and which drug classes the
member had. Per-member claim features are computed by a grouped aggregate
(combined map-side, so a member with a huge share of claims is no hotter than
any other), and drug classes are gathered as a set, bounded by the number of
classes. The model is Spark ML gradient-boosted trees; a fixed slice of tokens
(last hex digit 0 or 1) is held out for evaluation and never trained on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safemart import presets

HELD_OUT_DIGITS = ["0", "1"]
PLACE_FEATURES = 512
CLASS_FEATURES = 64
# Training keeps 2.4 kB for each member and reads it up to three times a pass: at most 360 MB a task.
MEMBERS_PER_TASK = 50_000


def member_features(members_safe: DataFrame, claims_safe: DataFrame,
                    threshold: str = presets.HIGH_RISK_THRESHOLD, paid: str = presets.PAID_STATUS) -> DataFrame:
    claims = claims_safe.where(F.col("member_token").isNotNull()).groupBy("member_token").agg(
        F.count("*").alias("claim_count"),
        F.sum("paid_amount").cast("double").alias("total_paid"),
        F.max("paid_amount").cast("double").alias("max_paid"),
        F.count_distinct("drug_class_category").alias("drug_classes"),
        (F.count_if(F.col("claim_status") == paid) / F.count("*")).alias("paid_share"),
        F.collect_set("drug_class_category").alias("classes"),
    )
    m = members_safe.where(F.col("member_token").isNotNull())
    out = m.join(claims, "member_token", "left").select(
        "member_token",
        F.coalesce("age_group", F.lit("")).alias("age_group"),
        F.coalesce("state", F.lit("")).alias("state"),
        F.coalesce("county", F.lit("")).alias("county"),
        F.col("chronic_condition_flag").cast("double").alias("chronic"),
        F.coalesce("claim_count", F.lit(0)).cast("double").alias("claim_count"),
        F.coalesce("total_paid", F.lit(0.0)).alias("total_paid"),
        F.coalesce("max_paid", F.lit(0.0)).alias("max_paid"),
        (F.coalesce("total_paid", F.lit(0.0))
         / F.greatest(F.coalesce("claim_count", F.lit(0)), F.lit(1))).alias("mean_paid"),
        F.coalesce("drug_classes", F.lit(0)).cast("double").alias("drug_classes"),
        F.coalesce("paid_share", F.lit(0.0)).alias("paid_share"),
        F.coalesce("classes", F.array().cast("array<string>")).alias("classes"),
        (F.col("risk_score") >= F.lit(threshold).cast("decimal(18,9)")).cast("double").alias("label"),
        F.substring("member_token", -1, 1).isin(HELD_OUT_DIGITS).alias("in_test"),
    )
    return out


def tasks_for(members: int) -> int:
    """Number of training tasks, of which none gets many more than ``MEMBERS_PER_TASK``."""
    return max(8, -(-members // MEMBERS_PER_TASK))


def high_risk_scores(members_safe: DataFrame, claims_safe: DataFrame, seed: int = 7) -> DataFrame:
    """``member_token``, ``probability`` of high risk and ``in_test`` for every non-null token row.

    The feature table is checkpointed (to the session's checkpoint folder) because
    fitting passes over it several times. Members are dealt out to tasks by number: their
    features are small when stored, but not while training.
    """
    feats = member_features(members_safe, claims_safe).checkpoint()
    learned = feats.where(~F.col("in_test"))
    learned = learned.repartition(tasks_for(learned.count()), "member_token")
    stages = [
        # Hashed into a fixed number of yes/no features, places and classes may be any number.
        FeatureHasher(inputCols=["age_group", "state", "county"], outputCol="places", numFeatures=PLACE_FEATURES),
        HashingTF(inputCol="classes", outputCol="class_vec", binary=True, numFeatures=CLASS_FEATURES),
        VectorAssembler(inputCols=["places", "chronic", "claim_count", "total_paid",
                                   "max_paid", "mean_paid", "drug_classes", "paid_share", "class_vec"],
                        outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(learned)
    scored = model.transform(feats)
    return scored.select("member_token", vector_to_array("probability")[1].alias("probability"), "in_test")


def roc_auc(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Area under the ROC curve of ``probability`` against ``label`` on held-out rows, as one row.

    Computed as the Mann-Whitney statistic from rank sums, with average ranks for ties.
    """
    df = scored.join(labels, "member_token").where(F.col("in_test"))
    by_score = df.groupBy("probability").agg(F.count("*").alias("n"), F.sum("label").alias("pos"))
    from pyspark.sql import Window

    w = Window.orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("below", F.coalesce(F.sum("n").over(w), F.lit(0)))
    ranked = ranked.withColumn("avg_rank", F.col("below") + (F.col("n") + 1) / 2.0)
    return ranked.agg(
        ((F.sum(F.col("avg_rank") * F.col("pos")) - F.sum("pos") * (F.sum("pos") + 1) / 2.0)
         / (F.sum("pos") * (F.sum("n") - F.sum("pos")))).alias("auc")
    )
