"""Identity resolution: roster ids that appear to be one person.

Ids are linked when their roster lines share a valid SSN or a normalised email.
Links are built as a star per shared value (each id to the smallest id holding
it), never as all pairs, so one value held by very many ids costs one edge per
id. Components are found by iterative minimum-label propagation with Spark
joins; each round's labels are checkpointed to the session's shared checkpoint
folder so lineage stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safemart.functions import is_blank, is_valid_ssn, tokenize
from safemart.operators.clean import set_aside


def _star_edges(keys: DataFrame) -> DataFrame:
    """``(id, rep)`` edges linking every id holding a value to the smallest id holding it."""
    reps = set_aside(keys.groupBy("value").agg(F.min("id").alias("rep"), F.max("id").alias("last")).where("rep < last"))
    return keys.join(reps, "value").where(F.col("id") != F.col("rep")).select("id", "rep").distinct()


def link_edges(members: DataFrame, ssn_placeholders: list[str] | None = None) -> DataFrame:
    placeholders = ssn_placeholders if ssn_placeholders is not None else ["000-00-0000"]
    ids = members.where(~is_blank("member_id"))
    ssn = ids.where(is_valid_ssn("ssn") & ~F.col("ssn").isin(placeholders)).select(
        F.col("member_id").alias("id"), F.concat(F.lit("ssn:"), F.col("ssn")).alias("value"))
    email_norm: Column = F.lower(F.trim(F.col("email")))
    mail = ids.where(email_norm.contains("@")).select(
        F.col("member_id").alias("id"), F.concat(F.lit("email:"), email_norm).alias("value"))
    return _star_edges(ssn.unionByName(mail).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, label)`` for every id on an edge; label is the smallest id of its component.

    Each round every id takes the smallest label among itself and its neighbours and
    then jumps to its label's label, which roughly halves the distances per round.
    """
    both = edges.select(F.col("id").alias("src"), F.col("rep").alias("dst")).unionByName(
        edges.select(F.col("rep").alias("src"), F.col("id").alias("dst")))
    both = both.checkpoint()
    labels = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("label")).select(
        F.col("src").alias("id"), "label").checkpoint()
    while True:
        from_neighbours = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label", F.lit(None).alias("old"))
        merged = labels.withColumn("old", F.col("label")).unionByName(from_neighbours).groupBy("id").agg(
            F.min("label").alias("label"), F.max("old").alias("old")).checkpoint()
        parents = merged.select(F.col("id").alias("label"), F.col("label").alias("parent"))
        jumped = merged.join(parents, "label", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("parent"), F.col("label"))).alias("label"), "old").checkpoint()
        labels = jumped.drop("old")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            return labels


def identity_clusters(members: DataFrame, salt: str, token_length: int = 12) -> DataFrame:
    """One row per id in a component of two or more: its token, the component's smallest token and size."""
    comp = connected_components(link_edges(members))
    tok = comp.select("label", tokenize("id", salt, token_length).alias("member_token"))
    per = tok.groupBy("label").agg(F.min("member_token").alias("cluster_token"), F.count("*").alias("cluster_size"))
    return tok.join(set_aside(per.where("cluster_size >= 2")), "label").select(
        "member_token", "cluster_token", "cluster_size")
