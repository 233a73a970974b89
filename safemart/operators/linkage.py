"""The same people recognised in two rosters without a common id, in spite of typing errors.

Records meet if they share one of a few keys that survive common errors. Each pair is
reduced to a pattern: how well every field agrees. Patterns are few, so a mixture of matches
and non-matches is fitted to their counts by expectation-maximisation, which needs no known
matches, and gives each pattern the probability that its pairs are matches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safemart.functions import is_blank, is_valid_ssn
from safemart.operators.clean import set_aside

MAX_BLOCK = 50
MIN_PROBABILITY = 0.5
ROUNDS = 200
FIELDS = ["member_name", "email", "ssn", "phone", "age_group", "county", "risk_score", "chronic_condition"]
MISSING, SAME, CLOSE, DIFFERENT = range(4)


def _prepared(people: DataFrame, record: str) -> DataFrame:
    """The fields in plain form, empty where they say nothing, and the keys under which a record is looked up."""
    plain = {f: F.when(~is_blank(f), F.lower(F.trim(F.regexp_replace(f, r"\s+", " ")))).otherwise("") for f in FIELDS}
    plain["ssn"] = F.when(is_valid_ssn("ssn"), F.col("ssn")).otherwise("")
    digits = F.regexp_replace("phone", "[^0-9]", "")
    plain["phone"] = F.when(F.length(digits) >= 7, digits).otherwise("")
    rows = people.select(F.col(record).alias("record"), *(c.alias(f) for f, c in plain.items()))
    # The first digits and the others in any order: digits that changed places keep the key.
    by_ssn = F.when(F.col("ssn") != "", F.concat(F.lit("s"), F.left("ssn", F.lit(6)), F.array_join(
        F.array_sort(F.split(F.right("ssn", F.lit(4)), "")), "")))
    # The end of the address: letters lost at its beginning keep the key.
    by_email = F.when(F.length("email") >= 16, F.concat(F.lit("e"), F.right("email", F.lit(16))))
    by_phone = F.when(F.col("phone") != "", F.concat_ws("|", F.lit("p"), "phone", F.substring_index("member_name", " ", -1)))
    return rows.withColumn("key", F.explode(F.array_compact(F.array(by_ssn, by_email, by_phone))))


def _spread(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """Crowded keys, such as placeholder numbers, count only together with the name's last word and the age group."""
    more = F.concat_ws("|", "key", F.substring_index("member_name", " ", -1), "age_group")
    marked = rows.withColumn("hidden", F.sha2("key", 256)).join(crowded, "hidden", "left")
    return marked.withColumn("key", F.when(F.col("crowded"), more).otherwise(F.col("key"))).drop("crowded", "hidden")


def _agreement(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    close = F.lit(False)
    if field in ("member_name", "email"):
        close = F.levenshtein(a, b, 1) >= 0
    elif field == "ssn":
        close = F.array_sort(F.split(a, "")) == F.array_sort(F.split(b, ""))
    return (F.when((a == "") | (b == ""), MISSING).when(a == b, SAME).when(close, CLOSE).otherwise(DIFFERENT)).cast("string")


def match_probabilities(patterns: list[str], counts: list[int]) -> np.ndarray:
    """The probability of a match for each pattern, one digit a field, from how many pairs have it.

    A field's agreement is taken as independent of the other fields among matches, and among
    non-matches. A missing value says nothing either way.
    """
    level = np.array([[int(c) for c in p] for p in patterns])
    count = np.array(counts, float)
    matched = (level == SAME).sum(1) + 0.5 * (level == CLOSE).sum(1) > (level != MISSING).sum(1) / 2
    p = np.where(matched, 0.95, 0.05)
    for _ in range(ROUNDS):
        share = (p @ count) / count.sum()
        log_odds = np.full(len(level), np.log(share + 1e-12) - np.log(1 - share + 1e-12))
        for field in level.T:
            for weight, sign in ((p * count, 1), ((1 - p) * count, -1)):
                seen = np.bincount(field, weight, 4) + 0.01
                seen[MISSING] = 0
                log_odds += sign * np.where(field == MISSING, 0.0, np.log(np.where(seen > 0, seen, 1) / seen.sum())[field])
        new = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        if np.abs(new - p).max() < 1e-9:
            break
        p = new
    return p


def link_records(left: DataFrame, right: DataFrame, record: str) -> DataFrame:
    """left_record, right_record and match_probability of the pairs that are probably one person.

    ``record`` names a column that is unique in each roster; it only identifies the records
    and never takes part in a comparison. A pair is returned if each record is the other's
    best partner, so no record is in two pairs.
    """
    a, b = _prepared(left, record), _prepared(right, record)
    # Keys hold identifiers, so only their digests are written.
    crowded = set_aside(a.select(F.sha2("key", 256).alias("hidden")).groupBy("hidden").count().where(F.col("count") > MAX_BLOCK)
                        .select("hidden", F.lit(True).alias("crowded")))
    a, b = _spread(a, crowded), _spread(b, crowded)
    pattern = F.concat(*map(_agreement, FIELDS))
    # Equal patterns are told apart by what the records say, never by the order of rows or ids.
    tie = F.xxhash64(*(F.col(f"{side}.{f}") for side in "ab" for f in FIELDS))
    met = a.alias("a").join(b.alias("b"), F.col("a.key") == F.col("b.key")).select(
        F.col("a.record").alias("left_record"), F.col("b.record").alias("right_record"), pattern.alias("pattern"), tie.alias("tie"))
    pairs = set_aside(met.distinct())
    counts = pairs.groupBy("pattern").count().orderBy("pattern").collect()  # at most 4 for each field, multiplied
    if not counts:
        return pairs.select("left_record", "right_record", F.lit(1.0).alias("match_probability"))
    found = match_probabilities([r.pattern for r in counts], [r["count"] for r in counts])
    known = left.sparkSession.createDataFrame(
        [(r.pattern, float(p)) for r, p in zip(counts, found) if p >= MIN_PROBABILITY], "pattern string, match_probability double")
    likely = pairs.join(F.broadcast(known), "pattern")
    rank = F.struct("match_probability", "tie")
    best_left = likely.groupBy("left_record").agg(F.max_by("right_record", rank).alias("right_record"))
    best_right = likely.groupBy("right_record").agg(F.max_by("left_record", rank).alias("left_record"))
    return likely.join(best_left, ["left_record", "right_record"]).join(best_right, ["left_record", "right_record"]).select(
        "left_record", "right_record", "match_probability")
