"""Maintenance of the enriched post store: re-scoring, re-labelling,
de-duplicating replays, validating rows and refreshing the report files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.party import PARTIES, PARTY_RULES, UNLABELLED, label_party
from hustings.functions.sentiment import Lexicon, score_text, score_with_table
from hustings.operators.partitioning import row_hash

POST_COLUMNS = ["date", "tweet", "hashtags", "sentiment", "sentiment_category", "party"]


def rescore(store: DataFrame, lexicon: Lexicon | DataFrame) -> DataFrame:
    """The store with sentiment and category re-scored from ``tweet``."""
    base = store.drop("sentiment", "sentiment_category")
    if isinstance(lexicon, Lexicon):
        return score_text(base, lexicon, text_col="tweet")
    return score_with_table(base, lexicon, text_col="tweet")


def relabel(store: DataFrame, rules: Sequence[tuple[str, str]] = PARTY_RULES) -> DataFrame:
    """The store with ``old_party`` (as stored) and ``party`` from the current rules."""
    return store.withColumnRenamed("party", "old_party").withColumn(
        "party", label_party(F.col("hashtags"), rules))


def collapse_replays(store: DataFrame) -> DataFrame:
    """One row per group of identical posts (nulls equal): the smallest uuid
    and the number of copies. A partial aggregation (min, count), so even a
    group holding a large share of the store is combined inside each task."""
    return store.groupBy(*POST_COLUMNS).agg(F.min("uuid").alias("uuid"), F.count(F.lit(1)).alias("copies")).select(
        "uuid", *POST_COLUMNS, "copies")


RULES = ("category_sign", "sentiment_range", "party_value", "party_rule", "hashtags_case", "null_date",
         "replay_copy")


def validate(store: DataFrame) -> DataFrame:
    """Violations per store rule; every rule is listed, zeros included."""
    s = F.col("sentiment")
    expected_cat = F.when(s > 0, "positive").when(s < 0, "negative").otherwise("neutral")
    checks = {
        "category_sign": ~F.col("sentiment_category").eqNullSafe(expected_cat),
        "sentiment_range": (s < -1) | (s > 1),
        "party_value": ~F.coalesce(F.col("party").isin(*PARTIES, UNLABELLED), F.lit(False)),
        "party_rule": ~F.col("party").eqNullSafe(label_party(F.col("hashtags"))),
        "hashtags_case": F.col("hashtags") != F.lower("hashtags"),
        "null_date": F.col("date").isNull(),
    }
    sums = store.agg(*[F.count(F.when(c, 1)).alias(k) for k, c in checks.items()])
    copies = (store.groupBy(row_hash(*POST_COLUMNS)).agg(F.count(F.lit(1)).alias("n"))
              .agg(F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).alias("replay_copy")))
    stack = ", ".join(f"'{k}', `{k}`" for k in checks)
    per_rule = sums.selectExpr(f"stack({len(checks)}, {stack}) AS (rule, violations)")
    copy_rule = copies.select(F.lit("replay_copy").alias("rule"), F.col("replay_copy").alias("violations"))
    return per_rule.unionByName(copy_rule).select("rule", F.col("violations").cast("bigint"))
