"""Which hashtags follow from sets of others."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import tag_set
from hustings.session import checkpoint_root


def hashtag_rules(store: DataFrame, min_support: float = 0.005, min_confidence: float = 0.5) -> DataFrame:
    """``antecedent, consequent, posts, confidence, lift`` for posts with tags.

    A rule says that posts with all tags of ``antecedent`` have the
    ``consequent`` too. At least ``min_support`` of all posts with tags hold
    both, and ``min_confidence`` of those with the antecedent. ``lift`` compares
    that share with the consequent's share of all posts.
    """
    checkpoint_root(store.sparkSession)
    tags = store.select(F.array_sort(tag_set(F.col("hashtags"))).alias("items")).filter(F.size("items") > 0)
    total = tags.count()
    if not total:
        return store.sparkSession.createDataFrame([], "antecedent string, consequent string, posts bigint, confidence double, lift double")
    least = F.lit(repr(min_support)).cast("decimal(20,10)") * F.lit(total)
    # the miner rounds its limit from a double, so it gets a slightly lower one
    mined = FPGrowth(minSupport=min_support * (1 - 1e-9), minConfidence=1.0).fit(tags).freqItemsets
    sets = mined.filter(F.col("freq") >= least).select(F.array_sort("items").alias("items"), "freq").checkpoint()
    rules = sets.filter(F.size("items") > 1).select("items", F.col("freq").alias("posts"), F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("items"), "consequent", "posts")
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone"))
    confidence = F.col("posts") / F.col("freq")
    return rules.join(sets, "items").join(single, "consequent").filter(confidence >= min_confidence).select(
        F.array_join("items", " ").alias("antecedent"), "consequent", "posts", confidence.alias("confidence"),
        (confidence / (F.col("alone") / F.lit(total))).alias("lift"))
