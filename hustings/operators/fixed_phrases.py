"""Words that stand together more often than chance, and phrases built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import clean_text
from hustings.session import as_table, checkpoint_root


def neighbours() -> Column:
    """Every pair of neighbouring ``units``, in order."""
    count = F.greatest(F.size("units") - 1, F.lit(0))
    return F.arrays_zip(F.slice("units", F.lit(1), count).alias("left_part"), F.slice("units", F.lit(2), count).alias("right_part"))


def count_pairs(texts: DataFrame) -> DataFrame:
    """``left_part, right_part, occurrences, texts`` of every pair.

    Each text's pairs are sorted, so that the first of equal ones counts the
    text. Thus only sums are shuffled, and not the pairs of each text.
    """
    pairs = F.sort_array(neighbours())
    each = texts.select(F.explode(F.arrays_zip(pairs.alias("pair"), F.concat(F.array(F.lit(None)), pairs).alias("before"))).alias("p"))
    return each.select("p.*").filter("pair is not null").groupBy("pair.left_part", "pair.right_part").agg(
        F.count("*").alias("occurrences"), F.count_if(~F.col("pair").eqNullSafe(F.col("before"))).alias("texts"))


def significant_pairs(texts: DataFrame, min_texts: int, min_score: float) -> DataFrame:
    """``left_part, right_part, occurrences, texts, score`` of the pairs that
    occur ``min_texts`` times or more often than their parts would make likely."""
    key = ["left_part", "right_part"]
    counts = count_pairs(texts).checkpoint()
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    lefts = counts.groupBy("left_part").agg(F.sum("occurrences").alias("a"))
    rights = counts.groupBy("right_part").agg(F.sum("occurrences").alias("b"))
    n = F.col("occurrences")
    score = (n - F.col("a") * F.col("b") / F.lit(total)) / F.sqrt(n)
    return counts.filter(F.col("texts") >= min_texts).join(lefts, "left_part").join(rights, "right_part").select(
        *key, "occurrences", "texts", score.alias("score")).filter(F.col("score") >= min_score)


def join_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``texts`` with every phrase as one unit, its parts joined by a space.

    Phrases are joined from left to right; a unit that was joined to the one
    before it joins no other.
    """
    key = ["left_part", "right_part"]
    pairs = texts.select("text_id", F.posexplode(neighbours()).alias("at", "pair")).select("text_id", "at", "pair.*")
    found = pairs.join(phrases.select(*key), key, "left_semi").groupBy("text_id").agg(F.array_sort(F.collect_list("at")).alias("found"))
    free = lambda taken, at: F.coalesce(F.get(taken, F.size(taken) - 1) < at - 1, F.lit(True))
    taken = F.aggregate("found", F.array().cast("array<int>"), lambda taken, at: F.when(
        free(taken, at), F.concat(taken, F.array(at))).otherwise(taken))
    # there are marks for nearly every text, far more than Spark expects, so they must not be broadcast
    marked = texts.hint("merge").join(found.select("text_id", taken.alias("taken")), "text_id", "left").withColumn(
        "taken", F.coalesce("taken", F.array().cast("array<int>")))
    joined = F.transform("units", lambda unit, at: F.when(
        F.array_contains("taken", at), F.concat(unit, F.lit(" "), F.get("units", at + 1))).when(
        ~F.array_contains("taken", at - 1), unit))
    return marked.select("text_id", F.filter(joined, lambda unit: unit.isNotNull()).alias("units"))


def fixed_phrases(posts: DataFrame, passes: int = 2, min_texts: int = 5, min_score: float = 3.0) -> DataFrame:
    """``pass, left_part, right_part, occurrences, texts, score``.

    The first pass finds phrases of two words. Each further one takes the
    phrases found before as single units, and so finds longer ones. Equal texts
    count once. A phrase occurs in ``min_texts`` texts or more, and its score is
    its occurrences above those expected by chance, over their square root.
    """
    checkpoint_root(posts.sparkSession)
    words = F.array_remove(F.split(clean_text(F.col("text")), r"\s+"), "")
    texts = posts.filter("text is not null").select("text").distinct().select(
        F.monotonically_increasing_id().alias("text_id"), words.alias("units")).checkpoint()
    found = []
    for number in range(1, passes + 1):
        phrases = as_table(significant_pairs(texts, min_texts, min_score), "phrases")
        found.append(phrases.select(F.lit(number).alias("pass"), "*"))
        if number < passes:
            texts = join_phrases(texts, phrases).checkpoint()
    return reduce(DataFrame.union, found)
