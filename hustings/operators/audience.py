"""Audiences of parties, from daily sketches or with one voice per account."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.party import PARTIES, UNLABELLED, label_party
from hustings.functions.sentiment import Lexicon
from hustings.operators.enrich import enrich

#: A sketch keeps up to 2 ** 14 hashes; unions are then within 2.5 % nearly always.
SKETCH_SIZE = 14


def labelled_posts(posts: DataFrame) -> DataFrame:
    """Dated posts of a party with their ``account`` and ``party``."""
    tags = F.lower("hashtags")
    return posts.filter("date is not null").withColumn("account", F.lower("username")).withColumn(
        "party", label_party(tags)).filter(F.col("party") != UNLABELLED)


def daily_audiences(posts: DataFrame) -> DataFrame:
    """``date, party, accounts``: a sketch of the accounts that posted about a
    party on a day. It holds hashes of accounts and no posts, and can be united."""
    return labelled_posts(posts).groupBy(F.to_date("date").alias("date"), "party").agg(
        F.theta_sketch_agg("account", SKETCH_SIZE).alias("accounts"))


def audience_overlap(audiences: DataFrame, days: int = 7) -> DataFrame:
    """``date, party_a, party_b, either, both``: how many accounts posted about
    one or both of two parties in the ``days`` days up to each date, estimated
    from daily sketches alone."""
    dates = audiences.select("date").distinct()
    counted_in = F.explode(F.sequence("date", F.date_add("date", days - 1))).alias("date")
    of = {p: F.theta_union_agg(F.when(F.col("party") == p, F.col("accounts")), F.lit(SKETCH_SIZE)).alias(p) for p in PARTIES}
    periods = audiences.select(counted_in, "party", "accounts").join(dates, "date").groupBy("date").agg(*of.values())
    pairs = [F.struct(F.lit(a).alias("party_a"), F.lit(b).alias("party_b"),
                      F.theta_sketch_estimate(F.theta_union(a, b, SKETCH_SIZE)).alias("either"),
                      F.theta_sketch_estimate(F.theta_intersection(a, b)).alias("both")) for a, b in combinations(sorted(PARTIES), 2)]
    return periods.select("date", F.explode(F.array(*pairs)).alias("pair")).select("date", "pair.*")


def one_voice_sentiment(posts: DataFrame, lexicon: Lexicon | DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """``date, party, posts, plain_average, accounts, average``.

    ``plain_average`` is the mean sentiment of all posts about a party on a
    day. For ``average`` each of the ``accounts`` counts once, with the mean of
    its own posts without reposts ("RT @..."). A busy account's posts are summed
    up in every task before they meet.
    """
    distinct = labelled_posts(posts).select("id", "account", "date", "text", "hashtags").distinct()
    repost = F.lower(F.substring("text", 1, 4)) == "rt @"
    scored = enrich(distinct.withColumn("own", ~repost), lexicon, stop_words, key_col="id", keep=("account", "own"))
    score = F.col("sentiment").cast("double")
    own = F.when(F.col("own"), score)
    accounts = scored.groupBy(F.to_date("date").alias("date"), "party", "account").agg(
        F.count("*").alias("posts"), F.sum(score).alias("total"), F.avg(own).alias("mean"))
    return accounts.groupBy("date", "party").agg(
        F.sum("posts").alias("posts"), (F.sum("total") / F.sum("posts")).alias("plain_average"),
        F.count("mean").alias("accounts"), F.avg("mean").alias("average"))
