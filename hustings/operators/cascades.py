"""Repost cascades: reposts traced back to the post they began with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPOST = "RT @"


def repost_links(posts: DataFrame) -> DataFrame:
    """Each repost with the post it repeats -> (id, account, source, source_name).

    A repost's text is ``RT @name: `` and the whole text of a post by that
    account, the name in any case. Rows with the same id are one post, which has
    the smallest text and then the smallest username. Of several sources the
    smallest id counts.
    """
    post = posts.groupBy("id").agg(F.min(F.struct("text", "username")).alias("p")).select("id", "p.*")
    reposts = post.filter(F.col("text").startswith(REPOST)).select(
        "id", F.lower("username").alias("account"), F.col("text").alias("repost"), F.xxhash64(F.lower("text")).alias("key"))
    # equal texts of one account are one source, so that copies do not multiply in the join
    sources = post.groupBy(F.lower("username").alias("name"), "text").agg(F.min(F.struct("id", "username")).alias("source"))
    sources = sources.withColumn("key", F.xxhash64(F.lower(F.concat(F.lit(REPOST), "source.username", F.lit(": "), "text"))))
    name_length = F.length("source.username")
    same = (F.lower(F.substring("repost", F.lit(len(REPOST) + 1), name_length)) == F.col("name")) & (
        F.substring("repost", name_length + len(REPOST) + 1, F.length("repost")) == F.concat(F.lit(": "), "text"))
    return reposts.join(sources, "key").filter(same).groupBy("id", "account").agg(F.min("source").alias("s")).select(
        "id", "account", F.col("s.id").alias("source"), F.col("s.username").alias("source_name"))


def repost_cascades(posts: DataFrame) -> DataFrame:
    """Reach of each post that was reposted and is no repost itself ->
    (id, username, reposts, depth, accounts).

    Chains are followed by doubling: each round joins the links with themselves,
    so that a chain of n reposts takes about log2(n) rounds. A repost is longer
    than its source, so chains cannot close. Only posts that were reposted take
    part, each once, however many reposts they have.
    """
    links = repost_links(posts).checkpoint()
    step = links.select(F.col("id").alias("node"), F.col("source").alias("top"), F.col("source_name").alias("top_name"),
                        F.lit(1).alias("steps"))
    chains = step.join(links.select(F.col("source").alias("node")).distinct(), "node", "left_semi").checkpoint()
    while True:
        further = chains.select(F.col("node").alias("top"), F.col("top").alias("next"), F.col("top_name").alias("next_name"),
                                F.col("steps").alias("more"))
        joined = chains.join(further, "top", "left").checkpoint()
        if joined.filter("next is not null").isEmpty():
            break
        chains = joined.select("node", F.coalesce("next", "top").alias("top"),
                               F.when(F.col("next").isNull(), F.col("top_name")).otherwise(F.col("next_name")).alias("top_name"),
                               (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
    traced = links.join(chains.withColumnRenamed("node", "source"), "source", "left").select(
        F.coalesce("top", "source").alias("id"), "account",
        F.when(F.col("top").isNull(), F.col("source_name")).otherwise(F.col("top_name")).alias("username"),
        (F.coalesce("steps", F.lit(0)) + 1).alias("steps"))
    return traced.groupBy("id", "username").agg(
        F.count(F.lit(1)).alias("reposts"), F.max("steps").alias("depth"), F.countDistinct("account").alias("accounts"))
