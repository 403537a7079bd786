"""Graph jobs: influence in the mention graph, clusters of co-used hashtags
and communities of accounts that mention each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators import graph as G
from hustings.operators.posts import per_post
from hustings.functions.text import split_tags, tag_set
from hustings.session import checkpoint_root, use_utc
from hustings.sources.tables import read_table


def mention_graph(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts (lower-cased authors and mentioned handles) and weighted
    mention edges author -> mentioned (self-mentions dropped)."""
    pp = per_post(posts).select(F.lower("rep.username").alias("src"), F.col("rep.mentions").alias("mentions"))
    mentioned = pp.select("src", F.explode(split_tags(F.col("mentions"))).alias("m")).select(
        "src", F.lower(F.regexp_replace("m", "^@", "")).alias("dst")).filter(F.col("dst") != "")
    nodes = pp.select(F.col("src").alias("node")).filter(F.col("node").isNotNull()).union(
        mentioned.select(F.col("dst").alias("node"))).distinct()
    edges = mentioned.filter(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    return nodes, edges


def mention_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every account in the mention graph of collected posts."""
    use_utc(spark)
    nodes, edges = mention_graph(read_table(spark, tables_dir, "collected_posts"))
    return G.pagerank(nodes, edges).select(F.col("node").alias("account"), "rank")


def hashtag_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of hashtags used together in stored posts.

    Each post links its tags to the post's smallest tag (a star, not every
    pair), which preserves connectivity with one edge per tag occurrence.
    """
    store = read_table(spark, tables_dir, "post_store")
    sets = store.select(tag_set(F.col("hashtags")).alias("t")).filter(F.size("t") > 0)
    nodes = sets.select(F.explode("t").alias("node")).distinct()
    edges = sets.select(F.array_min("t").alias("src"), F.explode("t").alias("dst")).filter(
        F.col("src") != F.col("dst")).distinct()
    comp = G.connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("hashtag"), "component", "size")


def author_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of accounts that mention each other (label propagation on
    the undirected, weighted mention graph); accounts without mentions form
    their own community."""
    use_utc(spark)
    nodes, edges = mention_graph(read_table(spark, tables_dir, "collected_posts"))
    comm = G.label_propagation(nodes, edges)
    sizes = comm.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return comm.join(sizes, "community").select(F.col("node").alias("account"), "community", "size")


def mention_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tightly knit the surroundings of each account are in the mention graph."""
    checkpoint_root(spark)
    posts = read_table(spark, tables_dir, "collected_posts")
    mentioned = F.explode(F.split(F.lower("mentions"), " ")).alias("mentioned")
    pairs = posts.select(F.lower("username").alias("a"), mentioned).select("a", F.regexp_replace("mentioned", "^@", "").alias("b"))
    links = pairs.filter("a <> b and a <> '' and b <> ''").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct().checkpoint()
    return G.triangle_counts(links).join(G.core_numbers(links), "node").withColumnRenamed("node", "account")
