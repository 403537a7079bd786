"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of all linked nodes.

    ``links`` has two columns of 64-bit node numbers; repeated links and loops
    do no harm. Each round hangs a node's larger, then its smaller neighbours
    on its smallest one, which halves long chains; it ends when no link moves.
    A node with very many neighbours is combined before the shuffle, and its
    links are joined, never gathered.
    """
    a, b = links.columns
    edges = _distinct(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")))
    edges, before = _settle(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(_smallest(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = _distinct(larger)
        least = _smallest(larger)
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, after = _settle(_distinct(smaller.union(least.select("u", F.col("m").alias("v")))))
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _smallest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or itself."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.filter("u > v").distinct()


def _settle(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The links written once, with their number and checksum."""
    edges = stored(edges, "links")
    return edges, tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
