"""Near-duplicate detection with MinHash locality-sensitive hashing.

Each post becomes the set of its word 3-shingles. ``BANDS x ROWS`` MinHash
values are computed with Spark's built-in seeded hash (one seed per hash
function), grouped into bands, and posts sharing any band key become
candidate pairs; every candidate's exact Jaccard similarity is then computed
from the two shingle sets. A band key only collides for sets that agree on
all ``ROWS`` minima, so unrelated posts rarely meet: with 10 bands of 5 a pair
at similarity 0.9 is a candidate with probability ~0.9999, at 0.8 ~0.98 and at
0.3 ~0.02. Exact copies are collapsed to one set before any of this, so a
copy-paste campaign neither fills one bucket nor one task; its own pairs,
which are part of the result, are produced in hash blocks over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.operators.partitioning import spread
from hustings.session import checkpoint_root

BANDS = 10
ROWS = 5


def words_of(text: Column) -> Column:
    """Runs of Unicode letters and digits in lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def shingles(words: Column, size: int = 3) -> Column:
    """Distinct word ``size``-grams of a word array (null under ``size`` words).

    Pass a materialised column: the array is read once per shingle."""
    n = F.size(words) - size + 1
    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    grams = F.transform(idx, lambda i: F.array_join(F.slice(words, i + 1, size), " "))
    return F.when(n >= 1, F.array_distinct(grams))


def minhash_bands(shingle_set: Column, bands: int = BANDS, rows: int = ROWS) -> Column:
    """Array of ``bands`` band keys, each hashing ``rows`` MinHash values."""
    def seeded(seed: int):
        # one-argument lambda: transform passes the element index to two-argument ones
        return lambda s: F.xxhash64(F.lit(seed), s)

    mins = [F.array_min(F.transform(shingle_set, seeded(i))) for i in range(bands * rows)]
    return F.array(*[F.xxhash64(F.lit(b), *mins[b * rows:(b + 1) * rows]) for b in range(bands)])


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def _distinct_sets(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse posts with identical shingle sets.

    Returns ``(sets, members)``: one row per distinct set (``gid``, the
    smallest member id as a number; ``s``, the sorted set; ``copies``) and one
    row per post (``id``, ``gid``, ``copies``). A copy-paste group of any size
    becomes one set row; partial aggregation absorbs it before the shuffle.
    """
    # Filter on the word count, not on the shingle array: a filter on the
    # array would be pushed below the projection and inline the word split
    # into the per-shingle lambda, re-running the regex once per shingle.
    words = spread(posts, "id").select("id", words_of(F.col("text")).alias("w")).filter(F.size("w") >= 3)
    sets = words.select("id", F.array_sort(shingles(F.col("w"))).alias("s"))
    # The sets feed both the grouping and the member join; compute them once
    # into the shared checkpoint folder. (Left as a plan, the join's inferred
    # not-null filter on the set would also pull the shingling below it.)
    checkpoint_root(posts.sparkSession)
    keyed = sets.select("id", "s", F.xxhash64("s").alias("h")).checkpoint(eager=True)
    num = F.col("id").try_cast("decimal(38,0)")
    groups = keyed.groupBy("h", "s").agg(F.min(F.struct(num.alias("n"), F.col("id"))).alias("first"),
                                          F.count(F.lit(1)).alias("copies"))
    groups = groups.select("h", "s", F.col("first.id").alias("gid"), "copies")
    members = keyed.join(groups, ["h", "s"]).select("id", "gid", "copies")
    return groups.select("gid", "s", "copies"), members


def _pairs_within(members: DataFrame, pair_block: int) -> DataFrame:
    """All pairs of posts inside each exact-copy group, spread over tasks.

    A group of n posts is cut into ``ceil(n / pair_block)`` hash blocks and
    each post is sent to every (block, other block) cell of its group, so one
    cell holds about ``2 * pair_block`` posts and a hot group's n(n-1)/2 pairs
    are produced by many tasks instead of one. Each pair is made in exactly
    one cell: the one named by the blocks of its two posts.
    """
    nb = F.ceil(F.col("copies") / F.lit(pair_block)).cast("int")
    m = (members.filter(F.col("copies") >= 2).withColumn("nb", nb)
         .withColumn("blk", F.pmod(F.xxhash64("id"), F.col("nb")).cast("int")))
    cells = m.select("id", "gid", "blk", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("j"))
    cells = cells.select("id", "gid", "blk", F.least("blk", "j").alias("lo"), F.greatest("blk", "j").alias("hi"))
    x, y = cells.alias("x"), cells.alias("y")
    num = lambda c: c.try_cast("decimal(38,0)")
    same_cell = [F.col("x.gid") == F.col("y.gid"), F.col("x.lo") == F.col("y.lo"), F.col("x.hi") == F.col("y.hi")]
    pairs = x.join(y, same_cell).filter(
        (num(F.col("x.id")) < num(F.col("y.id")))
        & (((F.col("x.blk") == F.col("x.lo")) & (F.col("y.blk") == F.col("x.hi")))
           | ((F.col("x.blk") == F.col("x.hi")) & (F.col("y.blk") == F.col("x.lo")))))
    return pairs.select(F.col("x.id").alias("id_a"), F.col("y.id").alias("id_b"), F.lit(1.0).alias("similarity"))


def near_duplicates(posts: DataFrame, threshold: float = 0.8, pair_block: int = 2048) -> DataFrame:
    """Pairs of different posts (``id_a < id_b`` numerically) whose shingle
    sets have Jaccard similarity at least ``threshold``, with that similarity.
    ``posts`` holds one row per id with its ``text``.

    Exact copies are collapsed first, so MinHash signatures, band buckets and
    exact similarities are computed once per distinct text, not once per
    copy. Pairs inside a copy group (similarity 1) are listed by
    :func:`_pairs_within`; pairs across groups come from candidate pairs of
    distinct sets, expanded to their member posts.
    """
    sets, members = _distinct_sets(posts)
    # Signatures feed the bucket self-join and both similarity lookups;
    # compute them once and cut the lineage in the shared checkpoint folder.
    sets = sets.withColumn("bands", minhash_bands(F.col("s"))).checkpoint(eager=True)
    buckets = sets.select("gid", F.posexplode("bands").alias("band", "key"))
    a, b = buckets.alias("a"), buckets.alias("b")
    num = lambda c: c.try_cast("decimal(38,0)")
    cand = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                   & (num(F.col("a.gid")) < num(F.col("b.gid"))))
            .select(F.col("a.gid").alias("ga"), F.col("b.gid").alias("gb")).distinct())
    sa = sets.select(F.col("gid").alias("ga"), F.col("s").alias("sa"))
    sb = sets.select(F.col("gid").alias("gb"), F.col("s").alias("sb"))
    similar = (cand.join(sa, "ga").join(sb, "gb")
               .select("ga", "gb", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
               .filter(F.col("similarity") >= threshold))
    ma = members.select(F.col("gid").alias("ga"), F.col("id").alias("x"))
    mb = members.select(F.col("gid").alias("gb"), F.col("id").alias("y"))
    across = similar.join(ma, "ga").join(mb, "gb")
    x_first = num(F.col("x")) < num(F.col("y"))
    across = across.select(F.when(x_first, F.col("x")).otherwise(F.col("y")).alias("id_a"),
                           F.when(x_first, F.col("y")).otherwise(F.col("x")).alias("id_b"), "similarity")
    within = _pairs_within(members, pair_block) if threshold <= 1.0 else None
    return across if within is None else across.unionByName(within)


def exact_copy_groups(posts: DataFrame) -> DataFrame:
    """Posts whose shingle sets are identical, one row per post: ``id``,
    ``group_id`` (the group's smallest id as a number) and ``copies``.

    The linear way to report exact copies: a copy-paste campaign of n posts
    gives n rows, not n(n-1)/2 pairs. Groups are keyed by a hash of the
    sorted shingle set and confirmed on the set itself.
    """
    _, members = _distinct_sets(posts)
    return members.filter(F.col("copies") >= 2).select("id", F.col("gid").alias("group_id"), "copies")
