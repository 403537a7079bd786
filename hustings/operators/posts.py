"""Analytics over collected posts (``collected_posts``).

A post may be collected several times (repeated rows, re-collections with
higher counts), so most reports first reduce rows to one per post id:
``groupBy(id)`` with a partial aggregation, which spreads evenly because ids
are unique per post. Per-author and per-day reports then aggregate those
post rows; distinct counts are planned by Spark as a two-level aggregation
keyed by (group, value), so a busy account or a busy day is spread over
many tasks before its final count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.dates import DISPLAY_FORMAT, iso_weekday, utc_date, utc_hour
from hustings.functions.party import label_party
from hustings.functions.text import split_tags
from hustings.operators.partitioning import row_hash

ONE_ROW_FIELDS = ("username", "text", "mentions", "hashtags", "urls", "geo", "lang")


def per_post(posts: DataFrame, fields: tuple[str, ...] = ONE_ROW_FIELDS) -> DataFrame:
    """One row per id: largest non-null counts, earliest non-null date and, as
    ``rep``, the text fields of one of its rows (the smallest by value, so the
    choice is deterministic). Leading ``fields`` alone come from the same row,
    without reading or shuffling the others."""
    return posts.groupBy("id").agg(
        F.max("retweets").alias("retweets"), F.max("favorites").alias("favorites"),
        F.min("date").alias("date"), F.min(F.struct(*fields)).alias("rep"))


def post_authors(posts: DataFrame) -> DataFrame:
    """Each post's non-null usernames as stored, one ``(id, username)`` row each.

    A distinct rather than a per-id set: a post collected many times under
    many names is spread over tasks by (id, username) instead of being
    gathered into one row.
    """
    return posts.select("id", "username").filter(F.col("username").isNotNull()).distinct()


def author_activity(posts: DataFrame) -> DataFrame:
    """Per username as stored: distinct posts, summed engagement, first/last post."""
    p = per_post(posts).select("id", "retweets", "favorites", "date").join(post_authors(posts), "id")
    return p.groupBy("username").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("retweets"), F.lit(0)).alias("retweets"),
        F.coalesce(F.sum("favorites"), F.lit(0)).alias("favorites"),
        F.min("date").alias("first_post"), F.max("date").alias("last_post"))


def top_authors_by_engagement(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with the highest summed retweets plus favorites, ranked."""
    p = per_post(posts).select("id", (F.coalesce("retweets", F.lit(0)) + F.coalesce("favorites", F.lit(0))).alias("e")
                               ).join(post_authors(posts), "id")
    agg = p.groupBy("username").agg(F.count(F.lit(1)).alias("posts"), F.sum("e").alias("engagement"))
    top = agg.orderBy(F.desc("engagement"), F.asc("username")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("engagement"), F.asc("username"))).cast("int").alias("rank"),
                      "username", "posts", "engagement")


def mention_frequency(posts: DataFrame) -> DataFrame:
    """Mentioned accounts (lower-cased, '@' removed) by occurrences and distinct posts."""
    m = per_post(posts).select("id", F.explode(split_tags(F.col("rep.mentions"))).alias("m"))
    m = m.filter((F.col("m") != "") & (F.col("m") != "@")).select(
        "id", F.lower(F.regexp_replace("m", "^@", "")).alias("mention"))
    return m.groupBy("mention").agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("id").alias("posts"))


def geo_post_counts(posts: DataFrame) -> DataFrame:
    """Distinct posts and authors per trimmed place name."""
    g = posts.select("id", "username", F.trim(F.col("geo"), F.lit(" \t\n\r\f\u000b")).alias("g")).filter(F.col("g") != "")
    return g.groupBy(F.col("g").alias("geo")).agg(F.countDistinct("id").alias("posts"),
                                                  F.countDistinct("username").alias("authors"))


def daily_post_volume(posts: DataFrame) -> DataFrame:
    """Distinct posts and authors per UTC day of each post's earliest date."""
    p = per_post(posts).filter(F.col("date").isNotNull()).select("id", utc_date(F.col("date")).alias("date"))
    authors = p.join(post_authors(posts), "id").groupBy("date").agg(F.countDistinct("username").alias("authors"))
    counts = p.groupBy("date").agg(F.count(F.lit(1)).alias("posts"))
    return counts.join(authors, "date", "left").select("date", "posts", F.coalesce("authors", F.lit(0)).alias("authors"))


def hourly_post_heatmap(posts: DataFrame) -> DataFrame:
    """Distinct posts per ISO weekday and UTC hour."""
    p = per_post(posts).filter(F.col("date").isNotNull())
    return p.groupBy(iso_weekday(utc_date(F.col("date"))).alias("weekday"),
                     utc_hour(F.col("date")).alias("hour")).agg(F.count(F.lit(1)).alias("posts"))


def url_domain_counts(posts: DataFrame) -> DataFrame:
    """Lower-cased link hosts by occurrences and distinct posts."""
    links = per_post(posts).select("id", F.explode(F.split(F.col("rep.urls"), ",", -1)).alias("u"))
    host = F.regexp_extract("u", r"://([^/?#:]*)", 1)
    d = links.filter((F.col("u") != "") & F.col("u").contains("://")).select("id", F.lower(host).alias("domain"))
    return d.groupBy("domain").agg(F.count(F.lit(1)).alias("links"), F.countDistinct("id").alias("posts"))


def engagement_by_party(posts: DataFrame) -> DataFrame:
    """Per party label: posts, summed largest retweets and favorites."""
    p = per_post(posts).select("id", label_party(F.lower(F.col("rep.hashtags"))).alias("party"),
                               F.coalesce("retweets", F.lit(0)).alias("r"), F.coalesce("favorites", F.lit(0)).alias("f"))
    return p.groupBy("party").agg(F.count(F.lit(1)).alias("posts"), F.sum("r").alias("retweets"),
                                  F.sum("f").alias("favorites"))


def author_party_profile(posts: DataFrame) -> DataFrame:
    """Per lower-cased account: posts and posts per party label."""
    p = per_post(posts).select("id", F.lower(F.col("rep.username")).alias("account"),
                               label_party(F.lower(F.col("rep.hashtags")), unlabelled=None).alias("party"))
    return p.groupBy("account").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count(F.when(F.col("party") == x, 1)).alias(f"posts_{x.lower()}") for x in ("L", "C", "N")])


def geo_party_volume(posts: DataFrame) -> DataFrame:
    """Distinct posts per trimmed place name and party label ('None' for
    posts no party rule matches), from one row per post."""
    p = per_post(posts).select(F.trim(F.col("rep.geo"), F.lit(" \t\n\r\f\u000b")).alias("geo"),
                               label_party(F.lower(F.col("rep.hashtags"))).alias("party"))
    return p.filter(F.col("geo") != "").groupBy("geo", "party").agg(F.count(F.lit(1)).alias("posts"))


def recollected_post_changes(posts: DataFrame) -> DataFrame:
    """Per id collected at least twice: copies, versions and count ranges."""
    versions = posts.groupBy("id", "retweets", "favorites", row_hash(*posts.columns)).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy("id").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"),
        F.min("retweets").alias("retweets_min"), F.max("retweets").alias("retweets_max"),
        F.min("favorites").alias("favorites_min"), F.max("favorites").alias("favorites_max"),
    ).filter(F.col("copies") >= 2)


def formatted_date_mismatch(posts: DataFrame) -> DataFrame:
    """Rows whose display date is not their UTC timestamp, with the offset in hours."""
    rows = posts.filter(F.col("date").isNotNull() & F.col("formatted_date").isNotNull())
    expected = F.date_format(F.col("date"), DISPLAY_FORMAT)
    fd = F.col("formatted_date")
    ok = fd.rlike(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}\z")
    body = F.concat_ws(" ", F.substring(fd, 5, 15), F.substring(fd, 27, 4))
    clock = F.try_to_timestamp(F.when(ok, body), F.lit("MMM dd HH:mm:ss yyyy"))
    offset = (F.unix_micros(clock) - F.unix_micros(F.col("date"))) / F.lit(3_600_000_000.0)
    return rows.filter(fd != expected).select("id", "date", "formatted_date", offset.alias("offset_hours"))


def hashtag_case_variants(posts: DataFrame) -> DataFrame:
    """Tags with several case spellings: variants, occurrences, commonest spelling."""
    occ = posts.select(F.explode(split_tags(F.col("hashtags"))).alias("tag")).filter(
        (F.col("tag") != "") & (F.col("tag") != "#"))
    spell = occ.groupBy(F.lower("tag").alias("tag_key"), "tag").agg(F.count(F.lit(1)).alias("n"))
    return spell.groupBy("tag_key").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("occurrences"),
        F.min_by("tag", F.struct((-F.col("n")).alias("neg"), F.col("tag"))).alias("common"),
    ).filter(F.col("variants") >= 2)


def normalize_copy_text(text: Column) -> Column:
    """Lower-case, drop a leading 'rt' word, collapse white space, trim."""
    low = F.lower(text)
    no_rt = F.regexp_replace(low, r"^\s*rt(?:\s+|\z)", "")
    return F.trim(F.regexp_replace(no_rt, r"\s+", " "))


def copied_text_clusters(posts: DataFrame) -> DataFrame:
    """Normalised texts written by at least two distinct accounts."""
    rows = posts.select("id", F.lower("username").alias("u"), "date",
                        normalize_copy_text(F.col("text")).alias("norm_text")).filter(F.col("norm_text") != "")
    agg = rows.groupBy("norm_text").agg(F.countDistinct("u").alias("authors"), F.countDistinct("id").alias("posts"),
                                        F.min("date").alias("first_post"))
    return agg.filter(F.col("authors") >= 2)


def high_volume_accounts(posts: DataFrame, min_posts: int = 50) -> DataFrame:
    """(UTC date, account) pairs with at least ``min_posts`` distinct posts."""
    p = per_post(posts, ONE_ROW_FIELDS[:1]).filter(F.col("date").isNotNull()).select(
        "id", utc_date(F.col("date")).alias("date"), F.lower(F.col("rep.username")).alias("account"))
    per_acct = p.groupBy("date", "account").agg(F.count(F.lit(1)).alias("posts"))
    day_tot = per_acct.groupBy("date").agg(F.sum("posts").alias("day_posts"))
    hits = per_acct.filter(F.col("posts") >= min_posts)
    return hits.join(day_tot, "date").select("date", "account", "posts",
                                             (F.col("posts") / F.col("day_posts")).alias("day_share"))


def approx_distinct_authors_daily(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per UTC day (exact) and a HyperLogLog++ estimate of distinct authors."""
    d = posts.filter(F.col("date").isNotNull())
    return d.groupBy(utc_date(F.col("date")).alias("date")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct(F.lower("username"), rsd).alias("authors_estimate"))


def top_hashtags(posts: DataFrame, k: int = 50) -> DataFrame:
    """Most used tags, case-insensitively. Counts come from a partial
    aggregation (bounded memory per task, spilling if needed), so they are
    exact, and the top ``k`` is a distributed top-k."""
    occ = posts.select(F.explode(split_tags(F.col("hashtags"))).alias("t")).filter(
        (F.col("t") != "") & (F.col("t") != "#"))
    counts = occ.groupBy(F.lower("t").alias("hashtag")).agg(F.count(F.lit(1)).alias("count_estimate"))
    return counts.orderBy(F.desc("count_estimate"), F.asc("hashtag")).limit(k)


def approx_engagement_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day, the approximate 50/90/99th percentile of a post's favorites."""
    p = per_post(posts).filter(F.col("date").isNotNull() & F.col("favorites").isNotNull())
    q = F.percentile_approx("favorites", [0.5, 0.9, 0.99], accuracy)
    agg = p.groupBy(utc_date(F.col("date")).alias("date")).agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
    return agg.select("date", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))
