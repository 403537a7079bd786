"""Reports over the enriched post store (``uuid, date, tweet, hashtags,
sentiment, sentiment_category, party``).

Every report is a hash aggregation with a map-side partial stage, so a hot
key (the campaign keyword tag on nearly every post, or election day) is
combined inside each task before the shuffle and cannot overload one reducer.
Window functions only ever run over already-aggregated rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.dates import month_parts, week_start
from hustings.functions.party import ISSUES, PARTIES, UNLABELLED, matching_issues, party_name
from hustings.functions.text import split_tags, tag_set

CATEGORIES = ("positive", "neutral", "negative")


# -- filters -----------------------------------------------------------------

def drop_unlabelled(store: DataFrame) -> DataFrame:
    """Rows whose party is not the string 'None' (the unlabelled marker)."""
    return store.filter(~F.col("party").eqNullSafe(F.lit(UNLABELLED)))


def filter_parties(df: DataFrame, parties: Sequence[str]) -> DataFrame:
    """Rows whose party is one of ``parties``."""
    return df.filter(F.col("party").isin(list(parties)))


def explode_hashtags(store: DataFrame, *keep: str) -> DataFrame:
    """One row per tag occurrence: tag strings split on single spaces, so a
    repeated tag counts twice and an empty tag string gives one ''."""
    return store.select(*keep, F.explode(split_tags(F.col("hashtags"))).alias("hashtag"))


def distinct_tags_per_row(store: DataFrame, *keep: str) -> DataFrame:
    """One row per distinct non-empty tag of each store row."""
    return store.select(*keep, F.explode(tag_set(F.col("hashtags"))).alias("hashtag"))


# -- tag reports ---------------------------------------------------------------

def hashtag_frequency(store: DataFrame) -> DataFrame:
    """Occurrences of each tag over all stored posts -> (hashtag, count)."""
    return explode_hashtags(store).groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def keyword_hashtag_frequency(store: DataFrame, keyword: str = "voss") -> DataFrame:
    """Occurrences of the tags that themselves contain ``keyword`` -> (hashtags, count)."""
    occ = explode_hashtags(store).filter(F.col("hashtag").contains(keyword))
    return occ.groupBy(F.col("hashtag").alias("hashtags")).agg(F.count(F.lit(1)).alias("count"))


def top_weights(counts: DataFrame, k: int, tag_col: str = "hashtag") -> DataFrame:
    """Top ``k`` rows by count (ties by tag), weighted by the largest count.

    ``orderBy + limit`` plans as a distributed top-k (TakeOrderedAndProject);
    the window then runs over at most ``k`` rows.
    """
    top = counts.orderBy(F.desc("count"), F.asc(tag_col)).limit(k)
    return top.select(tag_col, "count",
                      (F.col("count") / F.max("count").over(Window.partitionBy())).alias("weight"))


def cloud_weights(store: DataFrame, k: int = 200) -> DataFrame:
    """Word-cloud data: the ``k`` most used tags ('' dropped) with weights."""
    counts = hashtag_frequency(store).filter(F.col("hashtag") != "")
    return top_weights(counts, k)


def keyword_cloud_weights(store: DataFrame, keyword: str = "voss", n: int = 200) -> DataFrame:
    """Word-cloud weights for the tags containing ``keyword``."""
    counts = keyword_hashtag_frequency(store, keyword).withColumnRenamed("hashtags", "hashtag")
    return top_weights(counts, n)


def hashtag_daily_trend(store: DataFrame) -> DataFrame:
    """Posts per (date, tag), each distinct tag once per post."""
    rows = distinct_tags_per_row(store.filter(F.col("date").isNotNull()), "date")
    return rows.groupBy("date", "hashtag").agg(F.count(F.lit(1)).alias("posts"))


def trending_hashtags(store: DataFrame, day: str | dt.date = "2019-10-21", min_posts: int = 5) -> DataFrame:
    """Tags surging on ``day`` against their average over the previous seven days."""
    d = F.to_date(F.lit(str(day)))
    window_rows = store.filter((F.col("date") >= F.date_sub(d, 7)) & (F.col("date") <= d))
    rows = distinct_tags_per_row(window_rows, "date")
    agg = rows.groupBy("hashtag").agg(
        F.count(F.when(F.col("date") == d, 1)).alias("day_posts"),
        (F.count(F.when(F.col("date") < d, 1)) / F.lit(7.0)).alias("prior_avg"))
    return (agg.filter(F.col("day_posts") >= min_posts)
            .withColumn("lift", F.when(F.col("prior_avg") != 0, F.col("day_posts") / F.col("prior_avg"))))


def hashtag_cooccurrence(store: DataFrame) -> DataFrame:
    """Posts containing both tags of each unordered tag pair (tag_a < tag_b).

    Pairs are formed inside one row's tag set (bounded by the tags of a
    single post, not by any group), then counted with a partial aggregation.
    """
    tags = store.select(F.array_sort(tag_set(F.col("hashtags"))).alias("t"))
    pairs = tags.select(F.explode(F.flatten(F.transform(
        "t", lambda a, i: F.transform(F.slice("t", i + 2, F.greatest(F.size("t") - i - 1, F.lit(0))),
                                      lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))).alias("p"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("posts"))


# -- daily and monthly series ----------------------------------------------------

def daily_party_rollup(store: DataFrame) -> DataFrame:
    """(date, party, sentiment_category) -> posts, scored, sentiment_sum.

    One scan of the store feeds every daily report: volumes, category counts
    and average sentiment are all sums over this rollup.
    """
    s = F.col("sentiment").cast("double")
    return store.groupBy("date", "party", "sentiment_category").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(s).alias("scored"),
        F.coalesce(F.sum(s), F.lit(0.0)).alias("sentiment_sum"))


def daily_sentiment_counts(store: DataFrame, parties: Sequence[str] = PARTIES) -> DataFrame:
    """Rows per (party, date, category) for each chosen party."""
    return filter_parties(store, parties).groupBy("party", "date", "sentiment_category").agg(
        F.count(F.lit(1)).alias("count"))


def daily_party_volume(store: DataFrame) -> DataFrame:
    """Labelled rows per (date, party)."""
    return drop_unlabelled(store).groupBy("date", "party").agg(F.count(F.lit(1)).alias("count"))


def daily_avg_sentiment(store: DataFrame) -> DataFrame:
    """Mean stored sentiment (double precision) per (date, party) of labelled rows."""
    return drop_unlabelled(store).groupBy("date", "party").agg(
        F.avg(F.col("sentiment").cast("double")).alias("average"))


def sentiment_pivot(store: DataFrame, parties: Sequence[str] = PARTIES) -> DataFrame:
    """One row per (party, date) with a count column per category (0 for gaps)."""
    cat = F.col("sentiment_category")
    return filter_parties(store, parties).groupBy("party", "date").agg(
        *[F.count(F.when(cat == c, 1)).alias(c) for c in CATEGORIES])


def issue_rows(store: DataFrame, issues: Sequence[str] = ISSUES, *keep: str) -> DataFrame:
    """One row per (labelled row, matching issue)."""
    return drop_unlabelled(store).select(*keep, F.explode(matching_issues(F.col("hashtags"), issues)).alias("issue"))


def monthly_issue_counts(store: DataFrame, issues: Sequence[str] = ISSUES) -> DataFrame:
    """Labelled rows per (year, month abbreviation, issue); zero counts omitted."""
    rows = issue_rows(store, issues, "date")
    month, year, _ = month_parts(F.col("date"))
    return rows.groupBy(month.alias("month"), year.alias("year"), "issue").agg(
        F.count(F.lit(1)).alias("count"))


def month_bounds(store: DataFrame, issues: Sequence[str] = ISSUES) -> DataFrame:
    """Lowest and highest issue month (any year) and the earliest issue month."""
    rows = drop_unlabelled(store).filter(F.col("date").isNotNull() & (F.size(matching_issues(F.col("hashtags"), issues)) > 0))
    m = F.month("date")
    return rows.agg(F.min(m).alias("min_month"), F.max(m).alias("max_month"),
                    F.year(F.min("date")).alias("default_year"), F.month(F.min("date")).alias("default_month"))


def issue_share(store: DataFrame, year: int = 2019, month: int = 10,
                issues: Sequence[str] = ISSUES) -> DataFrame:
    """Issue counts of one calendar month and each one's share of their total."""
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    in_month = store.filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    counts = issue_rows(in_month, issues).groupBy("issue").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))


def sentiment_series(store: DataFrame, parties: Sequence[str] = ("L", "N"), months: int | None = 1) -> DataFrame:
    """Daily average sentiment of chosen parties with display names, over the
    last ``months`` calendar months before the latest date (all when None)."""
    rows = filter_parties(store, parties).filter(F.col("date").isNotNull())
    if months is not None:
        # One scalar from a partially aggregated max; the filter then uses it as a literal.
        latest = rows.agg(F.max("date")).first()[0]
        if latest is not None:
            rows = rows.filter(F.col("date") >= F.add_months(F.lit(latest), -int(months)))
    return rows.groupBy("date", "party").agg(F.avg(F.col("sentiment").cast("double")).alias("average")).select(
        "date", "party", party_name(F.col("party")).alias("party_name"), "average")


def issue_sentiment_by_party(store: DataFrame, issues: Sequence[str] = ISSUES) -> DataFrame:
    """Per (year, month, party, issue): posts, mean sentiment, negative share."""
    rows = issue_rows(store.filter(F.col("date").isNotNull()), issues, "date", "party", "sentiment",
                      "sentiment_category")
    return rows.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "party", "issue").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(F.col("sentiment").cast("double")).alias("average"),
        (F.count(F.when(F.col("sentiment_category") == "negative", 1)) / F.count(F.lit(1))).alias("negative_share"))


def party_share_of_voice(store: DataFrame) -> DataFrame:
    """Per dated (date, party): posts and share of the day's labelled posts."""
    counts = drop_unlabelled(store).filter(F.col("date").isNotNull()).groupBy("date", "party").agg(
        F.count(F.lit(1)).alias("posts"))
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("date")))


def weekly_party_volume(store: DataFrame) -> DataFrame:
    """Labelled dated rows per (Monday week start, party) with category counts."""
    cat = F.col("sentiment_category")
    return drop_unlabelled(store).filter(F.col("date").isNotNull()).groupBy(
        week_start(F.col("date")).alias("week_start"), "party").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(cat == "positive", 1)).alias("positive"),
        F.count(F.when(cat == "negative", 1)).alias("negative"))


def sentiment_histogram(store: DataFrame, bins: int = 10) -> DataFrame:
    """Rows per (party, bin) over ``bins`` equal bins of [-1, 1].

    The float value is compared exactly with decimal bin bounds, so a value
    sitting just below a bound never slips into the next bin.
    """
    width = F.lit(str(2 / bins)).cast("decimal(10,6)")
    vd = F.col("sentiment").cast("double")
    v = vd.cast("decimal(38,20)")

    def lower(b: Column) -> Column:
        return F.lit(-1).cast("decimal(10,6)") + b.cast("decimal(10,0)") * width

    guess = F.floor((vd + F.lit(1.0)) / F.lit(2.0 / bins)).cast("int")
    b = (F.when(v < lower(guess), guess - 1)
         .when(v >= lower(guess + 1), guess + 1)
         .otherwise(guess))
    b = F.when(v == F.lit(1), F.lit(bins - 1)).otherwise(b)
    rows = store.filter(F.col("sentiment").isNotNull()).select("party", b.alias("bin"))
    rows = rows.filter((F.col("bin") >= 0) & (F.col("bin") < bins))
    return rows.groupBy("party", "bin").agg(F.count(F.lit(1)).alias("posts")).select(
        "party", "bin", lower(F.col("bin")).cast("double").alias("lower"), "posts")


def hashtag_sentiment(store: DataFrame, min_posts: int = 1) -> DataFrame:
    """Per tag (each distinct tag once per post): posts, mean stored sentiment
    and the share of negative posts -- which campaign tags carry negative talk."""
    rows = distinct_tags_per_row(store, "sentiment", "sentiment_category")
    return rows.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(F.col("sentiment").cast("double")).alias("mean_sentiment"),
        (F.count(F.when(F.col("sentiment_category") == "negative", 1)) / F.count(F.lit(1))).alias("negative_share"),
    ).filter(F.col("posts") >= min_posts)


def party_hashtag_lift(store: DataFrame, min_posts: int = 20, parties: Sequence[str] = PARTIES) -> DataFrame:
    """Tags each party's posts use more (or less) than labelled posts overall.

    Per (party, tag) for tags on at least ``min_posts`` labelled posts:
    ``posts`` of the party carrying the tag, ``party_share`` (of the party's
    posts), ``overall_share`` (of all labelled posts) and ``lift``, their
    ratio -- above 1 the party over-uses the tag. Each distinct tag counts
    once per row. The party totals hold one row per listed party, so joining
    them is bounded by the party list, not by the data.
    """
    labelled = filter_parties(store, parties)
    per_pair = distinct_tags_per_row(labelled, "party").groupBy("party", "hashtag").agg(
        F.count(F.lit(1)).alias("posts"))
    per_tag = per_pair.groupBy("hashtag").agg(F.sum("posts").alias("tag_posts")).filter(
        F.col("tag_posts") >= min_posts)
    totals = labelled.groupBy("party").agg(F.count(F.lit(1)).alias("party_posts"))
    totals = totals.withColumn("all_posts", F.sum("party_posts").over(Window.partitionBy()))
    rows = per_pair.join(per_tag, "hashtag").join(F.broadcast(totals), "party")
    party_share = F.col("posts") / F.col("party_posts")
    overall_share = F.col("tag_posts") / F.col("all_posts")
    return rows.select("party", "hashtag", "posts", party_share.alias("party_share"),
                       overall_share.alias("overall_share"), (party_share / overall_share).alias("lift"))


def daily_issue_volume(store: DataFrame, issues: Sequence[str] = ISSUES) -> DataFrame:
    """Labelled posts per day touching each campaign issue (a daily view of
    the monthly issues chart); dated rows only."""
    rows = issue_rows(store.filter(F.col("date").isNotNull()), issues, "date")
    return rows.groupBy("date", "issue").agg(F.count(F.lit(1)).alias("posts"))


def rolling_party_sentiment(store: DataFrame, days: int = 7) -> DataFrame:
    """Per labelled party and post day, the trailing ``days``-day post count
    and mean sentiment (over the days present in that span). The window runs
    over the daily rollup -- one row per day and party -- never over posts."""
    daily = drop_unlabelled(store).filter(F.col("date").isNotNull()).groupBy("date", "party").agg(
        F.count(F.lit(1)).alias("posts"), F.count("sentiment").alias("scored"),
        F.sum(F.col("sentiment").cast("double")).alias("total"))
    span = Window.partitionBy("party").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    scored = F.sum("scored").over(span)
    return daily.select("date", "party", F.sum("posts").over(span).alias("posts_7d"),
                        (F.sum("total").over(span) / F.when(scored > 0, scored)).alias("average_7d"))


def party_sentiment_report(store: DataFrame) -> DataFrame:
    """Per day and party: posts, their mean sentiment, and posts per category."""
    category = lambda name: F.count_if(F.col("sentiment_category") == name).alias(name)
    return drop_unlabelled(store).groupBy("date", "party").agg(
        F.count(F.lit(1)).alias("posts"), F.avg(F.col("sentiment").cast("double")).alias("average"),
        category("positive"), category("neutral"), category("negative"))


def union_reports(*reports: DataFrame) -> DataFrame:
    """Stack reports with the same columns (UNION ALL by name)."""
    return reduce(lambda a, b: a.unionByName(b), reports)


def order_report(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sort a report (ties broken by the remaining keys the caller lists)."""
    return df.orderBy(*keys)
