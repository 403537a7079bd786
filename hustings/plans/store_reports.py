"""Jobs over the enriched post store: the dashboard's reports and their
extensions (trends, shares, histograms, co-occurrence)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hustings.operators import change_points, tag_rules
from hustings.operators import reports as R
from hustings.session import use_utc
from hustings.sources.tables import read_table


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "post_store")


def hashtag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag occurrences across all stored posts (the main word cloud's data)."""
    return R.hashtag_frequency(_store(spark, tables_dir))


HASHTAG_FREQUENCY_SQL = """
SELECT t AS hashtag, count(*) AS count
FROM (SELECT unnest(string_split(hashtags, ' ')) AS t FROM post_store)
GROUP BY t
"""


def keyword_hashtag_frequency(spark: SparkSession, tables_dir: str, keyword: str = "voss") -> DataFrame:
    """Occurrences of tags containing a candidate's name (the second cloud)."""
    return R.keyword_hashtag_frequency(_store(spark, tables_dir), keyword)


KEYWORD_HASHTAG_FREQUENCY_SQL = """
SELECT t AS hashtags, count(*) AS count
FROM (SELECT unnest(string_split(hashtags, ' ')) AS t FROM post_store)
WHERE contains(t, 'voss')
GROUP BY t
"""


def daily_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per party, rows per day and sentiment category."""
    return R.daily_sentiment_counts(_store(spark, tables_dir))


DAILY_SENTIMENT_COUNTS_SQL = """
SELECT party, date, sentiment_category, count(*) AS count
FROM post_store WHERE party IN ('L', 'C', 'N')
GROUP BY party, date, sentiment_category
"""


def daily_party_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows per day and party."""
    return R.daily_party_volume(_store(spark, tables_dir))


DAILY_PARTY_VOLUME_SQL = """
SELECT date, party, count(*) AS count
FROM post_store WHERE party IS DISTINCT FROM 'None'
GROUP BY date, party
"""


def daily_avg_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average sentiment towards each party on each day."""
    return R.daily_avg_sentiment(_store(spark, tables_dir))


DAILY_AVG_SENTIMENT_SQL = """
SELECT date, party, avg(CAST(sentiment AS DOUBLE)) AS average
FROM post_store WHERE party IS DISTINCT FROM 'None'
GROUP BY date, party
"""


def monthly_issue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows per month touching each campaign issue."""
    return R.monthly_issue_counts(_store(spark, tables_dir))


MONTHLY_ISSUE_COUNTS_SQL = """
SELECT strftime(date, '%b') AS month, CAST(year(date) AS VARCHAR) AS year, issue, count(*) AS count
FROM post_store, (VALUES ('climate'), ('health'), ('gun'), ('corruption')) AS i(issue)
WHERE party IS DISTINCT FROM 'None' AND contains(hashtags, issue)
GROUP BY ALL
"""


def sentiment_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per party and day with a count column per category."""
    return R.sentiment_pivot(_store(spark, tables_dir))


SENTIMENT_PIVOT_SQL = """
SELECT party, date,
       count(*) FILTER (WHERE sentiment_category = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment_category = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment_category = 'negative') AS negative
FROM post_store WHERE party IN ('L', 'C', 'N')
GROUP BY party, date
"""


def month_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last issue month and the month the issues view opens on."""
    return R.month_bounds(_store(spark, tables_dir))


MONTH_BOUNDS_SQL = """
SELECT CAST(min(month(date)) AS INT) AS min_month, CAST(max(month(date)) AS INT) AS max_month,
       CAST(year(min(date)) AS INT) AS default_year, CAST(month(min(date)) AS INT) AS default_month
FROM post_store
WHERE party IS DISTINCT FROM 'None' AND date IS NOT NULL
  AND (contains(hashtags, 'climate') OR contains(hashtags, 'health')
       OR contains(hashtags, 'gun') OR contains(hashtags, 'corruption'))
"""


def issue_share(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 10) -> DataFrame:
    """One month's issue counts and shares (the issues pie)."""
    return R.issue_share(_store(spark, tables_dir), year, month)


ISSUE_SHARE_SQL = """
WITH c AS (
  SELECT issue, count(*) AS count
  FROM post_store, (VALUES ('climate'), ('health'), ('gun'), ('corruption')) AS i(issue)
  WHERE party IS DISTINCT FROM 'None' AND year(date) = 2019 AND month(date) = 10
    AND contains(hashtags, issue)
  GROUP BY issue)
SELECT issue, count, count / sum(count) OVER () AS share FROM c
"""


def sentiment_series(spark: SparkSession, tables_dir: str, parties: Sequence[str] = ("L", "N"),
                     months: int | None = 1) -> DataFrame:
    """Daily average sentiment of chosen parties over the last months."""
    return R.sentiment_series(_store(spark, tables_dir), parties, months)


SENTIMENT_SERIES_SQL = """
WITH r AS (SELECT * FROM post_store WHERE party IN ('L', 'N') AND date IS NOT NULL),
     m AS (SELECT max(date) AS latest FROM r)
SELECT date, party, CASE party WHEN 'L' THEN 'Liberals' WHEN 'C' THEN 'CPC' WHEN 'N' THEN 'NDP' END AS party_name,
       avg(CAST(sentiment AS DOUBLE)) AS average
FROM r, m WHERE date >= CAST(latest - INTERVAL 1 MONTH AS DATE)
GROUP BY date, party
"""


def daily_party_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day, per-party, per-category rollup of the whole store."""
    return R.daily_party_rollup(_store(spark, tables_dir))


DAILY_PARTY_ROLLUP_SQL = """
SELECT date, party, sentiment_category, count(*) AS posts, count(sentiment) AS scored,
       coalesce(sum(CAST(sentiment AS DOUBLE)), 0) AS sentiment_sum
FROM post_store GROUP BY date, party, sentiment_category
"""


def cloud_weights(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """Top tags with weights relative to the most frequent one."""
    return R.cloud_weights(_store(spark, tables_dir), k)


CLOUD_WEIGHTS_SQL = """
WITH c AS (
  SELECT t AS hashtag, count(*) AS count
  FROM (SELECT unnest(string_split(hashtags, ' ')) AS t FROM post_store)
  WHERE t <> '' GROUP BY t ORDER BY count DESC, hashtag LIMIT 200)
SELECT hashtag, count, count / max(count) OVER () AS weight FROM c
"""


def keyword_cloud_weights(spark: SparkSession, tables_dir: str, keyword: str = "voss", n: int = 200) -> DataFrame:
    """Word-cloud weights for the tags containing a keyword."""
    return R.keyword_cloud_weights(_store(spark, tables_dir), keyword, n)


KEYWORD_CLOUD_WEIGHTS_SQL = """
WITH c AS (
  SELECT t AS hashtag, count(*) AS count
  FROM (SELECT unnest(string_split(hashtags, ' ')) AS t FROM post_store)
  WHERE contains(t, 'voss') GROUP BY t ORDER BY count DESC, hashtag LIMIT 200)
SELECT hashtag, count, count / max(count) OVER () AS weight FROM c
"""


def issue_sentiment_by_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, party and issue: labelled posts, mean sentiment, negative share."""
    return R.issue_sentiment_by_party(_store(spark, tables_dir))


ISSUE_SENTIMENT_BY_PARTY_SQL = """
SELECT CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, party, issue,
       count(*) AS posts, avg(CAST(sentiment AS DOUBLE)) AS average,
       count(*) FILTER (WHERE sentiment_category = 'negative') / count(*) AS negative_share
FROM post_store, (VALUES ('climate'), ('health'), ('gun'), ('corruption')) AS i(issue)
WHERE party IS DISTINCT FROM 'None' AND date IS NOT NULL AND contains(hashtags, issue)
GROUP BY ALL
"""


def party_share_of_voice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each party's share of the day's labelled posts."""
    return R.party_share_of_voice(_store(spark, tables_dir))


PARTY_SHARE_OF_VOICE_SQL = """
WITH c AS (SELECT date, party, count(*) AS posts FROM post_store
           WHERE party IS DISTINCT FROM 'None' AND date IS NOT NULL GROUP BY date, party)
SELECT date, party, posts, posts / sum(posts) OVER (PARTITION BY date) AS share FROM c
"""


def weekly_party_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled posts per week (from Monday) and party, with positive and negative counts."""
    return R.weekly_party_volume(_store(spark, tables_dir))


WEEKLY_PARTY_VOLUME_SQL = """
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, party, count(*) AS posts,
       count(*) FILTER (WHERE sentiment_category = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment_category = 'negative') AS negative
FROM post_store WHERE party IS DISTINCT FROM 'None' AND date IS NOT NULL
GROUP BY ALL
"""


def sentiment_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sentiment per party in ten equal bins of [-1, 1]."""
    return R.sentiment_histogram(_store(spark, tables_dir))


SENTIMENT_HISTOGRAM_SQL = """
WITH v AS (SELECT party, CAST(CAST(sentiment AS DOUBLE) AS DECIMAL(38,20)) AS v FROM post_store
           WHERE sentiment IS NOT NULL),
     b AS (SELECT party, CASE WHEN v = 1 THEN 9 ELSE
             (SELECT max(k) FROM range(0, 10) r(k) WHERE -1 + 0.2 * k <= v) END AS bin FROM v
           WHERE v >= -1 AND v <= 1)
SELECT party, CAST(bin AS INT) AS bin, CAST(-1 + 0.2 * bin AS DOUBLE) AS lower, count(*) AS posts
FROM b GROUP BY party, bin
"""


def hashtag_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per day carrying each tag."""
    return R.hashtag_daily_trend(_store(spark, tables_dir))


HASHTAG_DAILY_TREND_SQL = """
SELECT date, t AS hashtag, count(*) AS posts
FROM (SELECT date, unnest(list_distinct(list_filter(string_split(hashtags, ' '), lambda x: x <> ''))) AS t
      FROM post_store WHERE date IS NOT NULL)
GROUP BY date, t
"""


def trending_hashtags(spark: SparkSession, tables_dir: str, day: str = "2019-10-21", min_posts: int = 5) -> DataFrame:
    """Tags surging on a day against their previous week's daily average."""
    return R.trending_hashtags(_store(spark, tables_dir), day, min_posts)


TRENDING_HASHTAGS_SQL = """
WITH t AS (
  SELECT date, unnest(list_distinct(list_filter(string_split(hashtags, ' '), lambda x: x <> ''))) AS hashtag
  FROM post_store WHERE date IS NOT NULL),
a AS (
  SELECT hashtag, count(*) FILTER (WHERE date = DATE '2019-10-21') AS day_posts,
         count(*) FILTER (WHERE date BETWEEN DATE '2019-10-14' AND DATE '2019-10-20') / 7.0 AS prior_avg
  FROM t GROUP BY hashtag)
SELECT hashtag, day_posts, prior_avg, CASE WHEN prior_avg <> 0 THEN day_posts / prior_avg END AS lift
FROM a WHERE day_posts >= 5
"""


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts containing both tags of each tag pair."""
    return R.hashtag_cooccurrence(_store(spark, tables_dir))


HASHTAG_COOCCURRENCE_SQL = """
WITH s AS (SELECT row_number() OVER () AS r,
                  list_distinct(list_filter(string_split(hashtags, ' '), lambda x: x <> '')) AS tags
           FROM post_store),
t AS (SELECT r, unnest(tags) AS tag FROM s)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM t a JOIN t b ON a.r = b.r AND a.tag < b.tag
GROUP BY a.tag, b.tag
"""


def hashtag_sentiment(spark: SparkSession, tables_dir: str, min_posts: int = 1) -> DataFrame:
    """Posts, mean sentiment and negative share per hashtag."""
    return R.hashtag_sentiment(_store(spark, tables_dir), min_posts)


HASHTAG_SENTIMENT_SQL = """
WITH t AS (SELECT unnest(list_distinct(list_filter(string_split(hashtags, ' '), lambda x: x <> ''))) AS hashtag,
                  sentiment, sentiment_category FROM post_store)
SELECT hashtag, count(*) AS posts, avg(CAST(sentiment AS DOUBLE)) AS mean_sentiment,
       count(*) FILTER (WHERE sentiment_category = 'negative') / count(*) AS negative_share
FROM t GROUP BY hashtag
"""


def party_hashtag_lift(spark: SparkSession, tables_dir: str, min_posts: int = 20) -> DataFrame:
    """Per party, how much more often than overall its posts carry each common tag."""
    return R.party_hashtag_lift(_store(spark, tables_dir), min_posts)


PARTY_HASHTAG_LIFT_SQL = """
WITH l AS (SELECT party, hashtags FROM post_store WHERE party IN ('L', 'C', 'N')),
t AS (SELECT party, unnest(list_distinct(list_filter(string_split(hashtags, ' '), lambda x: x <> ''))) AS hashtag
      FROM l),
pp AS (SELECT party, count(*) AS party_posts FROM l GROUP BY party),
pt AS (SELECT party, hashtag, count(*) AS posts FROM t GROUP BY party, hashtag),
tg AS (SELECT hashtag, count(*) AS tag_posts FROM t GROUP BY hashtag HAVING count(*) >= 20)
SELECT pt.party, pt.hashtag, pt.posts, pt.posts / pp.party_posts AS party_share,
       tg.tag_posts / (SELECT count(*) FROM l) AS overall_share,
       (pt.posts / pp.party_posts) / (tg.tag_posts / (SELECT count(*) FROM l)) AS lift
FROM pt JOIN pp USING (party) JOIN tg USING (hashtag)
"""


def daily_issue_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled posts per day and campaign issue."""
    return R.daily_issue_volume(_store(spark, tables_dir))


DAILY_ISSUE_VOLUME_SQL = """
SELECT date, issue, count(*) AS posts
FROM post_store, (VALUES ('climate'), ('health'), ('gun'), ('corruption')) AS i(issue)
WHERE party IS DISTINCT FROM 'None' AND date IS NOT NULL AND contains(hashtags, issue)
GROUP BY date, issue
"""


def rolling_party_sentiment(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Trailing 7-day post count and mean sentiment per party."""
    return R.rolling_party_sentiment(_store(spark, tables_dir), days)


ROLLING_PARTY_SENTIMENT_SQL = """
WITH d AS (SELECT date, party, count(*) AS posts, count(sentiment) AS scored,
                  sum(CAST(sentiment AS DOUBLE)) AS total
           FROM post_store WHERE party IS DISTINCT FROM 'None' AND date IS NOT NULL GROUP BY date, party)
SELECT date, party,
       sum(posts) OVER w AS posts_7d,
       sum(total) OVER w / nullif(sum(scored) OVER w, 0) AS average_7d
FROM d
WINDOW w AS (PARTITION BY party ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def sentiment_change_points(spark: SparkSession, tables_dir: str, strictness: float = 1.0) -> DataFrame:
    """The dates on which the mean sentiment towards a party shifted lastingly."""
    return change_points.sentiment_change_points(_store(spark, tables_dir), strictness)


def hashtag_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags that follow from sets of others on stored posts."""
    return tag_rules.hashtag_rules(_store(spark, tables_dir))
