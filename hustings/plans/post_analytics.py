"""Jobs over collected posts: search, author and engagement analytics,
volumes, entity counts, data-quality checks and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.operators import audience, cascades
from hustings.operators import posts as P
from hustings.operators import search as S
from hustings.operators.enrich import load_stop_words
from hustings.session import checkpoint_root, use_utc, work_path
from hustings.sources.tables import read_table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "collected_posts")


# Per-post reduction shared by the checking SQL below: one row per id.
_PER_POST = """
WITH pp AS (
  SELECT id, max(retweets) AS retweets, max(favorites) AS favorites, min(date) AS date,
         list_distinct(list(username)) AS usernames,
         min({'username': username, 'text': text, 'mentions': mentions, 'hashtags': hashtags,
              'urls': urls, 'geo': geo, 'lang': lang}) AS rep
  FROM collected_posts GROUP BY id)
"""
_COLUMNS = ("id, username, date, retweets, favorites, text, geo, mentions, hashtags, permalink, "
            "formatted_date, urls, author_id, lang")


def search_posts(spark: SparkSession, tables_dir: str, username: str | None = None,
                 since: str | None = "2019-10-01", until: str | None = "2019-11-01",
                 query: str | None = "debate", lang: str | None = "en") -> DataFrame:
    """Posts meeting every given criterion (author, date range, keywords, language)."""
    return S.search(_posts(spark, tables_dir), username, since, until, query, lang)


SEARCH_POSTS_SQL = f"""
SELECT {_COLUMNS} FROM collected_posts
WHERE date >= TIMESTAMPTZ '2019-10-01 00:00:00+00' AND date < TIMESTAMPTZ '2019-11-01 00:00:00+00'
  AND list_contains(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+'), 'debate')
  AND lang = 'en'
"""


def search_posts_by_author(spark: SparkSession, tables_dir: str, username: str = "civicpulse_bot") -> DataFrame:
    """All posts of one account, ignoring the case of the handle."""
    return S.search_by_author(_posts(spark, tables_dir), username)


SEARCH_POSTS_BY_AUTHOR_SQL = f"""
SELECT {_COLUMNS} FROM collected_posts WHERE lower(username) = 'civicpulse_bot'
"""


def search_posts_by_date_range(spark: SparkSession, tables_dir: str, since: str | None = "2019-10-20",
                               until: str | None = "2019-10-22") -> DataFrame:
    """Posts in a half-open UTC date range."""
    return S.search_by_date_range(_posts(spark, tables_dir), since, until)


SEARCH_POSTS_BY_DATE_RANGE_SQL = f"""
SELECT {_COLUMNS} FROM collected_posts
WHERE date >= TIMESTAMPTZ '2019-10-20 00:00:00+00' AND date < TIMESTAMPTZ '2019-10-22 00:00:00+00'
"""


def search_posts_by_keyword(spark: SparkSession, tables_dir: str, query: str = "votewatch debate") -> DataFrame:
    """Posts containing every term of the query as a whole word."""
    return S.search_by_keyword(_posts(spark, tables_dir), query)


SEARCH_POSTS_BY_KEYWORD_SQL = f"""
SELECT {_COLUMNS} FROM collected_posts
WHERE list_contains(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+'), 'votewatch')
  AND list_contains(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+'), 'debate')
"""


def search_posts_by_language(spark: SparkSession, tables_dir: str, lang: str = "fr") -> DataFrame:
    """Posts written in one language."""
    return S.search_by_language(_posts(spark, tables_dir), lang)


SEARCH_POSTS_BY_LANGUAGE_SQL = f"""
SELECT {_COLUMNS} FROM collected_posts WHERE lang = 'fr'
"""


def newest_posts(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n newest posts (the search's result cap)."""
    return S.limit_posts(_posts(spark, tables_dir), n)


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account as stored: distinct posts, summed engagement, first and last post time."""
    return P.author_activity(_posts(spark, tables_dir))


AUTHOR_ACTIVITY_SQL = _PER_POST + """
SELECT username, count(*) AS posts, coalesce(sum(retweets), 0) AS retweets,
       coalesce(sum(favorites), 0) AS favorites, min(date) AS first_post, max(date) AS last_post
FROM (SELECT id, retweets, favorites, date, unnest(usernames) AS username FROM pp)
GROUP BY username
"""


def top_authors_by_engagement(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k accounts whose posts drew the most retweets plus favorites."""
    return P.top_authors_by_engagement(_posts(spark, tables_dir), k)


TOP_AUTHORS_BY_ENGAGEMENT_SQL = _PER_POST + """
, a AS (SELECT username, count(*) AS posts,
               sum(coalesce(retweets, 0) + coalesce(favorites, 0)) AS engagement
        FROM (SELECT id, retweets, favorites, unnest(usernames) AS username FROM pp) GROUP BY username)
SELECT CAST(row_number() OVER (ORDER BY engagement DESC, username) AS INT) AS rank, username, posts,
       CAST(engagement AS BIGINT) AS engagement
FROM a ORDER BY engagement DESC, username LIMIT 20
"""


def mention_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each account is mentioned, by occurrences and by posts."""
    return P.mention_frequency(_posts(spark, tables_dir))


MENTION_FREQUENCY_SQL = _PER_POST + """
SELECT lower(regexp_replace(m, '^@', '')) AS mention, count(*) AS occurrences, count(DISTINCT id) AS posts
FROM (SELECT id, unnest(string_split(rep.mentions, ' ')) AS m FROM pp)
WHERE m <> '' AND m <> '@'
GROUP BY 1
"""


def geo_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts and authors per place name."""
    return P.geo_post_counts(_posts(spark, tables_dir))


GEO_POST_COUNTS_SQL = """
SELECT trim(geo, E' \\t\\n\\r\\f\\x0B') AS geo, count(DISTINCT id) AS posts, count(DISTINCT username) AS authors
FROM collected_posts WHERE trim(geo, E' \\t\\n\\r\\f\\x0B') <> ''
GROUP BY 1
"""


def daily_post_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts and authors per UTC day, labelled or not."""
    return P.daily_post_volume(_posts(spark, tables_dir))


DAILY_POST_VOLUME_SQL = _PER_POST + """
SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS date, count(DISTINCT id) AS posts, count(DISTINCT u) AS authors
FROM (SELECT id, date, unnest(usernames) AS u FROM pp WHERE date IS NOT NULL)
GROUP BY 1
"""


def hourly_post_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per weekday and UTC hour."""
    return P.hourly_post_heatmap(_posts(spark, tables_dir))


HOURLY_POST_HEATMAP_SQL = _PER_POST + """
SELECT CAST(isodow(date AT TIME ZONE 'UTC') AS INT) AS weekday, CAST(hour(date AT TIME ZONE 'UTC') AS INT) AS hour,
       count(*) AS posts
FROM pp WHERE date IS NOT NULL GROUP BY 1, 2
"""


def url_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked web domains by occurrences and by posts."""
    return P.url_domain_counts(_posts(spark, tables_dir))


URL_DOMAIN_COUNTS_SQL = _PER_POST + """
SELECT lower(regexp_extract(u, '://([^/?#:]*)', 1)) AS domain, count(*) AS links, count(DISTINCT id) AS posts
FROM (SELECT id, unnest(string_split(rep.urls, ',')) AS u FROM pp)
WHERE u <> '' AND contains(u, '://')
GROUP BY 1
"""


def engagement_by_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and summed engagement per party label on collected posts."""
    return P.engagement_by_party(_posts(spark, tables_dir))


_PARTY_OF = """CASE WHEN contains(lower({h}), 'liberals') THEN 'L' WHEN contains(lower({h}), 'conservatives') THEN 'C'
     WHEN contains(lower({h}), 'ndp') THEN 'N' ELSE {other} END"""

ENGAGEMENT_BY_PARTY_SQL = _PER_POST + f"""
SELECT {_PARTY_OF.format(h='rep.hashtags', other="'None'")} AS party, count(*) AS posts,
       CAST(sum(coalesce(retweets, 0)) AS BIGINT) AS retweets, CAST(sum(coalesce(favorites, 0)) AS BIGINT) AS favorites
FROM pp GROUP BY 1
"""


def author_party_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, posts in total and per party label."""
    return P.author_party_profile(_posts(spark, tables_dir))


AUTHOR_PARTY_PROFILE_SQL = _PER_POST + f"""
SELECT account, count(*) AS posts, count(*) FILTER (WHERE party = 'L') AS posts_l,
       count(*) FILTER (WHERE party = 'C') AS posts_c, count(*) FILTER (WHERE party = 'N') AS posts_n
FROM (SELECT lower(rep.username) AS account, {_PARTY_OF.format(h='rep.hashtags', other='NULL')} AS party FROM pp)
GROUP BY account
"""


def recollected_post_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts collected more than once and the range of their counts."""
    return P.recollected_post_changes(_posts(spark, tables_dir))


RECOLLECTED_POST_CHANGES_SQL = f"""
WITH v AS (SELECT {_COLUMNS}, count(*) AS n FROM collected_posts GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions, min(retweets) AS retweets_min,
       max(retweets) AS retweets_max, min(favorites) AS favorites_min, max(favorites) AS favorites_max
FROM v GROUP BY id HAVING sum(n) >= 2
"""


def formatted_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose display date disagrees with their UTC timestamp, with the offset."""
    return P.formatted_date_mismatch(_posts(spark, tables_dir))


FORMATTED_DATE_MISMATCH_SQL = """
SELECT id, date, formatted_date,
       (epoch_us(try_strptime(formatted_date, '%a %b %d %H:%M:%S +0000 %Y')) - epoch_us(date)) / 3600000000.0 AS offset_hours
FROM collected_posts
WHERE date IS NOT NULL AND formatted_date IS NOT NULL
  AND formatted_date <> strftime(date AT TIME ZONE 'UTC', '%a %b %d %H:%M:%S +0000 %Y')
"""


def hashtag_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags written in several spellings that differ only in case."""
    return P.hashtag_case_variants(_posts(spark, tables_dir))


HASHTAG_CASE_VARIANTS_SQL = """
WITH o AS (SELECT unnest(string_split(hashtags, ' ')) AS tag FROM collected_posts),
s AS (SELECT lower(tag) AS tag_key, tag, count(*) AS n FROM o WHERE tag <> '' AND tag <> '#' GROUP BY 1, 2)
SELECT tag_key, count(*) AS variants, CAST(sum(n) AS BIGINT) AS occurrences, arg_min(tag, (-n, tag)) AS common
FROM s GROUP BY tag_key HAVING count(*) >= 2
"""


def copied_text_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised texts posted by at least two accounts."""
    return P.copied_text_clusters(_posts(spark, tables_dir))


COPIED_TEXT_CLUSTERS_SQL = """
WITH n AS (SELECT id, lower(username) AS u, date,
                  trim(regexp_replace(regexp_replace(lower(text), '^\\s*rt(\\s+|$)', ''), '\\s+', ' ', 'g')) AS norm_text
           FROM collected_posts)
SELECT norm_text, count(DISTINCT u) AS authors, count(DISTINCT id) AS posts, min(date) AS first_post
FROM n WHERE norm_text <> '' GROUP BY norm_text HAVING count(DISTINCT u) >= 2
"""


def high_volume_accounts(spark: SparkSession, tables_dir: str, min_posts: int = 3) -> DataFrame:
    """Accounts with at least ``min_posts`` posts on a day (3 here, a test-sized
    screen; 50 is the operator's default for full collections)."""
    return P.high_volume_accounts(_posts(spark, tables_dir), min_posts)


HIGH_VOLUME_ACCOUNTS_SQL = _PER_POST + """
, a AS (SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS date, lower(rep.username) AS account, count(*) AS posts
        FROM pp WHERE date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT date, sum(posts) AS day_posts FROM a GROUP BY date)
SELECT a.date, account, posts, posts / day_posts AS day_share FROM a JOIN t USING (date) WHERE posts >= 3
"""


def approx_distinct_authors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per UTC day and a HyperLogLog estimate of distinct authors."""
    return P.approx_distinct_authors_daily(_posts(spark, tables_dir))


def approx_top_hashtags(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The 50 most used tags, case-insensitively (exact counts)."""
    return P.top_hashtags(_posts(spark, tables_dir), k)


def approx_engagement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, approximate median, 90th and 99th percentile of favorites per post."""
    return P.approx_engagement_quantiles(_posts(spark, tables_dir))


def geo_party_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per place and party, for a regional view of the campaign."""
    return P.geo_party_volume(_posts(spark, tables_dir))


GEO_PARTY_VOLUME_SQL = _PER_POST + f"""
SELECT trim(rep.geo, E' \\t\\n\\r\\f\\x0B') AS geo,
       {_PARTY_OF.format(h='rep.hashtags', other="'None'")} AS party, count(*) AS posts
FROM pp WHERE trim(rep.geo, E' \\t\\n\\r\\f\\x0B') <> ''
GROUP BY 1, 2
"""


def match_stored_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All searches of the stored result pages, each with the posts it finds."""
    posts = _posts(spark, tables_dir)
    return S.match_searches(read_table(spark, tables_dir, "result_pages"), posts)


def repost_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each reposted message spread: reposts, steps and accounts."""
    checkpoint_root(spark)
    return cascades.repost_cascades(_posts(spark, tables_dir))


def party_audience_overlap(spark: SparkSession, tables_dir: str, days: int = 7, out_dir: str | None = None) -> DataFrame:
    """Store a sketch of each party's daily audience, and estimate from these
    alone how many accounts talk about two parties in the days up to each date."""
    out = out_dir or work_path(spark, "audiences")
    audience.daily_audiences(_posts(spark, tables_dir)).write.parquet(out)
    return audience.audience_overlap(spark.read.parquet(out), days)


# Exact numbers, which the estimates may miss by 5 % of the accounts in either audience.
PARTY_AUDIENCES_SQL = """
WITH p AS (SELECT DISTINCT (date AT TIME ZONE 'UTC')::DATE AS date, lower(username) AS account,
                  CASE WHEN contains(lower(hashtags), 'liberals') THEN 'L' WHEN contains(lower(hashtags), 'conservatives') THEN 'C'
                       WHEN contains(lower(hashtags), 'ndp') THEN 'N' END AS party
           FROM collected_posts WHERE date IS NOT NULL),
a AS (SELECT DISTINCT d.date, p.party, p.account FROM (SELECT DISTINCT date FROM p WHERE party IS NOT NULL) d
      JOIN p ON p.date BETWEEN d.date - 6 AND d.date WHERE party IS NOT NULL),
v AS (SELECT date, account, x AS party_a, y AS party_b, count(*) AS n
      FROM a JOIN (VALUES ('C', 'L'), ('C', 'N'), ('L', 'N')) AS pairs(x, y) ON party IN (x, y) GROUP BY ALL)
SELECT d.date, x AS party_a, y AS party_b, count(n) AS either, count(*) FILTER (WHERE n = 2) AS both
FROM (SELECT DISTINCT date FROM a) d CROSS JOIN (VALUES ('C', 'L'), ('C', 'N'), ('L', 'N')) AS pairs(x, y)
LEFT JOIN v ON v.date = d.date AND party_a = x AND party_b = y GROUP BY ALL
"""


def one_voice_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each party's daily sentiment with one voice per account, beside the plain average."""
    return audience.one_voice_sentiment(_posts(spark, tables_dir), read_table(spark, tables_dir, "polarity_lexicon"),
                                        load_stop_words(read_table(spark, tables_dir, "stop_words")))
