import os

import pytest

from hustings.plans import post_analytics as P
from tests.oracle import assert_same, duck, rows_of

CASES = [
    (P.search_posts, P.SEARCH_POSTS_SQL),
    (P.search_posts_by_author, P.SEARCH_POSTS_BY_AUTHOR_SQL),
    (P.search_posts_by_date_range, P.SEARCH_POSTS_BY_DATE_RANGE_SQL),
    (P.search_posts_by_keyword, P.SEARCH_POSTS_BY_KEYWORD_SQL),
    (P.search_posts_by_language, P.SEARCH_POSTS_BY_LANGUAGE_SQL),
    (P.author_activity, P.AUTHOR_ACTIVITY_SQL),
    (P.top_authors_by_engagement, P.TOP_AUTHORS_BY_ENGAGEMENT_SQL),
    (P.mention_frequency, P.MENTION_FREQUENCY_SQL),
    (P.geo_post_counts, P.GEO_POST_COUNTS_SQL),
    (P.daily_post_volume, P.DAILY_POST_VOLUME_SQL),
    (P.hourly_post_heatmap, P.HOURLY_POST_HEATMAP_SQL),
    (P.url_domain_counts, P.URL_DOMAIN_COUNTS_SQL),
    (P.engagement_by_party, P.ENGAGEMENT_BY_PARTY_SQL),
    (P.author_party_profile, P.AUTHOR_PARTY_PROFILE_SQL),
    (P.recollected_post_changes, P.RECOLLECTED_POST_CHANGES_SQL),
    (P.formatted_date_mismatch, P.FORMATTED_DATE_MISMATCH_SQL),
    (P.hashtag_case_variants, P.HASHTAG_CASE_VARIANTS_SQL),
    (P.copied_text_clusters, P.COPIED_TEXT_CLUSTERS_SQL),
    (P.high_volume_accounts, P.HIGH_VOLUME_ACCOUNTS_SQL),
    (P.geo_party_volume, P.GEO_PARTY_VOLUME_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_newest_posts_is_a_prefix_of_the_full_order(spark, data_root, folder):
    from tests.oracle import norm
    d = os.path.join(data_root, folder)
    got = [(r[0], r[2], r[3], r[4]) for r in rows_of(P.newest_posts(spark, d, 100))]
    _, full = duck("""SELECT id, date, retweets, favorites FROM collected_posts
                      ORDER BY date DESC NULLS LAST, CAST(id AS DECIMAL(38,0)) DESC,
                               retweets DESC NULLS LAST, favorites DESC NULLS LAST LIMIT 100""", d)
    assert got == [tuple(norm(x) for x in r) for r in full]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_authors_estimate_within_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r[0]: (r[1], r[2]) for r in P.approx_distinct_authors_daily(spark, d).collect()}
    _, exact = duck("""SELECT CAST(date AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT lower(username))
                       FROM collected_posts WHERE date IS NOT NULL GROUP BY 1""", d)
    assert len(got) == len(exact)
    for day, posts, authors in exact:
        p, est = got[day]
        assert p == posts
        tol = 0.05 * authors if authors >= 1000 else max(0.10 * authors, 3)
        assert abs(est - authors) <= tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_hashtags_within_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = dict(P.approx_top_hashtags(spark, d).collect())
    _, exact = duck("""SELECT lower(t), count(*) FROM (SELECT unnest(string_split(hashtags, ' ')) AS t
                       FROM collected_posts) WHERE t <> '' AND t <> '#' GROUP BY 1 ORDER BY 2 DESC""", d)
    n = sum(c for _, c in exact)
    exact_d = dict(exact)
    assert len(got) <= 50
    for tag, c in got.items():
        assert abs(c - exact_d[tag]) <= 0.001 * n
    fiftieth = exact[min(49, len(exact) - 1)][1]
    for tag, c in exact:
        if c > fiftieth + 0.002 * n:
            assert tag in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_engagement_quantiles_within_rank_error(spark, data_root, folder):
    import math
    d = os.path.join(data_root, folder)
    got = {r[0]: r[1:] for r in P.approx_engagement_quantiles(spark, d).collect()}
    _, per_post = duck("""SELECT CAST(min(date) AT TIME ZONE 'UTC' AS DATE) AS day, max(favorites) AS f FROM collected_posts
                          GROUP BY id HAVING min(date) IS NOT NULL AND max(favorites) IS NOT NULL""", d)
    by_day = {}
    for day, f in per_post:
        by_day.setdefault(day, []).append(f)
    assert set(got) == set(by_day)
    for day, vals in by_day.items():
        vals.sort()
        posts = len(vals)
        assert got[day][0] == posts
        slack = max(1, math.ceil(0.01 * posts))
        for q, v in zip((0.5, 0.9, 0.99), got[day][1:]):
            target = math.ceil(q * posts)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack
