import os

import pytest

from hustings.plans import store_reports as P
from tests.oracle import assert_same

CASES = [
    (P.hashtag_frequency, P.HASHTAG_FREQUENCY_SQL),
    (P.keyword_hashtag_frequency, P.KEYWORD_HASHTAG_FREQUENCY_SQL),
    (P.daily_sentiment_counts, P.DAILY_SENTIMENT_COUNTS_SQL),
    (P.daily_party_volume, P.DAILY_PARTY_VOLUME_SQL),
    (P.daily_avg_sentiment, P.DAILY_AVG_SENTIMENT_SQL),
    (P.monthly_issue_counts, P.MONTHLY_ISSUE_COUNTS_SQL),
    (P.sentiment_pivot, P.SENTIMENT_PIVOT_SQL),
    (P.month_bounds, P.MONTH_BOUNDS_SQL),
    (P.issue_share, P.ISSUE_SHARE_SQL),
    (P.sentiment_series, P.SENTIMENT_SERIES_SQL),
    (P.daily_party_rollup, P.DAILY_PARTY_ROLLUP_SQL),
    (P.cloud_weights, P.CLOUD_WEIGHTS_SQL),
    (P.keyword_cloud_weights, P.KEYWORD_CLOUD_WEIGHTS_SQL),
    (P.issue_sentiment_by_party, P.ISSUE_SENTIMENT_BY_PARTY_SQL),
    (P.party_share_of_voice, P.PARTY_SHARE_OF_VOICE_SQL),
    (P.weekly_party_volume, P.WEEKLY_PARTY_VOLUME_SQL),
    (P.sentiment_histogram, P.SENTIMENT_HISTOGRAM_SQL),
    (P.hashtag_daily_trend, P.HASHTAG_DAILY_TREND_SQL),
    (P.trending_hashtags, P.TRENDING_HASHTAGS_SQL),
    (P.hashtag_cooccurrence, P.HASHTAG_COOCCURRENCE_SQL),
    (P.hashtag_sentiment, P.HASHTAG_SENTIMENT_SQL),
    (P.party_hashtag_lift, P.PARTY_HASHTAG_LIFT_SQL),
    (P.daily_issue_volume, P.DAILY_ISSUE_VOLUME_SQL),
    (P.rolling_party_sentiment, P.ROLLING_PARTY_SENTIMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    got = assert_same(job(spark, sf01), sql, sf01)
    assert got, "expected a non-empty result"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), sql, odd)


def test_sentiment_series_window_on_small_and_empty_stores(spark):
    import datetime as dt

    from hustings.operators import reports as R
    schema = "date date, tweet string, hashtags string, sentiment float, sentiment_category string, party string, uuid string"
    rows = [(dt.date(2019, 9, 1), "a", "x", 0.5, "positive", "L", "1"),
            (dt.date(2019, 10, 1), "b", "x", -0.5, "negative", "L", "2"),
            (dt.date(2019, 10, 21), "c", "x", 0.25, "positive", "N", "3"),
            (None, "d", "x", 1.0, "positive", "L", "4"),
            (dt.date(2019, 10, 21), "e", "x", 1.0, "positive", "C", "5")]
    got = sorted(tuple(r) for r in R.sentiment_series(spark.createDataFrame(rows, schema)).collect())
    # latest date 2019-10-21 (party C does not count): window starts 2019-09-21
    assert [(r[0], r[1], r[3]) for r in got] == [(dt.date(2019, 10, 1), "L", -0.5), (dt.date(2019, 10, 21), "N", 0.25)]
    assert R.sentiment_series(spark.createDataFrame([], schema)).collect() == []
