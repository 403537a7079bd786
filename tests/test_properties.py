import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hustings.functions.sentiment import Lexicon, score_text
from hustings.functions.text import clean_text
from hustings.plans import store_reports as P
from hustings.plans import stream_jobs as SJ
from tests import brute_force_scoring as ref
from tests.oracle import duck, rows_of
from tests.test_plans import plan

# Made-up lexicon for the property tests.
LEX = Lexicon({"good": 0.6, "bad": -0.6, "great": 0.75, "awful": -0.85}, {"very": 1.5, "so": 1.15},
              frozenset({"not", "no"}))
WORDS = ["good", "bad", "great", "awful", "very", "so", "not", "no", "vote", "", "plan"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aB3 #!é\t-'", max_size=30), min_size=1, max_size=20))
def test_cleaning_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(clean_text(F.col("t")).alias("c"))
    twice = once.select(clean_text(F.col("c")).alias("c"))
    assert once.collect() == twice.collect()


def test_cleaning_keeps_runs_of_plain_characters(spark):
    # made-up texts with characters of every kind, also outside the first Unicode plane
    texts = [None, "", " ", "é!", "Québec\u00a0City", "https://T.co/a_1?b", "  Go\t#Now\r\n\x0b\x0c ok! ", "a😀b\x00c\x1cd", "٣ K İ ſ", "plain text"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", clean_text(F.col("t")).alias("c"))
    assert "regexp_replace" not in plan(df)
    assert dict(map(tuple, df.collect())) == {
        i: None if t is None else re.sub(r"[^A-Za-z0-9\s]", "", t, flags=re.ASCII).lower().strip(" ") for i, t in enumerate(texts)}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=12), min_size=1, max_size=15))
def test_polarity_in_range_and_equal_to_brute_force(spark, docs):
    texts = [" ".join(d) for d in docs]
    rows = score_text(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, tweet string"), LEX).collect()
    from fractions import Fraction
    lex = ({k: Fraction(repr(v)) for k, v in LEX.polar.items()},
           {k: Fraction(repr(v)) for k, v in LEX.intensifiers.items()}, set(LEX.negators))
    for r in rows:
        assert -1 <= r["sentiment"] <= 1
        m = ref.exact_mean(texts[r["k"]], lex)
        assert r["sentiment_category"] == ref.category(m)


def test_category_counts_sum_to_daily_volume(spark, sf01):
    counts = P.daily_sentiment_counts(spark, sf01).groupBy("date", "party").agg(F.sum("count").alias("n"))
    volume = P.daily_party_volume(spark, sf01).filter(F.col("party").isin("L", "C", "N"))
    assert sorted(rows_of(counts), key=str) == sorted(rows_of(volume), key=str)


def test_shares_sum_to_one(spark, sf01):
    total = P.issue_share(spark, sf01).agg(F.sum("share")).first()[0]
    assert abs(total - 1) < 1e-12
    per_day = P.party_share_of_voice(spark, sf01).groupBy("date").agg(F.sum("share").alias("s")).collect()
    assert per_day and all(abs(r["s"] - 1) < 1e-12 for r in per_day)


def test_results_do_not_depend_on_partitioning(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(rows_of(P.monthly_issue_counts(spark, sf01)), key=str), sorted(rows_of(P.hashtag_cooccurrence(spark, sf01)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(rows_of(P.monthly_issue_counts(spark, sf01)), key=str), sorted(rows_of(P.hashtag_cooccurrence(spark, sf01)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_windowed_trends_equal_batch_counts(spark, sf01):
    got = rows_of(SJ.stream_windowed_tag_trends(spark, sf01))
    _, exp = duck("""WITH p AS (SELECT string_split(regexp_replace(value, '\\r?\\n$', ''), chr(1)) AS f FROM archive_lines),
        r AS (SELECT CASE WHEN regexp_matches(f[2], '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}$')
                          THEN try_strptime(f[2], '%Y-%m-%d %H:%M') END AS t, f[8] AS tags FROM p WHERE len(f) >= 8),
        e AS (SELECT time_bucket(INTERVAL 1 HOUR, t) AS w, unnest(string_split(lower(tags), ' ')) AS hashtag
              FROM r WHERE t IS NOT NULL)
        SELECT w, hashtag, count(*) FROM e WHERE hashtag <> '' GROUP BY ALL""", sf01)
    batch = {(w.replace(tzinfo=None), h): n for w, h, n in exp}
    assert {(start, tag): n for start, _, tag, n in got} == batch
