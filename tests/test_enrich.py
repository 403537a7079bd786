import datetime as dt
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from hustings.functions.sentiment import Lexicon, score_text, score_text_join, load_lexicon
from hustings.plans import store_jobs as J
from tests import brute_force_scoring as ref


def _f32(x):
    return None if x is None else float(np.float32(float(x)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rescore_matches_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lex = ref.load_lexicon(d)
    got = {u: (s, c) for u, s, c in J.rescore_store_sentiment(spark, d).collect()}
    rows = duckdb.sql(f"SELECT uuid, tweet FROM '{d}/post_store.parquet'").fetchall()
    assert len(got) == len(rows)
    for uuid, tweet in rows:
        m = ref.exact_mean(tweet, lex)
        s, c = got[uuid]
        assert c == ref.category(m)
        assert (s is None and m is None) or s == _f32(m)


def test_join_scoring_equals_inline_scoring(spark, sf01):
    store = spark.read.parquet(sf01 + "/post_store.parquet").select("uuid", "tweet")
    lex_df = spark.read.parquet(sf01 + "/polarity_lexicon.parquet")
    a = score_text(store, load_lexicon(lex_df)).collect()
    b = score_text_join(store, lex_df).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_scoring_rules_on_made_up_text(spark):
    # Made-up lexicon and texts for the test.
    lex = Lexicon({"good": 0.6, "bad": -0.6, "great": 0.75}, {"very": 1.5, "really": 1.3}, frozenset({"not", "no"}))
    df = spark.createDataFrame(
        [("a", "good"), ("b", "not good"), ("c", "very good"), ("d", "not very great"), ("e", "good  bad"),
         ("f", ""), ("g", None), ("h", "no really bad bad"), ("i", "very not good")], "k string, tweet string")
    got = {r["k"]: (r["sentiment"], r["sentiment_category"]) for r in score_text(df, lex).collect()}
    assert got["a"] == (_f32(0.6), "positive")
    assert got["b"] == (_f32(-0.3), "negative")
    assert got["c"] == (_f32(0.9), "positive")
    assert got["d"] == (_f32(-0.5), "negative")  # 0.75 * 1.5 clamps to 1, then negated
    assert got["e"] == (0.0, "neutral")
    assert got["f"] == (0.0, "neutral")
    assert got["g"] == (None, "neutral")
    assert got["h"] == (_f32((0.39 - 0.6) / 2), "negative")
    assert got["i"] == (_f32(-0.3), "negative")


def _parse(value):
    line = re.sub(r"\r?\n\Z", "", value)
    parts = line.split("\x01")
    return line, parts


def _day(f):
    m = re.match(r"^(\d{4}-\d{2}-\d{2})(?: |\Z)", f or "")
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_enrichment_matches_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lex, stop = ref.load_lexicon(d), ref.load_stop_words(d)
    header = "username;date;retweets;favorites;text;geo;mentions;hashtags;id;permalink"
    expected = Counter()
    for (value,) in duckdb.sql(f"SELECT value FROM '{d}/archive_lines.parquet' WHERE value IS NOT NULL").fetchall():
        line, parts = _parse(value)
        if line == header:
            continue
        f = [(parts[i] if i < len(parts) and parts[i] != "" else None) for i in range(10)]
        if f[4] is None or f[7] is None:
            continue
        tags = f[7].lower()
        tweet = ref.clean(f[4], stop)
        m = ref.exact_mean(tweet, lex)
        expected[(_day(f[1]), tweet, tags, _f32(m), ref.category(m), ref.party(tags))] += 1
    rows = J.enrich_archive_batch(spark, d).collect()
    assert len({r["uuid"] for r in rows}) == len(rows)
    got = Counter((r["date"], r["tweet"], r["hashtags"], r["sentiment"], r["sentiment_category"], r["party"])
                  for r in rows)
    assert got == expected


def test_large_lexicon_takes_the_join_path(spark, sf01):
    from hustings.functions.sentiment import score_with_table
    store = spark.read.parquet(sf01 + "/post_store.parquet").select("uuid", "tweet")
    lex_df = spark.read.parquet(sf01 + "/polarity_lexicon.parquet")
    inline = score_with_table(store, lex_df)
    joined = score_with_table(store, lex_df, max_inline=10)
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString() or \
        "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, inline.collect())) == sorted(map(tuple, joined.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_enrichment_with_join_scoring_matches_inline(spark, data_root, folder):
    from hustings.operators.archive import csv_records
    from hustings.operators.enrich import enrich, load_stop_words
    d = os.path.join(data_root, folder)
    lines = spark.read.parquet(d + "/archive_lines.parquet")
    lex_df = spark.read.parquet(d + "/polarity_lexicon.parquet")
    stop = load_stop_words(spark.read.parquet(d + "/stop_words.parquet"))
    inline = enrich(csv_records(lines), lex_df, stop).drop("uuid")
    joined = enrich(csv_records(lines), lex_df, stop, max_inline_lexicon=10).drop("uuid")
    assert "Join" in joined._jdf.queryExecution().executedPlan().toString()
    assert Counter(map(tuple, inline.collect())) == Counter(map(tuple, joined.collect()))


def _expected_stream_rows(d, header="username;date;retweets;favorites;text;geo;mentions;hashtags;id;permalink"):
    """Stream view: fields as split (empty stays ''), lines need fields 4 and 7."""
    lex, stop = ref.load_lexicon(d), ref.load_stop_words(d)
    out = []
    for off, value in duckdb.sql(f"SELECT msg_offset, value FROM '{d}/archive_lines.parquet' "
                                 f"WHERE value IS NOT NULL").fetchall():
        _, parts = _parse(value)
        if len(parts) < 8:
            continue
        tags = parts[7].lower()
        tweet = ref.clean(parts[4], stop)
        m = ref.exact_mean(tweet, lex)
        pid = parts[8].strip() if len(parts) > 8 else None
        pid = pid[:-1] if pid and pid.endswith('"') else pid
        out.append((off, pid, (_day(parts[1]), tweet, tags, _f32(m), ref.category(m), ref.party(tags))))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_ingest_matches_brute_force(spark, data_root, folder):
    from hustings.plans.stream_jobs import ingest_stream_to_store
    d = os.path.join(data_root, folder)
    expected = Counter(row for _, _, row in _expected_stream_rows(d))
    got = Counter((r["date"], r["tweet"], r["hashtags"], r["sentiment"], r["sentiment_category"], r["party"])
                  for r in ingest_stream_to_store(spark, d).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyed_store_matches_brute_force(spark, data_root, folder):
    import hashlib
    from hustings.plans.stream_jobs import upsert_store_by_post_id
    d = os.path.join(data_root, folder)
    latest = {}
    for off, pid, row in _expected_stream_rows(d):
        if not pid:
            continue
        if pid not in latest or off > latest[pid][0]:
            latest[pid] = (off, row)
    def key(pid):
        h = hashlib.md5(pid.encode("utf-8")).hexdigest()
        return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
    expected = {key(pid): row for pid, (_, row) in latest.items()}
    got = {r["uuid"]: (r["date"], r["tweet"], r["hashtags"], r["sentiment"], r["sentiment_category"], r["party"])
           for r in upsert_store_by_post_id(spark, d).collect()}
    assert got == expected


def test_large_lexicons_score_like_the_join(spark):
    words = [(f"w{i}", "polar", (i % 19 - 9) / 10, None) for i in range(20_000)] + [("very", "intensifier", None, 1.5), ("not", "negator", None, None)]
    lexicon = spark.createDataFrame(words, "word string, kind string, polarity double, factor double")
    texts = [(" ".join(f"w{i * j}" for j in range(1, 9)) + f" not very w{i} é very w{i + 1}",) for i in range(0, 30_000, 997)]
    store = spark.createDataFrame(texts + [("",), (None,), ("unknown",)], "tweet string")
    scores = lambda df: sorted(map(str, df.collect()))
    assert scores(score_text(store, load_lexicon(lexicon))) == scores(score_text_join(store, lexicon))
