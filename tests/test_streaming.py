import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hustings.functions.sentiment import Lexicon
from hustings.streaming.ingest import ingest_messages
from hustings.functions.sentiment import load_lexicon
from hustings.operators.archive import parse_records
from hustings.operators.enrich import enrich, load_stop_words
from hustings.plans import stream_jobs as J
from hustings.schemas import ARCHIVE_LINES
from hustings.sources.archive import read_line_stream, topic_lines
from hustings.streaming import aggregates as G
from hustings.streaming import dedupe as D
from hustings.streaming import ingest as I
from tests.oracle import assert_same, duck
from tests.test_plans import plan

CASES = [
    (J.stream_hashtag_counts, J.STREAM_HASHTAG_COUNTS_SQL),
    (J.stream_daily_party_volume, J.STREAM_DAILY_PARTY_VOLUME_SQL),
    (J.stream_dedupe_by_post_id, J.STREAM_DEDUPE_BY_POST_ID_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), sql, d)


def _split_lines(spark, src, dst):
    """Write the lines as two files: offsets in the first half, then the rest."""
    lines = spark.read.parquet(src + "/archive_lines.parquet")
    mid = lines.approxQuantile("msg_offset", [0.5], 0.0)[0]
    lines.filter(F.col("msg_offset") <= mid).coalesce(1).write.parquet(dst + "/first")
    lines.filter(F.col("msg_offset") > mid).coalesce(1).write.parquet(dst + "/second")
    os.makedirs(dst + "/topic")
    return [f for f in os.listdir(dst + "/first") if f.endswith(".parquet")][0], \
        [f for f in os.listdir(dst + "/second") if f.endswith(".parquet")][0]


def _stream(spark, topic):
    return read_line_stream(spark, "parquet", path=topic, schema=ARCHIVE_LINES, maxFilesPerTrigger="1")


def test_restart_neither_loses_nor_double_counts(spark, sf01, scratch):
    a, b = _split_lines(spark, sf01, scratch)
    topic = scratch + "/topic"
    shutil.copy(f"{scratch}/first/{a}", f"{topic}/a.parquet")
    data, ck = scratch + "/counts", scratch + "/ck"
    G.write_changes(G.running_hashtag_counts(_stream(spark, topic)), data, ck).awaitTermination()
    first = dict(map(tuple, G.read_current(spark, data, ["hashtag"], ["count"]).collect()))
    # stop, a late file arrives, restart from the same checkpoint
    shutil.copy(f"{scratch}/second/{b}", f"{topic}/b.parquet")
    G.write_changes(G.running_hashtag_counts(_stream(spark, topic)), data, ck).awaitTermination()
    final = G.read_current(spark, data, ["hashtag"], ["count"])
    assert_same(final, J.STREAM_HASHTAG_COUNTS_SQL, sf01)
    assert sum(first.values()) < sum(r["count"] for r in final.collect())
    # a third start with nothing new changes nothing
    G.write_changes(G.running_hashtag_counts(_stream(spark, topic)), data, ck).awaitTermination()
    assert_same(G.read_current(spark, data, ["hashtag"], ["count"]), J.STREAM_HASHTAG_COUNTS_SQL, sf01)


def test_ingest_stream_equals_batch_twin_and_restarts_cleanly(spark, sf01, scratch):
    a, b = _split_lines(spark, sf01, scratch)
    topic = scratch + "/topic"
    lexicon = load_lexicon(spark.read.parquet(sf01 + "/polarity_lexicon.parquet"))
    stop = load_stop_words(spark.read.parquet(sf01 + "/stop_words.parquet"))
    store, ck = scratch + "/store", scratch + "/ck"
    shutil.copy(f"{scratch}/first/{a}", f"{topic}/a.parquet")
    I.ingest_to_store(_stream(spark, topic), lexicon, stop, store, ck).awaitTermination()
    shutil.copy(f"{scratch}/second/{b}", f"{topic}/b.parquet")
    I.ingest_to_store(_stream(spark, topic), lexicon, stop, store, ck).awaitTermination()
    I.ingest_to_store(_stream(spark, topic), lexicon, stop, store, ck).awaitTermination()
    got = spark.read.parquet(store).collect()
    assert len({r["uuid"] for r in got}) == len(got)
    batch = enrich(parse_records(spark.read.parquet(sf01 + "/archive_lines.parquet")), lexicon, stop).collect()
    key = lambda r: (r["date"], r["tweet"], r["hashtags"], r["sentiment"], r["sentiment_category"], r["party"])
    assert Counter(map(key, got)) == Counter(map(key, batch))


def test_dedupe_restart_does_not_reemit(spark, sf01, scratch):
    a, b = _split_lines(spark, sf01, scratch)
    topic = scratch + "/topic"
    data, ck = scratch + "/ids", scratch + "/ck"
    shutil.copy(f"{scratch}/first/{a}", f"{topic}/a.parquet")
    D.dedupe_stream(_stream(spark, topic), data, ck).awaitTermination()
    shutil.copy(f"{scratch}/second/{b}", f"{topic}/b.parquet")
    D.dedupe_stream(_stream(spark, topic), data, ck).awaitTermination()
    assert_same(spark.read.parquet(data), J.STREAM_DEDUPE_BY_POST_ID_SQL, sf01)


def test_dedupe_writes_a_batch_once_if_it_is_repeated(spark, sf001, scratch):
    shutil.copy(f"{sf001}/archive_lines.parquet", f"{scratch}/lines.parquet")
    for checkpoint in ("/out/ck", "/out/ck2"):  # the second one has forgotten the first run's batch
        D.dedupe_stream(_stream(spark, scratch), scratch + "/out/ids", scratch + checkpoint).awaitTermination()
    assert_same(spark.read.parquet(scratch + "/out/ids"), J.STREAM_DEDUPE_BY_POST_ID_SQL, sf001)


def test_dedupe_calls_no_python_for_each_id(spark, sf001):
    plan = D.first_seen_by_id(_stream(spark, sf001 + "/archive_lines.parquet*"))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan


def test_dedupe_accepts_lines_without_file_names(spark, sf001, scratch):
    shutil.copy(f"{sf001}/archive_lines.parquet", f"{scratch}/lines.parquet")
    lines = _stream(spark, scratch).select("value", "msg_offset", "arrived_at")
    assert D.first_seen_by_id(lines).columns == ["id", "msg_offset", "source_file"]
    D.dedupe_stream(lines, scratch + "/out/ids", scratch + "/out/ck").awaitTermination()
    got = spark.read.parquet(scratch + "/out/ids")
    assert got.count() == got.select("id").distinct().count() > 0
    assert got.filter("source_file is not null").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyed_store_keeps_latest_line_per_id_and_reruns_unchanged(spark, data_root, folder, scratch):
    d = os.path.join(data_root, folder)
    first = J.upsert_store_by_post_id(spark, d, scratch + "/run")
    rows = sorted(map(tuple, first.collect()))
    _, ids = duck("""SELECT count(DISTINCT id) FROM (
        SELECT regexp_replace(trim(f[9]), '"$', '') AS id FROM (
          SELECT string_split(regexp_replace(value, '\\r?\\n$', ''), chr(1)) AS f FROM archive_lines) WHERE len(f) >= 8)
        WHERE id IS NOT NULL AND id <> ''""", d)
    assert len(rows) == ids[0][0]
    lexicon = load_lexicon(spark.read.parquet(d + "/polarity_lexicon.parquet"))
    stop = load_stop_words(spark.read.parquet(d + "/stop_words.parquet"))
    static = I.upsert_rows(spark.read.parquet(d + "/archive_lines.parquet"), lexicon, stop).drop("msg_offset")
    assert rows == sorted(map(tuple, static.collect()))
    # rerunning the whole stream into the same store leaves it unchanged
    lines = read_line_stream(spark, "parquet", path=d, schema=ARCHIVE_LINES, pathGlobFilter="archive_lines.parquet")
    I.upsert_store(lines, lexicon, stop, scratch + "/run/data", scratch + "/ck2").awaitTermination()
    assert rows == sorted(map(tuple, I.current_store(spark, scratch + "/run/data").collect()))


def test_compacted_keyed_store_keeps_the_current_view(spark, sf001, scratch):
    first = J.upsert_store_by_post_id(spark, sf001, scratch + "/run")
    compacted = I.compact_store(spark, scratch + "/run/data", scratch + "/compact")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, compacted.collect()))


def test_late_file_updates_earlier_days(spark, sf01, scratch):
    a, b = _split_lines(spark, sf01, scratch)
    topic = scratch + "/topic"
    data, ck = scratch + "/volume", scratch + "/ck"
    shutil.copy(f"{scratch}/first/{a}", f"{topic}/a.parquet")
    G.write_changes(G.running_party_volume(_stream(spark, topic)), data, ck).awaitTermination()
    first = {(r["date"], r["party"]): r["count"]
             for r in G.read_current(spark, data, ["date", "party"], ["count"]).collect()}
    shutil.copy(f"{scratch}/second/{b}", f"{topic}/b.parquet")
    G.write_changes(G.running_party_volume(_stream(spark, topic)), data, ck).awaitTermination()
    final = G.read_current(spark, data, ["date", "party"], ["count"])
    assert_same(final, J.STREAM_DAILY_PARTY_VOLUME_SQL, sf01)
    after = {(r["date"], r["party"]): r["count"] for r in final.collect()}
    grown = [k for k in first if after[k] > first[k]]
    assert grown, "late lines in the second file should update days already seen"
    assert all(after[k] >= first[k] for k in first)


def test_messages_delivered_again_are_stored_once(spark, scratch):
    # messages made up for this test; equal values are different messages
    line = lambda text: "\x01".join(["ann", "2019-10-01 10:00", "0", "0", text, "", "", "#NDP", "1", "link"]).encode()
    deliveries = [[(0, 0, line("good")), (1, 0, line("good")), (0, 0, line("good"))], [(0, 0, line("good")), (0, 1, line("bad")), (1, 1, b"short")]]
    schema = "partition int, offset bigint, value binary"
    lexicon = Lexicon({"good": 0.5}, {}, frozenset())
    for rows in deliveries:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(scratch + "/topic")
        ingest_messages(spark.readStream.schema(schema).parquet(scratch + "/topic"), lexicon, [], scratch + "/store",
                        scratch + "/checkpoint").awaitTermination()
    # a lost checkpoint delivers everything again
    ingest_messages(spark.readStream.schema(schema).parquet(scratch + "/topic"), lexicon, [], scratch + "/store",
                    scratch + "/new_checkpoint").awaitTermination()
    store = spark.read.parquet(scratch + "/store").collect()
    assert sorted((r["partition"], r["offset"], r["tweet"], r["party"]) for r in store) == [
        (0, 0, "good", "N"), (0, 1, "bad", "N"), (1, 0, "good", "N")]
    assert len({r["uuid"] for r in store}) == 3


def test_messages_are_split_once_and_shuffled_without_unused_fields(spark):
    # messages made up for this test: one comes twice, one is stored, one has no value and one is too short
    line = "\x01".join(["ann", "2019-10-01 10:00", "0", "0", "good", "", "", "#NDP", "1", "link"]).encode()
    messages = spark.createDataFrame([(0, 0, line), (0, 0, line), (0, 1, line), (1, 0, None), (1, 1, b"short")], "partition int, offset bigint, value binary")
    stored = spark.createDataFrame([(0, 1), (0, 7)], "partition int, offset bigint")
    rows = I.new_rows(messages, stored, Lexicon({"good": 0.5}, {}, frozenset()), [])
    assert plan(rows).count("split(regexp_replace(") == 1 and "first(value" not in plan(rows)
    assert [(r["partition"], r["offset"], r["tweet"], r["sentiment"]) for r in rows.collect()] == [(0, 0, "good", 0.5)]


def test_topic_messages_of_several_partitions_have_a_defined_winner(spark, sf01):
    """Made-up messages in a topic's shape: the same post on two partitions, at the same offset."""
    line = lambda text: bytearray("\x01".join(["a", "2019-10-01 10:00", "1", "1", text, "", "", "#ndp", "77", "x"]).encode())
    rows = [(line("first"), 0, 5), (line("second"), 1, 5), (line("older"), 1, 4)]
    messages = spark.createDataFrame(rows, "value binary, partition int, offset bigint").withColumn("timestamp", F.current_timestamp())
    for order in (["offset", "partition"], [F.desc("offset"), F.desc("partition")]):
        lines = topic_lines(messages.orderBy(*order))
        assert lines.select("msg_offset").distinct().count() == 3
        assert [r.tweet for r in I.upsert_rows(lines, Lexicon({}, {}, frozenset()), []).collect()] == ["second"]
