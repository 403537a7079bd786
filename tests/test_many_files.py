"""Tables stored as a folder of files give the same rows as one file."""

import json
import os

import pyarrow as pa
import pytest

from hustings.operators.archive import with_sequence
from hustings.plans import stream_jobs
from hustings.sources.pages import _extract_batches, extract_posts
from tests.oracle import rows_of


@pytest.fixture()
def split_tables(spark, sf001, scratch):
    """The small tables with the archive lines dealt over six files."""
    for name in ("polarity_lexicon", "stop_words"):
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{sf001}/archive_lines.parquet").repartition(6, "msg_offset").write.parquet(f"{scratch}/archive_lines.parquet")
    return scratch


@pytest.mark.parametrize("job", ["stream_hashtag_counts", "stream_daily_party_volume", "stream_windowed_tag_trends",
                                 "stream_dedupe_by_post_id", "upsert_store_by_post_id", "ingest_stream_to_store"])
def test_stream_reads_every_file(spark, sf001, split_tables, job):
    run = getattr(stream_jobs, job)
    one, many = run(spark, sf001), run(spark, split_tables)
    if job == "ingest_stream_to_store":  # row keys are random
        one, many = one.drop("uuid"), many.drop("uuid")
    expected = sorted(rows_of(one), key=str)
    assert expected and sorted(rows_of(many), key=str) == expected


def test_sequence_has_no_gaps_over_many_partitions(spark):
    rows = spark.range(0, 20000, 1, 9).selectExpr("id * 7919 % 20011 AS v")
    numbered = with_sequence(rows, ["v"]).orderBy("seq").collect()
    assert [r.seq for r in numbered] == list(range(20000))
    assert [r.v for r in numbered] == sorted(r.v for r in numbered)


def test_page_bodies_must_be_one_json_value_with_text(spark):
    # made-up pages: one with a post inside another, then three unreadable bodies
    post = '<div class="js-stream-tweet" data-tweet-id="{}"><p class="js-tweet-text">{}</p>{}</div>'
    html = post.format(1, "outer", post.format(2, "inner", ""))
    bodies = [json.dumps({"items_html": html}), json.dumps({"items_html": html}) + " junk",
              json.dumps({"items_html": 5}), json.dumps({"items_html": {"a": html}})]
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string")
    assert [(r.page_id, r.id, r.text) for r in extract_posts(pages).orderBy("id").collect()] == [(0, "1", "outer"), (0, "2", "inner")]


def test_posts_are_handed_on_before_all_pages_are_walked():
    # made-up pages of 50,000 characters each
    html = '<div class="js-stream-tweet" data-tweet-id="1"></div>' + "x" * 50_000
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(300)), "items_html": [html] * 300})
    found = [b.column("page_id").to_pylist() for b in _extract_batches(iter([pages]))]
    assert sum(found, []) == list(range(300))
    assert max(map(len, found)) < 100
