"""Streaming jobs, run to completion over the lines available now.

Locally the line stream is the ``archive_lines`` Parquet data read as a file
stream (files are taken oldest first, rows in stored ``msg_offset`` order);
on a cluster pass a Kafka source through :func:`line_stream`'s options.
Each run gets fresh output and checkpoint folders under the shared
checkpoint root unless given; rerunning with the same folders resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.functions.sentiment import load_lexicon
from hustings.operators.enrich import STORE_COLUMNS, load_stop_words
from hustings.sources.store import read_store
from hustings.schemas import ARCHIVE_LINES
from hustings.session import use_utc, work_path
from hustings.sources.archive import read_line_stream
from hustings.sources.tables import read_table, table_path
from hustings.streaming import aggregates as G
from hustings.streaming import dedupe as D
from hustings.streaming import ingest as I


def line_stream(spark: SparkSession, tables_dir: str, format: str = "parquet", **options) -> DataFrame:
    """Archive lines as a stream: the table's files, or e.g. ``format='kafka'``
    with ``subscribe`` and ``kafka.bootstrap.servers`` options. Pass
    ``maxFilesPerTrigger`` to limit how many files one micro-batch reads."""
    use_utc(spark)
    if format == "kafka":
        return read_line_stream(spark, "kafka", **options)
    # the pattern matches the table whether it is one file or a folder of them
    return read_line_stream(spark, format, path=table_path(tables_dir, "archive_lines") + "*", schema=ARCHIVE_LINES, **options)


def _folders(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or work_path(spark, name)
    return base + "/data", base + "/checkpoint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream_to_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The streaming ingest into the store; returns the store's rows."""
    lexicon = load_lexicon(read_table(spark, tables_dir, "polarity_lexicon"))
    stop_words = load_stop_words(read_table(spark, tables_dir, "stop_words"))
    data, ck = _folders(spark, "ingest", out_dir)
    _run(I.ingest_to_store(line_stream(spark, tables_dir), lexicon, stop_words, data, ck,
                           partitions=spark.sparkContext.defaultParallelism))
    return read_store(spark, data).select(*STORE_COLUMNS)


def stream_hashtag_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running tag counts over the stream; returns the final state."""
    data, ck = _folders(spark, "hashtag_counts", out_dir)
    _run(G.write_changes(G.running_hashtag_counts(line_stream(spark, tables_dir)), data, ck))
    return G.read_current(spark, data, ["hashtag"], ["count"])


STREAM_HASHTAG_COUNTS_SQL = """
WITH p AS (SELECT string_split(regexp_replace(value, '\\r?\\n$', ''), chr(1)) AS f FROM archive_lines)
SELECT t AS hashtag, count(*) AS count
FROM (SELECT unnest(string_split(lower(f[8]), ' ')) AS t FROM p WHERE len(f) >= 8)
GROUP BY t
"""


def stream_daily_party_volume(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-day party volumes kept up to date as lines stream in."""
    data, ck = _folders(spark, "party_volume", out_dir)
    _run(G.write_changes(G.running_party_volume(line_stream(spark, tables_dir)), data, ck))
    return G.read_current(spark, data, ["date", "party"], ["count"])


STREAM_DAILY_PARTY_VOLUME_SQL = """
WITH p AS (SELECT string_split(regexp_replace(value, '\\r?\\n$', ''), chr(1)) AS f FROM archive_lines),
r AS (SELECT try_strptime(nullif(regexp_extract(f[2], '^(\\d{4}-\\d{2}-\\d{2})( |$)', 1), ''), '%Y-%m-%d')::DATE AS date,
             CASE WHEN contains(lower(f[8]), 'liberals') THEN 'L' WHEN contains(lower(f[8]), 'conservatives') THEN 'C'
                  WHEN contains(lower(f[8]), 'ndp') THEN 'N' ELSE 'None' END AS party
      FROM p WHERE len(f) >= 8)
SELECT date, party, count(*) AS count FROM r WHERE party <> 'None' GROUP BY date, party
"""


def stream_dedupe_by_post_id(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each post id once, from its first line on the stream."""
    data, ck = _folders(spark, "dedupe", out_dir)
    _run(D.dedupe_stream(line_stream(spark, tables_dir), data, ck))
    return spark.read.schema(D.OUTPUT_SCHEMA).parquet(data)


STREAM_DEDUPE_BY_POST_ID_SQL = """
WITH p AS (SELECT msg_offset, source_file,
                  regexp_replace(trim(string_split(regexp_replace(value, '\\r?\\n$', ''), chr(1))[9]), '"$', '') AS id
           FROM archive_lines)
SELECT id, min(msg_offset) AS msg_offset, arg_min(source_file, msg_offset) AS source_file
FROM p WHERE id IS NOT NULL AND id <> '' GROUP BY id
"""


def stream_windowed_tag_trends(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               window: str = "1 hour", lateness: str = "90 days") -> DataFrame:
    """Hourly tag counts by post time, open windows included. Archives are sent
    weeks after their posts, so windows only close after ``lateness``."""
    data, ck = _folders(spark, "windowed_trends", out_dir)
    _run(G.write_changes(G.windowed_tag_trends(line_stream(spark, tables_dir), window, lateness), data, ck))
    return G.read_current(spark, data, ["window_start", "window_end", "hashtag"], ["count"])


def upsert_store_by_post_id(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest into a store keyed by post id; returns the keyed store."""
    lexicon = load_lexicon(read_table(spark, tables_dir, "polarity_lexicon"))
    stop_words = load_stop_words(read_table(spark, tables_dir, "stop_words"))
    data, ck = _folders(spark, "keyed_store", out_dir)
    _run(I.upsert_store(line_stream(spark, tables_dir), lexicon, stop_words, data, ck))
    return I.current_store(spark, data)
