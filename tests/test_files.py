import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from hustings.functions.archive import HEADER
from hustings.operators.archive import archive_rows, merged_lines
from hustings.schemas import ARCHIVE_LINES
from hustings.sources.archive import merge_archives, read_archive, read_line_stream, write_archive
from hustings.streaming.ingest import quarantine_stream
from tests.oracle import duck


def _field(v):
    return "" if v is None else str(v).replace("\x01", " ").replace("\r", " ").replace("\n", " ")


def test_archive_written_then_read_gives_back_the_fields(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    posts = spark.read.parquet(d + "/collected_posts.parquet")
    rows, rejects = archive_rows(posts)
    write_archive(rows, scratch + "/days")
    back = read_archive(spark, scratch + "/days", header=False).collect()
    expected = Counter()
    for r in posts.filter(F.col("date").isNotNull()).collect():
        vals = [_field(r["username"]), _field(r["retweets"]), _field(r["favorites"]), _field(r["text"]),
                _field(r["geo"]), _field(r["mentions"]), _field(r["hashtags"]), _field(r["id"]), _field(r["permalink"])]
        expected[tuple(v if v != "" else None for v in vals) + (r["date"].date(),)] += 1
    got = Counter((b["username"], b["retweets"], b["favorites"], b["text"], b["geo"], b["mentions"], b["hashtags"],
                   b["id"], b["permalink"], b["date"]) for b in back)
    assert got == expected
    assert rejects.count() == posts.filter(F.col("date").isNull()).count()
    days = {p.split("=")[1] for p in os.listdir(scratch + "/days") if p.startswith("day=")}
    assert days == {str(r[0]) for r in rows.select("day").distinct().collect()}


def test_merging_daily_files_keeps_every_record(spark, sf01, scratch):
    _, lines = duck("""SELECT source_file, line_no, any_value(value) FROM archive_lines
                       WHERE value IS NOT NULL GROUP BY source_file, line_no""", sf01)
    files = {}
    for f, n, v in lines:
        files.setdefault(f, []).append((n, v[:-1] if v.endswith("\n") else v))
    os.makedirs(scratch + "/daily")
    for f, rows in files.items():
        with open(f"{scratch}/daily/{f}", "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(v for _, v in sorted(rows)))  # daily files have no final newline
    merged = merge_archives(spark, scratch + "/daily").collect()
    expected = Counter(v for rows in files.values() for _, v in rows if HEADER not in v and "\r" not in v)
    got = Counter(r["value"] for r in merged)
    assert got == expected


def test_quarantine_runs_on_the_stream(spark, sf01, scratch):
    lines = read_line_stream(spark, "parquet", path=sf01, schema=ARCHIVE_LINES, pathGlobFilter="archive_lines.parquet")
    quarantine_stream(lines, scratch + "/q", scratch + "/ck").awaitTermination()
    got = Counter(r["reason"] for r in spark.read.parquet(scratch + "/q").collect())
    _, exp = duck("""SELECT CASE WHEN value IS NULL THEN 'null'
                       WHEN regexp_replace(value, '\\r?\\n$', '') = 'username;date;retweets;favorites;text;geo;mentions;hashtags;id;permalink' THEN 'header'
                       WHEN regexp_matches(regexp_replace(value, '\\r?\\n$', ''), '^[ \\t\\n\\x0B\\f\\r]*$') THEN 'blank'
                       ELSE 'short' END, count(*)
                     FROM archive_lines WHERE value IS NULL OR len(string_split(regexp_replace(value, '\\r?\\n$', ''), chr(1))) < 8
                     GROUP BY 1""", sf01)
    assert got == Counter(dict(exp))
