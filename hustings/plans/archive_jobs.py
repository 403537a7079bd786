"""Jobs over the archive-line stream table (``archive_lines``) and the
archive files: parsing, validation, quality reports, merge, replay, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators import archive as A
from hustings.operators.enrich import enrich, load_stop_words
from hustings.operators.partitioning import spread
from hustings.sources.store import append_to_store
from hustings.session import run_folder, use_utc, work_path
from hustings.sources.archive import publish_lines, write_archive, write_lines
from hustings.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "archive_lines")


# Checking SQL helpers: the line without one trailing break, split on U+0001.
_PARTS = "string_split(regexp_replace(value, '\\r?\\n$', ''), chr(1))"
_DAY = ("try_strptime(nullif(regexp_extract({f}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})( |$)', 1), ''), '%Y-%m-%d')::DATE")
_HEADER = "'username;date;retweets;favorites;text;geo;mentions;hashtags;id;permalink'"


def parse_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split into its ten named fields, before cleaning."""
    lines = _lines(spark, tables_dir).filter("value IS NOT NULL")
    return A.parse_records(lines, keep=("msg_offset",))


PARSE_ARCHIVE_LINES_SQL = f"""
WITH p AS (SELECT msg_offset, {_PARTS} AS f FROM archive_lines WHERE value IS NOT NULL)
SELECT msg_offset, f[1] AS username, {_DAY.format(f='f[2]')} AS date, f[3] AS retweets, f[4] AS favorites,
       f[5] AS text, f[6] AS geo, f[7] AS mentions, f[8] AS hashtags,
       regexp_replace(f[9], '"$', '') AS id, f[10] AS permalink
FROM p
"""


def read_archive_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch reader's view of the archive: header and blank lines skipped,
    no quoting, empty fields null."""
    return A.csv_records(_lines(spark, tables_dir), keep=("msg_offset",))


READ_ARCHIVE_CSV_SQL = f"""
WITH p AS (SELECT msg_offset, list_transform({_PARTS}, lambda x: nullif(x, '')) AS f
           FROM archive_lines
           WHERE value IS NOT NULL AND regexp_replace(value, '\\r?\\n$', '') <> {_HEADER}
             AND NOT regexp_matches(regexp_replace(value, '\\r?\\n$', ''), '^[ \\t\\n\\x0B\\f\\r]*$'))
SELECT msg_offset, f[1] AS username, {_DAY.format(f='f[2]')} AS date, f[3] AS retweets, f[4] AS favorites,
       f[5] AS text, f[6] AS geo, f[7] AS mentions, f[8] AS hashtags,
       regexp_replace(f[9], '"$', '') AS id, f[10] AS permalink
FROM p
"""


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines the ingest cannot store, with the reason, written to their own
    table (``out_dir/quarantine``); the valid lines are enriched and appended
    to the store (``out_dir/store``), so no line vanishes silently."""
    lines = _lines(spark, tables_dir)
    good, bad = A.split_quarantine(lines)
    out = run_folder(spark, "quarantine", out_dir)
    bad.select("msg_offset", "source_file", "line_no", "reason", "value").write.mode("errorifexists").parquet(
        out + "/quarantine")
    lexicon = read_table(spark, tables_dir, "polarity_lexicon")
    stop_words = load_stop_words(read_table(spark, tables_dir, "stop_words"))
    # uuid keyed on the unique stream position: retried tasks write the same rows
    records = A.parse_records(spread(good, "msg_offset"), keep=("msg_offset",))
    append_to_store(enrich(records, lexicon, stop_words, key_col="msg_offset"), out + "/store")
    return spark.read.parquet(out + "/quarantine")


QUARANTINE_INVALID_LINES_SQL = f"""
SELECT msg_offset, source_file, line_no,
       CASE WHEN value IS NULL THEN 'null'
            WHEN regexp_replace(value, '\\r?\\n$', '') = {_HEADER} THEN 'header'
            WHEN regexp_matches(regexp_replace(value, '\\r?\\n$', ''), '^[ \\t\\n\\x0B\\f\\r]*$') THEN 'blank'
            ELSE 'short' END AS reason, value
FROM archive_lines WHERE value IS NULL OR len({_PARTS}) < 8
"""


def archive_defect_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per kind of defect across the archive."""
    return A.defect_report(_lines(spark, tables_dir))


ARCHIVE_DEFECT_REPORT_SQL = f"""
WITH v AS (SELECT value, source_file, regexp_replace(value, '\\r?\\n$', '') AS l, {_PARTS} AS f
           FROM archive_lines WHERE value IS NOT NULL),
k AS (SELECT l = {_HEADER} AS header, regexp_matches(l, '^[ \\t\\n\\x0B\\f\\r]*$') AS blank, len(f) AS n, f, value FROM v),
s AS (SELECT count(*) FILTER (WHERE header) AS header, count(*) FILTER (WHERE blank) AS blank,
             count(*) FILTER (WHERE NOT header AND NOT blank AND n < 10) AS short,
             count(*) FILTER (WHERE n > 10) AS long,
             count(*) FILTER (WHERE n >= 2 AND NOT header AND {_DAY.format(f='f[2]')} IS NULL) AS bad_date,
             count(*) FILTER (WHERE n >= 9 AND suffix(f[9], '"')) AS stray_quote,
             count(*) FILTER (WHERE suffix(value, chr(10))) AS line_break FROM k),
r AS (SELECT coalesce(sum(c - 1), 0) AS replayed FROM (SELECT count(*) AS c FROM v GROUP BY source_file, value))
SELECT defect, CAST(lines AS BIGINT) AS lines FROM (
  SELECT 'header' AS defect, header AS lines FROM s UNION ALL SELECT 'blank', blank FROM s
  UNION ALL SELECT 'short', short FROM s UNION ALL SELECT 'long', long FROM s
  UNION ALL SELECT 'bad_date', bad_date FROM s UNION ALL SELECT 'stray_quote', stray_quote FROM s
  UNION ALL SELECT 'line_break', line_break FROM s UNION ALL SELECT 'replayed', replayed FROM r)
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post day: lines, lines over a day late, worst delay in hours."""
    return A.late_arrivals(_lines(spark, tables_dir))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH p AS (SELECT {_PARTS}[2] AS d, arrived_at FROM archive_lines),
t AS (SELECT CASE WHEN regexp_matches(d, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}$')
                  THEN try_strptime(d, '%Y-%m-%d %H:%M') END AS pt, arrived_at FROM p)
SELECT CAST(pt AS DATE) AS date, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(pt) > 86400000000) AS late_lines,
       max(epoch_us(arrived_at) - epoch_us(pt)) / 3600000000.0 AS max_delay_hours
FROM t WHERE pt IS NOT NULL GROUP BY 1
"""


def merge_archive_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All daily files as one archive without header lines, written as one text folder."""
    merged = A.merged_lines(_lines(spark, tables_dir))
    write_lines(merged, run_folder(spark, "merged_archive", out_dir))
    return merged


MERGE_ARCHIVE_FILES_SQL = f"""
SELECT source_file, line_no, regexp_replace(value, '\\r?\\n$', '') AS line
FROM archive_lines WHERE value IS NOT NULL AND NOT contains(value, {_HEADER})
"""


def replay_archive_to_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            format: str = "parquet") -> DataFrame:
    """Publish every line, in file and line order, as a numbered message."""
    msgs = A.topic_messages(_lines(spark, tables_dir))
    out = run_folder(spark, "topic", out_dir)
    publish_lines(msgs, format=format, path=out)
    return spark.read.parquet(out) if format == "parquet" else msgs


REPLAY_ARCHIVE_TO_TOPIC_SQL = """
SELECT row_number() OVER (ORDER BY source_file, line_no, msg_offset) - 1 AS seq,
       regexp_replace(value, '\\r?\\n$', '') AS value
FROM archive_lines WHERE value IS NOT NULL
"""


def export_daily_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collected posts as archive lines, one text folder per post day; undated
    posts go to a separate reject folder."""
    use_utc(spark)
    posts = read_table(spark, tables_dir, "collected_posts")
    rows, rejects = A.archive_rows(posts)
    out = run_folder(spark, "daily_archives", out_dir)
    write_archive(rows, out + "/days")
    rejects.write.mode("errorifexists").parquet(out + "/rejects")
    return spark.read.schema("value string, day date").text(out + "/days").select("day", F.col("value").alias("line"))


_AF = "regexp_replace(coalesce(CAST({c} AS VARCHAR), ''), '[\\x01\\r\\n]', ' ', 'g')"

EXPORT_DAILY_ARCHIVES_SQL = f"""
SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day,
       concat_ws(chr(1), {_AF.format(c='username')}, strftime(date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M'),
                 {_AF.format(c='retweets')}, {_AF.format(c='favorites')}, {_AF.format(c='text')},
                 {_AF.format(c='geo')}, {_AF.format(c='mentions')}, {_AF.format(c='hashtags')},
                 {_AF.format(c='id')}, {_AF.format(c='permalink')}) AS line
FROM collected_posts WHERE date IS NOT NULL
"""


def repair_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild a clean archive: whole records, each once, as a table and as daily
    files; text that belongs to no record is set aside with its place."""
    use_utc(spark)
    split = A.split_glued(read_table(spark, tables_dir, "archive_lines"), keep=("source_file", "line_no"))
    # taking lines apart is most of the work: records and left-over text come from one pass
    parts = work_path(spark, "split_lines")
    split.write.parquet(parts)
    split = spark.read.schema(split.schema).parquet(parts)
    out = run_folder(spark, "repaired_archive", out_dir)
    A.distinct_records(split).write.parquet(out + "/records")
    records = spark.read.parquet(out + "/records")
    write_archive(A.record_lines(records), out + "/days")
    split.filter("rest <> ''").select("source_file", "line_no", "rest").write.parquet(out + "/quarantine")
    return records
