"""Jobs that write the store or the dashboard files: batch enrichment,
re-scoring, re-labelling, replay de-duplication, validation, the
materialised daily rollup and the report refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.dates import MONTH_ABBREVIATIONS
from hustings.functions.party import PARTIES
from hustings.operators import archive as A
from hustings.operators import reports as R
from hustings.operators import store_ops as O
from hustings.operators.enrich import STORE_COLUMNS, enrich, load_stop_words
from hustings.operators.partitioning import spread
from hustings.plans import store_reports as R_SQL
from hustings.session import run_folder, use_utc, work_path
from hustings.sources.store import append_to_store, read_store, read_report, replace_store, write_report
from hustings.sources.tables import read_table
from hustings.streaming.report_refresh import report_sums, reports_from


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "post_store")


def enrich_archive_batch(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Read the archive as delimited records and append every enriched record
    to the store; returns the rows appended."""
    use_utc(spark)
    lines = spread(read_table(spark, tables_dir, "archive_lines"), "msg_offset")
    lexicon = read_table(spark, tables_dir, "polarity_lexicon")
    stop_words = load_stop_words(read_table(spark, tables_dir, "stop_words"))
    # uuid is keyed on the unique stream position, so a retried task after
    # executor loss writes exactly the same rows
    enriched = enrich(A.csv_records(lines, keep=("msg_offset",)), lexicon, stop_words, key_col="msg_offset")
    out = store_dir or work_path(spark, "store")
    append_to_store(enriched, out)
    return read_store(spark, out).select(*STORE_COLUMNS)


def rescore_store_sentiment(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Re-score every stored post with the lexicon and write the updated store."""
    store = spread(_store(spark, tables_dir), "uuid")
    updated = O.rescore(store, read_table(spark, tables_dir, "polarity_lexicon"))
    out = run_folder(spark, "store_rescored", store_dir)
    replace_store(updated, out)
    return read_store(spark, out).select("uuid", "sentiment", "sentiment_category")


def relabel_store_party(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Re-apply the party rules to every stored post and write the updated store;
    returns each post's old and new label."""
    relabelled = O.relabel(_store(spark, tables_dir))
    out = run_folder(spark, "store_relabelled", store_dir)
    replace_store(relabelled, out)
    return relabelled.select("uuid", "old_party", "party")


RELABEL_STORE_PARTY_SQL = """
SELECT uuid, party AS old_party,
       CASE WHEN contains(hashtags, 'liberals') THEN 'L' WHEN contains(hashtags, 'conservatives') THEN 'C'
            WHEN contains(hashtags, 'ndp') THEN 'N' ELSE 'None' END AS party
FROM post_store
"""


def dedupe_store_replays(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse copies a replay stored twice. The groups (with their copy
    counts) are written to ``out_dir/groups`` and the de-duplicated store,
    one row per group under its smallest uuid, to ``out_dir/store``."""
    collapsed = O.collapse_replays(_store(spark, tables_dir))
    out = run_folder(spark, "store_deduped", out_dir)
    collapsed.write.mode("errorifexists").parquet(out + "/groups")
    groups = spark.read.parquet(out + "/groups")
    replace_store(groups.drop("copies"), out + "/store")
    return groups


DEDUPE_STORE_REPLAYS_SQL = """
SELECT min(uuid) AS uuid, date, tweet, hashtags, sentiment, sentiment_category, party, count(*) AS copies
FROM post_store GROUP BY date, tweet, hashtags, sentiment, sentiment_category, party
"""


def validate_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of each store rule, before reports are trusted."""
    return O.validate(_store(spark, tables_dir))


VALIDATE_STORE_ROWS_SQL = """
WITH s AS (SELECT
  count(*) FILTER (WHERE sentiment_category IS DISTINCT FROM
      CASE WHEN sentiment > 0 THEN 'positive' WHEN sentiment < 0 THEN 'negative' ELSE 'neutral' END) AS category_sign,
  count(*) FILTER (WHERE sentiment < -1 OR sentiment > 1) AS sentiment_range,
  count(*) FILTER (WHERE party IS NULL OR party NOT IN ('L', 'C', 'N', 'None')) AS party_value,
  count(*) FILTER (WHERE party IS DISTINCT FROM
      CASE WHEN contains(hashtags, 'liberals') THEN 'L' WHEN contains(hashtags, 'conservatives') THEN 'C'
           WHEN contains(hashtags, 'ndp') THEN 'N' ELSE 'None' END) AS party_rule,
  count(*) FILTER (WHERE hashtags <> lower(hashtags)) AS hashtags_case,
  count(*) FILTER (WHERE date IS NULL) AS null_date FROM post_store),
r AS (SELECT coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS replay_copy FROM
      (SELECT count(*) AS n FROM post_store GROUP BY date, tweet, hashtags, sentiment, sentiment_category, party))
SELECT rule, CAST(v AS BIGINT) AS violations FROM (
  SELECT 'category_sign' AS rule, category_sign AS v FROM s UNION ALL SELECT 'sentiment_range', sentiment_range FROM s
  UNION ALL SELECT 'party_value', party_value FROM s UNION ALL SELECT 'party_rule', party_rule FROM s
  UNION ALL SELECT 'hashtags_case', hashtags_case FROM s UNION ALL SELECT 'null_date', null_date FROM s
  UNION ALL SELECT 'replay_copy', replay_copy FROM r)
"""


def materialize_rollup(spark: SparkSession, store: DataFrame, out_dir: str) -> DataFrame:
    """Write the daily rollup into the new folder ``out_dir`` as a table
    partitioned by month; rerunning writes a complete new table."""
    rollup = R.daily_party_rollup(store).withColumn("month", F.date_format("date", "yyyy-MM"))
    rollup.write.mode("errorifexists").partitionBy("month").parquet(out_dir)
    return spark.read.parquet(out_dir).drop("month")


DAILY_PARTY_ROLLUP_SQL = R_SQL.DAILY_PARTY_ROLLUP_SQL


def daily_party_rollup_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-day, per-party, per-category rollup, written as a monthly-partitioned table."""
    return materialize_rollup(spark, _store(spark, tables_dir), run_folder(spark, "daily_rollup", out_dir))


REPORT_NAMES = ("L-for-dash", "C-for-dash", "N-for-dash", "Tweet-Count-for-dash", "Avg-Senti-for-dash",
                "issues-for-dash")


def refresh_reports(spark: SparkSession, store: DataFrame, out_dir: str, work_dir: str) -> dict[str, DataFrame]:
    """Recompute the six dashboard reports from the whole store and write
    each as one CSV file under its name in ``out_dir``, where readers find the
    newest version. Two scans of the store: one
    daily rollup (written to ``work_dir``) feeds the five daily reports, one
    issue count feeds the last."""
    rollup = materialize_rollup(spark, store, work_dir + "/rollup")
    labelled = rollup.filter(~F.col("party").eqNullSafe(F.lit("None")))
    day = F.asc_nulls_first("date")
    reports: dict[str, DataFrame] = {}
    for p in PARTIES:
        counts = rollup.filter(F.col("party") == p).groupBy("date", "sentiment_category").agg(F.sum("posts").alias("count"))
        reports[f"{p}-for-dash"] = R.order_report(counts, [day, "sentiment_category"])
    volume = labelled.groupBy("date", "party").agg(F.sum("posts").alias("count"))
    reports["Tweet-Count-for-dash"] = R.order_report(volume, [day, "party"])
    average = labelled.groupBy("date", "party").agg(
        (F.sum("sentiment_sum") / F.when(F.sum("scored") > 0, F.sum("scored"))).alias("average"))
    reports["Avg-Senti-for-dash"] = R.order_report(average, [day, "party"])
    month_number = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.col("month"))
    reports["issues-for-dash"] = R.order_report(R.monthly_issue_counts(store), [F.asc_nulls_first("year"), month_number, "issue"])
    for name, df in reports.items():
        write_report(df, f"{out_dir}/{name}")
    return reports


def refresh_report_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the six reports kept in ``out_dir``; returns each report's
    written row count."""
    store = _store(spark, tables_dir)
    out = out_dir or work_path(spark, "reports")
    reports = refresh_reports(spark, store, out, work_path(spark, "reports_work"))
    counts = [read_report(spark, f"{out}/{n}", reports[n].schema).select(
        F.lit(n).alias("report"), F.count(F.lit(1)).alias("rows")) for n in REPORT_NAMES]
    return R.union_reports(*counts)


def dashboard_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dashboard reports, counted over the whole store, as one table."""
    return reports_from(report_sums(_store(spark, tables_dir)))


DASHBOARD_REPORTS_SQL = """
WITH l AS (SELECT * FROM post_store WHERE party IS DISTINCT FROM 'None')
SELECT party || '-for-dash' AS report, strftime(date, '%Y-%m-%d') AS period, sentiment_category AS item, count(*)::DOUBLE AS value
FROM post_store WHERE party IN ('L', 'C', 'N') GROUP BY ALL
UNION ALL SELECT 'Tweet-Count-for-dash', strftime(date, '%Y-%m-%d'), party, count(*) FROM l GROUP BY date, party
UNION ALL SELECT 'Avg-Senti-for-dash', strftime(date, '%Y-%m-%d'), party, avg(sentiment::DOUBLE) FROM l GROUP BY date, party
UNION ALL SELECT 'issues-for-dash', strftime(date, '%Y-%m') AS month, issue, count(*)
FROM l, (VALUES ('climate'), ('health'), ('gun'), ('corruption')) AS i(issue) WHERE contains(hashtags, issue) GROUP BY month, issue
UNION ALL SELECT 'hashtags_word_cloud', NULL, tag, count(*)
FROM (SELECT unnest(string_split(hashtags, ' ')) AS tag FROM post_store) GROUP BY tag
"""


def refresh_tag_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None, keyword: str = "voss") -> DataFrame:
    """Recount the hashtags of both word clouds, all tags and those that contain
    ``keyword``, and replace their files in ``out_dir`` -> (report, hashtag, count)."""
    work = work_path(spark, "tag_counts")
    R.hashtag_frequency(_store(spark, tables_dir)).write.parquet(work)
    counts = spark.read.schema("hashtag string, count bigint").parquet(work)
    reports = {"hashtags_word_cloud": counts, f"{keyword}_word_cloud": counts.filter(F.col("hashtag").contains(keyword))}
    out = out_dir or work_path(spark, "tag_reports")
    for name, rows in reports.items():
        write_report(rows.orderBy(F.desc("count"), "hashtag"), f"{out}/{name}", single_file=False)
    return R.union_reports(*[rows.select(F.lit(name).alias("report"), "hashtag", "count") for name, rows in reports.items()])


REFRESH_TAG_REPORTS_SQL = """
WITH c AS (SELECT hashtag, count(*) AS count FROM (SELECT unnest(string_split(hashtags, ' ')) AS hashtag FROM post_store) GROUP BY hashtag)
SELECT 'hashtags_word_cloud' AS report, hashtag, count FROM c
UNION ALL SELECT 'voss_word_cloud', hashtag, count FROM c WHERE contains(hashtag, 'voss')
"""


REFRESH_REPORT_FILES_SQL = """
WITH l AS (SELECT * FROM post_store WHERE party IS DISTINCT FROM 'None')
SELECT 'L-for-dash' AS report, count(*) AS rows FROM (SELECT DISTINCT date, sentiment_category FROM post_store WHERE party = 'L')
UNION ALL SELECT 'C-for-dash', count(*) FROM (SELECT DISTINCT date, sentiment_category FROM post_store WHERE party = 'C')
UNION ALL SELECT 'N-for-dash', count(*) FROM (SELECT DISTINCT date, sentiment_category FROM post_store WHERE party = 'N')
UNION ALL SELECT 'Tweet-Count-for-dash', count(*) FROM (SELECT DISTINCT date, party FROM l)
UNION ALL SELECT 'Avg-Senti-for-dash', count(*) FROM (SELECT DISTINCT date, party FROM l)
UNION ALL SELECT 'issues-for-dash', count(*) FROM (
  SELECT DISTINCT strftime(date, '%b'), year(date), issue
  FROM l, (VALUES ('climate'), ('health'), ('gun'), ('corruption')) AS i(issue) WHERE contains(hashtags, issue))
"""
