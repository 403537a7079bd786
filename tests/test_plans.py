"""Physical-plan properties that matter at scale."""

from hustings.functions.sentiment import load_lexicon
from hustings.operators.archive import parse_records
from hustings.operators.enrich import enrich, load_stop_words
from hustings.plans import archive_jobs, post_analytics, store_jobs, store_reports
from hustings.schemas import ARCHIVE_LINES
from hustings.sources.archive import read_line_stream
from hustings.streaming.ingest import enriched_stream


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lexicon_and_stop_words(spark, d):
    return (load_lexicon(spark.read.parquet(d + "/polarity_lexicon.parquet")),
            load_stop_words(spark.read.parquet(d + "/stop_words.parquet")))


def test_enrichment_has_no_shuffle_and_no_python(spark, sf001):
    lex, stop = _lexicon_and_stop_words(spark, sf001)
    p = plan(enrich(parse_records(spark.read.parquet(sf001 + "/archive_lines.parquet")), lex, stop))
    assert "Exchange" not in p
    assert "EvalPython" not in p
    assert "ReadSchema: struct<value:string>" in p


def test_stream_ingest_is_stateless(spark, sf001):
    lex, stop = _lexicon_and_stop_words(spark, sf001)
    lines = read_line_stream(spark, "parquet", path=sf001, schema=ARCHIVE_LINES, pathGlobFilter="archive_lines.parquet")
    rows = enriched_stream(lines, lex, stop)
    assert rows.isStreaming
    text = rows._jdf.queryExecution().logical().toString()
    assert "Aggregate" not in text and "Join" not in text and "Deduplicate" not in text


def test_reports_read_only_needed_columns(spark, sf001):
    p = plan(store_reports.daily_avg_sentiment(spark, sf001))
    assert "ReadSchema: struct<date:date,sentiment:float,party:string>" in p
    assert "partial_avg" in p


def test_date_criteria_reach_the_scan(spark, sf001):
    p = plan(post_analytics.search_posts_by_date_range(spark, sf001))
    assert "GreaterThanOrEqual(date," in p and "LessThan(date," in p
    p = plan(store_reports.issue_share(spark, sf001))
    assert "GreaterThanOrEqual(date," in p and "LessThan(date," in p


def test_top_k_is_distributed(spark, sf001):
    assert "TakeOrderedAndProject" in plan(post_analytics.newest_posts(spark, sf001))
    assert "TakeOrderedAndProject" in plan(store_reports.cloud_weights(spark, sf001))


def test_issue_counts_scan_the_store_once(spark, sf001):
    assert plan(store_reports.monthly_issue_counts(spark, sf001)).count("FileScan parquet") == 1


def test_written_store_prunes_date_partitions(spark, sf001, scratch):
    import datetime as dt
    from pyspark.sql import functions as F
    from hustings.sources.store import read_store, replace_store
    replace_store(spark.read.parquet(sf001 + "/post_store.parquet"), scratch + "/store")
    day = read_store(spark, scratch + "/store").filter(F.col("date") == F.lit(dt.date(2019, 10, 21)))
    p = plan(day)
    assert "PartitionFilters: [isnotnull(date" in p and "2019-10-21" in p
    assert day.count() == spark.read.parquet(sf001 + "/post_store.parquet").filter("date = DATE'2019-10-21'").count()


def test_busy_accounts_are_found_without_reading_texts(spark, sf001):
    schema = plan(post_analytics.high_volume_accounts(spark, sf001)).split("ReadSchema: ")[1].split("\n")[0]
    assert "username:" in schema and "text:" not in schema


def test_equal_rows_are_counted_by_hash(spark, sf001):
    for job, text in ((archive_jobs.archive_defect_report, "value"), (store_jobs.validate_store_rows, "tweet"),
                      (post_analytics.recollected_post_changes, "text")):
        exchanges = [line for line in plan(job(spark, sf001)).split("\n") if "hashpartitioning" in line]
        assert exchanges and not any(f"{text}#" in line for line in exchanges), job
