"""Jobs over stored search-result pages (``result_pages``): extraction,
merging repeated crawls, paging progress and the collector's export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.dates import utc_date
from hustings.operators.archive import archive_rows
from hustings.operators.enrich import enrich, load_stop_words
from hustings.operators.reports import party_sentiment_report
from hustings.session import run_folder, use_utc, work_path
from hustings.sources import pages as PG
from hustings.sources.archive import write_archive
from hustings.sources.store import read_report, read_store, replace_store, write_report
from hustings.sources.tables import read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "result_pages")


def extract_posts_from_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One post row per post element of every readable page, written as a table."""
    posts = PG.extract_posts(_pages(spark, tables_dir))
    out = run_folder(spark, "page_posts", out_dir)
    posts.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def merge_posts_by_id(pages: DataFrame) -> DataFrame:
    """One current row per post id: the newest fetch wins (ties: highest
    page id, then first position in the page); ``copies`` counts candidates."""
    cand = PG.extract_posts(pages.select("page_id", "body"), keep_position=True).join(
        pages.select("page_id", "fetched_at"), "page_id")
    cols = [c for c in PG.POST_COLUMNS if c != "id"] + ["fetched_at"]
    order = F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("pos")).alias("neg_pos"))
    merged = cand.groupBy("id").agg(F.max_by(F.struct(*cols), order).alias("r"), F.count(F.lit(1)).alias("copies"))
    out_cols = ["page_id", "fetched_at", "username", "date", "retweets", "favorites", "text", "geo", "mentions",
                "hashtags", "permalink", "formatted_date", "urls", "author_id"]
    return merged.select("id", *[F.col("r." + c).alias(c) for c in out_cols], "copies")


def merge_page_posts_by_id(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge repeated crawls into a posts table keyed by id, newest fetch winning."""
    merged = merge_posts_by_id(_pages(spark, tables_dir))
    out = run_folder(spark, "posts_by_id", out_dir)
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def cursor_chain(pages: DataFrame) -> DataFrame:
    """Per search: pages fetched, readable, holding posts, finished, last cursor."""
    env = PG.parse_page_envelope(pages)
    ok = PG.readable(F.col("envelope"))
    html = F.col("envelope.items_html")
    return env.groupBy("search_query").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(ok, 1)).alias("readable"),
        F.count(F.when(ok & PG.has_posts(html), 1)).alias("with_posts"),
        F.coalesce(F.max(ok & ~PG.has_posts(html)), F.lit(False)).alias("finished"),
        F.max_by(F.when(ok, F.col("envelope.min_position")),
                 F.when(ok, F.struct("fetched_at", "page_id"))).alias("last_cursor"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))


def page_cursor_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far paging got for each search."""
    return cursor_chain(_pages(spark, tables_dir))


PAGE_CURSOR_CHAIN_SQL = """
WITH e AS (
  SELECT search_query, page_id, fetched_at,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.items_html') = 'VARCHAR' END, false) AS ok,
         CASE WHEN json_valid(body) THEN body ->> '$.items_html' END AS html,
         CASE WHEN json_valid(body) THEN body ->> '$.min_position' END AS cur
  FROM result_pages)
SELECT search_query, count(*) AS pages, count(*) FILTER (WHERE ok) AS readable,
       count(*) FILTER (WHERE ok AND regexp_matches(html, '\\S')) AS with_posts,
       coalesce(bool_or(ok AND NOT regexp_matches(html, '\\S')), false) AS finished,
       arg_max(cur, (fetched_at, page_id)) FILTER (WHERE ok) AS last_cursor,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM e GROUP BY search_query
"""


def export_archive_from_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The collector's whole job: pages -> posts -> daily archive files."""
    posts = PG.extract_posts(_pages(spark, tables_dir))
    rows, _ = archive_rows(posts)
    out = run_folder(spark, "page_archives", out_dir)
    write_archive(rows, out)
    return spark.read.schema("value string, day date").text(out).select("day", F.col("value").alias("line"))


def party_report_from_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole chain: pages -> current posts -> a new store of all of them ->
    each party's daily volume and sentiment, replacing the report in ``out_dir``."""
    posts = merge_posts_by_id(_pages(spark, tables_dir)).withColumn("date", utc_date(F.col("date")))
    stop_words = load_stop_words(read_table(spark, tables_dir, "stop_words"))
    rows = enrich(posts, read_table(spark, tables_dir, "polarity_lexicon"), stop_words, key_col="id")
    out = out_dir or work_path(spark, "party_report")
    store = run_folder(spark, "page_store", f"{out}/store")
    replace_store(rows, store)
    report = party_sentiment_report(read_store(spark, store)).orderBy(F.asc_nulls_first("date"), "party")
    write_report(report, f"{out}/party-report")
    return read_report(spark, f"{out}/party-report", report.schema)
