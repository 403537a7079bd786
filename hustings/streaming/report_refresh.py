"""Dashboard reports kept current from the posts appended to the store.

The reports are stored as sums that can be added to. A refresh counts only the
new rows, adds their sums to the stored ones, and writes a new version. A log
beside the sums names the version to read and the appends that it holds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hustings.functions.party import ISSUES, PARTIES, UNLABELLED, matching_issues
from hustings.functions.text import split_tags
from hustings.schemas import STORE
from hustings.session import run_id

SUMS = "report string, period string, item string, total double, n bigint"
LOG = "version bigint, append string, folder string"


def report_sums(store: DataFrame) -> DataFrame:
    """``report, period, item, total, n`` for all dashboard reports in one scan.

    ``n`` counts the rows behind a figure; ``total`` is their number too, or
    their summed sentiment. Every task adds up its own rows first, so a busy day
    or a tag that every post carries costs no more than others.
    """
    def figure(report: str | Column, period: Column, item: Column, total: Column = F.lit(1.0), n: Column = F.lit(1)) -> Column:
        report = F.lit(report) if isinstance(report, str) else report
        return F.struct(report.alias("report"), period.alias("period"), item.alias("item"), total.alias("total"), n.cast("long").alias("n"))

    party, day = F.col("party"), F.date_format("date", "yyyy-MM-dd")
    score, none = F.col("sentiment").cast("double"), F.lit(None).cast("string")
    labelled = ~party.eqNullSafe(F.lit(UNLABELLED))
    figures = F.concat(
        F.when(party.isin(*PARTIES), F.array(figure(F.concat(party, F.lit("-for-dash")), day, F.col("sentiment_category")))).otherwise(F.array()),
        F.when(labelled, F.array(
            figure("Tweet-Count-for-dash", day, party),
            figure("Avg-Senti-for-dash", day, party, F.coalesce(score, F.lit(0.0)), score.isNotNull().cast("int")))).otherwise(F.array()),
        F.when(labelled, F.transform(matching_issues(F.col("hashtags"), ISSUES), lambda issue: figure(
            "issues-for-dash", F.date_format("date", "yyyy-MM"), issue))).otherwise(F.array()),
        F.transform(F.coalesce(split_tags(F.col("hashtags")), F.array()), lambda tag: figure("hashtags_word_cloud", none, tag)))
    return added_up(store.select(F.explode(figures).alias("f")).select("f.*"))


def added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy("report", "period", "item").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def reports_from(sums: DataFrame) -> DataFrame:
    """``report, period, item, value``: counts, or means (null where nothing was scored)."""
    mean = F.col("total") / F.when(F.col("n") > 0, F.col("n"))
    return sums.select("report", "period", "item", F.when(F.col("report") == "Avg-Senti-for-dash", mean).otherwise(F.col("total")).alias("value"))


def rows_digest(rows: DataFrame) -> str:
    """A name for a set of store rows, the same in whatever order they come."""
    hashed = F.xxhash64("uuid").cast("decimal(38,0)")
    return "-".join(map(str, rows.agg(F.count("*"), F.sum(hashed), F.sum(F.xxhash64(F.lit(1), "uuid").cast("decimal(38,0)"))).first()))


def _log(spark: SparkSession, reports_dir: str) -> DataFrame:
    try:
        return spark.read.schema(LOG).parquet(f"{reports_dir}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)  # nothing was refreshed yet


def add_to_reports(new_rows: DataFrame, reports_dir: str) -> bool:
    """Add appended store rows to the reports kept in ``reports_dir``.

    An append is known by its rows: delivered again, whole, it changes nothing,
    and the result is False. The new version counts once it stands in the
    log, so a refresh that fails half-way can simply be repeated. One refresh
    may run at a time.
    """
    spark = new_rows.sparkSession
    append = rows_digest(new_rows)
    log = _log(spark, reports_dir)
    version, folder, known = log.agg(F.max("version"), F.max_by("folder", "version"), F.count_if(F.col("append") == append)).first()
    if known:
        return False
    sums = report_sums(new_rows)
    if folder:
        sums = added_up(spark.read.schema(SUMS).parquet(f"{reports_dir}/{folder}").union(sums))
    folder = run_id()
    sums.write.parquet(f"{reports_dir}/{folder}")
    spark.createDataFrame([((version or 0) + 1, append, folder)], LOG).coalesce(1).write.mode("append").parquet(f"{reports_dir}/log")
    return True


def current_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """The reports over all appends so far."""
    folder = _log(spark, reports_dir).agg(F.max_by("folder", "version")).first()[0]
    sums = spark.read.schema(SUMS).parquet(f"{reports_dir}/{folder}") if folder else spark.createDataFrame([], SUMS)
    return reports_from(sums)


def follow_store(spark: SparkSession, store_path: str, reports_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the store's new files to the reports; files read before stay closed."""
    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        add_to_reports(batch, reports_dir)
        batch.unpersist()

    files = spark.readStream.schema(STORE).parquet(store_path)
    return (files.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(refresh).start())
