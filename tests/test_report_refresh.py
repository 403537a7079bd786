"""Reports refreshed from appends. Stores built here are made up."""

import os

import pytest
from pyspark.sql import functions as F

from hustings.plans import store_jobs as J
from hustings.schemas import STORE
from hustings.streaming import report_refresh as R
from tests.oracle import assert_same, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_full_reports_match_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert assert_same(J.dashboard_reports(spark, d), J.DASHBOARD_REPORTS_SQL, d)


def test_appends_equal_a_full_refresh(spark, sf01, scratch):
    store = spark.read.parquet(f"{sf01}/post_store.parquet")
    by_day = F.when(F.col("date") < "2019-10-01", 0).when(F.col("date") < "2019-10-21", 1).when(F.rand(3) < 0.5, 2).otherwise(3)
    parts = store.withColumn("part", by_day).persist()
    for part in (0, 3, 1, 2):
        rows = parts.filter(F.col("part") == part).drop("part")
        assert R.add_to_reports(rows, scratch)
        assert not R.add_to_reports(rows.orderBy("tweet"), scratch)  # the same append once more
    assert_same(R.current_reports(spark, scratch), J.DASHBOARD_REPORTS_SQL, sf01)


def test_old_files_are_not_read_again(spark, scratch):
    def append(name, rows):
        spark.createDataFrame(rows, STORE).coalesce(1).write.mode("append").parquet(scratch + "/store")
        R.follow_store(spark, scratch + "/store", scratch + "/reports", scratch + "/ck").awaitTermination()

    assert R.current_reports(spark, scratch + "/none").count() == 0
    append("a", [("u1", None, "x", "#gun #gun ", 0.5, "positive", "L"), ("u2", None, "", "", None, "neutral", "N")])
    for name in os.listdir(scratch + "/store"):
        if name.endswith(".parquet"):
            open(f"{scratch}/store/{name}", "w").close()  # unreadable from here on
    append("b", [("u3", None, None, "#gun", -1.0, "negative", "L"), ("u4", None, None, None, 1.0, "positive", "None")])
    got = {r[:3]: r[3] for r in rows_of(R.current_reports(spark, scratch + "/reports"))}
    assert got == {
        ("L-for-dash", None, "positive"): 1, ("L-for-dash", None, "negative"): 1, ("N-for-dash", None, "neutral"): 1,
        ("Tweet-Count-for-dash", None, "L"): 2, ("Tweet-Count-for-dash", None, "N"): 1,
        ("Avg-Senti-for-dash", None, "L"): -0.25, ("Avg-Senti-for-dash", None, "N"): None,
        ("issues-for-dash", None, "gun"): 2, ("hashtags_word_cloud", None, "#gun"): 3, ("hashtags_word_cloud", None, ""): 2}
