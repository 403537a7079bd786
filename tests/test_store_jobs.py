import os

import pytest

from hustings.sources.store import read_report, read_store, write_report
from hustings.plans import store_jobs as J
from tests.oracle import assert_same, duck

CASES = [
    (J.relabel_store_party, J.RELABEL_STORE_PARTY_SQL),
    (J.dedupe_store_replays, J.DEDUPE_STORE_REPLAYS_SQL),
    (J.validate_store_rows, J.VALIDATE_STORE_ROWS_SQL),
    (J.daily_party_rollup_table, J.DAILY_PARTY_ROLLUP_SQL),
    (J.refresh_report_files, J.REFRESH_REPORT_FILES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), sql, d)


def test_dedupe_copies_sum_to_store_rows(spark, sf01):
    total = sum(r["copies"] for r in J.dedupe_store_replays(spark, sf01).collect())
    assert total == duck("SELECT count(*) FROM post_store", sf01)[1][0][0]


def _run(scratch):
    import glob
    runs = sorted(glob.glob(f"{scratch}/run-*"))
    return runs[-1]


def test_report_files_are_sorted_csv_with_header(spark, sf01, scratch):
    J.refresh_report_files(spark, sf01, scratch)
    import glob
    files = glob.glob(f"{scratch}/Tweet-Count-for-dash/run=*/*.csv")
    assert len(files) == 1
    with open(files[0]) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "date,party,count"
    dates = [ln.split(",")[0] for ln in lines[1:]]
    assert dates == sorted(dates)
    # a refresh replaces what readers find at the fixed place
    first = sorted(map(tuple, J.refresh_report_files(spark, sf01, scratch).collect()))
    assert first == sorted(map(tuple, J.refresh_report_files(spark, sf01, scratch).collect()))


def test_report_readers_get_the_newest_version_only(spark, scratch):
    for rows in ([("a", 1), ("b", 2)], [("c", 3)], []):
        write_report(spark.createDataFrame(rows, "tag string, n int"), scratch + "/report")
        assert list(map(tuple, read_report(spark, scratch + "/report", "tag string, n int").collect())) == rows


def test_dedupe_writes_a_store_without_copies(spark, sf01, scratch):
    J.dedupe_store_replays(spark, sf01, scratch)
    store = read_store(spark, _run(scratch) + "/store")
    assert store.columns == ["uuid", "date", "tweet", "hashtags", "sentiment", "sentiment_category", "party"]
    cols = ["date", "tweet", "hashtags", "sentiment", "sentiment_category", "party"]
    assert store.count() == store.select(*cols).distinct().count()


def test_quarantine_sends_valid_lines_to_the_store(spark, sf01, scratch):
    from hustings.plans.archive_jobs import quarantine_invalid_lines
    bad = quarantine_invalid_lines(spark, sf01, scratch).count()
    stored = spark.read.parquet(_run(scratch) + "/store").count()
    total = duck("SELECT count(*) FROM archive_lines", sf01)[1][0][0]
    assert bad + stored == total and stored > 0


def test_report_files_read_back_with_a_schema(spark, sf01, scratch):
    J.refresh_report_files(spark, sf01, scratch)
    avg = read_report(spark, scratch + "/Avg-Senti-for-dash", "date date, party string, average double")
    assert_same(avg, """SELECT date, party, avg(CAST(sentiment AS DOUBLE)) AS average FROM post_store
                        WHERE party IS DISTINCT FROM 'None' GROUP BY date, party""", sf01)


def test_batch_enrichment_keys_are_distinct_and_repeatable(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    first = J.enrich_archive_batch(spark, d, os.path.join(scratch, "a")).select("uuid", "tweet").collect()
    second = J.enrich_archive_batch(spark, d, os.path.join(scratch, "b")).select("uuid", "tweet").collect()
    assert len({r["uuid"] for r in first}) == len(first) > 0
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_relabelled_store_can_be_read_as_a_store(spark, sf01, scratch):
    changes = J.relabel_store_party(spark, sf01, scratch)
    store = read_store(spark, _run(scratch))
    assert sorted(map(tuple, store.select("uuid", "party").collect())) == sorted(map(tuple, changes.select("uuid", "party").collect()))
