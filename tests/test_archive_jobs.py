import os

import pytest

from hustings.plans import archive_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.parse_archive_lines, J.PARSE_ARCHIVE_LINES_SQL),
    (J.read_archive_csv, J.READ_ARCHIVE_CSV_SQL),
    (J.quarantine_invalid_lines, J.QUARANTINE_INVALID_LINES_SQL),
    (J.archive_defect_report, J.ARCHIVE_DEFECT_REPORT_SQL),
    (J.late_arrival_report, J.LATE_ARRIVAL_REPORT_SQL),
    (J.merge_archive_files, J.MERGE_ARCHIVE_FILES_SQL),
    (J.replay_archive_to_topic, J.REPLAY_ARCHIVE_TO_TOPIC_SQL),
    (J.export_daily_archives, J.EXPORT_DAILY_ARCHIVES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), sql, d)
