"""Rules checked on small made-up rows, odd cases included."""

import datetime as dt

from pyspark.sql import functions as F

from hustings.functions.party import label_party, matching_issues
from hustings.operators.archive import csv_records, defect_report, parse_records

S = "\x01"
HEADER = "username;date;retweets;favorites;text;geo;mentions;hashtags;id;permalink"


def _lines(spark, values):
    return spark.createDataFrame([(i, "f.txt", i, v) for i, v in enumerate(values)],
                                 "msg_offset bigint, source_file string, line_no bigint, value string")


def test_parsing_odd_archive_lines(spark):
    # Made-up archive lines for the test.
    full = S.join(["ana", "2019-08-30 09:00", "3", "7", '"Quoted; text', "", "", "", '1"', "https://x.example/1"])
    values = [HEADER + "\n", full + "\n", S.join(["bo", "2019-02-30 10:00", "1", "2", "t", "g"]),
              full + S + "extra" + S + "more", "", "   ", None, S.join(["cy", "2019-10-21", "0", "0", "x", "", "", "#A"])]
    rows = parse_records(_lines(spark, values), keep=("msg_offset",)).orderBy("msg_offset").collect()
    assert rows[0]["username"] == HEADER and rows[0]["text"] is None
    assert rows[1]["text"] == '"Quoted; text' and rows[1]["hashtags"] == "" and rows[1]["id"] == "1"
    assert rows[1]["permalink"] == "https://x.example/1" and rows[1]["date"] == dt.date(2019, 8, 30)
    assert rows[2]["date"] is None and rows[2]["hashtags"] is None
    assert rows[3]["permalink"] == "https://x.example/1"
    assert rows[7]["date"] == dt.date(2019, 10, 21) and rows[7]["id"] is None
    csv = {r["msg_offset"]: r for r in csv_records(_lines(spark, values), keep=("msg_offset",)).collect()}
    assert set(csv) == {1, 2, 3, 7}
    assert csv[1]["hashtags"] is None and csv[1]["geo"] is None and csv[1]["text"] == '"Quoted; text'
    kinds = dict(map(tuple, defect_report(_lines(spark, values)).collect()))
    assert kinds == {"header": 1, "blank": 2, "short": 2, "long": 1, "bad_date": 1, "stray_quote": 2,
                     "line_break": 2, "replayed": 0}


def test_party_and_issue_rules(spark):
    df = spark.createDataFrame([("#liberals #ndp",), ("#grandparents",), ("#liberal #cpc",), (None,),
                                ("#begun #climatechange",)], "h string")
    got = [(r[0], r[1]) for r in df.select(label_party(F.col("h")), F.array_sort(matching_issues(F.col("h")))).collect()]
    assert got == [("L", []), ("N", []), ("None", []), ("None", []), ("None", ["climate", "gun"])]


POSTS = ("id string, username string, date timestamp, retweets bigint, favorites bigint, text string, "
         "lang string")


def _posts(spark):
    # Made-up posts for the test.
    ts = lambda s: dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)
    return spark.createDataFrame([
        ("1", "Ana", ts("2019-10-20 00:00:00"), 1, 2, "Great #VoteWatch debate", "en"),
        ("2", "ana", ts("2019-10-21 23:59:59"), 5, None, "debates are long", "en"),
        ("3", "Bo", None, None, None, "debate_night votewatch", None),
        ("10", "Cy", ts("2019-10-22 00:00:00"), 0, 0, "VOTEWATCH DEBATE", "fr"),
        ("10", "Cy", ts("2019-10-22 00:00:00"), 0, 0, "VOTEWATCH DEBATE", "fr"),
    ], POSTS)
