from collections import Counter

from hustings.functions.archive import HEADER
from hustings.operators.archive import distinct_records, split_glued
from hustings.plans import archive_jobs

SEP = "\x01"


def record(n, name="ann", quote=""):
    return SEP.join([name, "2019-10-01 10:00", "0", "1", f"text {n}", "", "", "#vote", f"{n}{quote}", f"https://x.test/{name}/status/{n}"])


def test_glued_records_are_taken_apart(spark):
    # lines made up for this test, with the damage that joined files show
    a, b, c = record(11), record(12, "bob", '"'), record(13, "")
    cut = record(14)[:30]
    lines = [a, a + "\n", a + b, a + b + c + "\r\n", a + cut, a + "left over", cut, HEADER, HEADER + "\n", " ", "", None,
             a.replace("/status/11", "/status/99"), a + SEP + "more", record("")]
    got = split_glued(spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "no int, value string"), keep=("no",))
    rests = {r["no"]: r["rest"] for r in got.collect() if r["rest"]}
    assert rests == {4: cut, 5: "left over", 6: cut, 12: lines[12], 13: SEP + "more", 14: lines[14]}
    found = Counter({tuple(r)[:-1]: r["copies"] for r in distinct_records(got).collect()})
    fields = lambda line: tuple(line.replace('"', "").split(SEP))
    assert found == Counter({fields(a): 7, fields(b): 2, fields(c): 1})


def test_lines_are_taken_apart_once_for_records_and_quarantine(spark, sf001, monkeypatch):
    plans, records = [], archive_jobs.A.distinct_records
    monkeypatch.setattr(archive_jobs.A, "distinct_records", lambda split: plans.append(
        split._jdf.queryExecution().analyzed().toString()) or records(split))
    assert archive_jobs.repair_archive(spark, sf001).count() > 0
    assert "transform(" not in plans[0]
