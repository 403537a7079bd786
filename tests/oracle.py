"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(sql: str, tables_dir: str, time_zone: str = "America/Toronto"):
    """Run ``sql`` with the tables as views. A non-UTC session zone by default,
    so the checking SQL must not depend on the zone."""
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, sql: str, tables_dir: str, ordered: bool = False):
    cols, expected = duck(sql, tables_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of(df)
    expected = [tuple(norm(x) for x in r) for r in expected]
    if ordered:
        assert got == expected
    else:
        cg, ce = Counter(got), Counter(expected)
        missing = ce - cg
        extra = cg - ce
        assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    return got
