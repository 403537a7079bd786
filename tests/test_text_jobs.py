import os
import re

import duckdb
import pytest


def _shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) >= 3 else None


def test_near_duplicates_spreads_copy_groups_exactly(spark):
    from hustings.operators.similarity import near_duplicates
    # made-up posts: a large copy group, a smaller group one word away, odd rows
    base = "vote early on polling day and bring a friend along to the booth tomorrow morning"
    near = base.replace("tomorrow", "today")
    rows = [(str(100 + i), base) for i in range(11)] + [(str(7 + i), near.upper()) for i in range(3)]
    rows += [("5", "totally different words about the weather here"), ("6", "too short"), ("9", None),
             ("50", base + " please")]
    posts = spark.createDataFrame(rows, "id string, text string")
    sets = {i: _shingles(t) for i, t in rows if t is not None and _shingles(t)}
    ids = sorted(sets, key=int)
    expected = {}
    for x in range(len(ids)):
        for y in range(x + 1, len(ids)):
            a, b = sets[ids[x]], sets[ids[y]]
            sim = len(a & b) / len(a | b)
            if sim >= 0.8:
                expected[(ids[x], ids[y])] = sim
    for block in (1, 2, 3, 2048):
        got = near_duplicates(posts, 0.8, pair_block=block).collect()
        pairs = {(r["id_a"], r["id_b"]): r["similarity"] for r in got}
        assert len(pairs) == len(got), "each pair once"
        assert pairs.keys() == expected.keys()
        assert all(abs(pairs[k] - expected[k]) < 1e-12 for k in expected)
