"""Vector searches against brute force. All vectors are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from hustings.llm import vectors
from hustings.llm.hard_negatives import mine_hard_negatives
from hustings.llm.top_inner_products import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, label int, score long, block int, vector string, length double"


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0.05 * (i % 3), 0.2) * draw.choice([1, 1, 3]) for _ in range(20)], i % 3) for i in range(400)]
    rows += [(i, rows[i % 7][1], 0) for i in range(400, 600)]  # copies
    rows += [(700, None, 1), (701, [1.0, None], 1), (702, [1.0, math.nan], 1), (703, [math.inf], 1), (704, [1e30], 1),
             (710, [2.0, 1.0], None), (720, [3.0, 0.5], 2), (730, [], 0), (None, [9.0], 0)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, v, l, 7, 8, "x", 0.5) for i, v, l in rows], SCHEMA).repartition(3)


def whole(rows, scale):
    import numpy as np
    out = []
    for i, v, label in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v):
            out.append((i, [math.floor(scale * float(np.float32(x))) for x in v], label))
    return out


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("block", [64, vectors.BLOCK])
def test_top_inner_products(spark, made_up, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    got = top_inner_products(frame(spark, made_up), F.col("vec_id") % 10 == 0, k=10).collect()
    rows, expected = whole(made_up, 1024), []
    for q, v, _ in rows:
        if q % 10 == 0:
            best = sorted((-dot(v, w), i) for i, w, _ in rows if i != q)[:10]
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


@pytest.mark.parametrize("block", [64, vectors.BLOCK])
def test_hard_negatives(spark, made_up, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    got = mine_hard_negatives(frame(spark, made_up), F.col("vec_id") % 10 == 0).collect()
    rows, expected = [r for r in whole(made_up, 256) if r[2] is not None], []
    for a, v, label in rows:
        if a % 10 == 0:
            scored = sorted((-dot(v, w), i, other) for i, w, other in rows if i != a)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                hard = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
                expected += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    assert sorted(map(tuple, got)) == sorted(expected) and len(expected) > 100


def test_few_and_no_vectors(spark):
    none = frame(spark, [])
    assert top_inner_products(none, F.lit(True)).count() == 0 and mine_hard_negatives(none, F.lit(True)).count() == 0
    two = frame(spark, [(1, [1.0], 0), (1, [1.0], 0), (2, [2.0], 1), (2, [2.0], 1)])
    assert [tuple(r) for r in top_inner_products(two, F.col("vec_id") == 1, scale=1).collect()] == [(1, 1, 2, 2), (1, 2, 2, 2)]
    assert mine_hard_negatives(two, F.lit(True)).count() == 0
