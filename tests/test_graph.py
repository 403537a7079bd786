import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from hustings.plans import graph_jobs as J


def _posts(d):
    return duckdb.sql(f"""SELECT id, min({{'username': username, 'text': text, 'mentions': mentions,
        'hashtags': hashtags, 'urls': urls, 'geo': geo, 'lang': lang}}) AS rep
        FROM '{d}/collected_posts.parquet' GROUP BY id""").fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pagerank_solves_the_linear_system(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    nodes, w = set(), defaultdict(float)
    for _, rep in _posts(d):
        u = rep["username"].lower() if rep["username"] is not None else None
        if u is not None:
            nodes.add(u)
        for m in (rep["mentions"] or "").split(" "):
            v = m[1:].lower() if m.startswith("@") else m.lower()
            if v == "":
                continue
            nodes.add(v)
            if u is not None and u != v:
                w[(u, v)] += 1
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    out = defaultdict(float)
    for (u, v), x in w.items():
        out[u] += x
    m = np.zeros((n, n))
    for (u, v), x in w.items():
        m[idx[v], idx[u]] += x / out[u]
    dangling = np.array([1.0 if out.get(k, 0) == 0 else 0.0 for k in sorted(nodes)])
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = dict(map(tuple, J.mention_pagerank(spark, d).collect()))
    assert set(got) == set(idx)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k, i in idx.items():
        assert abs(got[k] - exact[i]) <= 1e-9 + 1e-7 * exact[i]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hashtag_components_match_union_find(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (tags,) in duckdb.sql(f"SELECT hashtags FROM '{d}/post_store.parquet'").fetchall():
        ts = [t for t in set((tags or "").split(" ")) if t != ""]
        for t in ts:
            parent.setdefault(t, t)
        for t in ts[1:]:
            a, b = find(ts[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for t in parent:
        groups[find(t)].append(t)
    expected = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r[0]: (r[1], r[2]) for r in J.hashtag_components(spark, d).collect()}
    assert got == expected


def test_author_communities_cover_every_account(spark, sf001):
    rows = J.author_communities(spark, sf001).collect()
    accounts = [r["account"] for r in rows]
    assert len(accounts) == len(set(accounts))
    sizes = defaultdict(int)
    for r in rows:
        sizes[r["community"]] += 1
    assert all(sizes[r["community"]] == r["size"] for r in rows)
    assert all(r["community"] in set(accounts) for r in rows)
