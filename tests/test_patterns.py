"""Change points, tag rules, cores, phrases and audiences against brute force.
Posts and series built here are made up."""

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hustings.operators import change_points, tag_rules
from hustings.operators.fixed_phrases import count_pairs, fixed_phrases, join_phrases
from hustings.plans import graph_jobs, post_analytics, store_reports
from hustings.schemas import STORE
from hustings.session import as_table
from tests import brute_force_scoring as B
from tests.oracle import duck, rows_of
from tests.test_plans import plan


def cheapest_runs(values, strictness):
    n = len(values)
    price = strictness * np.log(n) * np.mean(np.diff(values) ** 2) if n > 1 else 0
    found = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [values[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
            found.append((sum(((p - p.mean()) ** 2).sum() + price for p in parts), len(parts), [0, *cuts]))
    least = min(f[0] for f in found)
    return min(f[1:] for f in found if f[0] <= least + 1e-9)[1]


def test_best_cuts():
    draw = np.random.default_rng(1)
    for n in [1, 2, 3, 7, 9, 10] * 6:
        values = np.repeat(draw.normal(size=n), 3)[:n] + draw.choice([0, 0.3]) * draw.normal(size=n)
        for strictness in (0.5, 1.0):
            assert change_points.best_cuts(values, strictness) == cheapest_runs(values, strictness)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_points_cover_every_day(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = store_reports.sentiment_change_points(spark, d, 0.5).collect()
    _, days = duck("SELECT party, date, avg(sentiment::DOUBLE) FROM post_store WHERE party <> 'None' AND date IS NOT NULL "
                   "AND sentiment IS NOT NULL GROUP BY ALL ORDER BY ALL", d)
    before = {}
    for r in sorted(rows):
        mine = [v for p, date, v in days if p == r.party and r.start_date <= date <= r.end_date]
        assert len(mine) == r.days and r.average == pytest.approx(np.mean(mine))
        assert r.change == (pytest.approx(r.average - before[r.party]) if r.party in before else None)
        before[r.party] = r.average
    assert sum(r.days for r in rows) == len(days)


@pytest.mark.parametrize("support,confidence", [(0.05, 0.5), (0.13, 0.3), (0.0001, 0.9)])
def test_hashtag_rules(spark, support, confidence):
    draw = random.Random(2)
    posts = [" ".join(draw.choices(["#a", "#b", "#c", "#Ç", "", "#e", "#f"], weights=[5, 4, 3, 2, 1, 1, 1], k=draw.randint(0, 5))) for _ in range(100)]
    sets = [s for s in (frozenset(p.split(" ")) - {""} for p in posts) if s]
    counts = Counter(frozenset(c) for s in sets for k in range(1, len(s) + 1) for c in itertools.combinations(s, k))
    expected = []
    for s, n in counts.items():
        for b in s if len(s) > 1 and n >= support * len(sets) else ():
            share = n / counts[s - {b}]
            if share >= confidence:
                expected.append((" ".join(sorted(s - {b})), b, n, share, share / (counts[frozenset([b])] / len(sets))))
    store = spark.createDataFrame([(str(i), None, "", p, 0.0, "neutral", "L") for i, p in enumerate(posts)], STORE)
    got = sorted(map(tuple, tag_rules.hashtag_rules(store, support, confidence).collect()))
    assert [g[:3] for g in got] == [e[:3] for e in sorted(expected)] and expected
    assert np.allclose([g[3:] for g in got], [e[3:] for e in sorted(expected)])
    assert tag_rules.hashtag_rules(store.limit(0)).count() == 0


def brute_force_cores(links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    triangles = {a: sum(c in near[b] for b, c in itertools.combinations(near[a], 2)) for a in near}
    cores, left, k = {}, {a: set(n) for a, n in near.items()}, 0
    while left:
        low = [a for a, n in left.items() if len(n) <= k]
        for a in low:
            cores[a] = k
            for b in left.pop(a):
                if b in left:
                    left[b].discard(a)
        k += not low
    return sorted((a, len(near[a]), triangles[a], cores[a]) for a in near)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mention_cores(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    links = set()
    for author, mentions in duck("SELECT lower(username), lower(mentions) FROM collected_posts", d)[1]:
        for m in mentions.split(" "):
            if m.removeprefix("@") not in ("", author):
                links.add(tuple(sorted((author, m.removeprefix("@")))))
    assert sorted(map(tuple, graph_jobs.mention_cores(spark, d).collect())) == brute_force_cores(links)


def brute_force_phrases(texts, min_texts, min_score):
    lines = [re.sub(r"[^A-Za-z0-9\s]", "", t, flags=re.ASCII).lower().split() for t in set(texts)]
    out = []
    for number in (1, 2):
        pairs = Counter(p for line in lines for p in zip(line, line[1:]))
        within = Counter(p for line in lines for p in set(zip(line, line[1:])))
        left, right = Counter(), Counter()
        for (a, b), n in pairs.items():
            left[a] += n
            right[b] += n
        score = {(a, b): (n - left[a] * right[b] / pairs.total()) / n ** 0.5 for (a, b), n in pairs.items()}
        good = {p for p in pairs if within[p] >= min_texts and score[p] >= min_score}
        out += [(number, *p, pairs[p], within[p], float(f"{score[p]:.9g}")) for p in good]
        merged = []
        for line in lines:
            new, i = [], 0
            while i < len(line):
                joined = tuple(line[i:i + 2]) in good
                new.append(" ".join(line[i:i + 2]) if joined else line[i])
                i += 1 + joined
            merged.append(new)
        lines = merged
    return sorted(out)


def test_fixed_phrases(spark):
    draw = random.Random(4)
    parts = ["new", "york", "New York", "new york times!", "go go go", "é", "the", "of", "a", "x" * 3]
    texts = [" ".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(120)] * 2 + ["", "one"]
    got = fixed_phrases(spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string"), min_texts=3, min_score=1.5)
    expected = brute_force_phrases(texts, 3, 1.5)
    assert sorted(rows_of(got)) == expected and {e[0] for e in expected} == {1, 2}


def test_pairs_are_summed_before_they_are_shuffled(spark):
    texts = spark.createDataFrame([(1, ["go", "go", "go", "now"]), (2, ["go", "go"]), (3, ["go"]), (4, [])], "text_id long, units array<string>")
    counts = count_pairs(texts)
    assert plan(counts).count("Exchange") == 1
    assert sorted(map(tuple, counts.collect())) == [("go", "go", 3, 2), ("go", "now", 1, 1)]


def test_texts_are_not_shuffled_by_pair_to_find_a_few_phrases(spark):
    texts = spark.createDataFrame([(1, ["go", "go", "go", "now"]), (2, ["now", "go"]), (3, [])], "text_id long, units array<string>")
    phrases = as_table(spark.createDataFrame([("go", "go"), ("go", "now")], "left_part string, right_part string"), "phrases")
    joined = join_phrases(texts, phrases)
    assert "hashpartitioning(left_part" not in plan(joined)
    assert plan(joined).count("BroadcastExchange") == 1  # the phrases, but nothing that grows with the texts
    assert sorted(map(tuple, joined.collect())) == [(1, ["go go", "go now"]), (2, ["now", "go"]), (3, [])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audience_overlap(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = {r[:3]: r[3:] for r in duck(post_analytics.PARTY_AUDIENCES_SQL, d)[1]}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in post_analytics.party_audience_overlap(spark, d).collect()}
    assert got.keys() == exact.keys()
    for key, (either, both) in exact.items():
        assert all(abs(g - e) <= max(2, 0.05 * either) for g, e in zip(got[key], (either, both)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_voice_sentiment(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lexicon, stop = B.load_lexicon(d), B.load_stop_words(d)
    posts = duck("SELECT DISTINCT id, lower(username), (date AT TIME ZONE 'UTC')::DATE, date, text, lower(hashtags), hashtags "
                 "FROM collected_posts WHERE date IS NOT NULL", d)[1]
    groups = defaultdict(lambda: ([], defaultdict(list)))
    for _, account, day, _, text, tags, _ in posts:
        if B.party(tags) != "None":
            score = float(np.float32(float(B.exact_mean(B.clean(text, stop), lexicon))))
            plain, own = groups[day, B.party(tags)]
            plain.append(score)
            if not text.lower().startswith("rt @"):
                own[account].append(score)
    expected = {k: (len(p), np.mean(p), len(o), np.mean([np.mean(v) for v in o.values()]) if o else None) for k, (p, o) in groups.items()}
    got = {(r.date, r.party): tuple(r)[2:] for r in post_analytics.one_voice_sentiment(spark, d).collect()}
    assert got.keys() == expected.keys()
    for key, (posts, plain, accounts, average) in expected.items():
        assert got[key][0::2] == (posts, accounts) and got[key][1] == pytest.approx(plain)
        assert got[key][3] == (None if average is None else pytest.approx(average))
