"""Document operators against brute force. All texts are made up."""

import hashlib
import itertools
import pathlib
import random
import re

import numpy as np
import pytest

from hustings.llm import (decontamination, golay, hilbert_shards, license_scan, line_dedup, quality_cotraining, quality_rules, simhash)
from hustings.session import checkpoint_root

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, shard string, kept string"


def documents(spark, rows):
    """A documents table with columns whose names results use too."""
    return spark.createDataFrame([(i, t, f"s{len(t or '') % 3}", None, len(t or ""), "x", None) for i, t in rows], SCHEMA)


def plain(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_golay_keys_meet_within_two_bits():
    words = np.random.default_rng(1).integers(0, 1 << 23, 500)
    keys = lambda w: set(golay.fuzzy_keys(np.array([w]))[1].tolist())
    for word in words:
        a, b = random.sample(range(23), 2)
        assert keys(word) & keys(word ^ (1 << a)) and keys(word) & keys(word ^ (1 << a) ^ (1 << b))


def test_near_duplicate_groups(spark):
    draw = random.Random(2)
    base = [draw.choices("abcdefghijklmnop", k=120) for _ in range(30)]
    rows = [(i, " ".join(w if draw.random() > 0.004 else "z" for w in base[i % 30])) for i in range(400)] + [(900, None), (901, ""), (902, "a b")]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(documents(spark, rows)).collect()}
    group = {i: i for i in got}
    for a, b in itertools.combinations(sorted(got), 2):
        if (got[a][0] ^ got[b][0]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {i: c for i, (_, c) in got.items()} == group and got[900] == (0, 900) and got[901] == (0, 900)
    assert {r.doc_id for r in simhash.drop_near_duplicates(documents(spark, rows)).collect()} == set(group.values())


def test_contamination(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(6)]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([3, 9, 10, 14, 25])))) for i in range(10)] + [(90, None), (None, "É W1 w2")]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(120)] + [(300, None), (300, "x é w1 w2"), (None, items[3][1])]
    windows = {}
    for item, text in items:
        w = plain(text)
        for at in range(len(w) - min(len(w), 10) + 1 if w else 0):
            windows.setdefault(tuple(w[at:at + 10]), set()).add("" if item is None else str(item))
    expected = []
    for doc, text in rows:
        w, hit, found = plain(text), set(), set()
        for n in set(map(len, windows)):
            for at in range(len(w) - n + 1):
                if tuple(w[at:at + n]) in windows:
                    found |= windows[tuple(w[at:at + n])]
                    hit |= set(range(at, at + n))
        expected.append((doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    found = decontamination.find_contamination(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_quality_measures(spark):
    draw = random.Random(3)
    rows = list(enumerate([None, "", " \n", *("".join(draw.choices(["a", "b", "é", "|", " ", " ", "\n", "x y z\n"], k=draw.randint(0, 70))) for _ in range(200))]))
    for row in quality_rules.measure_quality(documents(spark, rows)).collect():
        text = rows[row.doc_id][1] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        longest = [max((next(k for k in range(len(w) + 1) if max(i, j) + k >= len(w) or w[i + k] != w[j + k])
                        for j in range(len(w)) if j != i), default=0) for i in range(len(w))]
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        cover = lambda least, width: len({p for i, n in enumerate(longest) if n >= least for p in range(i, i + (width or n))})
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.n_covered_words, row.longest_repeat) == (
            len(w), len("".join(w)), text.count("|"), len(lines) - len(set(lines)), cover(3, 3), cover(10, None), max(longest, default=0))
        assert row.base_failed == (len(w) < 50 or 100 * row.n_repeat_words > 50 * len(w))


def test_repeated_lines(spark):
    draw = random.Random(4)
    line = lambda: draw.choice(["", " ", "x", " ".join(draw.choices("abc", k=draw.randint(3, 9)))])
    rows = [(i, "\n".join(line() for _ in range(draw.randint(0, 7)))) for i in range(80)] + [(200, None)]

    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, rows), 4).collect()} == without_close_lines(rows, 4)


def test_edits_of_repeated_lines_grow_with_length(spark):
    draw = random.Random(8)
    base = [[f"w{draw.randrange(500)}" for _ in range(n)] for n in (19, 20, 29, 35, 60, 100, 101)]

    def edited():
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, len(words) // 10 + 1)):
            at = draw.randrange(len(words))
            words[at:at + draw.randint(0, 1)] = draw.choice([["new"], [], ["x"]])
        return " ".join(words)

    rows = [(i, "\n".join(edited() for _ in range(3))) for i in range(60)]
    changed = " ".join(["p", "q", *(f"v{i}" for i in range(98))])
    rows += [(100, " ".join(f"v{i}" for i in range(-2, 98))), (101, changed)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == without_close_lines(rows, 10) and got[101] == ""


def test_lines_that_only_quote_the_same_passage_are_not_compared(spark):
    quoted = " ".join(f"q{i}" for i in range(12))
    texts = [f"{quoted} " + " ".join(f"w{n}x{i}" for i in range(18)) for n in range(200)]
    texts.append(texts[7].replace("w7x3 ", "other "))
    lines = spark.createDataFrame(list(enumerate(texts)), "line long, text string")
    distinct = lines.selectExpr("line", "struct(line as doc_id, line as doc, 0 as no) as place", "30 as size")
    holders = line_dedup.sharing_lines(lines, distinct, 10)
    assert [tuple(r) for r in line_dedup.possible_pairs(holders, holders, 10).collect()] == [(200, 7)]


def test_repeated_lines_leave_only_their_result(spark):
    folder = pathlib.Path(checkpoint_root(spark).removeprefix("file:")) / "hustings"
    tables = lambda: {str(path.relative_to(folder)) for path in folder.glob("*/run-*")}
    before = tables()
    line = " ".join(f"w{i}" for i in range(30))
    shortened = line_dedup.drop_repeated_lines(documents(spark, [(1, line), (2, line.replace("w7 ", "x ")), (3, "other")]))
    assert {r.doc_id: r.text for r in shortened.collect()} == {1: line, 2: "", 3: "other"}
    assert [name.split("/")[0] for name in tables() - before] == ["removed_lines"]


def without_close_lines(rows, min_words):
    def close(a, b):
        a, b = a.split(" "), b.split(" ")
        costs = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, costs[0] = costs[0], i
            for j, y in enumerate(b, 1):
                before, costs[j] = costs[j], min(costs[j] + 1, costs[j - 1] + 1, before + (x != y))
        return costs[-1] <= min(len(a), len(b)) // min_words

    seen, expected = [], {}
    for doc, text in rows:
        kept = []
        for part in (text or "").split("\n"):
            if not part.strip() or not any(close(part, s) for s in seen):
                kept.append(part)
            seen += [part] * bool(part.strip())
        expected[doc] = None if text is None else "\n".join(kept)
    return expected


def test_filters_judge_documents_with_null_and_repeated_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[5])]
    left = lambda result: sorted(((r.doc_id, r.text) for r in result.collect()), key=str)
    expected = lambda kept: sorted(kept, key=str)
    assert left(simhash.drop_near_duplicates(documents(spark, rows + [(9, texts[0]), (7, texts[3])]))) == expected(rows[1:] + [(9, texts[0])])
    bench = spark.createDataFrame([(1, texts[0]), (2, texts[3])], "item_id long, text string")
    assert left(decontamination.drop_contaminated(documents(spark, rows), bench)) == expected(rows[1:3] + rows[4:])
    assert left(quality_rules.keep_running_text(documents(spark, rows + [(None, "a"), (7, "b"), (7, None)]))) == expected(rows)


@pytest.mark.parametrize("axes, bits", [(2, 3), (3, 3), (4, 2)])
def test_hilbert_curve_visits_neighbours(axes, bits):
    path = sorted(itertools.product(range(1 << bits), repeat=axes), key=lambda p: hilbert_shards.hilbert_index(p, bits))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(path, path[1:]))


def test_shards(spark, scratch):
    rows = [(i % 90, "t" * (i % 17)) for i in range(103)] + [(None, None)]
    written = hilbert_shards.write_shards(documents(spark, rows), f"{scratch}/shards", 7).collect()
    slots = {}
    for row in written:
        slots.setdefault(row.shard, []).append(row.slot)
    assert sorted((r.doc_id or -1, r.text or "") for r in written) == sorted((i or -1, t or "") for i, t in rows)
    assert sorted(map(len, slots.values())) == [14] * 1 + [15] * 6 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_keep_any_column_and_compare_whole_texts(spark, scratch):
    rows = [(i, f"t{i}", f"https://host{i % 8}.example/", i % 5, i, -i, "p", 2 * i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, total int, rank int, before int, part string, _at int")
    written = hilbert_shards.write_shards(docs, f"{scratch}/named", 8, ("source",), 3)
    assert sorted(tuple(r)[:8] for r in written.select(*docs.columns).collect()) == rows
    sources = {}
    for row in written.collect():
        sources.setdefault(row.shard, set()).add(row.source)
    assert len(sources) == 8 and all(len(s) <= 2 for s in sources.values())


def test_license_expressions():
    assert license_scan.evaluate("MIT OR GPL-2.0-only WITH x AND Apache-2.0 */ end") == (["mit", "gpl-2.0-only", "apache-2.0"], 1.0)
    assert license_scan.evaluate("(MIT OR GPL-3.0) AND CC-BY-NC-4.0") == (["mit", "gpl-3.0", "cc-by-nc-4.0"], 0.2)
    assert license_scan.evaluate("AND )") == license_scan.evaluate("see the LICENSE file") == ([], 0.0)
    assert license_scan.evaluate("Unheard-1.0 OR LGPL-2.1+") == (["lgpl-2.1+"], 0.7)


def test_license_scan(spark):
    rows = [(1, None), (2, "All rights\nreserved. CC BY CC-BY-NC"), (3, "// SPDX-License-Identifier: MIT\ncode")]
    got = {r.doc_id: tuple(r)[1:] for r in license_scan.scan_licenses(documents(spark, rows)).collect()}
    assert got == {1: (0, 0, None, None, "", "", 0.0), 2: (8, 3, 0, 5, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 0.0),
                   3: (5, 0, None, None, "", "mit", 1.0)}


def test_license_places(spark):
    draw = random.Random(10)
    parts = ["CC", "by", "cc by", "general", "public", "license", "all rights", "reserved", "x", "É", "mit"]
    rows = [(i, "".join(draw.choice(parts) + draw.choice([" ", "\n", "-", ". "]) for _ in range(draw.randint(0, 40)))) for i in range(300)]
    rows += [(300, "SPDX-License-Identifier:\nisc hello"), (301, "SPDX-License-Identifier: see the file")]
    base = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for row in license_scan.scan_licenses(documents(spark, rows)).collect():
        w = plain(rows[row.doc_id][1])
        at = sorted((i, label) for phrase, label in base.items() for i in range(len(w)) if tuple(w[i:i + len(phrase)]) == phrase)
        own = {"mit"} if ("mit", "license") in zip(w, w[1:]) else set()
        found = {label for _, label in at}
        assert tuple(row)[1:7] == (len(w), len(at), at[0][0] if at else None, at[-1][0] if at else None,
                                   ",".join(sorted(found)), ",".join(sorted(found | own)))


def test_quality_scores_on_held_out_documents(spark):
    draw = random.Random(6)
    good, bad = [f"g{i}" for i in range(60)], [f"b{i}" for i in range(60)]
    rows = [(i, " ".join(draw.choices((good if i % 3 else bad) + ["the"] * 40, k=30))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, label int")
    docs = documents(spark, rows)
    featured = quality_cotraining.with_features(docs, quality_cotraining.learn_features(docs, labels)).persist()
    scored = quality_cotraining.train(featured, labels, rounds=1).score(featured).collect()
    right = [r.kept == (r.doc_id % 3 > 0) for r in scored if r.doc_id >= 300]
    assert len(right) == 300 and sum(right) > 285
    with pytest.raises(ValueError):
        quality_cotraining.train(featured, labels.filter("label = 1"))


def test_rare_toxic_documents_are_found(spark):
    draw = random.Random(9)
    # made-up words stand for toxic ones: one in a document, of which one in twelve has any
    words = lambda i: draw.choices([f"g{n}" for n in range(80)], k=40) + [f"bad{draw.randrange(12)}"] * (i % 12 == 0)
    docs = documents(spark, [(i, " ".join(words(i))) for i in range(1800)])
    labels = spark.createDataFrame([(i, int(i % 12 > 0)) for i in range(1200)], "doc_id long, clean int")
    featured = quality_cotraining.with_features(docs, quality_cotraining.learn_features(docs, labels)).persist()
    clean = quality_cotraining.train(featured, labels.selectExpr("doc_id", "clean label"), rounds=1, tuned=True)
    scored = [r for r in quality_cotraining.score_both(featured, clean, clean).collect() if r.doc_id >= 1200]
    toxic = [r.kept for r in scored if r.doc_id % 12 == 0]
    assert len(toxic) == 50 and sum(toxic) <= 5 and sum(r.kept for r in scored) > 500


def test_empty_tables(spark, scratch):
    none = documents(spark, [(1, "a")]).filter("doc_id = 2")
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (simhash.near_duplicate_groups(none), decontamination.find_contamination(none, bench), quality_rules.measure_quality(none),
                   line_dedup.drop_repeated_lines(none), license_scan.scan_licenses(none), hilbert_shards.write_shards(none, f"{scratch}/s", 4)):
        assert result.count() == 0
