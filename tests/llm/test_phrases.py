"""Phrase mining against brute force. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from hustings.llm import phrases
from hustings.llm.count_transducer import CountTransducer, beginnings, united

SCHEMA = "doc_id long, lang string, text string, n long, phrase string, word string"


def brute_force(rows, longest, least, first):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        kept, good = [], {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in good.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in good.items()):
                continue
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:first], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["the", "The", "of", "é", "日本", "new", "york", "times", "x", "go", "|"]
    made = [" ".join(draw.choices(words, weights=range(11, 0, -1), k=draw.randint(0, 50))).replace(" x", draw.choice([", x", "\tx", "  x", "\nx"]))
            for _ in range(200)]
    fixed = ["in new york city today", "go go go go go go go", None, "", " ", "?!", "once upon a time there", "once upon a time there was"] * 9
    return [(draw.choice(["en", "fr", None, "und"]), t) for t in made + fixed]


@pytest.mark.parametrize("ranges", [1, 1 << 18])
@pytest.mark.parametrize("first", [15, 2000])
def test_mined_phrases(spark, rows, monkeypatch, ranges, first):
    monkeypatch.setattr(phrases, "RANGE_PLACES", ranges * 50)
    docs = spark.createDataFrame([(i, l, t, 5, "x", None) for i, (l, t) in enumerate(rows)], SCHEMA).repartition(3)
    got = phrases.mine_phrases(docs, least=6, first=first)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5, 6, first)


def test_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(1, None, None, 0, "", "")], SCHEMA)).count() == 0


def test_transducers():
    draw = random.Random(5)
    make = lambda: Counter(tuple(draw.choices("abc", k=draw.randint(1, 5))) for _ in range(200))
    parts = [make() for _ in range(3)]
    automata = [CountTransducer(sorted(p.items())) for p in parts]
    assert [list(t) for t in automata] == [sorted(p.items()) for p in parts]
    whole = sum(parts, Counter())
    assert list(united(automata)) == sorted(whole.items())
    sums = Counter()
    for phrase, n in whole.items():
        sums.update({phrase[:k]: n for k in range(2, len(phrase) + 1)})
    assert dict(beginnings(united(automata), 2, 5)) == {p: n for p, n in sums.items() if n >= 5}
    first, second = (sorted(p) for p in parts[:2])
    assert sorted(automata[0].compose(automata[1])) == [(i, second.index(p)) for i, p in enumerate(first) if p in parts[1]]
    assert len(automata[0].states) < len(first)
