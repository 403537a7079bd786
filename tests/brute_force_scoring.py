"""Plain-Python statement of cleaning, stop words, lexicon scoring and party
labelling, used as a brute-force check of the Spark expressions."""

from __future__ import annotations

import re
from fractions import Fraction

import duckdb


def load_lexicon(tables_dir):
    rows = duckdb.sql(f"SELECT word, kind, polarity, factor FROM '{tables_dir}/polarity_lexicon.parquet'").fetchall()
    polar = {w: Fraction(repr(p)) for w, k, p, f in rows if k == "polar" and p is not None}
    inten = {w: Fraction(repr(f)) for w, k, p, f in rows if k == "intensifier" and f is not None}
    neg = {w for w, k, p, f in rows if k == "negator"}
    return polar, inten, neg


def load_stop_words(tables_dir):
    return {r[0] for r in duckdb.sql(f"SELECT word FROM '{tables_dir}/stop_words.parquet'").fetchall()}


def exact_mean(text, lex):
    if text is None:
        return None
    polar, inten, neg = lex
    toks = [t for t in text.split(" ") if t != ""]
    vals = []
    for i, t in enumerate(toks):
        if t not in polar:
            continue
        v = polar[t]
        p1 = toks[i - 1] if i >= 1 else None
        p2 = toks[i - 2] if i >= 2 else None
        if p1 in inten:
            v = max(Fraction(-1), min(Fraction(1), v * inten[p1]))
        if p1 in neg or (p1 in inten and p2 in neg):
            v = v * Fraction(-1, 2)
        vals.append(v)
    return sum(vals, Fraction(0)) / len(vals) if vals else Fraction(0)


def category(mean):
    if mean is None or mean == 0:
        return "neutral"
    return "positive" if mean > 0 else "negative"


def clean(text, stop):
    kept = re.sub(r"[^A-Za-z0-9\s]", "", text, flags=re.ASCII).lower().strip(" ")
    return " ".join(t for t in kept.split(" ") if t not in stop)


def party(tags):
    if tags is None:
        return "None"
    for needle, label in (("liberals", "L"), ("conservatives", "C"), ("ndp", "N")):
        if needle in tags:
            return label
    return "None"
