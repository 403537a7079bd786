"""Licence notices in documents: which licences they name and what these permit."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that every scan counts, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notice phrases.
NOTICE_PHRASES = {
    "cc by nc": "cc-by-nc", "cc by nc nd": "cc-by-nc-nd", "cc by nc sa": "cc-by-nc-sa", "cc by nd": "cc-by-nd", "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by", "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd", "creative commons attribution sharealike": "cc-by-sa",
    "cc0": "cc0", "creative commons zero": "cc0", "public domain": "public-domain", "free and unencumbered software": "unlicense",
    "mit license": "mit", "permission is hereby granted free of charge": "mit", "isc license": "isc", "zlib license": "zlib",
    "bsd license": "bsd", "redistribution and use in source and binary forms": "bsd", "boost software license": "bsl",
    "apache license": "apache", "apache software license": "apache", "artistic license": "artistic", "open font license": "ofl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "common development and distribution license": "cddl",
    "european union public licence": "eupl", "open database license": "odbl", "gnu free documentation license": "gfdl",
    "lesser general public license": "lgpl", "affero general public license": "agpl", "proprietary and confidential": "proprietary",
}
TAG_PHRASE = "spdx license identifier"
TAG = re.compile(r"spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)", re.IGNORECASE)
TERM = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
#: SPDX identifiers of licences in common use, in lower case, and references to a project's own licence text.
IDENTIFIER = re.compile(r"""
    0bsd | bsd-[1-4]-clause | mit | mit-0 | isc | zlib | x11 | ncsa | unlicense | wtfpl | postgresql | python-2\.0 | psf-2\.0 | cc0-1\.0
    | apache-(1\.[01]|2\.0) | artistic-[12]\.0 | bsl-1\.0 | ofl-1\.[01] | mpl-(1\.[01]|2\.0) | epl-[12]\.0 | cddl-1\.[01] | eupl-1\.[0-2] | odbl-1\.0
    | (gpl-[1-3]\.0 | lgpl-(2\.[01]|3\.0) | agpl-[13]\.0 | gfdl-1\.[1-3]) (\+|-only|-or-later)?
    | cc-by(-nc)?(-nd|-sa)?-(1\.0|2\.[05]|3\.0|4\.0) | licenseref-[a-z0-9.-]+""", re.VERBOSE)
#: How freely a licence lets a text be reused, by the start of its label: the
#: longest start that fits holds.
PERMISSION = {
    "": 0.5, "0bsd": 1.0, "apache": 1.0, "bsd": 1.0, "bsl": 1.0, "cc0": 1.0, "isc": 1.0, "mit": 1.0, "ncsa": 1.0, "postgresql": 1.0, "psf": 1.0,
    "public-domain": 1.0, "python": 1.0, "unlicense": 1.0, "wtfpl": 1.0, "x11": 1.0, "zlib": 1.0,
    "artistic": 0.9, "cc-by": 0.9, "ofl": 0.9, "cddl": 0.7, "epl": 0.7, "lgpl": 0.7, "mpl": 0.7, "cc-by-sa": 0.6, "eupl": 0.6, "odbl": 0.6,
    "gpl": 0.5, "agpl": 0.4, "cc-by-nd": 0.3, "cc-by-nc": 0.2, "proprietary": 0.0, "reserved": 0.0,
}
BINDING = {"or": 1, "and": 2, "with": 3}
#: Every byte that is no letter, digit or part of a non-ASCII character is a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def permission(label: str) -> float:
    return PERMISSION[max((start for start in PERMISSION if label.startswith(start)), key=len)]


def evaluate(expression: str) -> tuple[list[str], float]:
    """Licences named by an expression such as ``MIT OR (GPL-2.0 WITH
    Classpath-exception-2.0 AND BSD-3-Clause)``, and what it permits.

    A choice permits what its freest licence does, a combination what its
    strictest does, and an exception adds a little. Names that are no licence
    get no label and permit nothing. Reading stops where the
    text no longer continues the expression, such as at the end of a comment;
    brackets left open close there.
    """
    labels: list[str] = []
    values: list[float] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": min(1.0, left + 0.1)}[operator])

    operand = True
    for term in (t.lower() for t in TERM.findall(expression)):
        if operand and term == "(":
            waiting.append(term)
        elif operand and term not in BINDING and term != ")":
            known = bool(IDENTIFIER.fullmatch(term))
            if known and waiting[-1:] != ["with"]:
                labels.append(term)
            values.append(permission(term) if known else 0.0)
            operand = False
        elif not operand and term == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply(waiting.pop())
            waiting.pop()
        elif not operand and term in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[term]:
                apply(waiting.pop())
            waiting.append(term)
            operand = True
        else:
            break
    operators = [w for w in waiting if w != "("]
    while operators and len(operators) >= len(values):
        operators.pop()  # nothing follows it
    while operators:
        apply(operators.pop())
    return labels, values[0] if values else 0.0


@lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    """Finds all phrases at once in text whose words stand between single blanks."""
    phrases = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICE_PHRASES, TAG_PHRASE]:
        phrases.add_word(f" {phrase} ", phrase)
    phrases.make_automaton()
    return phrases


def scan(text: str) -> dict:
    """Counts, labels and score of one whole text."""
    words = text.encode().translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, values = [], set(), set(), []
    tagged = False
    for end, phrase in automaton().iter(line):
        if phrase in BASE_PHRASES:
            places.append(end - len(phrase) - 1)
            base.add(BASE_PHRASES[phrase])
        elif phrase == TAG_PHRASE:
            tagged = True
        else:
            labels.add(NOTICE_PHRASES[phrase])
    if tagged:
        for expression in TAG.findall(text):
            named, value = evaluate(expression)
            labels.update(named)
            values += [value] * bool(named)
    values += [permission(label) for label in base | (labels if not values else set())]
    return {"n_words": len(words), "n_base": len(places),
            "first_word": line.count(" ", 0, min(places)) if places else None,
            "last_word": line.count(" ", 0, max(places)) if places else None,
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | labels)),
            "score": min(values, default=0.0)}


SCAN_TYPE = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                       ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every row of ``docs``, repeated ones included.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the base phrases),
    ``first_word`` and ``last_word`` (where the first and last of these begin;
    null without any), ``base_labels`` and ``labels`` (distinct, sorted,
    comma-joined) and ``score``: what the strictest notice permits, from 0 (no
    permission stated, or all rights reserved) to 1. Null texts are empty.
    Other columns are ignored.
    """

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([scan(t.as_py() or "") for t in texts], SCAN_TYPE)

    return docs.select("doc_id", notices("text").alias("s")).select("doc_id", "s.*")
