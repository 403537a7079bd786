"""Rules that reject documents without running text, above all repetitive ones.

Repetition is measured exactly: a suffix array over the words of each text,
with the longest common prefix of neighbouring suffixes, finds every maximal
repeated passage. What such passages cover together, and the longest of them,
are limited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrow_text import pieces_at, slices, text_buffer

SPACES, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
NEWLINE = 10
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: A repeated passage counts from so many words; more than the percentage of
#: words in such passages, or one passage of more words, rejects a document.
PASSAGE_WORDS, MAX_COVERED_PERCENT, MAX_LONGEST = 10, 45, 200

#: Bytes of text measured at a time (one text at least): each takes some fifty times as much memory.
SLICE_BYTES = 1 << 20

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags between each text's offsets."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])


def longest_repeats(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each word position, how many words from there on stand elsewhere in
    the same text too.

    ``words`` are word numbers, ``texts`` the ascending number of each word's
    text. Suffixes are ordered by doubling the compared length; only those not
    yet told apart are sorted again. Passages may overlap themselves.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if not n:
        return longest
    first = texts.astype(np.int64) * (int(words.max()) + 1) + words
    order = np.argsort(first, kind="stable")
    keys, ranks, levels, width = first[order], np.full(2 * n, -1, np.int32 if n < 1 << 30 else np.int64), [], 1
    open_at = np.arange(n)  # positions in the order that are to be ranked
    ends = np.searchsorted(texts, texts, side="right")
    while len(open_at):
        new = np.append(True, (keys[1:] != keys[:-1]))
        heads = open_at[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
        ranks = ranks.copy()
        ranks[order[open_at]] = heads
        levels.append(ranks)
        alone = new & np.append(new[1:], True)
        open_at, heads = open_at[~alone], heads[~alone]
        at = order[open_at]
        after = np.where(at + width < ends[at], ranks[np.minimum(at + width, n)], -1)
        keys = heads * (n + 1) + after + 1
        inner = np.argsort(keys, kind="stable")
        order[open_at], keys = at[inner], keys[inner]
        width *= 2
    pairs = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    a, b = order[pairs], order[pairs + 1]
    common = np.zeros(len(pairs), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        same = (np.maximum(x, y) < ends[a]) & (levels[level][x] == levels[level][y])
        common += same.astype(np.int64) << level
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered(longest: np.ndarray, at_least: int, width: int | None = None) -> np.ndarray:
    """Words inside any repeated passage of ``at_least`` words (of its first
    ``width`` words, if given, at every place where one begins)."""
    begin = np.flatnonzero(longest >= at_least)
    edge = np.zeros(len(longest) + 1, np.int64)
    edge[begin] += 1
    np.subtract.at(edge, begin + (width or longest[begin]), 1)
    return np.cumsum(edge[:-1]) > 0


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The MEASURES of each text, null being empty."""
    data, offsets = text_buffer(texts)
    kinds = np.zeros(256, np.uint8)
    kinds[list(SPACES)], kinds[list(SYMBOLS)] = 1, 2
    kind = kinds[data]
    inside = kind != 1
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts_text = offsets[:-1][offsets[:-1] < len(data)]
    begins[starts_text] = inside[starts_text]
    word_at = np.append(0, np.cumsum(begins, dtype=np.int64))[offsets]  # first word of each text
    before = np.append(0, np.cumsum(inside, dtype=np.int64))
    numbers = pieces_at(data[inside], np.append(before[:-1][begins], before[-1])).dictionary_encode().indices.to_numpy()
    longest = longest_repeats(numbers, np.repeat(np.arange(len(texts)), np.diff(word_at)))

    # lines without their line feeds; a text's last line ends with the text
    feeds = data == NEWLINE
    cuts = np.sort(np.concatenate([np.flatnonzero(feeds) + 1, offsets]))
    kept = np.append(0, np.cumsum(~feeds))
    lines = pieces_at(data[~feeds], kept[cuts]).dictionary_encode().indices.to_numpy()
    owner = np.searchsorted(offsets, cuts[:-1], side="right") - 1
    full = (before[cuts[1:]] > before[cuts[:-1]])
    owner, lines = owner[full], lines[full].astype(np.int64)
    distinct = np.unique(owner * (int(lines.max(initial=0)) + 1) + lines) // (int(lines.max(initial=0)) + 1)
    repeated_lines = np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))

    characters = inside & ((data & 0xC0) != 0x80)
    tops = np.zeros(len(texts), np.int64)
    filled = np.flatnonzero(np.diff(word_at))
    if len(filled):
        tops[filled] = np.maximum.reduceat(longest, word_at[filled])
    return [np.diff(word_at), per_text(characters, offsets), per_text(kind == 2, offsets), repeated_lines,
            per_text(covered(longest, 3, 3), word_at), per_text(covered(longest, PASSAGE_WORDS), word_at), tops]


def text_measures(text: Column) -> Column:
    """All measures of each text as one struct; null is an empty text."""

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [measure(part) for part in slices(texts, SLICE_BYTES)]
            columns = map(np.concatenate, zip(*parts)) if parts else [[]] * len(MEASURES)
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)

    return measures(text)


def base_failed(m: Column) -> Column:
    """Whether a text is too short, or most of its words stand in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def repetitive(m: Column) -> Column:
    """Whether repeated passages cover too much of a text, or one is too long."""
    return (100 * m["n_covered_words"] > MAX_COVERED_PERCENT * m["n_words"]) | (m["longest_repeat"] > MAX_LONGEST)


def measure_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``docs``, repeated ones included.

    Returns ``doc_id``, the measures ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in three-word windows found twice or more),
    ``n_covered_words`` (words in repeated passages), ``longest_repeat`` (words
    of the longest), ``base_failed`` (too short, or most words in repeated
    windows) and ``kept``. Null texts are empty and rejected. Other columns are
    ignored.
    """
    m = F.col("m")
    return docs.select("doc_id", text_measures(F.col("text")).alias("m")).select(
        "doc_id", "m.*", base_failed(m).alias("base_failed"), (~base_failed(m) & ~repetitive(m)).alias("kept"))


def keep_running_text(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the rules keep. Each
    is judged by its own text, where it stands."""
    m = text_measures(F.col("text"))
    return docs.filter(~base_failed(m) & ~repetitive(m))
