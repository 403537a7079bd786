"""Phrases whose words stand together more often than chance would have it.

Each part of the corpus counts its phrases in a small automaton
(:mod:`count_transducer`). Automata of the same range of beginnings are united,
and the count of a phrase is the sum over all that begins with it. The counts
of a phrase's two parts are looked up by composing an automaton of the parts
asked for with one of the counted phrases.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.arrow_text import pieces_at, slices, text_buffer
from hustings.llm.count_transducer import CountTransducer, beginnings, united
from hustings.llm.storage import stored

#: What a byte is: part of a word, a blank between words, or the end of a piece.
WORD, BLANK, BREAK = 0, 1, 2
KINDS = np.full(256, WORD, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Places of frequent pairs that one range of beginnings holds on average.
RANGE_PLACES = 1 << 18

#: Most bits of the filter of frequent pairs: 32 MB.
MAX_FILTER_BITS = 1 << 28


#: Bytes of text that a task splits into words at a time (one text at least).
SLICE_BYTES = 1 << 21


class Words:
    """The words of some texts of one language: ``codes`` into ``vocabulary``,
    ``joined`` where the next word follows in the same piece, and a hash of
    each word ``with`` the next one."""

    def __init__(self, texts: pa.Array, language: str):
        data, _ = text_buffer(pc.binary_join_element_wise(texts, "", "\n"))  # a text's end ends its last piece
        kinds = KINDS[data]
        word = np.concatenate([[False], kinds == WORD, [False]])
        starts, ends = np.flatnonzero(word[1:] & ~word[:-1]), np.flatnonzero(~word[1:] & word[:-1])
        coded = pieces_at(LOWER[data[kinds == WORD]], np.append(0, np.cumsum(ends - starts))).dictionary_encode()
        self.codes, self.vocabulary = coded.indices.to_numpy(), coded.dictionary
        piece = np.cumsum(kinds == BREAK, dtype=np.int32)[starts]
        self.joined = piece[1:] == piece[:-1]
        seed = xxhash.xxh32_intdigest(language)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.vocabulary.to_pylist()), "<u8", len(self.vocabulary))
        following = hashes * np.uint64(0x9E3779B97F4A7C15)
        self.pairs = hashes[self.codes[:-1]] ^ (following[self.codes[1:]] >> np.uint64(7))


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        languages, texts = batch.column(0), batch.column(1)
        for language in pc.unique(languages).to_pylist():
            for part in slices(texts.filter(pc.equal(languages, language)), SLICE_BYTES):
                words = Words(part, language)
                if len(words.codes):
                    yield language, words


COUNTS = "lang string, word string, pair long, n long"


def count_words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each word, of each pair by its hash, and of all words (neither given)."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("pair", pa.int64()), ("n", pa.int64())])
    for language, words in by_language(batches):
        pairs, n_pairs = np.unique(words.pairs[words.joined], return_counts=True)
        n_words = np.bincount(words.codes, minlength=len(words.vocabulary))
        none = lambda n, kind: pa.nulls(n, kind)
        for word, pair, n in [(none(1, pa.string()), none(1, pa.int64()), [len(words.codes)]),
                              (words.vocabulary.cast(pa.string()), none(len(n_words), pa.int64()), n_words),
                              (none(len(pairs), pa.string()), pa.array(pairs.view("<i8")), n_pairs)]:
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(n)), word, pair, pa.array(n, pa.int64())], schema=schema)


def pair_filter(pairs: DataFrame, n: int) -> Broadcast:
    """A bit for each of at least 16 times as many hash values as there are
    ``pairs``, but at most 32 MB: set if a pair has the value. With very many
    pairs it lets more through that the later count drops."""
    bits = min(MAX_FILTER_BITS, max(1 << 20, 1 << (16 * n).bit_length()))
    whole = np.zeros(bits >> 3, np.uint8)
    maps = pairs.select(F.pmod("pair", F.lit(bits)).alias("at")).groupBy(F.floor(F.col("at") / 32768).alias("map")).agg(
        F.bitmap_construct_agg(F.col("at") % 32768).alias("bits"))
    for row in maps.toLocalIterator():
        whole[row["map"] * 4096:][:4096] = np.frombuffer(row["bits"], np.uint8)
    return pairs.sparkSession.sparkContext.broadcast(whole)


def count_phrases(frequent: Broadcast, ranges: int, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that counts, wherever a frequent pair begins, the longest phrase of
    frequent pairs from there, as one automaton for each range of beginnings."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        for language, words in by_language(batches):
            value = words.pairs.view("<i8") % (len(bits) << 3)
            linked = words.joined & ((bits[value >> 3] >> (value & 7).astype(np.uint8) & 1) == 1)
            at = np.flatnonzero(linked)
            if not len(at):
                continue
            used, codes = np.unique(words.codes, return_inverse=True)
            vocabulary = words.vocabulary.take(pa.array(used))
            order = pc.sort_indices(vocabulary).to_numpy()
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            names = vocabulary.take(pa.array(order)).cast(pa.string()).to_pylist()
            ranked = np.concatenate([rank[codes].astype(np.int64), np.full(longest, -1)])
            linked = np.concatenate([linked, np.zeros(longest, bool)])
            windows, goes_on = [(words.pairs[at] % np.uint64(ranges)).astype(np.int64), ranked[at]], np.ones(len(at), bool)
            for k in range(1, longest):
                goes_on &= linked[at + k - 1]
                windows.append(np.where(goes_on, ranked[at + k], -1))
            table = np.stack(windows, 1)[np.lexsort(windows[::-1])]
            first = np.flatnonzero(np.append(True, (table[1:] != table[:-1]).any(1)))
            numbers = np.diff(np.append(first, len(table))).tolist()
            table = table[first]
            cuts = np.flatnonzero(np.append(True, table[1:, 0] != table[:-1, 0])).tolist() + [len(table)]
            rows = table[:, 1:].tolist()
            made = [pickle.dumps(CountTransducer((tuple([names[w] for w in row if w >= 0]), n) for row, n in zip(rows[a:b], numbers[a:b])))
                    for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(made)), pa.array(table[cuts[:-1], 0], pa.int32()),
                                              pa.array(made, pa.binary())], ["lang", "part", "counts"])

    return count


def unite(longest: int, least: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def sums(key: tuple, table: pa.Table) -> pa.Table:
        found = list(beginnings(united(pickle.loads(t) for t in table["counts"].to_pylist()), 2, least))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(found), pa.string()),
                         "words": pa.array([list(p) for p, _ in found], pa.list_(pa.string())), "a": pa.array([n for _, n in found], pa.int64())})

    return sums


def look_up(key: tuple, asked: pa.Table, counted: pa.Table) -> pa.Table:
    """The counts of the parts ``asked`` for; phrases come with their words in an array."""
    asked = asked.take(pa.array(sorted(range(len(asked)), key=asked["part"].to_pylist().__getitem__), pa.int64()))
    rows = {}
    for part in asked["part"].to_pylist():
        rows[tuple(part)] = rows.get(tuple(part), 0) + 1
    starts = [0, *accumulate(rows.values())]
    counts = CountTransducer(sorted((tuple(w), a) for w, a in zip(counted["words"].to_pylist(), counted["a"].to_pylist())))
    found = np.zeros(len(asked), np.int64)
    for place, other in CountTransducer(rows.items()).compose(counts):
        found[starts[place]:starts[place + 1]] = counts.counts[other]
    return asked.select(["lang", "phrase", "k", "side"]).append_column("n", pa.array(found))


def mine_phrases(docs: DataFrame, longest: int = 5, least: int = 100, first: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``first`` phrases of each language.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and
    into words at blanks and tabs. Phrases have 2 to ``longest`` words within a
    piece and occur ``a`` times, ``least`` or more. ``n`` is the number of words
    of the language. Cut in two, with parts that occur ``l`` and ``r`` times, a
    phrase scores 1000 * a * n / (l * r), rounded down; the cut with the lowest
    score counts, the earliest if several have it. Phrases that never occur but
    within a longer one are left out. Phrases are ranked by score, then ``a``,
    then in byte order.

    A null text has no words; a null language is ``und``. Repeated rows count
    each time. Other columns are ignored, and an empty table gives no rows.

    Phrases are counted only where each pair of neighbouring words is frequent
    by itself, as it must be in a frequent phrase. Of a single text, up to about
    twenty times its size is held while it is split.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = texts.mapInArrow(count_words_and_pairs, COUNTS).groupBy("lang", "word", "pair").agg(F.sum("n").alias("n"))
    total = F.col("word").isNull() & F.col("pair").isNull()
    counts = stored(counts.filter(total | (F.col("n") >= least)), "word_counts")
    pairs = counts.filter("pair is not null")
    n_pairs, places = pairs.agg(F.count("pair"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ranges = places // RANGE_PLACES + 1

    shards = texts.mapInArrow(count_phrases(pair_filter(pairs, n_pairs), ranges, longest), "lang string, part int, counts binary")
    phrases = stored(shards.groupBy("lang", "part").applyInArrow(unite(longest, least), "lang string, words array<string>, a long"), "phrases")

    cuts = phrases.select("lang", F.col("words").alias("phrase"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    sides = F.create_map(F.lit("l"), F.slice("phrase", F.lit(1), F.col("k")), F.lit("r"), F.slice("phrase", F.col("k") + 1, F.size("phrase")))
    asked = cuts.select("lang", "phrase", "k", F.explode(sides).alias("side", "part"))
    words = counts.filter("word is not null").select("lang", F.array("word").alias("words"), F.col("n").alias("a"))
    share = lambda column: F.pmod(F.xxhash64("lang", column), F.lit(ranges)).alias("share")
    parts = asked.groupBy("lang", share("part")).cogroup(phrases.union(words).groupBy("lang", share("words"))).applyInArrow(
        look_up, "lang string, phrase array<string>, k int, side string, n long")

    whole = phrases.select("lang", F.col("words").alias("phrase"), "a")
    cut = parts.groupBy("lang", "phrase", "k").agg(F.max(F.when(F.col("side") == "l", F.col("n"))).alias("l"),
                                                   F.max(F.when(F.col("side") == "r", F.col("n"))).alias("r"))
    totals = counts.filter(total).select("lang", "n")
    exact = lambda name: f"cast({name} as decimal(19, 0))"
    score = F.expr(f"1000 * {exact('a')} * {exact('n')} div ({exact('l')} * {exact('r')})")
    lowest = cut.join(whole, ["lang", "phrase"]).join(totals, "lang").groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inside = F.explode(F.array(F.slice("phrase", F.lit(1), F.size("phrase") - 1), F.slice("phrase", F.lit(2), F.size("phrase") - 1)))
    # a phrase that is always part of a longer one is always part of one that is one word longer
    longer = whole.filter(F.size("phrase") > 2).select("lang", inside.alias("phrase"), "a")
    left = lowest.join(longer, ["lang", "phrase", "a"], "left_anti").select(
        "lang", F.concat_ws(" ", "phrase").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return left.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= first).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
