"""Lines that repeat, exactly or but for one word in ten, anywhere in a corpus.

Exact copies meet by hash. For lines in which one word may differ, the deletion
neighbourhood is the line itself and all versions with one word left out: two
lines differ in one replaced, added or missing word exactly if their
neighbourhoods meet. Versions are hashed with the place of the missing word, so
all lines that meet there are close to each other, and each only has to be
compared with the earliest.

Longer lines meet by their rarest pairs of neighbouring words, of which close
lines share one, and are compared by edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.bitmap_filter import mark_possible
from hustings.llm.columns import let
from hustings.llm.rare_pairs import rare_pairs
from hustings.llm.storage import stored, stored_alone

#: One word in so many of the shorter line may differ; lines below that must be equal to repeat.
MIN_WORDS = 10
PLACE = ["doc_id", "doc", "no"]


def words_of(line: Column) -> Column:
    return F.split(line, " ")


def n_words(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def with_shared_gap(lines: DataFrame, gaps: int = 8) -> DataFrame:
    """The lines of which another one has the same words but for one stretch in
    ``gaps``: no others can differ in a single word."""
    words = F.col("words")
    keys = [F.xxhash64(F.lit(g), n, F.slice(words, F.lit(1), F.floor(n * g / gaps).cast("int")),
                       F.slice(words, F.size(words) - n + F.floor(n * (g + 1) / gaps).cast("int") + 1, n))
            for n in (F.size(words), F.size(words) - 1) for g in range(gaps)]
    keyed = lines.select("line", F.explode(F.array(*keys)).alias("gap"))
    shared = keyed.groupBy("gap").agg(F.min("line").alias("low"), F.max("line").alias("high")).filter("low < high")
    return lines.join(keyed.join(shared, "gap", "left_semi").select("line").distinct(), "line", "left_semi")


def close_lines(lines: DataFrame) -> DataFrame:
    """``line`` and ``earlier`` of lines that differ from an earlier one by one word.

    ``lines`` has distinct lines: ``line`` (a hash), ``place`` (ordered) and
    ``words``. One earlier line is named for each.
    """
    versions = stored(lines.select("line", "place", let(F.col("words"), deletions).alias("v")), "line_versions")
    all_shorter = versions.select("line", "place", F.posexplode("v.shorter").alias("i", "version"))
    itself = versions.select("line", "place", F.col("v.whole").alias("version"))
    # few versions are met by two lines: the others go before places are shuffled
    met = all_shorter.groupBy("version", "i").agg(F.min("line").alias("low"), F.max("line").alias("high")).filter("low < high")
    useful = mark_possible(all_shorter, F.col("version"), met.select("version").union(itself.select("version")), "met")
    shorter = stored(useful.filter("met").select("line", "place", "i", "version"), "versions")
    met = shorter.groupBy("version", "i").agg(F.min(F.struct("place", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
    whole = itself.select("version", F.struct("place", "line").alias("whole"))
    # a replaced word: the earliest line with another word at that place
    replaced = shorter.join(met.filter("n > 1"), ["version", "i"]).select("line", "place", "first")
    # an added word: the line that lacks it, and the other way round
    added = shorter.join(whole, "version").select("line", "place", F.col("whole").alias("first"))
    missing = itself.join(met.groupBy("version").agg(F.min("first").alias("first")), "version").select("line", "place", "first")
    found = replaced.union(added).union(missing).filter(F.col("first.place") < F.col("place"))
    pairs = found.groupBy("line").agg(F.min("first").alias("first")).select("line", F.col("first.line").alias("earlier"))
    texts = lines.select("line", "words")
    return pairs.join(texts, "line").join(
        texts.select(F.col("line").alias("earlier"), F.col("words").alias("other")), "earlier").filter(
        one_word_apart(F.col("words"), F.col("other"))).select("line", "earlier")


def deletions(words: Column) -> Column:
    """Hashes of a line's words without each of them in turn, and of all.

    A version's hash combines its words' hashes with their places in it. Those
    before the gap keep their place, those behind it move up, so that running
    combinations from the start give all versions.
    """

    def running(moved: int) -> Column:
        hashes = F.transform(words, lambda w, i: F.xxhash64(w, i - moved))
        return F.reduce(hashes, F.array(F.lit(0).cast("long")), lambda done, h: F.concat(
            done, F.array(F.element_at(done, -1).bitwiseXOR(h))))

    return let(F.struct(running(0).alias("kept"), running(1).alias("moved")), lambda r: F.struct(
        F.transform(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(r["kept"], i).bitwiseXOR(
            F.element_at(r["moved"], -1)).bitwiseXOR(F.get(r["moved"], i + 1))).alias("shorter"),
        F.element_at(r["kept"], -1).alias("whole")))


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether the word edit distance is at most one: what the two lines share
    at their beginning and end leaves no more than one word of either."""
    longer = F.greatest(F.size(a), F.size(b))
    differs = F.filter(F.sequence(F.lit(0), longer - 1), lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))
    same = F.coalesce(F.get(differs, F.lit(0)), longer)
    rest = lambda words, skip: F.slice(words, same + 1 + skip, F.greatest(F.size(words) - same - skip, F.lit(0)))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & F.when(F.size(a) == F.size(b), rest(a, 1) == rest(b, 1)).when(
        F.size(a) > F.size(b), rest(a, 1) == rest(b, 0)).otherwise(rest(a, 0) == rest(b, 1))


def as_characters(line: Column, seed: int) -> Column:
    """A string with one character for each word, equal for equal words."""
    codes = F.transform(words_of(line), lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w, F.lit(seed)), F.lit(1 << 20)) + (1 << 16)), 8, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-32")


def within_edits(pairs: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    """Those ``pairs`` of ``line`` and ``earlier`` whose word edit distance is at
    most one in ``min_words`` words of the shorter line."""
    wanted = pairs.select("line").union(pairs.select("earlier")).distinct()
    found = mark_possible(texts, F.col("line"), wanted, "wanted").filter("wanted").join(wanted, "line", "left_semi").dropDuplicates(["line"])
    # different words share a character once in a million times, but not under both seeds
    coded = stored(found.select("line", n_words(F.col("text")).alias("size"), *(as_characters(F.col("text"), s).alias(f"c{s}") for s in (0, 1))), "coded_lines")
    both = pairs.join(coded, "line").join(coded.select(F.col("line").alias("earlier"), *(F.col(c).alias(f"other_{c}") for c in coded.columns[1:])), "earlier")
    edits = F.floor(F.least("size", "other_size") / min_words).cast("int")
    return both.filter((F.abs(F.col("size") - F.col("other_size")) <= edits) & (F.call_function("levenshtein", "c0", "other_c0", edits) >= 0)
                       & (F.call_function("levenshtein", "c1", "other_c1", edits) >= 0)).select("line", "earlier")


def sharing_lines(texts: DataFrame, distinct: DataFrame, min_words: int) -> DataFrame:
    """``line``, ``pair``, ``sketch`` (see ``rare_pairs``), ``place`` and ``size``
    of lines that share a rare pair of words with another: no others are close.

    ``texts`` has ``line`` (a hash) and ``text`` of all lines, ``distinct`` one
    row for each line with its ``place`` and ``size``.
    """
    same = Window.partitionBy("pair")
    pairs = rare_pairs(texts.filter(n_words(F.col("text")) >= min_words), min_words)
    # most pairs of words stand in one line only
    shared = pairs.withColumns({"low": F.min("line").over(same), "high": F.max("line").over(same)}).filter("low < high")
    shared = stored(shared.select("line", "pair", "sketch"), "shared_pairs").distinct()
    return stored(shared.join(distinct.select("line", "place", "size"), "line"), "pair_holders")


def close_long_lines(texts: DataFrame, holders: DataFrame, min_words: int) -> DataFrame:
    """``line`` and ``earlier`` of those ``holders`` (see ``sharing_lines``) that
    are close to an earlier one. One earlier line is named for each."""
    first = holders.groupBy("pair").agg(F.min(F.struct("place", "line", "size", "sketch")).alias("first")).select("pair", "first.*")
    # large groups of copies are mostly close to their earliest line; only what is left meets all holders
    close = stored(within_edits(possible_pairs(holders, first, min_words), texts, min_words), "close_to_first")
    left = holders.join(close, "line", "left_anti")
    return close.union(within_edits(possible_pairs(left, holders, min_words), texts, min_words))


def possible_pairs(lines: DataFrame, others: DataFrame, min_words: int) -> DataFrame:
    """``line`` and ``earlier`` for ``lines`` that share a rare pair of words with
    an earlier one of ``others``, but for those whose sizes or sketches differ too much."""
    others = others.select("pair", *(F.col(c).alias(f"other_{c}") for c in ("line", "place", "size", "sketch")))
    edits = F.floor(F.least("size", "other_size") / min_words)
    alike = (F.abs(F.col("size") - F.col("other_size")) <= edits) & (F.bit_count(F.col("sketch").bitwiseXOR(F.col("other_sketch"))) <= 2 * edits)
    met = lines.join(others.withColumnRenamed("pair", "other_pair"), (F.col("pair") == F.col("other_pair")) & (F.col("other_place") < F.col("place")) & alike)
    return stored(met.select("line", F.col("other_line").alias("earlier")).distinct(), "line_pairs")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc`` and ``removed``, the numbers of its lines that repeat earlier ones."""
    line = F.col("line")
    lines = docs.select("doc_id", document(), "text").select("doc_id", "doc", F.posexplode(F.split("text", "\n")).alias("no", "line")).filter(line.rlike(r"[^\x09-\x0D ]"))
    places = stored(lines.select(*PLACE, n_words(line).alias("size"), F.xxhash64(line, F.crc32(line)).alias("line")), "lines")
    distinct = stored(places.groupBy("line").agg(F.min(F.struct(*PLACE)).alias("place"), F.first("size").alias("size"), F.count(F.lit(1)).alias("n")), "distinct_lines")
    texts = lines.withColumn("text", line).withColumn("line", F.xxhash64(line, F.crc32(line)))
    holders = sharing_lines(texts.select("line", "text"), distinct, min_words)
    # a line in which one word may differ can be close to one that is a word longer
    candidates = holders.filter(F.col("size") <= 2 * min_words).select("line", "place.doc", "place.no").distinct()
    possible = mark_possible(texts, F.col("line"), candidates.select("line"), "possible").filter("possible")
    near = possible.join(candidates, ["doc", "no", "line"]).dropDuplicates(["line"])
    near = stored(near.select("line", F.struct(*PLACE).alias("place"), words_of(F.col("text")).alias("words")), "near_lines")
    close = close_lines(stored(with_shared_gap(near), "close_lines")).union(
        close_long_lines(texts.select("line", "text"), holders.filter(F.col("size") >= 2 * min_words), min_words)).groupBy("line").agg(F.min("earlier").alias("earlier"))
    # what remains of each repeated line: its first place, or none if an earlier line is close
    left = stored(distinct.join(close, "line", "left").filter("n > 1 or earlier is not null").select(
        "line", F.when(F.col("earlier").isNull(), F.col("place")).alias("kept")), "repeated_lines")
    # joined as a table of its own, so that Spark can split a line found in very many places
    removed = places.join(left, "line").filter(~F.struct(*PLACE).eqNullSafe(F.col("kept")))
    return removed.groupBy("doc").agg(F.collect_set("no").alias("removed"))


def document() -> Column:
    """What tells documents apart: rows with equal ids and texts are one."""
    return F.xxhash64("doc_id", "text").alias("doc")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines that stand in an earlier place already.

    Places are ordered by ``doc_id`` (null first) and line. A line goes if an
    earlier one, itself kept or not, is equal or differs in at most one word
    (replaced, added or missing) for every full ``min_words`` words of the
    shorter line. Lines without a word stay, null and empty texts too.
    ``min_words`` is at least two.
    All columns of ``docs`` are returned, with ``text`` shortened and
    ``lines_removed`` added (replacing one of that name). Equal rows stay equal.
    """
    removed = stored_alone(lambda: repeated_lines(docs.select("doc_id", "text"), min_words), "removed_lines").select(
        F.col("doc").alias("_doc"), F.col("removed").alias("_removed"))
    joined = docs.withColumn("_key", document()).join(removed, F.col("_key") == F.col("_doc"), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_removed", i))
    return joined.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))).withColumn(
        "lines_removed", F.coalesce(F.size("_removed"), F.lit(0))).drop("_key", "_doc", "_removed")
