"""Benchmark passages in training documents, found by winnowed fingerprints.

Of every run of consecutive word k-grams the one with the smallest hash is
kept, on both sides. Two texts that share as many words as a run spans keep the
same k-gram there, so a join of the kept ones misses no shared span. Each hit
is then extended word by word, and counts if it covers a whole window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.bitmap_filter import mark_possible
from hustings.llm.columns import let, plain_words
from hustings.llm.line_dedup import document
from hustings.llm.storage import stored

WINDOW, GRAM = 10, 5
#: A text's identity: documents with equal texts have equal hits.
KEY = ["text_hash", "text_crc", "text_bytes"]


def text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias(KEY[0]), F.crc32(text).alias(KEY[1]), F.octet_length(text).alias(KEY[2])]


def winnow(words: Column, span: int) -> Column:
    """Positions and hashes of the k-grams kept so that every ``span``
    consecutive words hold one; equal smallest ones are all kept."""
    gram = min(GRAM, span)
    run = span - gram + 1

    def kept(grams: Column) -> Column:
        least = F.transform(F.sequence(F.lit(1), F.size(grams) - (run - 1)), lambda i: F.array_min(F.slice(grams, i, run)))
        return let(least, lambda low: F.transform(
            F.filter(F.sequence(F.lit(0), F.size(grams) - 1), lambda i: F.get(grams, i) == F.array_max(
                F.slice(low, F.greatest(i - (run - 2), F.lit(1)), F.least(i + 1, F.lit(run))))),
            lambda i: F.struct(i.alias("at"), F.get(grams, i).alias("hash"))))

    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - gram), lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(gram))))

    return let(words, lambda w: F.when(F.size(w) >= span, let(hashes(w), kept)))


def hit_windows(words: Column, item: Column) -> Column:
    """Where the document has a window of the item, along the item's alignment."""
    return F.filter(
        F.transform(F.sequence(F.lit(0), F.size(item["words"]) - item["span"]), lambda j: F.when(
            (j + item["shift"] >= 0)
            & (F.slice(words, F.greatest(j + item["shift"], F.lit(0)) + 1, item["span"]) == F.slice(item["words"], j + 1, item["span"])),
            j + item["shift"])),
        lambda at: at.isNotNull())


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document that stand in a passage of ``benchmark``.

    A passage is ``window`` consecutive words of an item, or a shorter item's
    whole text; items without words have none. Returns for every row of
    ``docs``, repeated ones included: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any passage), ``n_items`` (items with passages found),
    ``items_sha256`` (of their ids, sorted as strings and comma-joined; of the
    empty string if none) and ``contaminated``. Null texts have no words, null
    item ids count as an item named ''. Other columns are ignored.
    """
    items = stored(benchmark.select(plain_words(F.col("text")).alias("words"), F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"))
                   .filter(F.size("words") > 0).groupBy("words").agg(F.collect_set("id").alias("ids"))
                   .withColumn("span", F.least(F.size("words"), F.lit(window))), "benchmark_items")
    spans = [r.span for r in items.select("span").distinct().collect()]  # at most ``window`` numbers
    found = None
    for span in spans or [window]:
        kept = docs.select(*text_key(F.col("text")), F.explode_outer(winnow(plain_words(F.col("text")), span)).alias("d"))
        wanted = items.filter(F.col("span") == span).select("words", "ids", "span", F.explode_outer(winnow(F.col("words"), span)).alias("i"))
        hits = kept.join(wanted, F.col("d.hash") == F.col("i.hash")).select(
            *KEY, (F.col("d.at") - F.col("i.at")).alias("shift"), "span", "words", "ids")
        found = hits if found is None else found.union(hits)
    aligned = stored(found.distinct().groupBy(*KEY).agg(F.collect_list(F.struct("shift", "span", "words", "ids")).alias("items")), "hits")

    def judge(words: Column) -> Column:
        by_item = F.filter(F.transform("items", lambda i: F.struct(i["ids"].alias("ids"), i["span"].alias("span"), hit_windows(words, i).alias("at"))),
                           lambda i: F.size(i["at"]) > 0)
        return let(by_item, lambda hit: F.struct(
            F.size(F.array_distinct(F.flatten(F.flatten(F.transform(hit, lambda i: F.transform(
                i["at"], lambda at: F.sequence(at, at + i["span"] - 1))))))).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.transform(hit, lambda i: i["ids"])))).alias("ids")))

    keyed = mark_possible(docs.select("doc_id", "text", *text_key(F.col("text"))), F.col(KEY[0]), aligned.select(KEY[0]), "possible")
    # only texts with hits are shuffled; of the others, the number of words
    narrow = keyed.select("doc_id", *KEY, F.size(plain_words(F.col("text"))).cast("long").alias("n_words"),
                          F.when(F.col("possible"), F.col("text")).alias("text"))
    judged = narrow.join(aligned, KEY, "left").select("doc_id", "n_words", F.when(
        F.col("items").isNotNull(), let(plain_words(F.col("text")), judge)).alias("hit"))
    ids = F.coalesce("hit.ids", F.array().cast("array<string>"))
    return judged.select(
        "doc_id", "n_words", F.coalesce("hit.n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.coalesce("hit.n_hit", F.lit(0)) > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark
    passage. Each is judged by its own text, also if ids are equal or null."""
    keyed = docs.select(document().alias("doc_id"), "text")
    hit = find_contamination(keyed, benchmark, window).filter("contaminated").select(F.col("doc_id").alias("_hit")).distinct()
    return docs.withColumn("_key", document()).join(hit, F.col("_key") == F.col("_hit"), "left_anti").drop("_key")
