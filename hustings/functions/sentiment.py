"""Lexicon sentiment scoring.

A lexicon has three kinds of words: ``polar`` words with a polarity in
[-1, 1], ``intensifier`` words with a multiplying factor, and ``negator``
words. Scoring a token list:

1. empty tokens are ignored;
2. each token that is a polar word is a hit valued at its polarity;
3. if the token just before a hit is an intensifier, the value is multiplied
   by its factor and clamped to [-1, 1];
4. if the token just before the hit, or just before that intensifier, is a
   negator, the value is multiplied by -0.5;
5. the score is the mean of the hit values (0 with no hits, null for null
   text).

Arithmetic is done in decimals so that the sign, which decides the category,
is exact; the score is rounded to a float last.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import non_empty_tokens

# Exact arithmetic types: hit values (products of two 4-decimal numbers and
# -0.5 stay exact at scale 9) and their per-post sums.
EXACT = "decimal(18,9)"
TOTAL = "decimal(38,9)"
# Largest lexicon brought to the Spark driver and sent along with the plan (some
# ten megabytes); batch jobs score with a still larger one through a join.
MAX_INLINE_LEXICON = 200_000


@dataclass(frozen=True)
class Lexicon:
    polar: dict[str, float]
    intensifiers: dict[str, float]
    negators: frozenset[str]

    @classmethod
    def from_rows(cls, rows) -> "Lexicon":
        polar, inten, neg = {}, {}, set()
        for r in rows:
            if r["kind"] == "polar" and r["polarity"] is not None:
                polar[r["word"]] = float(r["polarity"])
            elif r["kind"] == "intensifier" and r["factor"] is not None:
                inten[r["word"]] = float(r["factor"])
            elif r["kind"] == "negator":
                neg.add(r["word"])
        return cls(polar, inten, frozenset(neg))

    @property
    def size(self) -> int:
        return len(self.polar) + len(self.intensifiers) + len(self.negators)


def load_lexicon(lexicon_df: DataFrame, limit: int = MAX_INLINE_LEXICON) -> Lexicon:
    """Bring a lexicon table to the Spark driver after checking it is small."""
    rows = lexicon_df.select("word", "kind", "polarity", "factor").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"lexicon has more than {limit} words; use score_text_join")
    return Lexicon.from_rows(rows)


POLAR, INTENSIFIER, NEGATOR = 1, 2, 3


# Words that share a hash bucket on average.
BUCKET = 4


def _word_info(lex: Lexicon) -> Callable[[Column], Column]:
    """Word -> (kind, exact value), null for others. The words lie in hash
    buckets, so that a lookup costs the same however large the lexicon is."""
    words = ({w: {"k": NEGATOR} for w in lex.negators} | {w: {"k": INTENSIFIER, "v": v} for w, v in lex.intensifiers.items()}
             | {w: {"k": POLAR, "v": v} for w, v in lex.polar.items()})
    buckets: list[dict] = [{} for _ in range(len(words) // BUCKET + 1)]
    for word, info in words.items():
        buckets[crc32(word.encode()) % len(buckets)][word] = info
    # a constant, which Spark reads once while planning
    table = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,struct<k:int,v:{EXACT}>>>")
    return lambda word: F.get(table, (F.crc32(word) % len(buckets)).cast("int"))[word]


def _hit_value(x: Column, p1: Column, p2: Column) -> Column:
    """Exact value of token ``x`` given the two tokens before it (null if no hit)."""
    after_intensifier = F.coalesce(p1["k"] == INTENSIFIER, F.lit(False))
    boosted = F.when(after_intensifier,
                     F.least(F.greatest(x["v"] * p1["v"], F.lit(-1)), F.lit(1))).otherwise(x["v"])
    negated = F.coalesce(p1["k"] == NEGATOR, F.lit(False)) | (
        after_intensifier & F.coalesce(p2["k"] == NEGATOR, F.lit(False)))
    v = F.when(negated, boosted * F.lit(-0.5).cast("decimal(2,1)")).otherwise(boosted)
    return F.when(F.coalesce(x["k"] == POLAR, F.lit(False)), v.cast(EXACT))


def _shifted(arr: Column, by: int) -> Column:
    """``arr`` moved right by ``by`` places, padded with nulls (same length)."""
    pad = F.array_repeat(F.lit(None).cast(f"struct<k:int,v:{EXACT}>"), by)
    return F.slice(F.concat(pad, arr), 1, F.size(arr))


def polarity_from_exact(total: Column, hits: Column) -> Column:
    mean = F.when(hits > 0, total.cast("double") / hits.cast("double")).otherwise(F.lit(0.0))
    return mean.cast("float")


def categorize_sentiment(score: Column) -> Column:
    """'positive' above 0, 'negative' below 0, otherwise (null too) 'neutral'."""
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def score_text(df: DataFrame, lex: Lexicon, text_col: str = "tweet",
               score_col: str = "sentiment", category_col: str = "sentiment_category") -> DataFrame:
    """Add a float polarity and its category, scored from ``text_col``.

    A pure projection (no shuffle, no Python), so it runs inside a stream too.
    Each token is looked up once; its two predecessors are read from shifted
    copies of the looked-up array zipped alongside, so evaluation is linear
    in the number of tokens.
    """
    info = _word_info(lex)
    tmp = ["__lex", "__p1", "__p2", "__hits", "__total"]
    out = (df.withColumn("__lex", F.transform(non_empty_tokens(F.col(text_col)), info))
           .withColumn("__p1", _shifted(F.col("__lex"), 1))
           .withColumn("__p2", _shifted(F.col("__lex"), 2))
           .withColumn("__hits", F.filter(
               F.transform(F.arrays_zip("__lex", "__p1", "__p2"),
                           lambda z: _hit_value(z["__lex"], z["__p1"], z["__p2"])),
               lambda v: v.isNotNull()))
           .withColumn("__total", F.aggregate("__hits", F.lit(0).cast(TOTAL), lambda acc, v: (acc + v).cast(TOTAL))))
    total, hits = F.col("__total"), F.size("__hits")
    return (out
            .withColumn(score_col, F.when(F.col(text_col).isNotNull(), polarity_from_exact(total, hits)))
            .withColumn(category_col, F.when(F.col(text_col).isNotNull(), categorize_sentiment(total))
                        .otherwise(F.lit("neutral")))
            .drop(*tmp))


def score_text_join(df: DataFrame, lexicon_df: DataFrame, text_col: str = "tweet",
                    score_col: str = "sentiment", category_col: str = "sentiment_category",
                    broadcast_lexicon: bool = False) -> DataFrame:
    """Join-based scoring for lexicons too large to inline.

    Distinct texts are exploded into tokens with their two predecessors,
    looked up in the lexicon by an equi-join (broadcast only when the caller
    has checked the lexicon's size), summed back per text and joined to the
    rows on the text, so equal texts are scored once and the result does not
    depend on any generated row key.
    """
    lex = lexicon_df.select("word", "kind", F.col("polarity").cast(EXACT).alias("polarity"),
                            F.col("factor").cast(EXACT).alias("factor"))
    if broadcast_lexicon:
        lex = F.broadcast(lex)
    texts = df.select(F.col(text_col).alias("__text")).filter(F.col("__text").isNotNull()).distinct()
    toks = (texts.select("__text", non_empty_tokens(F.col("__text")).alias("toks"))
            .select("__text", F.posexplode("toks").alias("pos", "tok"), "toks")
            .select("__text", "tok", F.get("toks", F.col("pos") - 1).alias("p1"),
                    F.get("toks", F.col("pos") - 2).alias("p2")))
    polar = lex.filter("kind = 'polar' AND polarity IS NOT NULL").select(F.col("word").alias("tok"), "polarity")
    mod = lex.filter("kind <> 'polar'").select("word", "kind", "factor")
    hits = (toks.join(polar, "tok")
            .join(mod.select(F.col("word").alias("p1"), F.col("kind").alias("k1"), F.col("factor").alias("f1")), "p1", "left")
            .join(mod.select(F.col("word").alias("p2"), F.col("kind").alias("k2")), "p2", "left"))
    inten = F.coalesce((F.col("k1") == "intensifier") & F.col("f1").isNotNull(), F.lit(False))
    boosted = F.when(inten, F.least(F.greatest(F.col("polarity") * F.col("f1"), F.lit(-1)), F.lit(1))).otherwise(F.col("polarity"))
    neg = F.coalesce(F.col("k1") == "negator", F.lit(False)) | (inten & F.coalesce(F.col("k2") == "negator", F.lit(False)))
    value = F.when(neg, boosted * F.lit(-0.5).cast("decimal(2,1)")).otherwise(boosted).cast(EXACT)
    sums = hits.groupBy("__text").agg(F.sum(value).cast(TOTAL).alias("__total"), F.count(F.lit(1)).alias("__hits"))
    out = df.join(sums, df[text_col].eqNullSafe(sums["__text"]), "left").drop("__text")
    total = F.coalesce(F.col("__total"), F.lit(0).cast(TOTAL))
    hits_n = F.coalesce(F.col("__hits"), F.lit(0))
    return (out
            .withColumn(score_col, F.when(F.col(text_col).isNotNull(), polarity_from_exact(total, hits_n)))
            .withColumn(category_col, F.when(F.col(text_col).isNotNull(), categorize_sentiment(total))
                        .otherwise(F.lit("neutral")))
            .drop("__total", "__hits"))


def score_with_table(df: DataFrame, lexicon_df: DataFrame, text_col: str = "tweet",
                     score_col: str = "sentiment", category_col: str = "sentiment_category",
                     max_inline: int = MAX_INLINE_LEXICON) -> DataFrame:
    """Score with a lexicon table: inlined into the plan when it has at most
    ``max_inline`` words (counted first), otherwise joined by token (a
    shuffle join keyed by word, summed back per distinct text)."""
    if lexicon_df.limit(max_inline + 1).count() <= max_inline:
        return score_text(df, load_lexicon(lexicon_df, max_inline), text_col, score_col, category_col)
    return score_text_join(df, lexicon_df, text_col, score_col, category_col)
