"""Enrichment of parsed archive records into store rows.

``raw`` records (the ten archive fields) become ``enriched`` rows:
``date, tweet, hashtags, sentiment, sentiment_category, party, uuid``.
Every step is a projection or a filter, so the same code runs on a batch
DataFrame and inside a streaming query, and the plan has no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.party import PARTY_RULES, label_party
from hustings.functions.sentiment import MAX_INLINE_LEXICON, Lexicon, score_text, score_with_table
from hustings.functions.text import clean_text, lowercase_hashtags, tokenize

# Largest stop-word list brought to the Spark driver.
MAX_STOP_WORDS = 100_000
STORE_COLUMNS = ["date", "tweet", "hashtags", "sentiment", "sentiment_category", "party", "uuid"]


def load_stop_words(stop_words_df: DataFrame, limit: int = MAX_STOP_WORDS) -> list[str]:
    """Collect a stop-word table after checking that it is small."""
    rows = stop_words_df.select("word").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} stop words")
    return sorted({r["word"] for r in rows if r["word"] is not None})


def select_valid_posts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project ``date, text, hashtags`` (plus ``keep``) and drop rows whose text
    or hashtags is null; a null date survives."""
    return raw.select("date", "text", "hashtags", *keep).dropna(subset=["text", "hashtags"])


def remove_stop_words(df: DataFrame, tokens_col: str, out_col: str, stop_words: Sequence[str]) -> DataFrame:
    """Drop stop-word tokens, keeping order, repeats and empty tokens.

    Uses Spark ML's hash-set based remover, case-sensitively, because tokens
    are already lower-cased.
    """
    remover = StopWordsRemover(inputCol=tokens_col, outputCol=out_col,
                               stopWords=list(stop_words), caseSensitive=True)
    return remover.transform(df)


def prepare_text(df: DataFrame, stop_words: Sequence[str], text_col: str = "text",
                 out_col: str = "tweet") -> DataFrame:
    """Clean, tokenise on single spaces, remove stop words and rejoin.

    The remover never sees a null array (the optimizer may evaluate it
    before a null filter); null text still gives a null result.
    """
    text = F.col(text_col)
    tokens = F.coalesce(tokenize(clean_text(text)), F.array().cast("array<string>"))
    return (remove_stop_words(df.withColumn("__tokens", tokens), "__tokens", "__kept", stop_words)
            .withColumn(out_col, F.when(text.isNotNull(), F.array_join("__kept", " ")))
            .drop("__tokens", "__kept"))


def md5_uuid(c: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 value, grouped 8-4-4-4-12."""
    h = F.md5(c)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def assign_row_id(df: DataFrame, key_col: str | None = None, out_col: str = "uuid") -> DataFrame:
    """Add a row key: a random UUID, or with ``key_col`` a deterministic one."""
    if key_col is None:
        return df.withColumn(out_col, F.expr("uuid()"))
    return df.withColumn(out_col, md5_uuid(F.col(key_col).cast("string")))


def enrich(raw: DataFrame, lexicon: Lexicon | DataFrame, stop_words: Sequence[str],
           rules: Sequence[tuple[str, str]] = PARTY_RULES, key_col: str | None = None,
           keep: Sequence[str] = (), max_inline_lexicon: int = MAX_INLINE_LEXICON) -> DataFrame:
    """Turn parsed records into store rows (see module docstring).

    ``lexicon`` is a loaded :class:`Lexicon` (inlined, works on streams) or a
    lexicon table (inlined when small, joined when large; batch only).
    ``key_col`` makes ``uuid`` the MD5 key of that column instead of a random
    UUID, for stores that upsert; ``keep`` carries extra columns along.
    """
    valid = select_valid_posts(raw, keep=tuple(dict.fromkeys([*keep, *([key_col] if key_col else [])])))
    tagged = valid.withColumn("hashtags", lowercase_hashtags(F.col("hashtags")))
    prepared = assign_row_id(prepare_text(tagged, stop_words), key_col)
    if isinstance(lexicon, Lexicon):
        scored = score_text(prepared, lexicon, text_col="tweet")
    else:
        scored = score_with_table(prepared, lexicon, text_col="tweet", max_inline=max_inline_lexicon)
    labelled = scored.withColumn("party", label_party(F.col("hashtags"), rules))
    return labelled.select(*STORE_COLUMNS, *[k for k in keep if k not in STORE_COLUMNS])
