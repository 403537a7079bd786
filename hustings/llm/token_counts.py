"""How many tokens each document has under a byte-level BPE tokenizer."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrow_text import slices
from hustings.llm.byte_bpe import ByteBpe, ByteVocabulary, read_vocabulary


def token_count(text: Column, vocabulary: ByteVocabulary) -> Column:
    """Number of tokens of each whole text; null counts as the empty text."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe.of(vocabulary)
        for texts in batches:
            yield pa.array([n for part in slices(texts) for n in bpe.count(part)], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit``.

    One row per row of ``docs``, repeated ones included, with ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``. Only ``doc_id`` and
    ``text`` are read, so other columns may have any name. A null text has no
    bytes and no tokens; strings of special tokens count as one token each.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), read_vocabulary(docs.sparkSession, tokenizer_path)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
