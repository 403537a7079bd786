"""From raw documents to training tokens in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written to the shared folder and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm import decontamination, line_dedup, quality_rules, sentencepiece_scan, simhash
from hustings.llm.jobs import tokenizer_file
from hustings.llm.storage import stored
from hustings.sources.tables import read_table


def keep_running_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return quality_rules.keep_running_text(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that stand in the corpus already, and documents of which no word is left."""
    shortened = line_dedup.drop_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & ~F.col("text").rlike(r"[^\x09-\x0D ]")
    left = shortened.filter(~emptied)
    return left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left as SentencePiece ids."""
    return sentencepiece_scan.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_running_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
