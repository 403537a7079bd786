"""Corpus jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm import (decontamination, hilbert_shards, license_scan, line_dedup, quality_cotraining, quality_rules,
                          sentencepiece_scan, simhash)
from hustings.llm import token_counts as counts
from hustings.llm import token_files as files
from hustings.llm.phrases import mine_phrases
from hustings.llm.storage import stored
from hustings.llm.top_inner_products import top_inner_products
from hustings.session import work_path
from hustings.sources.tables import read_table

SHARDS = 40


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a 1,024-token context."""
    return counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by how likely it is well written and not toxic."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    rows = stored(quality_cotraining.with_features(documents, quality_cotraining.learn_features(documents, labels)), "features")
    quality = quality_cotraining.train(rows, labels.select("doc_id", F.col("quality").alias("label")))
    clean = quality_cotraining.train(rows, labels.select("doc_id", (1 - F.col("toxic")).alias("label")), tuned=True)
    return quality_cotraining.score_both(rows, quality, clean)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it is in."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is copied from benchmark items, and from which."""
    return decontamination.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbols and repetition of every document, and whether the rules keep it."""
    return quality_rules.measure_quality(read_table(spark, tables_dir, "documents"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as 40 shards of equal row counts and list what each holds."""
    written = hilbert_shards.write_shards(read_table(spark, tables_dir, "documents"), work_path(spark, "shards"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return written.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document and what they permit."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and list the documents read back from them."""
    path = work_path(spark, "token_files")
    files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier place of the corpus."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to its text."""
    return sentencepiece_scan.encode_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner products with every hundredth one."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
