"""Token ids of a corpus as compact files, in document order.

Ids are replaced by their rank in the corpus, most frequent first, and written
in as many whole bytes as the rank needs. The byte lengths stand apart, two
bits each, four to a control byte, so that a reader finds all lengths by table
lookup and all values without a branch.

The files are Parquet datasets, which any store that Spark reaches can hold and
which a lost executor can't leave half written: ``blocks`` has one row per run
of documents with its control and data bytes, ``ranks`` the id of each rank.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.llm.arrow_text import slices
from hustings.llm.byte_bpe import ByteBpe, ByteVocabulary, read_vocabulary
from hustings.session import work_path

BLOCK_IDS = 1 << 20
#: Byte lengths of the four values that each control byte describes.
LENGTHS = np.array([[1 + (byte >> shift & 3) for shift in (0, 2, 4, 6)] for byte in range(256)], np.uint8)
BLOCK_SCHEMA = ("part int, first long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
                "control binary, data binary")


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    extra = (values >= 1 << 8).astype(np.uint8) + (values >= 1 << 16) + (values >= 1 << 24)
    kept = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    codes = np.append(extra, np.zeros(-len(extra) % 4, np.uint8)).reshape(-1, 4)
    return (codes << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes(), kept.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")


def id_type(vocabulary: ByteVocabulary, end_id: int) -> str:
    """Two little-endian bytes if they hold every id, else four."""
    return "<u2" if max(end_id, *vocabulary.ranks.values(), *vocabulary.special.values()) < 1 << 16 else "<u4"


def token_bytes(text: Column, vocabulary: ByteVocabulary, end_id: int, kind: str) -> Column:
    """Each text's ids and the closing ``end_id`` as values of the type ``kind``."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe.of(vocabulary)
        end = np.array([end_id], kind).tobytes()
        wide = len(end)
        for texts in batches:
            out = []
            for part in slices(texts):
                ids, offsets = bpe.encode(part)
                raw = ids.astype(kind).tobytes()
                out += [raw[wide * a:wide * b] + end for a, b in zip(offsets, offsets[1:])]
            yield pa.array(out, pa.binary())

    return encode(text)


def count_ids(kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for raw in batch.column(0):
                found = np.bincount(np.frombuffer(raw.as_buffer(), kind), minlength=len(total))
                found[:len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])

    return count


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0) -> None:
    """Encode ``docs`` and write them below ``path`` in ascending ``doc_id`` order.

    Every row is written, repeated ids and null texts (no tokens but the end)
    included; rows with equal ``doc_id`` follow each other in the order of
    their tokens, a null ``doc_id`` comes first. Other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(spark, tokenizer_path)
    kind, encoded_path = id_type(vocabulary, end_id), work_path(spark, "token_ids")
    docs.select("doc_id", token_bytes(F.col("text"), vocabulary, end_id, kind).alias("ids")).write.option(
        "compression", "zstd").parquet(encoded_path)
    encoded = spark.read.parquet(encoded_path)
    # at most one row for each entry of the vocabulary
    counts = encoded.select("ids").mapInArrow(count_ids(kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = [r.id for r in counts.orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame(list(enumerate(by_rank)), "rank int, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        ids: list = []
        runs: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            nonlocal first
            values = np.concatenate(runs)
            row = [part, first, len(values), list(ids), [len(r) for r in runs], *pack(rank_of[values])]
            first += len(values)
            ids.clear()
            runs.clear()
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                              [c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        held = 0
        for batch in batches:
            for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                runs.append(np.frombuffer(raw.as_py(), kind))
                held += len(runs[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    held = 0
        if runs:
            yield block()

    ordered = encoded.repartitionByRange("doc_id", F.crc32("ids")).sortWithinPartitions("doc_id", F.crc32("ids"), "ids")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents as written: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` with the closing id, and ``ids``, the token ids
    as little-endian unsigned 32-bit values."""
    id_of = np.array([r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, n, doc_ids, lengths, control, data = (c[row].as_py() for c in batch.columns)
                raw = id_of[unpack(control, data, n)].tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ends), pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(first + starts),
                     pa.array(lengths, pa.int64()), pa.array([raw[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    ["part", "doc_id", "within", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per written partition
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    read = blocks.mapInArrow(documents, "part int, doc_id long, within long, n_tokens long, ids binary")
    return read.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids")
