"""Exact searches of many vectors against all others, in blocks.

Vectors are arrays of whole numbers, so that scores are exact. Rows and
searches are cut into blocks of bounded size, and one task compares one block
of searches with one block of rows; it keeps only the best few of each search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.storage import stored

#: Vectors in a block, and how many of them are compared at a time in a task.
BLOCK, ROWS_AT_A_TIME, SEARCHES_AT_A_TIME = 1 << 15, 1 << 11, 1 << 10

#: Longer vectors take no part, so that every score fits into 64 bits.
MAX_LENGTH = float(1 << 31)

#: Relative rounding error allowed for in the bounds of scores.
SLACK = 1e-9


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int, *keep: Column) -> DataFrame:
    """``id``, ``vector`` (each component times ``scale``, rounded down) and its ``length``.

    Rows without an id or vector, with a null, infinite or NaN component, or
    longer than 2 ** 31 after scaling are left out.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = rows.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return usable.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), *keep).withColumn(
        "length", length).filter(F.col("length") < MAX_LENGTH)


def in_blocks(vectors: DataFrame, n: int, *order: Column) -> tuple[DataFrame, int]:
    """``vectors`` stored with a ``block`` number, blocks following ``order``,
    and the number of blocks."""
    blocks = stored(vectors.repartitionByRange(max(1, -(-n // BLOCK)), *order).withColumn("block", F.spark_partition_id()), "vectors")
    return blocks, (blocks.agg(F.max("block")).first()[0] or 0) + 1


def compare(searches: DataFrame, n_searches: int, blocks: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``task`` on each block of rows with the searches that name its
    ``block``, at most about ``BLOCK`` of them at a time."""
    parts = max(1, -(-n_searches // BLOCK))
    dealt = searches.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    copied = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    cell = ["block", "part"]

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        return task(left, right) if len(left) and len(right) else empty

    empty = pa.table({name: pa.array([], pa.int64()) for name in (field.split()[0] for field in schema.split(", "))})
    return dealt.groupBy(*cell).cogroup(copied.groupBy(*cell)).applyInArrow(compared, schema)


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of a matrix, short ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def widest(*tables: pa.Table) -> int:
    return max(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in tables)


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors, dtype=float).sum(1))


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    if len(a) and len(b) and lengths(a).max() * lengths(b).max() < 1 << 52:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def runs(n: int, size: int) -> Iterator[slice]:
    return (slice(at, at + size) for at in range(0, n, size))


class Best:
    """The ``k`` highest scores of each of ``n`` searches, ties to the smaller id.

    ``floor`` and ``last_id`` say what a further row has to beat: those of the
    last place so far, or a known bound while places are free.
    """

    def __init__(self, n: int, k: int, floor: np.ndarray | None = None, last_id: np.ndarray | None = None):
        self.k = k
        self.floor = np.full(n, np.iinfo(np.int64).min) if floor is None else floor.copy()
        self.last_id = np.full(n, np.iinfo(np.int64).max) if last_id is None else last_id.copy()
        self.search, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def offer(self, searches: np.ndarray, ids: np.ndarray, found: np.ndarray, allowed: np.ndarray) -> None:
        """Take what is good enough of the scores ``found`` (searches x ids)."""
        floor, last = self.floor[searches][:, None], self.last_id[searches][:, None]
        good = allowed & ((found > floor) | ((found == floor) & (ids < last)))
        if np.count_nonzero(good) > 4 * self.k * len(searches) and found.shape[1] > self.k:
            worst = np.partition(np.where(good, found, np.iinfo(np.int64).min), -self.k, axis=1)[:, -self.k]
            good &= found >= worst[:, None]
        at, column = np.nonzero(good)
        if not len(at):
            return
        search = np.concatenate([self.search, searches[at]])
        score = np.concatenate([self.score, found[at, column]])
        id_ = np.concatenate([self.id, ids[column]])
        order = np.lexsort((id_, -score, search))
        search, score, id_ = search[order], score[order], id_[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        keep = place < self.k
        self.search, self.score, self.id = search[keep], score[keep], id_[keep]
        full = place == self.k - 1
        self.floor[search[full]], self.last_id[search[full]] = score[full], id_[full]
