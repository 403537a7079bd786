"""Hard negatives for training an embedding model: rows of another label that
lie almost as close to an anchor as its own label's nearest rows.

Every vector is summarised by the mean and deviation of its segments. A score
lies within the product of the means, plus or minus that of the deviations,
summed over segments. Coarse segments are tried first, finer ones where a row
may still count, and exact scores are computed only for what is left.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm import vectors as V
from hustings.llm.storage import stored

#: Segments a vector is cut into, coarse to fine.
SEGMENTS = (1, 4, 16)


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each fineness the segments' means and deviations, each times the
    root of the segment's width, so that their products add up to scores."""
    out = []
    for n in SEGMENTS:
        wide = -(-vectors.shape[1] // n) or 1
        cut = np.zeros((len(vectors), n * wide))
        cut[:, :vectors.shape[1]] = vectors
        cut = cut.reshape(len(vectors), n, wide)
        out.append((cut.mean(2) * wide ** 0.5, cut.std(2) * wide ** 0.5))
    return out


class Block:
    """One block of rows, ready to be searched."""

    def __init__(self, table: pa.Table, width: int):
        self.vectors, self.ids, self.labels = V.matrix(table["vector"], width), table["id"].to_numpy(), table["label"].to_numpy()
        self.long, self.levels = V.lengths(self.vectors), summaries(self.vectors)

    def within(self, other: Block, able: np.ndarray, near: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the searches ``able`` and of ``other``'s rows ``near`` that
        may have a score between ``low`` and ``high`` with each other."""
        for (means, spread), (other_means, other_spread) in zip(self.levels, other.levels):
            middle, around = means[able] @ other_means[near].T, spread[able] @ other_spread[near].T
            around += V.SLACK * np.outer(self.long[able], other.long[near])
            may = (middle + around >= low[able][:, None]) & (middle - around <= high[able][:, None])
            able, near = able[may.any(1)], near[may.any(0)]
        return able, near


def find_positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A task that finds each anchor's best ``k`` rows of its own label in one block."""

    def find(anchors: pa.Table, table: pa.Table) -> pa.Table:
        width = V.widest(anchors, table)
        block, out = Block(table, width), []
        for part in V.runs(len(anchors), V.SEARCHES_AT_A_TIME):
            asked = Block(anchors.slice(part.start, V.SEARCHES_AT_A_TIME), width)
            best = V.Best(len(asked.ids), k)
            for chunk in V.runs(len(block.ids), V.ROWS_AT_A_TIME):
                able, near = asked.within(block, np.arange(len(asked.ids)), np.arange(len(block.ids))[chunk],
                                          best.floor, np.full(len(asked.ids), np.inf))
                allowed = (asked.labels[able][:, None] == block.labels[near]) & (asked.ids[able][:, None] != block.ids[near])
                best.offer(able, block.ids[near], V.scores(asked.vectors[able], block.vectors[near]), allowed)
            out.append(pa.table({"anchor_id": asked.ids[best.search], "positive_id": best.id, "positive_score": best.score}))
        return pa.concat_tables(out)

    return find


def find_negatives(k: int, least_percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A task that finds, for each anchor and positive, the best ``k`` rows of
    other labels in one block that score at most as high as the positive."""

    def find(anchors: pa.Table, table: pa.Table) -> pa.Table:
        width = V.widest(anchors, table)
        block, out = Block(table, width), []
        for part in V.runs(len(anchors), V.SEARCHES_AT_A_TIME):
            rows = anchors.slice(part.start, V.SEARCHES_AT_A_TIME)
            asked = Block(rows, width)
            positives = V.matrix(rows["positive_scores"], V.pc.max(V.pc.list_value_length(rows["positive_scores"])).as_py())
            named = V.matrix(rows["positive_ids"], positives.shape[1])
            real = np.arange(positives.shape[1]) < V.pc.list_value_length(rows["positive_ids"]).to_numpy()[:, None]
            real &= positives >= 0  # below zero, four fifths of a score are more than the score
            least = -(-positives * least_percent // 100)
            nothing = np.full(len(asked.ids), np.iinfo(np.int64).min)
            bests = [V.Best(len(asked.ids), k, low - 1, nothing) for low in least.T]
            high = np.where(real, positives, -np.inf).max(1)
            for chunk in V.runs(len(block.ids), V.ROWS_AT_A_TIME):
                low = np.where(real, np.stack([b.floor for b in bests], 1), np.inf).min(1)
                able, near = asked.within(block, np.flatnonzero(real.any(1)), np.arange(len(block.ids))[chunk], low, high)
                other = asked.labels[able][:, None] != block.labels[near]
                found = V.scores(asked.vectors[able], block.vectors[near])
                for j, best in enumerate(bests):
                    best.offer(able, block.ids[near], found, other & real[able, j][:, None] & (found <= positives[able, j][:, None]))
            out += [pa.table({"anchor_id": asked.ids[b.search], "positive_id": named[b.search, j], "negative_id": b.id,
                              "positive_score": positives[b.search, j], "negative_score": b.score}) for j, b in enumerate(bests)]
        return pa.concat_tables(out)

    return find


def first_rows(df: DataFrame, k: int, group: list[str], score: str, name: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), name)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label: str | Column = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of components, each times ``scale`` and rounded
    down. An anchor's positives are the ``positives`` other rows of its label
    with the highest scores. For each, the result has the first ``negatives``
    rows of other labels that score at least ``least_percent`` of the positive
    and no more than it. Ties go to the smaller id.

    Rows without an id, label or vector, or with a null, NaN or infinite
    component take no part; short vectors count as filled up with zeros. Of rows
    that share an id, each can be found, but only one is the anchor. Positives
    with a score below zero have no negatives. Other columns are ignored.
    """
    label = (F.col(label) if isinstance(label, str) else label).cast("long")
    labelled = V.whole_vectors(rows.filter(label.isNotNull()), id_col, vector_col, scale, label.alias("label"),
                               F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    vectors = stored(labelled, "whole_vectors")
    n, n_anchors = vectors.agg(F.count("id"), F.count_if("asks")).first()
    blocks, n_blocks = V.in_blocks(vectors.drop("asks"), n, F.col("label"), F.col("id"))
    labels = blocks.groupBy("block").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    anchors = vectors.filter("asks").groupBy("id").agg(F.min(F.struct("vector", "label")).alias("a")).select("id", "a.*")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")

    same = anchors.select("*", everywhere).join(labels, "block").filter("label between low and high").drop("low", "high")
    near = V.compare(same, n_anchors, blocks, find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = first_rows(near, positives, ["anchor_id"], "positive_score", "positive_id")
    listed = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("near"))
    asked = stored(anchors.join(listed, "id").select("id", "vector", "label", F.col("near.positive_id").alias("positive_ids"),
                                                     F.col("near.positive_score").alias("positive_scores")), "positives")

    other = asked.select("*", everywhere).join(labels, "block").filter("low <> label or high <> label").drop("low", "high")
    hard = V.compare(other, n_anchors, blocks, find_negatives(negatives, least_percent),
                     "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first_rows(hard, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
