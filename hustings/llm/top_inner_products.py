"""The vectors with the highest inner products with each query vector, exactly.

Vectors are taken by descending length. Rotated to their principal axes, most
of a product lies in its first terms; what the other terms can add is bounded
by the lengths of both remainders (Cauchy-Schwarz). Rows that can't reach a
query's last place any more are left out before their score is computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm import vectors as V
from hustings.llm.storage import stored

FOUND = "query_id long, vec_id long, score long"


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all ``vectors``, the most important first.
    Only sums of products of components, ``width`` squared, reach the driver."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            part = V.matrix(pa.chunked_array([batch.column(0)]), width).astype(float)
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.select("vector").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value")).toPandas()
    gram = np.zeros(width * width)
    gram[sums["at"]] = sums.iloc[:, 1]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def search_block(axes: np.ndarray, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A task that finds each query's best ``k`` rows of one block."""
    width = len(axes)
    heads = sorted({width // 8, width // 2} - {0})

    def tails(rotated: np.ndarray) -> dict[int, np.ndarray]:
        return {h: V.lengths(rotated[:, h:]) for h in heads}

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        rows, ids = V.matrix(block["vector"], width), block["id"].to_numpy()
        long = V.lengths(rows)
        order = np.lexsort((ids, -long))
        rows, ids, long = rows[order], ids[order], long[order]
        rotated = rows @ axes
        row_tails = tails(rotated)
        out = []
        for part in V.runs(len(queries), V.SEARCHES_AT_A_TIME):
            asked = queries.slice(part.start, V.SEARCHES_AT_A_TIME)
            query, query_ids = V.matrix(asked["vector"], width), asked["id"].to_numpy()
            query_long, turned = V.lengths(query), query @ axes
            query_tails = tails(turned)
            best = V.Best(len(query), k, asked["floor"].to_numpy(), asked["last_id"].to_numpy())
            for chunk in V.runs(len(rows), V.ROWS_AT_A_TIME):
                able = np.flatnonzero(query_long * long[chunk][0] * (1 + V.SLACK) >= best.floor)
                if not len(able):
                    break
                near = np.arange(len(rows))[chunk]
                for h in heads:
                    most = (turned[able, :h] @ rotated[near, :h].T + np.outer(query_tails[h][able], row_tails[h][near])
                            + V.SLACK * np.outer(query_long[able], long[near]))
                    reach = most >= best.floor[able][:, None]
                    able, near = able[reach.any(1)], near[reach.any(0)]
                best.offer(able, ids[near], V.scores(query[able], rows[near]), query_ids[able][:, None] != ids[near])
            out.append(pa.table({"query_id": query_ids[best.search], "vec_id": best.id, "score": best.score}))
        return pa.concat_tables(out)

    return search


def top_inner_products(rows: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: for each row that meets
    ``is_query`` the ``k`` other rows with the highest inner product of their
    components, each times ``scale`` and rounded down. Ties go to the smaller id.

    Rows without an id or vector, or with a null, NaN or infinite component take
    no part; short vectors count as filled up with zeros. Of rows that share an
    id, each can be found, but one is the query, and none is its own result.
    Other columns are ignored. Fewer than ``k`` other rows give fewer results.

    Each query first meets the longest vectors, which sets what others have to
    beat, and is then sent only to blocks whose vectors are long enough for it.
    """
    vectors = stored(V.whole_vectors(rows, id_col, vector_col, scale, F.coalesce(is_query, F.lit(False)).alias("asks")), "whole_vectors")
    n, n_queries, width = vectors.agg(F.count("id"), F.count_if("asks"), F.max(F.size("vector"))).first()
    axes = principal_axes(vectors, max(width or 0, 1))
    blocks, n_blocks = V.in_blocks(vectors.drop("asks"), n, F.desc("length"), F.col("id"))
    queries = vectors.filter("asks").groupBy("id").agg(F.min(F.struct("vector", "length")).alias("q")).select("id", "q.*")
    task = search_block(axes, k)

    open_end = queries.select("id", "vector", F.lit(0).alias("block"), F.lit(-1 << 63).alias("floor"), F.lit((1 << 63) - 1).alias("last_id"))
    first = stored(V.compare(open_end, n_queries, blocks.filter("block = 0"), task, FOUND), "first_results")
    last = F.max(F.struct((-F.col("score")).alias("lost"), "vec_id"))
    full = first.groupBy(F.col("query_id").alias("id")).agg(last.alias("last"), F.count("*").alias("n")).filter(F.col("n") >= k)
    reach = blocks.filter("block > 0").groupBy("block").agg(F.max("length").alias("longest"))
    others = F.explode(F.sequence(F.lit(1), F.lit(max(n_blocks - 1, 1)))).alias("block")
    further = (queries.join(full, "id", "left")
               .select("id", "vector", "length", F.coalesce(-F.col("last.lost"), F.lit(-1 << 63)).alias("floor"),
                       F.coalesce("last.vec_id", F.lit((1 << 63) - 1)).alias("last_id"), others)
               .join(reach, "block").filter(F.col("length") * F.col("longest") * (1 + V.SLACK) >= F.col("floor")))
    rest = V.compare(further.select("id", "vector", "block", "floor", "last_id"), n_queries, blocks.filter("block > 0"), task, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.union(rest).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
