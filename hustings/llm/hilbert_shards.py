"""Shards of equal row counts whose files can be skipped by several columns.

Each metadata column is cut into ranges: numbers into equally filled ones,
texts into ones with equally many distinct values. A document's ranges
name a cell of a cube, and a Hilbert curve numbers the cells so that neighbours
on the curve are neighbours in every column. Sorted that way, each file covers
narrow ranges of all columns at once, and readers skip files by any of them.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 4
DIMENSIONS = ("source", "lang", "n_chars")


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Place of a cell on the Hilbert curve through a cube of ``2 ** bits`` cells a side.

    From the coarsest bit on, each level reads which half the cell lies in for
    every axis, as a Gray code, and turns the remaining cube so that the
    curve's entry comes first.
    """
    axes = len(point)
    entry, turn, index = 0, 0, 0

    def rotate(value: int, by: int) -> int:
        by %= axes
        return (value >> by | value << (axes - by)) & ((1 << axes) - 1)

    for level in range(bits - 1, -1, -1):
        corner = sum((value >> level & 1) << axis for axis, value in enumerate(point))
        gray = rotate(corner ^ entry, turn + 1)
        step = gray
        for shift in range(1, axes):
            step ^= gray >> shift
        index = index << axes | step
        back = max(0, 2 * ((step - 1) // 2))
        entry ^= rotate(back ^ back >> 1 if step else 0, -(turn + 1))
        edge = step if step % 2 else step - 1
        trailing = 0 if step == 0 else ((~edge & (edge + 1)).bit_length() - 1) % axes
        turn = (turn + trailing + 1) % axes
    return index


def text_limits(docs: DataFrame, name: str, ranges: int) -> list[str]:
    """Where the ranges of a text column begin, but for the first; whole values are compared."""
    values = docs.select(F.col(name).alias("value")).filter("value is not null").distinct().repartitionByRange(ranges, "value")
    firsts = values.groupBy(F.spark_partition_id().alias("range")).agg(F.min("value").alias("first")).orderBy("range").collect()
    return [r["first"] for r in firsts[1:]]  # fewer than ``ranges``


def curve_position(docs: DataFrame, dimensions: tuple[str, ...], bits: int) -> Column:
    """Number of each row's cell on the curve; null counts as the lowest value."""
    side = 1 << bits
    steps = [i / side for i in range(1, side)]
    texts = {d for d, kind in docs.select(*dimensions).dtypes if kind == "string"}
    numbers = {d: F.col(d).cast("double") for d in dimensions if d not in texts}
    edges = docs.agg(F.count(F.lit(1)), *(F.percentile_approx(n, steps).alias(d) for d, n in numbers.items())).first()
    cell = F.lit(0)
    for name in dimensions:
        value, limits = (F.col(name), text_limits(docs, name, side)) if name in texts else (numbers[name], edges[name])
        above = sum(((value >= limit).cast("int") for limit in limits or []), F.lit(0))
        cell = cell * side + F.coalesce(above, F.lit(0))
    # a table of side ** dimensions numbers: 4,096 as configured
    return F.get(F.lit([hilbert_index(p, bits) for p in product(range(side), repeat=len(dimensions))]), cell)


def spare_names(columns: list[str], *names: str) -> list[str]:
    """``names`` with underscores before them, as many as no column begins with."""
    mark = "_"
    while any(c.startswith(mark) for c in columns):
        mark += "_"
    return [mark + name for name in names]


def write_shards(docs: DataFrame, path: str, shards: int, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = BITS) -> DataFrame:
    """Write ``docs`` along the curve to ``path`` and return what was written,
    with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 in each shard).

    Shards are consecutive runs whose row counts differ by one at most. Every
    row is kept, repeated ones and nulls in any column included; columns named
    ``shard`` or ``slot`` are replaced, all others stay. A frequent value fills
    one range, within which rows are spread by ``doc_id`` and text.
    """
    docs = docs.drop("shard", "slot")
    curve, part, at, before, total, rank = spare_names(docs.columns, "curve", "part", "at", "before", "total", "rank")
    order = [curve, "doc_id", F.crc32("text")]
    number = F.monotonically_increasing_id()
    docs.withColumn(curve, curve_position(docs, dimensions, bits)).repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        at, number).withColumns({part: F.shiftright(at, 33), at: F.col(at).bitwiseAND((1 << 33) - 1)}).write.parquet(path)
    written = docs.sparkSession.read.parquet(path)
    parts = written.groupBy(part).agg(F.count(F.lit(1)).alias("n"))  # one row per written partition
    offsets = parts.select(part, (F.sum("n").over(Window.orderBy(part)) - F.col("n")).alias(before),
                           F.sum("n").over(Window.partitionBy()).alias(total))
    numbered = written.join(F.broadcast(offsets), part).withColumn(rank, F.col(before) + F.col(at)).withColumn(
        "shard", F.expr(f"{rank} * {shards} div {total}"))
    first = F.expr(f"(shard * {total} + {shards} - 1) div {shards}")
    return numbered.withColumn("slot", F.col(rank) - first).withColumn("shard", F.col("shard").cast("int")).drop(
        part, at, before, total, rank, curve)
