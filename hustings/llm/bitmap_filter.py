"""A filter that tells which rows can't find a partner in a join.

One bit for each hash value says whether any wanted row has it. Rows without
their bit need not be shuffled. There are 16 bits or more for each wanted hash,
but 2 ** 28 (32 MB) at most: where still more are wanted, fewer rows are spared,
and the join that follows decides in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in one of Spark's bitmaps, and the fewest and most bitmaps of a filter.
BITS, FEWEST, MOST = 1 << 15, 1 << 8, 1 << 13


def mark_possible(rows: DataFrame, hashed: Column, wanted: DataFrame, name: str, expected: int = 0) -> DataFrame:
    """``rows`` with a boolean column ``name``: false only where no row of
    ``wanted``, a single column of 64-bit hashes, has the hash. ``expected``
    says about how many there are, if more than half a million."""
    bits = BITS * min(MOST, max(FEWEST, 1 << (16 * expected // BITS).bit_length()))
    value = F.pmod(F.col(wanted.columns[0]), F.lit(bits))
    maps = wanted.select(F.floor(value / BITS).alias("_map"), (value % BITS).alias("_bit")).groupBy("_map").agg(
        F.bitmap_construct_agg("_bit").alias("_bits"))
    # rows are joined with 64 bytes only, as each takes a copy of what it meets
    pieces = maps.select("_map", "_bits", F.explode(F.sequence(F.lit(0), F.lit(BITS // 512 - 1))).alias("_i")).select(
        (F.col("_map") * (BITS // 512) + F.col("_i")).alias("_piece"), F.substring("_bits", F.col("_i") * 64 + 1, F.lit(64)).alias("_bits"))
    at = F.col("_at")
    # a byte's number is the code of its character in Latin-1
    byte = F.ascii(F.decode(F.substring("_bits", F.shiftright(at.bitwiseAND(F.lit(511)), 3).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    found = F.call_function("getbit", byte, at.bitwiseAND(F.lit(7)).cast("int"))
    return rows.withColumn("_at", F.pmod(hashed, F.lit(bits))).join(F.broadcast(pieces), F.shiftright(at, 9) == F.col("_piece"), "left").withColumn(
        name, F.coalesce(found == 1, F.lit(False))).drop("_at", "_piece", "_bits")
