"""Signatures by which lines that differ in a few words find each other.

Each edit of a word changes two of a line's pairs of neighbouring words at most.
So of the ``2 * edits + 1`` pairs that come first in one order of all pairs, two
close lines share one, wherever it stands. Rare pairs come first: what many
lines quote then brings no two of them together unless they share little else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hustings.llm.arrow_text import slices, text_buffer

#: Pairs are counted in so many groups, which are added up in pieces.
GROUP_BITS, PIECE = 20, 1 << 12
#: Bytes of text taken apart at a time: each takes some forty times as much memory.
SLICE_BYTES = 1 << 20
SPACE = 32
CODES = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def word_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between single spaces, and where each line's begin (and the last one's end)."""
    data, offsets = text_buffer(pc.binary_join_element_wise(lines, "", " "))  # a space ends every word
    codes = CODES[data]
    ends = np.flatnonzero(data == SPACE)
    # neighbouring bytes together, so that their order counts
    codes[1:] *= codes[:-1].copy()
    codes[:1] *= CODES[SPACE]
    hashes = mixed(np.add.reduceat(codes, np.append(0, ends[:-1] + 1)))
    return hashes, np.searchsorted(ends, offsets)


def pair_hashes(words: np.ndarray, begins: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` (one or two) words of a line, and their lines' numbers."""
    line = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    if width == 1:
        return words, line
    inside = line[1:] == line[:-1]
    return mixed(mixed(words[:-1]) + words[1:])[inside], line[:-1][inside]


def groups(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - GROUP_BITS)).astype(np.int64)


def run_width(min_words: int) -> int:
    """Pairs serve unless one word in three may differ, which can leave none whole."""
    return 2 if min_words > 3 else 1


def pair_levels(lines: DataFrame, min_words: int) -> np.ndarray:
    """How often the pairs of each group occur in ``lines`` (``text``), in steps
    of a quarter of a power of two: a byte for each group."""
    width = run_width(min_words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << GROUP_BITS, np.int32)
        for batch in batches:
            for part in slices(batch.column("text"), SLICE_BYTES):
                counts += np.bincount(groups(pair_hashes(*word_hashes(part), width)[0]), minlength=len(counts)).astype(np.int32)
        pieces = counts.reshape(-1, PIECE)
        used = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([pieces[i].tobytes() for i in used], pa.binary())], ["piece", "counts"])

    def level(table: pa.Table) -> pa.Table:
        total = np.zeros(PIECE, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.int32)
        levels = np.minimum(127, np.log2(np.maximum(total, 1)) * 4).astype(np.uint8)
        return pa.table({"piece": table.column("piece")[:1], "levels": pa.array([levels.tobytes()], pa.binary())})

    counted = lines.select("text").mapInArrow(count, "piece int, counts binary")
    levels = np.zeros(1 << GROUP_BITS, np.uint8)
    for row in counted.groupBy("piece").applyInArrow(level, "piece int, levels binary").collect():  # 1 MB, whatever the input
        levels[row.piece * PIECE:(row.piece + 1) * PIECE] = np.frombuffer(row.levels, np.uint8)
    return levels


def rare_pairs(lines: DataFrame, min_words: int) -> DataFrame:
    """``line``, ``pair`` (a hash) and ``sketch`` for the rarest pairs of each of ``lines`` (``line``, ``text``).

    Lines share one if they differ in at most one word for every ``min_words``
    of the shorter. Their sketches, which tell for 64 groups of words whether
    a line has an odd number of them, then differ in two bits an edit at most.
    """
    width, levels = run_width(min_words), pair_levels(lines, min_words)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, first = np.unique(batch.column("line").to_numpy(), return_index=True)  # copies need no signatures of their own
            start = 0
            for part in slices(batch.column("text").take(pa.array(first)), SLICE_BYTES):
                line, pair, sketch = rarest(part, width, min_words, levels)
                yield pa.RecordBatch.from_arrays([pa.array(numbers[start + line]), pa.array(pair.view(np.int64)), pa.array(sketch[line].view(np.int64))],
                                                 ["line", "pair", "sketch"])
                start += len(part)

    return lines.select("line", "text").mapInArrow(choose, "line long, pair long, sketch long")


def rarest(lines: pa.Array, width: int, min_words: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line numbers and hashes of each line's rarest pairs, and all lines' sketches."""
    words, begins = word_hashes(lines)
    sketch = np.bitwise_xor.reduceat(np.uint64(1) << (words >> np.uint64(58)), begins[:-1])
    pairs, line = pair_hashes(words, begins, width)
    # the level takes the place of a hash's highest bits, which only name the group
    ranked = (levels[groups(pairs)].astype(np.uint64) << np.uint64(57)) | (pairs & np.uint64((1 << 57) - 1))
    order = np.lexsort((ranked, line))
    ranked, line = ranked[order], line[order]
    new = np.append(True, (ranked[1:] != ranked[:-1]) | (line[1:] != line[:-1]))[:len(line)]
    ranked, line = ranked[new], line[new]
    rank = np.arange(len(line)) - np.searchsorted(line, line)
    wanted = rank <= np.diff(begins)[line] // min_words * width
    return line[wanted], ranked[wanted], sketch
