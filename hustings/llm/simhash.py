"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.components import connected_components
from hustings.llm.golay import WORD, fuzzy_keys
from hustings.llm.line_dedup import document
from hustings.llm.storage import stored

#: Shingles whose bits are counted at a time, to bound memory on very long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash: each bit is 1 where over half the shingles' hashes have it set.

    Words are split at ASCII white space after lower-casing A-Z; a text with
    fewer words than a shingle is one shingle, and one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    ones, n = np.zeros(64, np.int64), len(words) - width + 1
    for at in range(0, n, BLOCK):
        part = words[at:at + BLOCK + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Fingerprint of each whole text as a signed 64-bit number; null is empty."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint((t.as_py() or "").encode(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text)


#: Most bits that may differ, and the blocks of which one is then free of errors.
MAX_DISTANCE = 4
BLOCKS = [(0, 13), (13, 26), (26, 39), (39, 52), (52, 64)]


def fingerprint_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys such that fingerprints within four bits share a key.

    Four wrong bits leave one of five blocks untouched, and put at most two
    into one of two 23-bit words of the remaining bits. A key is the untouched
    block with a fuzzy key of such a word.
    """
    bits = fingerprints.view("<u8")
    rows, keys = [], []
    for i, (low, high) in enumerate(BLOCKS):
        block = (bits >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        above = bits >> np.uint64(high) if high < 64 else np.zeros_like(bits)
        rest = (bits & np.uint64((1 << low) - 1)) | (above << np.uint64(low))
        for j in (0, 1):
            row, key = fuzzy_keys((rest >> np.uint64(WORD * j)) & np.uint64((1 << WORD) - 1))
            rows.append(row)
            keys.append(((2 * i + j) << 25) | (block[row].astype(np.int64) << 12) | key)
    return np.concatenate(rows), np.concatenate(keys)


def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).to_numpy()
        for at in range(0, len(values), BLOCK):
            part = values[at:at + BLOCK]
            rows, keys = fingerprint_keys(part)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(part[rows])], ["key", "fp"])


def spanning_links(values: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Links within one bucket that connect all fingerprints which close pairs
    connect: at most one for each member, however many pairs are close."""
    left = values
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            centre = reached.pop()
            close = np.bitwise_count(left ^ centre) <= MAX_DISTANCE
            if close.any():
                found, left = left[close], left[~close]
                yield found, centre
                reached += list(found)


def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each key; rows come sorted by key."""

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        two = starts[sizes == 2]
        two = two[np.bitwise_count(values[two] ^ values[two + 1]) <= MAX_DISTANCE]
        a, b = [values[two]], [values[two + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            for found, centre in spanning_links(values[start:start + size]):
                a.append(found)
                b.append(np.full(len(found), centre, "<u8"))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view("<i8")) for x in (a, b)], ["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().view("<u8")
        if not len(keys):
            continue
        held.append((keys, values))
        last = int(np.searchsorted(keys, keys[-1]))
        if keys[0] != keys[-1]:  # all but the last key are complete
            whole = held[:-1] + [(keys[:last], values[:last])]
            yield links(*map(np.concatenate, zip(*whole)))
            held = [(keys[last:], values[last:])]
    if held:
        yield links(*map(np.concatenate, zip(*held)))


def with_components(nodes: DataFrame) -> DataFrame:
    """``nodes``, one for each fingerprint ``fp``, with the ``component`` that close ones share."""
    links = (nodes.select("fp").mapInArrow(keyed, "key int, fp long").repartition("key").sortWithinPartitions("key")
             .mapInArrow(linked, "a long, b long"))
    groups = connected_components(links).withColumnRenamed("node", "fp")
    return stored(nodes.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp")), "groups")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most four bits, directly
    or through others.

    One row per row of ``docs`` with ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` in the group; null
    ids are never the smallest unless alone. Texts without words, null ones
    included, have fingerprint zero and are grouped like others. Other columns
    are ignored.

    Equal fingerprints are one node, so copies cost nothing further. The
    fingerprints of one key are handled by one task, at 8 bytes each; it emits
    a spanning tree of the close ones, not their pairs.
    """
    marked = stored(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    nodes = with_components(marked.groupBy("fp").agg(F.min("doc_id").alias("first")))
    first = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = nodes.join(first, "component").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                           "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with all its
    columns: the one with the smallest ``doc_id``, null being the largest.
    Documents of different groups stay, also if their ids are equal or null."""
    marked = stored(docs.select("doc_id", document(), simhash(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc")).alias("first")
    nodes = with_components(marked.groupBy("fp").agg(first))
    kept = nodes.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.doc").alias("_kept"))
    return docs.withColumn("_key", document()).join(kept, F.col("_key") == F.col("_kept"), "left_semi").dropDuplicates(["_key"]).drop("_key")
