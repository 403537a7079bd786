"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

The model's merges never cross from a word to the blank before the next, nor a
line feed, so a text is cut there and each distinct part is encoded once. A giant document is
first cut into chunks of equal length, wherever that falls. The piece that lies
over a cut is the cut's state. For each chunk a transfer matrix says which
states at its two cuts fit together: 0 if they do, minus infinity if not. Their
max-plus products from both ends of a document leave one state for each cut,
after which all chunks are encoded independently.

This rests on a property of byte-pair encoding: a row of pieces is the encoding
of its text exactly if every two neighbours are the encoding of theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from hustings.llm.arrow_text import gather_runs, pieces_at, slices, text_buffer
from hustings.llm.storage import stored

BLANK, MARK, FEED = " ", "▁", "\n"
#: Distinct parts given to the library in one string.
LINES = 500
#: Bytes of text encoded at a time (one text at least): each takes some fifty times as much memory.
SLICE_BYTES = 2 << 20
CHUNK = 1 << 16
ENCODED = pa.struct([("ids", pa.list_(pa.int32())), ("exact", pa.bool_())])
ENCODED_SQL = "ids array<int>, exact boolean"
#: A piece over a cut: characters before and after the cut.
State = tuple[int, int]


class PieceModel:
    """A byte-pair SentencePiece model; built once per Python worker."""

    _built: dict[str, PieceModel] = {}

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        pieces = [p.piece for p in spec.pieces]
        rules = spec.normalizer_spec
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback
                or rules.name != "identity" or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(MARK in p.lstrip(MARK) or FEED in p for p in pieces)):
            raise ValueError("not a byte-pair model with byte fallback, unchanged text and blanks only before words")
        rules.add_dummy_prefix = False  # added here, once for each document
        self.library = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.feed = self.library.encode(FEED)[0]
        self.width = max(map(len, pieces))
        self.lengths = np.array([0 if p.type == p.BYTE else len(p.piece) for p in spec.pieces])
        surfaces = [bytes([int(p.piece[1:-1], 16)]) if p.type == p.BYTE else
                    b"" if p.type == p.CONTROL else p.piece.replace(MARK, BLANK).encode() for p in spec.pieces]
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_lengths = np.array([len(s) for s in surfaces])
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self.pieces = {p.replace(MARK, BLANK) for p in pieces}

    @classmethod
    def of(cls, file: ModelFile) -> PieceModel:
        if file.digest not in cls._built:
            cls._built[file.digest] = cls(file.content)
        return cls._built[file.digest]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts taken as they are (no blank is put before them), and offsets."""
        data, offsets = text_buffer(texts)
        if not len(data):
            return np.empty(0, np.int32), offsets
        blank = data == ord(BLANK)
        feed = data == ord(FEED)
        starts = feed.copy()
        starts[1:] |= (blank[1:] & ~blank[:-1]) | feed[:-1]
        starts[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(starts)
        coded = pieces_at(data, np.append(starts, len(data))).dictionary_encode()
        flat, lengths = self.encode_distinct(coded.dictionary)
        index = coded.indices.to_numpy()
        ids = gather_runs(flat, (np.cumsum(lengths) - lengths)[index], lengths[index])
        return ids, np.append(0, np.cumsum(lengths[index]))[np.searchsorted(starts, offsets)]

    def encode_distinct(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each part, flat, and their numbers. Parts are line feeds, or
        without any: these are given to the library many at a time, as lines."""
        feeds = pc.equal(parts, FEED.encode()).to_numpy(zero_copy_only=False)
        words = parts.filter(pa.array(~feeds))
        cuts = [*range(0, len(words), LINES), len(words)]
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words), FEED.encode()) if len(words) else []
        runs = self.library.encode([run.as_py().decode() for run in lines], num_threads=1)
        ids = np.concatenate([np.array([*run, self.feed], np.int32) for run in runs] or [np.empty(0, np.int32)])
        ends = np.flatnonzero(ids == self.feed)
        lengths = np.ones(len(parts), np.int64)
        lengths[~feeds] = np.diff(ends, prepend=-1) - 1
        flat = np.full(int(lengths.sum()), self.feed, np.int32)
        flat[np.repeat(~feeds, lengths)] = ids[ids != self.feed]
        return flat, lengths

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ``ids``, with the blank that encoding puts first."""
        return gather_runs(self.surface, self.surface_starts[ids], self.surface_lengths[ids]).tobytes()

    def encode_documents(self, texts: pa.Array) -> pa.Array:
        """Each document's ids, and whether these decode to its text again."""
        out = []
        for part in slices(texts, SLICE_BYTES):
            ready = pc.replace_substring(part, MARK, BLANK)
            ready = pc.if_else(pc.equal(ready, ""), "", pc.binary_join_element_wise(BLANK, ready, ""))
            ids, offsets = self.encode(ready)
            sizes = np.append(0, np.cumsum(self.surface_lengths[ids]))[offsets]
            text, begin = self.decode(ids), text_buffer(ready)
            raw = begin[0].tobytes()
            exact = [text[a:b] == raw[c:d] for a, b, c, d in zip(sizes, sizes[1:], begin[1], begin[1][1:])]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            out.append(pa.StructArray.from_arrays([lists, pa.array(exact)], fields=list(ENCODED)))
        return pa.concat_arrays(out) if out else pa.array([], ENCODED)

    def ids(self, text: str) -> list[int]:
        return self.library.encode(text) if text else []

    def span(self, token: int) -> int:
        """Characters of a first or last token; a byte stands for its whole character."""
        return int(self.lengths[token]) or 1

    def states(self, left: str, right: str) -> list[State]:
        """Pieces that may lie over the cut between two texts."""
        found = [(1, 0)]
        for s in range(1, min(self.width, len(left)) + 1):
            for e in range(min(self.width - s, len(right)) + 1):
                piece = left[-s:] + right[:e]
                if s + e > 1 and piece in self.pieces and len(self.ids(piece)) == 1:
                    found.append((s, e))
        return found

    def joins(self, piece: str, rest: str) -> bool:
        """Whether the encoding of ``rest`` may follow ``piece``."""
        first = rest[:self.span(self.ids(rest)[0])] if rest else ""
        return self.ids(piece + first) == self.ids(piece) + self.ids(first)

    def transfer(self, before: str, chunk: str, after: str) -> np.ndarray:
        """Matrix over the states at a chunk's two cuts; one row or column
        where the document begins or ends."""
        text, begin, end = before + chunk + after, len(before), len(before) + len(chunk)
        entries = self.states(before, chunk[:self.width]) if before else [(0, 0)]
        exits = self.states(chunk[-self.width:], after) if after else [(0, 0)]
        words = self.word_starts(text, begin + self.width, end - self.width)

        def fits(entry: State, stop: int) -> bool:
            return entry == (0, 0) or self.joins(text[begin - entry[0]:begin + entry[1]], text[begin + entry[1]:stop])

        def ends(start: int, exit: State) -> bool:
            return exit == (0, 0) or self.span(self.ids(text[start:end + exit[1]])[-1]) == sum(exit)

        if words:
            ok = np.outer([fits(a, words[0]) for a in entries], [ends(words[-1], b) for b in exits])
        else:
            ok = np.array([[fits(a, end + b[1]) and ends(begin + a[1], b) for b in exits] for a in entries])
        return np.where(ok, 0.0, -np.inf)

    @staticmethod
    def word_starts(text: str, low: int, high: int) -> list[int]:
        """The first and last position from ``low`` to ``high`` where a blank follows a word."""
        first, last = low, high
        while 0 <= (first := text.find(BLANK, first, high)) and text[first - 1] == BLANK:
            first += 1
        while 0 <= (last := text.rfind(BLANK, low, last)) and text[last - 1] == BLANK:
            pass
        return [first, last] if 0 <= first <= last else []


@dataclass(frozen=True)
class ModelFile:
    """A model file's bytes, as tasks receive them."""

    content: bytes

    @cached_property
    def digest(self) -> str:
        return hashlib.sha256(self.content).hexdigest()


def read_model(spark: SparkSession, path: str) -> ModelFile:
    """Read a ``.model`` file from a local path or any store Spark reads."""
    return ModelFile(bytes(spark.read.format("binaryFile").load(path).first().content) if "://" in path
                     else Path(path).read_bytes())


def compose(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Max-plus product of two transfer matrices."""
    return np.array([(row[:, None] + right).max(0) for row in left])


def chosen_states(matrices: list[np.ndarray]) -> list[int]:
    """For each inner cut the state on the one path through all chunks."""
    ahead = list(accumulate(matrices, compose))
    behind = list(accumulate(reversed(matrices), lambda done, m: compose(m, done)))[::-1]
    return [int(np.argmax(a[0] + b[:, 0])) for a, b in zip(ahead, behind[1:])]


def encode_giants(giants: DataFrame, model: ModelFile, chunk: int) -> DataFrame:
    """Encode documents longer than ``chunk`` characters by chunks."""

    @F.arrow_udf("array<struct<before: string, chunk: string, after: string>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        width = PieceModel.of(model).width
        for texts in batches:
            out = []
            for text in texts:
                text = BLANK + text.as_py().replace(MARK, BLANK)
                cuts = [i * len(text) // (len(text) // chunk) for i in range(len(text) // chunk + 1)]
                out.append([{"before": text[max(0, a - width):a], "chunk": text[a:b], "after": text[b:b + width]}
                            for a, b in zip(cuts, cuts[1:])])
            yield pa.array(out, pa.list_(pa.struct([(k, pa.string()) for k in ("before", "chunk", "after")])))

    @F.arrow_udf("array<array<double>>")
    def transfer(before: pa.Array, part: pa.Array, after: pa.Array) -> pa.Array:
        pieces = PieceModel.of(model)
        rows = zip(before.to_pylist(), part.to_pylist(), after.to_pylist())
        return pa.array([pieces.transfer(*row).tolist() for row in rows], pa.list_(pa.list_(pa.float64())))

    def choose(document: pd.DataFrame) -> pd.DataFrame:
        document = document.sort_values("no")
        states = chosen_states([np.array([np.asarray(r) for r in m]) for m in document["matrix"]])
        return pd.DataFrame({"row": document["row"], "no": document["no"], "entry": [0, *states], "exit": [*states, 0]})

    @F.arrow_udf(ENCODED_SQL)
    def backtrace(before: pa.Array, part: pa.Array, after: pa.Array, entry: pa.Array, exit: pa.Array) -> pa.Array:
        pieces, texts = PieceModel.of(model), []
        for b, c, a, i, o in zip(*(x.to_pylist() for x in (before, part, after, entry, exit))):
            taken = pieces.states(b, c[:pieces.width])[i][1] if b else 0
            texts.append(c[taken:] + a[:pieces.states(c[-pieces.width:], a)[o][1] if a else 0])
        ids, offsets = pieces.encode(pa.array(texts, pa.string()))
        exact = [pieces.decode(ids[x:y]) == t.encode() for t, x, y in zip(texts, offsets, offsets[1:])]
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
        return pa.StructArray.from_arrays([lists, pa.array(exact)], fields=list(ENCODED))

    # row numbers are drawn before the chunks are dealt out, and once, as these are stored
    numbered = giants.select("doc_id", F.monotonically_increasing_id().alias("row"), cut("text").alias("cut"))
    chunks = stored(numbered.select("doc_id", "row", F.posexplode("cut").alias("no", "c")).select("doc_id", "row", "no", "c.*"), "chunks")
    matrices = chunks.select("row", "no", transfer("before", "chunk", "after").alias("matrix"))
    # one small matrix for each chunk: under a hundredth of the document that is one row already
    states = matrices.groupBy("row").applyInPandas(choose, "row long, no int, entry int, exit int")
    parts = chunks.join(states, ["row", "no"]).select(
        "doc_id", "row", "no", backtrace("before", "chunk", "after", "entry", "exit").alias("e"))
    whole = parts.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct("no", "e.ids"))).alias("parts"),
                                               F.min("e.exact").alias("exact"))
    return whole.select("doc_id", F.flatten("parts.ids").alias("ids"), "exact")


def encode_pieces(docs: DataFrame, model_path: str, chunk: int = CHUNK) -> DataFrame:
    """Token ids of every whole text of ``docs``, repeated rows included.

    Returns ``doc_id``, ``n_tokens``, ``ids`` and ``exact``: whether the ids
    decode to the text again (a text's own U+2581 marks come back as blanks).
    Null and empty texts have no ids. Other columns are ignored. Texts longer
    than ``chunk`` characters are encoded by several tasks, with equal results.
    """
    model = read_model(docs.sparkSession, model_path)

    @F.arrow_udf(ENCODED_SQL)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield PieceModel.of(model).encode_documents(texts)

    length = F.coalesce(F.length("text"), F.lit(0))
    short = docs.filter(length < chunk).select("doc_id", encode("text").alias("e")).select("doc_id", "e.ids", "e.exact")
    encoded = short.union(encode_giants(docs.filter(length >= chunk).select("doc_id", "text"), model, chunk))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "exact")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and the ``text`` that the ``ids`` of each row stand for; null ids give an empty text."""
    model = read_model(encoded.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        pieces = PieceModel.of(model)
        texts = (pieces.decode(np.array(i.as_py() or [], np.int64)) for i in ids)
        return pa.array([t.removeprefix(BLANK.encode()).decode("utf-8", "replace") for t in texts], pa.string())

    return encoded.select("doc_id", decode("ids").alias("text"))
