"""Byte-level BPE over Arrow batches, with whole tokens looked up directly.

Most pieces that the split pattern cuts from a text are vocabulary strings
themselves. Which of those strings really encode alone as one token is proved
once, with the tokenizer itself, when the vocabulary is read; at run time such
pieces are matched in bulk and only the distinct remaining ones are merged.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hustings.llm.arrow_text import gather_runs, pieces_at, text_buffer

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
APOSTROPHE, BLANK = 39, 32


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class ByteVocabulary:
    """What tasks need of a tokenizer: a few hundred kB, whatever the corpus."""

    digest: str
    ranks: dict[bytes, int]
    whole: tuple[bytes, ...]
    special: dict[bytes, int]


def read_vocabulary(spark: SparkSession, path: str) -> ByteVocabulary:
    """Read a byte-level BPE ``tokenizer.json``, from a local path or any store Spark reads.

    Raises ValueError for tokenizers of another kind (normalisers, added
    prefix spaces, other split rules), whose tokens this module can't count.
    """
    text = spark.read.text(path, wholetext=True).first()[0] if "://" in path else Path(path).read_text("utf-8")
    spec, tokenizer = json.loads(text), Tokenizer.from_str(text)
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = (model["type"] == "BPE" and not spec.get("normalizer") and split.get("type") == "ByteLevel"
             and split.get("use_regex", True) and not split.get("add_prefix_space")
             and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
             and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]))
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    merged = [model["vocab"][a + b] for a, b in merges]
    if not plain or merged != sorted(merged):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer with ids in merge order")
    symbols = byte_symbols()
    special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(symbols[c] for c in s): i for s, i in model["vocab"].items() if s.encode() not in special}
    return ByteVocabulary(hashlib.sha256(text.encode()).hexdigest(), ranks, whole_tokens(tokenizer, ranks), special)


def whole_tokens(tokenizer: Tokenizer, ranks: dict[bytes, int]) -> tuple[bytes, ...]:
    """The vocabulary strings that the tokenizer encodes, alone, as their own single token."""
    readable = {}
    for piece, rank in ranks.items():
        try:
            readable[piece.decode()] = rank
        except UnicodeDecodeError:
            continue  # part of a character: never a piece of its own
    encoded = tokenizer.encode_batch(list(readable), add_special_tokens=False)
    return tuple(s.encode() for (s, rank), e in zip(readable.items(), encoded) if e.ids == [rank])


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    everything = "".join(map(chr, range(0x110000)))
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, everything):
            classes[run.start():run.end()] = kind
    return classes


class ByteBpe:
    """Encodes arrays of texts with one vocabulary; built once per Python worker."""

    _built: dict[str, ByteBpe] = {}

    def __init__(self, vocabulary: ByteVocabulary):
        self.special = vocabulary.special
        self.classes = character_classes()
        known = dict.fromkeys(vocabulary.whole) | dict.fromkeys(vocabulary.special)
        self.known = pa.array(list(known), pa.binary())
        self.known_ids = np.array([vocabulary.special.get(p, vocabulary.ranks.get(p)) for p in known], np.uint32)
        self.newline = vocabulary.ranks[b"\n"]
        # every piece is merged alone: lines of the joined text are whole pieces
        self.merger = tiktoken.Encoding("pieces", pat_str=r"[^\n]+|\n", mergeable_ranks=vocabulary.ranks, special_tokens={})
        self.space_merger = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=vocabulary.ranks, special_tokens={})

    @classmethod
    def of(cls, vocabulary: ByteVocabulary) -> ByteBpe:
        if vocabulary.digest not in cls._built:
            cls._built[vocabulary.digest] = cls(vocabulary)
        return cls._built[vocabulary.digest]

    def special_spans(self, data: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Where special tokens stand inside single texts."""
        spans = []
        for token in self.special:
            at = data.find(token)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, side="right"))
                if at + len(token) <= offsets[text]:
                    spans.append((at, at + len(token)))
                    at = data.find(token, at + len(token))
                else:
                    at = data.find(token, at + 1)
        return spans

    def split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte offsets at which the pieces of all texts begin.

        Pieces are runs of letters, of numbers or of other characters, each
        with one blank before it; English contractions; and white space, whose
        last character stays with what follows.
        """
        if not len(data):
            return np.empty(0, np.int64)
        raw = data.tobytes()
        spans = self.special_spans(raw, offsets)
        breaks = np.unique(np.concatenate([offsets[:-1], np.array(spans, np.int64).ravel()]))
        breaks = breaks[breaks < len(data)]
        if data.max() < 128:
            at, points = None, data
        else:
            at = np.flatnonzero((data & 0xC0) != 0x80)
            points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
            breaks = np.searchsorted(at, breaks)
        kinds = self.classes[points]
        new_text = np.zeros(len(kinds) + 3, bool)  # a margin stands for the end
        new_text[breaks] = new_text[len(kinds):] = True
        starts = new_text.copy()
        starts[1:len(kinds)] |= kinds[1:] != kinds[:-1]
        space = kinds == SPACE
        last = np.flatnonzero(space[:-1] & ~space[1:] & ~new_text[1:len(kinds)])
        starts[last] = True
        starts[last + 1] = points[last] != BLANK
        quotes = np.flatnonzero((points == APOSTROPHE) & starts[:len(kinds)])
        quotes = quotes[~new_text[quotes + 1]]
        if len(quotes):
            first = points[quotes + 1]
            second = np.where(new_text[quotes + 2], 0, points[np.minimum(quotes + 2, len(points) - 1)])
            short = np.isin(first, [ord(c) for c in "stmd"])
            long = np.zeros(len(quotes), bool)
            for a, b in ("re", "ve", "ll"):
                long |= (first == ord(a)) & (second == ord(b))
            starts[quotes[short | long] + 1] = False
            starts[quotes[short] + 2] = True
            starts[quotes[long] + 3] = True
        starts = np.flatnonzero(starts[:len(kinds)])
        starts = starts if at is None else at[starts]
        if spans:
            begins, ends = np.array(sorted(spans)).T
            before = np.searchsorted(begins, starts) - 1  # the last special token that begins earlier
            starts = starts[(before < 0) | (starts >= np.maximum.accumulate(ends)[before])]
        return starts

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct pieces without line feeds, flat, and how many each has."""
        if not len(pieces):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), b"\n")[0].as_py()
        ids = self.merger.encode_to_numpy(lines.decode())
        ends = np.append(np.flatnonzero(ids == self.newline), len(ids))
        return ids[ids != self.newline], np.diff(ends, prepend=-1) - 1

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each piece's index among the distinct ones, the first piece of each
        text, and the distinct pieces' ids: flat, with starts and lengths."""
        data, offsets = text_buffer(texts)
        starts = self.split(data, offsets)
        coded = pieces_at(data, np.append(starts, len(data))).dictionary_encode()
        distinct = coded.dictionary
        found = pc.index_in(distinct, value_set=self.known)
        whole = found.is_valid().to_numpy(zero_copy_only=False)
        spaces = pc.match_substring(distinct, "\n").to_numpy(zero_copy_only=False) & ~whole
        words = ~whole & ~spaces
        merged, merged_lengths = self.merge(distinct.filter(pa.array(words)))
        # white space with line feeds can't share a joined text: each run is merged by itself
        runs = [self.space_merger.encode_to_numpy(p.decode()) for p in distinct.filter(pa.array(spaces)).to_pylist()]
        flat = np.concatenate([self.known_ids[found.drop_null().to_numpy()], merged, *runs])
        order = np.concatenate([np.flatnonzero(x) for x in (whole, words, spaces)])
        ordered = np.concatenate([np.ones(whole.sum(), np.int64), merged_lengths, np.array([len(r) for r in runs], np.int64)])
        begin, lengths = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        begin[order], lengths[order] = np.cumsum(ordered) - ordered, ordered
        index = coded.indices.to_numpy()
        return index, np.searchsorted(starts, offsets), flat, begin, lengths

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        index, firsts, _, _, lengths = self.pieces(texts)
        return np.diff(np.append(0, np.cumsum(lengths[index]))[firsts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the offsets of each text in it."""
        index, firsts, flat, begin, lengths = self.pieces(texts)
        return gather_runs(flat, begin[index], lengths[index]), np.append(0, np.cumsum(lengths[index]))[firsts]
