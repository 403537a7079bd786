"""Token operators against the tokenizer libraries themselves. All texts are made up."""

import os
import random
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hustings.llm import sentencepiece_scan as pieces
from hustings.llm.byte_bpe import ByteBpe, read_vocabulary
from hustings.llm.jobs import tokenizer_file
from hustings.llm.token_counts import count_tokens
from hustings.llm.token_files import pack, read_token_files, unpack, write_token_files

PARTS = ["a", "B", "'s", "'", "re", "'re", "'ll", " ", "  ", "\n", "\t", "é", "漢", "1", "½", "!", "\x85", "<|endoftext|>", "<|endo", "😀",
         "the ", "ing", "▁", "\r\n", "\x00", "tion"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    return [None, "", " ", "▁", *("".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(3000)), "word " * 3000]


@pytest.fixture(scope="module")
def expected(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_byte_bpe_equals_the_library(spark, texts, expected):
    bpe = ByteBpe.of(read_vocabulary(spark, tokenizer_file("byte_bpe_50k.json")))
    ids, offsets = bpe.encode(pa.array([t or "" for t in texts]))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected


def test_long_runs_take_no_longer_than_their_length(spark):
    bpe = ByteBpe.of(read_vocabulary(spark, tokenizer_file("byte_bpe_50k.json")))
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    long = ["\n" * 1_000_000, "\n \t" * 100_000 + "x", "<|endoftext|>" * 100_000, "a <|endoftext|>\n\n" * 50_000]
    began = time.monotonic()
    ids, offsets = bpe.encode(pa.array(long))
    assert time.monotonic() - began < 20
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [library.encode(t, add_special_tokens=False).ids for t in long]


def test_other_tokenizers_are_refused(spark):
    with pytest.raises(ValueError):
        read_vocabulary(spark, tokenizer_file("word_bpe_49k.json"))


@pytest.mark.parametrize("end_id", [0, 1 << 16])  # the second needs ids of four bytes
def test_counts_and_files(spark, texts, expected, scratch, end_id):
    rows = [(i // 2 if i < 10 else i, t, "x") for i, t in enumerate(texts)]  # some ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    path = tokenizer_file("byte_bpe_50k.json")
    counted = sorted(tuple(r) for r in count_tokens(docs, path).collect())
    assert counted == sorted((i, len((t or "").encode()), len(e), len(e) > 1024) for (i, t, _), e in zip(rows, expected))
    write_token_files(docs, path, f"{scratch}/files", end_id)
    read = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in read] == sorted(i for i, _, _ in rows)
    assert [r.start for r in read] == [0, *np.cumsum([r.n_tokens for r in read])[:-1]]
    crc = lambda ids: zlib.crc32(np.array([*ids, end_id], "<u4").tobytes())
    assert sorted((r.doc_id, zlib.crc32(r.ids)) for r in read) == sorted((i, crc(e)) for (i, _, _), e in zip(rows, expected))


def test_packing_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 2 ** 24, 2 ** 32 - 1], np.uint32)
    for n in range(len(values) + 1):
        assert unpack(*pack(values[:n]), n).tolist() == values[:n].tolist()


@pytest.mark.parametrize("chunk", [50, 1 << 16])
def test_pieces_equal_the_library(spark, texts, chunk):
    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), chunk)
    got = {r.doc_id: r for r in encoded.collect()}
    assert [got[i]["ids"] for i in range(len(texts))] == [library.encode(t or "") for t in texts]
    assert all(r.exact for r in got.values())
    back = {r.doc_id: r.text for r in pieces.decode_pieces(encoded, tokenizer_file("piece_bpe_32k.model")).collect()}
    assert back == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}


def test_pieces_of_many_texts_take_bounded_memory():
    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    model = pieces.PieceModel(library.serialized_model_proto())
    text = "some words that return " * 500
    tracemalloc.start()
    try:
        encoded = model.encode_documents(pa.array([text] * 700))  # 8 MB
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert encoded.field("ids")[699].as_py() == library.encode(text) and peak < 120e6


def test_tokenizers_come_from_the_environment():
    assert tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
