"""Byte-level token ids against those of the tiktoken library, and back to the text."""

import base64
import random

import numpy as np
import pytest

from rillet.llm import byte_tokens
from rillet.llm.packing import tokenizer_file

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    tiktoken = pytest.importorskip("tiktoken")
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=byte_tokens.PIECES, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str]:
    """Made-up texts of many alphabets and lengths, some of them a single piece longer than a matrix row."""
    pick = random.Random(5)
    alphabets = ["ab", "aeinrst", "é日本x", "!?.", "ab 1'\n\t", " \u0085 x", "😀👍🏽 "]
    lengths = [1, 2, 17, 300, byte_tokens.LONGEST_ROW, byte_tokens.LONGEST_ROW + 1, 20_000]
    texts = ["".join(pick.choices(a, k=n)) for a in alphabets for n in lengths]
    return [*texts, "<|endoftext|> it's They'LL we'll", "a" * 5000, " " * 5000, "\x00\x1c"]


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark, library):
    rows = [*enumerate([*odd_texts(), "", None, None])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    found = byte_tokens.decode(byte_tokens.encode(docs, RANKS), RANKS).collect()
    assert len(found) == len(rows)
    for row in found:
        text = rows[row.doc_id][1] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text), text[:40]
        assert bytes(row.decoded) == text.encode()


def test_pieces_are_forgotten_without_effect(monkeypatch, library):
    monkeypatch.setattr(byte_tokens, "REMEMBERED", 3)
    with open(RANKS, encoding="ascii") as f:
        encoder = byte_tokens._Encoder(byte_tokens._vocabulary(f.read()), byte_tokens.PIECES)
    for text in ["one two three four five six", "six seven one eight", "two"]:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_empty_tables_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert byte_tokens.encode(empty, RANKS).count() == 0
    ids = spark.createDataFrame([(1, None, "x")], "doc_id long, ids binary, decoded string")
    assert [tuple(r) for r in byte_tokens.decode(ids, RANKS).collect()] == [(1, None, None)]
