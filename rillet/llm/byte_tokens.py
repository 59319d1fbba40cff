"""Byte-level BPE: texts to token ids and back, on padded matrices of many words at once.

A text is split into pieces by a fixed pattern, and every distinct piece is encoded
once. Pieces of about the same length fill the rows of a matrix, one token a cell,
at first one for each byte. In every round each row merges its leftmost pair of the
lowest rank, looked up in a hash table of all pairs, and closes the gap, until no
pair of it has a rank.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contractions, words, numbers, runs of other signs, each with a space before it, and white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded pieces that a task remembers; most pieces of a text are among them.
REMEMBERED = 500_000

# A round moves a whole row, so pieces of more bytes than this are merged one by one from a heap.
LONGEST_ROW = 2048

# Cells of one matrix.
CELLS = 1 << 20

_NONE = np.int32(np.iinfo(np.int32).max)


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = PIECES) -> DataFrame:
    """``<id_col>, ids`` of every document: its token ids as little-endian unsigned 32-bit numbers.

    ``ranks`` is the path of a tiktoken rank file, which must hold all single bytes.
    Control strings in a text are ordinary text. A null or empty text has no tokens;
    repeated ids stay separate rows, and other columns are ignored. The time for a
    piece grows with its length times the logarithm of it, however long it is.
    """
    shared = _shared(docs, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(_vocabulary(shared.value), pattern)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                ids = encoder.encode([text or "" for text in batch["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(ids, pa.binary())], names=["id", "ids"])

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return named.mapInArrow(run, f"id {named.schema['id'].dataType.simpleString()}, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """The rows with ``bytes_col``: the bytes that the token ids stand for.

    It takes the place of a column of that name. Null ids stay null. Bytes and not a
    string, as a cut row of ids may end inside a character.
    """
    shared = _shared(encoded, ranks)
    rest = encoded.drop(bytes_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _vocabulary(shared.value).tokens
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = [ids if ids is None else _joined(tokens, ids) for ids in batch[ids_col].to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, bytes_col])

    return rest.mapInArrow(run, rest.withColumn(bytes_col, F.lit(None).cast("binary")).schema)


def _shared(df: DataFrame, ranks: str) -> Broadcast[str]:
    with open(ranks, encoding="ascii") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def _joined(tokens: pa.Array, ids: bytes) -> bytes:
    """The bytes of the tokens with these ids, one after the other."""
    taken = tokens.take(pa.array(np.frombuffer(ids, "<u4")))
    data = taken.buffers()[2]
    return data.to_pybytes() if data else b""


class _Vocabulary:
    """Tokens by id, and the ranks of all pairs of tokens that merge, in a hash table with open addressing."""

    def __init__(self, ranks: str):
        rows = [line.split() for line in ranks.splitlines() if line]
        self.ids = {base64.b64decode(token): int(rank) for token, rank in rows}
        by_id: list[bytes | None] = [None] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            by_id[i] = token
        self.tokens = pa.array(by_id, pa.binary())
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.pairs = {
            (self.ids[token[:cut]], self.ids[token[cut:]]): i
            for token, i in self.ids.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ids and token[cut:] in self.ids
        }
        keys = np.array([a << 32 | b for a, b in self.pairs], np.int64)
        self._bits = max(len(keys), 1).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NONE, np.int32)
        ranks_of_keys = np.array(list(self.pairs.values()), np.int32)
        place, left = self._place(keys), np.arange(len(keys))
        while len(left):
            free = left[self._keys[place[left]] == -1]
            self._keys[place[free]] = keys[free]
            left = left[self._keys[place[left]] != keys[left]]
            place[left] = (place[left] + 1) & (len(self._keys) - 1)
        self._ranks[place] = ranks_of_keys

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self._bits)).astype(np.int64)

    def pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens; the highest number where a pair does not merge or a token is missing (-1)."""
        keys = (a.astype(np.int64) << 32 | b).ravel()
        keys[keys < 0] = -1
        place = self._place(keys)
        open_ = np.flatnonzero((self._keys[place] != keys) & (self._keys[place] != -1))
        while len(open_):
            place[open_] = (place[open_] + 1) & (len(self._keys) - 1)
            there = self._keys[place[open_]]
            open_ = open_[(there != keys[open_]) & (there != -1)]
        return np.where(keys == -1, _NONE, self._ranks[place]).reshape(a.shape)


@lru_cache(maxsize=2)
def _vocabulary(ranks: str) -> _Vocabulary:
    return _Vocabulary(ranks)


class _Encoder:
    """Encodes texts and remembers their pieces."""

    def __init__(self, vocabulary: _Vocabulary, pattern: str):
        self._vocabulary = vocabulary
        self._find = regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        # A piece that is looked up for the first time gets the next number.
        self._number: defaultdict[str, int] = defaultdict()
        self._number.default_factory = self._number.__len__
        self._known: list[bytes] = []

    def encode(self, texts: list[str]) -> list[bytes]:
        numbers = [np.fromiter(map(self._number.__getitem__, self._find(text)), np.int32) for text in texts]
        new = [piece.encode() for piece in islice(self._number, len(self._known), None)]
        self._known += encoded_pieces(new, self._vocabulary)
        ids = [b"".join(map(self._known.__getitem__, own.tolist())) for own in numbers]
        if len(self._known) > REMEMBERED:
            self._forget()
        return ids


def encoded_pieces(pieces: list[bytes], vocabulary: _Vocabulary) -> list[bytes]:
    """The ids of each piece; one that is a token itself has only that."""
    found: list[bytes] = [b""] * len(pieces)
    by_width = defaultdict(list)
    for i, piece in enumerate(pieces):
        whole = vocabulary.ids.get(piece)
        if whole is not None:
            found[i] = whole.to_bytes(4, "little")
        elif len(piece) > LONGEST_ROW:
            found[i] = _merged_from_heap(piece, vocabulary)
        else:
            by_width[1 << (len(piece) - 1).bit_length()].append(i)
    for width, own in by_width.items():
        for at in range(0, len(own), CELLS // width):
            part = own[at : at + CELLS // width]
            for i, ids in zip(part, _merged_rows([pieces[i] for i in part], width, vocabulary)):
                found[i] = ids
    return found


def _merged_rows(pieces: list[bytes], width: int, vocabulary: _Vocabulary) -> list[bytes]:
    lengths = np.array([len(piece) for piece in pieces])
    cells = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(-1, width)
    column = np.arange(width)
    ids = np.where(column < lengths[:, None], vocabulary.of_byte[cells], np.int32(-1))
    ranks = vocabulary.pair_ranks(ids[:, :-1], ids[:, 1:])
    ranks = np.concatenate([ranks, np.full((len(ids), 1), _NONE)], axis=1)
    row, found = np.arange(len(ids)), [b""] * len(ids)
    while len(row):
        at = ranks.argmin(1)
        best = ranks[np.arange(len(row)), at]
        done = best == _NONE
        for i, own in zip(row[done], ids[done]):
            found[i] = own[: lengths[i]].astype("<u4").tobytes()
        row, ids, ranks, at, best = row[~done], ids[~done], ranks[~done], at[~done], best[~done]
        lengths[row] -= 1
        # The pair's first cell takes the merged token, whose id is the rank; all cells after the second move up.
        each, moved = np.arange(len(row)), column[:-1] > at[:, None]
        ids[each, at] = best
        np.copyto(ids[:, :-1], ids[:, 1:].copy(), where=moved)
        np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=moved)
        ids[:, -1], ranks[:, -1] = -1, _NONE
        after = np.where(at + 1 < width, ids[each, np.minimum(at + 1, width - 1)], -1)
        ranks[each, at] = vocabulary.pair_ranks(best, after)
        inner = np.flatnonzero(at)
        ranks[inner, at[inner] - 1] = vocabulary.pair_ranks(ids[inner, at[inner] - 1], best[inner])
    return found


def _merged_from_heap(piece: bytes, vocabulary: _Vocabulary) -> bytes:
    """The same merges for one long piece: the lowest rank first, and the leftmost of equal ones."""
    ids: list[int] = vocabulary.of_byte[np.frombuffer(piece, np.uint8)].tolist()
    before, after, rank_of = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1)), vocabulary.pairs.get
    heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (r := rank_of((a, b))) is not None]
    heapq.heapify(heap)
    while heap:
        rank, i, a, b = heapq.heappop(heap)
        j = after[i]
        if ids[i] != a or j == len(ids) or ids[j] != b:
            continue
        ids[i], ids[j], after[i] = rank, -1, after[j]
        if after[j] < len(ids):
            before[after[j]] = i
        for x, y in ((before[i], i), (i, after[i])):
            if x >= 0 and y < len(ids) and (r := rank_of((ids[x], ids[y]))) is not None:
                heapq.heappush(heap, (r, x, ids[x], ids[y]))
    return np.array([i for i in ids if i >= 0], "<u4").tobytes()
