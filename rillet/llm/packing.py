"""Best-fit packing: tokenised documents into as few fixed-size sequences as possible.

Documents are tokenised and those longer than a sequence are cut. The pieces are
range-sorted by length. Packing then goes in bulk steps, from the longest length
down: all pieces of one length sweep the sequences that still have room, which
are sorted by their gap, and take the smallest gaps that fit; where more pieces
than gaps meet, the pieces with the lowest ranks win and the others move on to
the next gap, or open new sequences. Gaps are updated before the next step.

Pieces of one length and sequences of one gap are interchangeable, so a step
handles them as runs with counts. There are never more lengths than the capacity,
however many documents there are; the runs tell every piece, by its rank in the
distributed sort, where it goes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.groups import cut_lineage
from rillet.operators.ordering import sorted_with_positions
from rillet.session import fresh_dir

CAPACITY = 2048

# Tokenised words that a task remembers, and as many older ones; most words of a text are among them.
REMEMBERED = 100_000

# Places to note which words have come once.
SEEN = 1 << 21

# Punctuation that a tokenizer sets apart from a word before it.
PUNCTUATION = ".,;:!?*#$%&|"

# The end of the Latin letters that have a single small form.
LATIN_END = 0x130


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenised documents in pieces of at most ``capacity`` tokens.

    Returns ``<id_col>, piece, start, length, ids_crc32`` and, if wanted, ``ids``:
    the token ids as little-endian unsigned 32-bit numbers. ``tokenizer`` is a file
    of the tokenizers library. A document's ids end with ``end_id``, so null and
    empty texts have one piece of one token. Only the last piece is shorter than
    ``capacity``.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    names = ["id", "piece", "start", "length", "ids_crc32", "ids"][: 6 if with_ids else 5]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                rows = []
                for doc, text in zip(*[c.to_pylist() for c in whole.slice(at, 256).columns]):
                    ids = encode(text or "") + end
                    for piece, begin in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[begin : begin + 4 * capacity]
                        rows.append((doc, piece, begin // 4, len(own) // 4, zlib.crc32(own), own)[: len(names)])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    pieces = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema.replace("piece int", "piece long"))
    return pieces.withColumn("piece", F.col("piece").cast("int")).withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, id_col: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """The pieces with their place: ``sequence_id`` and ``offset``.

    ``pieces`` has ``<id_col>, piece, length`` and narrow columns of any other names,
    which stay; lengths are from 1 to ``capacity``. Sequences are filled without
    gaps from offset 0. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    stored = cut_lineage(pieces.select(columns))
    counts = np.zeros(capacity + 1, np.int64)
    for row in stored.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = best_fit(counts)
    before = np.cumsum(counts) - counts
    order = np.lexsort((plan["rank"], plan["length"]))
    plan = {k: v[order] for k, v in plan.items()}
    first = before[plan["length"]] + plan["rank"] + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch["_position"].to_numpy()
            run = np.searchsorted(first, position, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch[c] for c in columns],
                    pa.array(plan["sequence"][run] + position - first[run]),
                    pa.array(plan["offset"][run]),
                ],
                names=[*columns, "sequence_id", "offset"],
            )

    in_order = sorted_with_positions(
        stored, [F.col("length"), F.col(id_col), F.col("piece")], fresh_dir(spark, "packing"), "_position"
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
    return in_order.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def best_fit(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Where ``counts[n]`` pieces of each length n go, as runs.

    A run sends the pieces of ``length`` from ``rank`` on, up to the next run's
    rank, one each to the sequences from ``sequence`` on, at ``offset``.
    """
    capacity = len(counts) - 1
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # (first sequence, count) by gap
    runs, opened = [], 0
    for length in range(capacity, 0, -1):
        left, rank, gap = int(counts[length]), 0, length
        while left:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap > capacity:
                # Open as many sequences as these pieces fill; the loop then finds their gaps.
                new = -(-left // (capacity // length))
                gaps[capacity].append((opened, new))
                opened += new
                gap = capacity
            sequence, n = gaps[gap].pop()
            taken = min(n, left)
            if taken < n:
                gaps[gap].append((sequence + taken, n - taken))
            runs.append((length, rank, sequence, capacity - gap))
            gaps[gap - length].append((sequence, taken))
            left, rank = left - taken, rank + taken
            if gap - length >= length:
                gap -= length
    columns = np.array(runs, np.int64).reshape(-1, 4).T
    return dict(zip(("length", "rank", "sequence", "offset"), columns))


def sequences(pieces: DataFrame, places: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The packed sequences: ``sequence_id, ids, lengths``, from pieces with ids and their places.

    ``lengths`` has the length of every piece in order, for attention that stays
    within a document. No sequence has more than its capacity of tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    joined = pieces.select(id_col, "piece", "ids").join(places, [id_col, "piece"])
    return joined.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda done, ids: F.concat(done, ids)).alias("ids"),
        F.col("parts.length").alias("lengths"),
    )


@lru_cache(maxsize=1)
def _encoder(definition: str):
    """Text to token ids as bytes, equal to the library's own, with a memory that outlives a task.

    The tokenizer splits at white space and between letters and punctuation, so
    each word can be encoded by itself. Words that recur are remembered, up to a bound,
    as every Python worker of an executor keeps a memory of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    model, normalizer, splitter = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    # How the tokenizer's vocabulary spells the Latin letters outside ASCII.
    spelling = {i: splitter.pre_tokenize_str(chr(i))[0][0] for i in range(0x80, LATIN_END) if chr(i).isalpha()}

    packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def pack_ids(tokens) -> bytes:
        return b"".join([packed[t.id] for t in tokens])

    def of_stretch(stretch: str) -> bytes:
        if stretch.isascii() and stretch.isalpha() and stretch.islower():
            return pack_ids(model.tokenize(stretch))
        word = stretch.rstrip(PUNCTUATION)
        if not word or word.isalpha() and ord(max(word)) < LATIN_END:
            small = word.lower()
            if not word or small == stretch:
                return pack_ids(model.tokenize(stretch.translate(spelling)))
            return remembered[small] + remembered[stretch[len(word) :]]
        if any(s in stretch for s in special):
            return np.array(tokenizer.encode(stretch, add_special_tokens=False).ids, "<u4").tobytes()
        pieces = splitter.pre_tokenize_str(normalizer.normalize_str(stretch))
        return b"".join([pack_ids(model.tokenize(piece)) for piece, _ in pieces])

    remembered = _Remembered(of_stretch)

    def encode(text: str) -> bytes:
        remembered.forget_unused()
        return b"".join(map(remembered.__getitem__, text.replace("\n", " ").split(" ")))

    return encode


class _Remembered(dict):
    """Results of a function for texts that come again; most words of a language are rare, and would only take memory."""

    def __init__(self, made: Callable[[str], bytes]):
        self.made, self.older, self.seen = made, {}, bytearray(SEEN)

    def __missing__(self, key: str) -> bytes:
        if (found := self.older.get(key)) is None:
            found = self.made(key)
            if not self.seen[at := hash(key) % SEEN]:
                self.seen[at] = 1
                return found
        self[key] = found
        return found

    def forget_unused(self) -> None:
        """Make room when full; texts that are still in use come back from the older ones."""
        if len(self) > REMEMBERED:
            self.older, self.seen = dict(self), bytearray(SEEN)
            self.clear()
