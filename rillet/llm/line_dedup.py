"""Fuzzy line deduplication: every group of similar lines keeps one occurrence.

Lines are normalised to their words, and equal lines are counted once. A line has a
SimHash of its words, and as keys the lowest hashes of its runs of three words: a few
edits leave most of these runs whole, so two similar lines share a key, however
many other lines there are. Lines that meet under a key stay candidates if
their SimHashes differ in few bits and their lengths allow it. Only then the words
of these lines are read, and lines are linked if the edit distance of their words
is small enough. Of each connected group of lines, the first occurrence in the
documents stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import acos, pi, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.groups import (
    bits_of,
    broadcast_if_small,
    connected_groups,
    cut_lineage,
    may_be_in,
    meeting_rows,
    over_groups,
    pairs_within_groups,
    shared_keys,
)
from rillet.llm.tokens import mixed, sequence_hashes, shingles, word_hashes

# Keys of a line, and the words that each is made from. At random places, as many edits as the default
# similarity allows leave no common key in fewer than one of a thousand pairs.
KEYS, KEY_WORDS = 6, 3

# Bytes of a word's hash that are kept to compare lines; two different words agree in them once in 10**12 times.
_WORD_BYTES = 5

# Word counts of a line, by the last bits of the words' hashes.
_BINS = 128

# Larger than any edit distance.
_FAR = 1 << 30

# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters; their words are not set apart by spaces.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 5,
    similarity: float = 0.85,
) -> DataFrame:
    """The documents without lines that occur before, in them or in a document with a smaller id.

    Adds ``n_lines`` and ``n_dropped`` (long, in place of columns of those names);
    other columns stay as they are. A line of fewer than ``min_words`` words is
    always kept, as such lines repeat in unrelated texts. Lines are compared
    without case, punctuation and spacing; in scripts without spaces each character
    is a word. Lines that are not equal are similar if at most ``1 - similarity`` of
    the longer one's words have to be inserted, deleted or replaced to turn one into
    the other. A null text stays null and has no lines. Documents are never dropped,
    even if no line is left. Ids must be unique.
    """
    lines = cut_lineage(repeated_lines(docs, id_col, text_col, min_words, similarity))
    dropped = lines.groupBy(F.col("doc").alias(id_col)).agg(F.collect_set("line").alias("lines"))
    rest = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # Column names of the documents can't clash with those of the lines inside a struct.
    docs = docs.select(id_col, F.struct(*rest).alias("doc"))
    # Only documents that may lose lines are shuffled to meet them.
    bits = bits_of(lines.select(F.xxhash64("doc")), lines.count())
    loses = F.pandas_udf(lambda id: pd.Series(may_be_in(bits, id.to_numpy())), "boolean")(F.xxhash64(F.col(id_col).cast("long")))
    whole = docs.where(~loses).withColumn("lines", F.lit(None).cast("array<int>"))
    joined = docs.where(loses).join(dropped, id_col, "left").union(whole)
    text = F.col("doc")[text_col]
    each = F.split(text, "\n", -1)
    kept = F.array_join(F.filter(each, lambda _, i: ~F.array_contains("lines", i)), "\n")
    return joined.select(
        *[F.when(F.col("lines").isNull(), text).otherwise(kept).alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in rest],
        F.when(text.isNull(), 0).otherwise(F.size(each)).cast("long").alias("n_lines"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_words: int, similarity: float) -> DataFrame:
    """``doc, line`` of every line that a similar one comes before; lines count from 0.

    Distinct lines are told apart by 64-bit hashes, which makes a false match
    likely only beyond billions of them.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text is not null")
    keys = [f"key_{k}" for k in range(KEYS)]
    found = cut_lineage(
        docs.mapInArrow(
            _lines(min_words), "doc long, line int, id long, again boolean, words int, simhash long, " + ", ".join(f"{k} long" for k in keys)
        )
    )
    once = found.where("not again")
    distinct = cut_lineage(
        once.groupBy("id").agg(
            F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc"), F.min_by("line", "doc").alias("line"), *[F.max(c).alias(c) for c in ("words", "simhash", *keys)]
        )
    )
    similar = connected_groups(_similar_lines(docs, distinct, keys, similarity))
    groups = distinct.select("id", "n", "doc").join(similar, "id", "left").withColumn("group_id", F.coalesce("group_id", "id"))
    shared = groups.groupBy("group_id").agg(F.min("doc").alias("first_doc"), F.sum("n").alias("n")).where("n > 1")
    fate = cut_lineage(groups.select("id", "group_id").join(shared.drop("n"), "group_id"))
    grouped = once.select("doc", "line", "id").join(broadcast_if_small(fate), "id")
    # In the first document with a line of the group, the first such line stays.
    first = grouped.where("doc = first_doc").groupBy("group_id").agg(F.min("line").alias("first_line"))
    later = grouped.join(first, "group_id").where("doc != first_doc or line != first_line")
    return later.select("doc", "line").union(found.where("again").select("doc", "line"))


def _similar_lines(docs: DataFrame, distinct: DataFrame, keys: list[str], similarity: float) -> DataFrame:
    """Links between distinct lines that connect those whose words are similar.

    Most lines share no key, and most others are like no line they meet. Small filters
    tell tasks which lines to go on with, so neither all keys nor the texts are shuffled.
    """
    shared = cut_lineage(shared_keys(distinct.select(F.explode(F.array(*keys)).alias("key")).where("key is not null")))
    keyed = distinct.select("doc", "line", "id", "words", "simhash", *keys).mapInArrow(
        _rows_of_keys(bits_of(shared.select("key"), shared.count()), keys), "key long, id long, words int, simhash long, place long"
    )
    meeting = meeting_rows(keyed.select("key", F.struct("id", "words", "simhash", "place").alias("id")), shared=shared)
    group = ["key", "lo", "hi"]
    near = over_groups(
        meeting.select(*group, "block", "id.*"),
        group,
        _near_rows(similarity),
        "key long, lo int, hi int, block int, id long, place long",
    )
    # Lines that share several keys form the same group again and again.
    near = cut_lineage(near.distinct())
    places = near.select("place").distinct()
    words = cut_lineage(docs.mapInArrow(_words_at(bits_of(places, places.count())), "id long, words binary"))

    def compared(rows: DataFrame) -> DataFrame:
        return cut_lineage(over_groups(words.join(broadcast_if_small(rows), "id"), group, _linker(similarity), "id long, peer long"))

    # Most lines find all they are similar to in the first of their groups.
    first = near.groupBy("id").agg(F.min("key").alias("first"))
    near = near.drop("place").join(first, "id").withColumn("done", F.col("key") == F.col("first")).drop("first")
    near = cut_lineage(near)
    links = compared(near.where("done").withColumn("known", F.col("id")))
    known = near.join(broadcast_if_small(cut_lineage(connected_groups(links))), "id", "left").select(
        *group, "block", "id", "done", F.coalesce("group_id", "id").alias("known")
    )
    open_ = known.groupBy(*group).agg(F.min("known").alias("low"), F.max("known").alias("high"), F.min("done").alias("done"))
    open_ = open_.where("low < high and not done")
    return links.union(compared(cut_lineage(known.join(open_.select(*group), group))))


def _split(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word hashes of all lines in order, where each line's begin, and how many lines each text has."""
    lines = [_spaced(text).split("\n") for text in texts]
    return *word_hashes([line for own in lines for line in own]), np.array([len(own) for own in lines])


def _spaced(text: str) -> str:
    """The text with spaces around characters of scripts that have none."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _UNSPACED.sub(r" \g<0> ", text)
    return text


def _lines(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                words, begins, counts = _split(batch["text"].to_pylist())
                text = np.repeat(np.arange(len(counts)), counts)
                line = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
                n = np.diff(begins)
                long = n >= max(min_words, 1)
                ids = sequence_hashes(words, begins)[long]
                words, begins = words[np.repeat(long, n)], np.append(0, np.cumsum(n[long]))
                again = np.ones(len(ids), bool)
                again[np.unique(mixed(ids + text[long].astype(np.uint64)), return_index=True)[1]] = False
                columns = [batch["doc"].to_numpy()[text[long]], line[long].astype(np.int32), ids.view(np.int64), again]
                columns = [pa.array(c) for c in [*columns, np.diff(begins).astype(np.int32), simhashes(words, begins).view(np.int64)]]
                columns += [pa.array(key.view(np.int64), mask=none) for key, none in _lowest(*shingles(words, begins, KEY_WORDS))]
                names = ["doc", "line", "id", "again", "words", "simhash", *[f"key_{k}" for k in range(KEYS)]]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _lowest(hashes: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The lowest distinct hashes of each line, one after the other, and where a line has no more."""
    hashes, none = hashes.copy(), np.iinfo(np.uint64).max
    for _ in range(KEYS):
        low = np.minimum.reduceat(hashes, begins[:-1]) if len(hashes) else hashes
        yield low, low == none
        hashes[hashes == np.repeat(low, np.diff(begins))] = none


def simhashes(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each line, the 64 bits that most of its distinct words have; no line may be empty."""
    most_lines = 1 << 24
    if len(begins) > most_lines:
        cut = begins[most_lines - 1]
        rest = simhashes(words[cut:], begins[most_lines - 1 :] - cut)
        return np.concatenate([simhashes(words[:cut], begins[:most_lines]), rest])
    line = np.repeat(np.arange(len(begins) - 1, dtype=np.uint64), np.diff(begins))
    own = np.sort(line << np.uint64(40) | words >> np.uint64(24))
    own = own[np.append(True, own[1:] != own[:-1])[: len(own)]]
    first = np.searchsorted(own, np.arange(len(begins), dtype=np.uint64) << np.uint64(40))
    n, bits = np.diff(first).astype(np.uint64), mixed(own << np.uint64(24))
    found = np.zeros(len(n), np.uint64)
    # A number holds the counts of several bits side by side, as many as the longest line leaves room for.
    width = next(w for w in (8, 16, 32) if n.max(initial=0) < 1 << w)
    ones = np.uint64(sum(1 << at for at in range(0, 64, width)))
    for bit in range(width if len(n) else 0):
        counts = np.add.reduceat(bits >> np.uint64(bit) & ones, first[:-1])
        for at in range(0, 64, width):
            most = 2 * (counts >> np.uint64(at) & np.uint64((1 << width) - 1)) > n
            found |= most.astype(np.uint64) << np.uint64(at + bit)
    return found


def most_bits(similarity: float) -> int:
    """In how many bits the SimHashes of similar lines may differ.

    That is 2.2 standard deviations above the mean of lines with as many replaced
    words as allowed, of which about one in a hundred differs more.
    """
    share = acos(similarity) / pi
    return round(64 * share + 2.2 * sqrt(64 * share * (1 - share)))


def _places(doc: np.ndarray, line: np.ndarray) -> np.ndarray:
    """A hash of where a line stands."""
    return mixed(mixed(doc.view(np.uint64)) + line.astype(np.uint64)).view(np.int64)


def _rows_of_keys(shared: np.ndarray, keys: list[str]):
    """A row for every key of a line that other lines may have too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = pa.array(_places(batch["doc"].to_numpy(), batch["line"].to_numpy()))
            for name in keys:
                key = batch[name]
                wanted = may_be_in(shared, key.fill_null(0).to_numpy()) & key.is_valid().to_numpy(zero_copy_only=False)
                rows = pa.array(np.flatnonzero(wanted))
                columns = [c.take(rows) for c in (key, batch["id"], batch["words"], batch["simhash"], place)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "id", "words", "simhash", "place"])

    return run


def _near_rows(similarity: float):
    """The lines of each group that have a partner there, with the group named after them."""
    limit = most_bits(similarity)

    def near(table: pa.Table, cuts: np.ndarray) -> pa.Table | None:
        simhash, n = table["simhash"].to_numpy().view(np.uint64), table["words"].to_numpy()
        has_partner = np.zeros(len(simhash), bool)
        for a, b in pairs_within_groups(table, cuts):
            close = np.bitwise_count(simhash[a] ^ simhash[b]) <= limit
            a, b = a[close], b[close]
            close = np.abs(n[a] - n[b]) <= allowed_edits(np.maximum(n[a], n[b]), similarity)
            has_partner[a[close]] = has_partner[b[close]] = True
        if not has_partner.any():
            return None
        ids, hi = table["id"].to_numpy(), table["lo"].to_numpy() != table["hi"].to_numpy()
        block = hi & (table["block"].to_numpy() == table["hi"].to_numpy())
        own = np.where(has_partner, mixed(ids.view(np.uint64) + block), np.uint64(0))
        names = np.repeat(np.add.reduceat(own, cuts[:-1]), np.diff(cuts)) + hi
        rows = np.flatnonzero(has_partner)
        columns = {"key": names.view(np.int64), "lo": np.zeros(len(ids), np.int32), "hi": hi.astype(np.int32), "block": block.astype(np.int32), "id": ids, "place": table["place"].to_numpy()}
        return pa.table({name: column[rows] for name, column in columns.items()})

    return near


def _words_at(places: np.ndarray):
    """The lines at these places, and perhaps a few others, with the hashes of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = [text.split("\n") for text in batch["text"].to_pylist()]
                counts = np.array([len(own) for own in texts])
                line = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                wanted = np.flatnonzero(may_be_in(places, _places(np.repeat(batch["doc"].to_numpy(), counts), line)))
                lines = [line for own in texts for line in own]
                words, begins = word_hashes([_spaced(lines[i]) for i in wanted])
                short = words.view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES].tobytes()
                data = [short[a * _WORD_BYTES : b * _WORD_BYTES] for a, b in zip(begins, begins[1:])]
                ids = sequence_hashes(words, begins).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(data, pa.binary())], names=["id", "words"])

    return run


def allowed_edits(words: np.ndarray, similarity: float) -> np.ndarray:
    """How many words may be edited between two similar lines, the longer one of so many words."""
    return np.floor(words * (1 - similarity) + 1e-9).astype(np.int64)


def _linker(similarity: float):
    """Compares all lines of a group, except those that others already connect, and links each with one of its kind."""

    def links(table: pa.Table, cuts: np.ndarray) -> pa.Table | None:
        ids = table["id"].to_numpy()
        lines = table["words"].to_pylist()
        begins = np.cumsum([0] + [len(line) // _WORD_BYTES for line in lines])
        words = np.zeros((begins[-1], 8), np.uint8)
        words[:, :_WORD_BYTES] = np.frombuffer(b"".join(lines), np.uint8).reshape(-1, _WORD_BYTES)
        words = words.view(np.uint64).ravel()
        n = np.diff(begins)

        def compared(root: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
            if not pairs:
                return root
            a, b = (np.concatenate(side) for side in zip(*pairs))
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
            edits = allowed_edits(np.maximum(n[a], n[b]), similarity)
            near = edit_distances(words, begins, a, b, edits) <= edits
            return _joined(root, a[near], b[near])

        # An edit changes at most two of a line's word counts by one, which rules out most unrelated pairs.
        bins = np.repeat(np.arange(len(n)), n) * _BINS + (words % np.uint64(_BINS)).astype(np.int64)
        bags = np.minimum(np.bincount(bins, minlength=len(n) * _BINS), 255).astype(np.int16).reshape(-1, _BINS)
        # Rows that earlier comparisons connect have one root from the start.
        owner = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        known = np.unique(np.stack([owner, table["known"].to_numpy()]), axis=1, return_index=True, return_inverse=True)
        root = known[1][known[2]]
        held, size, due = [], 0, 1
        for step, (a, b) in enumerate(pairs_within_groups(table, cuts), 1):
            open_ = (root[a] != root[b]) & (np.abs(n[a] - n[b]) <= allowed_edits(np.maximum(n[a], n[b]), similarity))
            a, b = a[open_], b[open_]
            open_ = np.abs(bags[a] - bags[b]).sum(1) <= 2 * allowed_edits(np.maximum(n[a], n[b]), similarity)
            held.append((a[open_], b[open_]))
            size += np.count_nonzero(open_)
            # Many pairs at once are compared faster, but early links save later comparisons.
            if step >= due or size >= 1 << 14:
                root = compared(root, held)
                held, size, due = [], 0, 2 * step
        root = compared(root, held)
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"id": ids[linked], "peer": ids[root[linked]]}) if len(linked) else None

    return links


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row of each row's connected group, after linking the rows ``a`` with ``b``."""
    while (apart := root[a] != root[b]).any():
        x, y = root[a[apart]], root[b[apart]]
        root = root.copy()
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, up := root[root]):
            root = up
    return root


def edit_distances(words: np.ndarray, begins: np.ndarray, a: np.ndarray, b: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Edit distances between the lines ``a`` and ``b``, right up to each pair's limit and above it beyond.

    The lengths of a pair must not differ by more than its limit.
    """
    n = np.diff(begins)
    found = np.zeros(len(a), np.int64)
    order = np.argsort(n[a], kind="stable")
    lengths = n[a][order]
    at = 0
    while at < len(order):
        # Pairs of about the same length are computed together, in bounded memory.
        end = min(np.searchsorted(lengths, 1.2 * lengths[at], "right"), at + max(1, (1 << 18) // max(lengths[at], 1)))
        own = order[at:end]
        found[own] = _banded(words, begins[a[own]], n[a[own]], begins[b[own]], n[b[own]], int(limits[own].max()))
        at = end
    return found


def _banded(words, begin_a, n_a, begin_b, n_b, band: int) -> np.ndarray:
    """Edit distances by dynamic programming over the diagonals at most ``band`` from the main one."""
    rows = int(n_a.max())
    x = words.take(begin_a + np.arange(rows)[:, None], mode="clip")
    y = words.take(begin_b + np.arange(-band, rows + band)[:, None], mode="clip")
    # Kept are the distances less the number of their diagonal, so that an insertion costs nothing.
    cost = np.zeros((2 * band + 1, len(n_a)), np.int32)
    cost[:band] = _FAR
    found = np.zeros(len(n_a), np.int64)
    for row in range(rows):
        step = cost + (y[row : row + 2 * band + 1] != x[row])
        np.minimum(step[:-1], cost[1:] + 2, out=step[:-1])
        cost = np.minimum.accumulate(step, axis=0)
        done = np.flatnonzero(n_a == row + 1)
        diagonal = (n_b - n_a)[done]
        found[done] = cost[diagonal + band, done] + diagonal
    return found
