"""Periodic runs: stretches of a text that repeat the same words over and over.

A run of period p ends in a square, two equal stretches of p words, whose halves
go on with different words. Their suffixes then part at depth p of the suffix
tree, of which an enhanced suffix array has the inner nodes as intervals of common
prefixes. For each interval the suffixes of the smaller child look up where the
suffixes ``depth`` words before and after them stand; if that is in the other
child, a square is found. It is rotated to the left as long as it stays a
square, and squares of one stretch are merged into a run of the smallest period.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tokens import mixed, shingles

# Words are set apart by the white space of ASCII.
_WORDS = re.compile(r"[^\x20\x09-\x0D]+")

# Suffixes that are looked up at once.
_AT_ONCE = 1 << 21

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 24,
    min_repeats: int = 3,
) -> DataFrame:
    """The runs of every document, and its text with only the first period of each.

    Returns ``<id_col>, n_words, runs, collapsed``. A run is a stretch of at least
    ``min_length`` words in which words ``period`` apart are equal, for the smallest
    such period, that holds the period ``min_repeats`` times or more (at least
    twice) and can't be made longer. ``runs`` has ``start, length, period`` in
    words, by start and then period; runs may overlap. ``collapsed`` joins the words
    outside the repetitions by single spaces. A null or empty text has no words.
    Repeated ids stay separate rows, and other columns are ignored.

    A text of n words takes time and memory of about n log n.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = named.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                made = _collapse([_WORDS.findall(t or "") for t in batch["text"].to_pylist()], min_length, min_repeats)
                yield pa.RecordBatch.from_arrays([batch["id"], *made], names=["id", "n_words", "runs", "collapsed"])

    return named.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _collapse(texts: list[list[str]], min_length: int, min_repeats: int) -> list[pa.Array]:
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__
    begins = np.cumsum([0] + [len(words) for words in texts])
    words = np.fromiter((number[w] for words in texts for w in words), np.int64, begins[-1])
    runs: list[list[dict]] = [[] for _ in texts]
    repeated = defaultdict(set)
    for text, start, length, period in zip(*[c.tolist() for c in find_runs(words, begins, min_length, min_repeats)]):
        runs[text].append({"start": start, "length": length, "period": period})
        repeated[text].update(range(start + period, start + length))
    for text, places in repeated.items():
        texts[text] = [w for i, w in enumerate(texts[text]) if i not in places]
    return [pa.array(np.diff(begins)), pa.array(runs, _RUNS), pa.array([" ".join(words) for words in texts], pa.string())]


def find_runs(words: np.ndarray, begins: np.ndarray, min_length: int, min_repeats: int) -> tuple[np.ndarray, ...]:
    """``text, start, length, period`` of the runs of many texts, given their words as numbers and where each begins."""
    # The first and second occurrence of all but the last period of a run share at least this many words.
    shared = max(min_length * (min_repeats - 1) // min_repeats, 1)
    texts = _texts_that_repeat(words, begins, shared)
    sizes = np.diff(begins)[texts]
    owner = np.repeat(texts, sizes)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(owner)) - np.repeat(first, sizes)
    # Words of different texts are different numbers, so that no two suffixes share more than their texts.
    own = np.unique(owner * (words.max(initial=0) + 1) + words[begins[owner] + place], return_inverse=True)[1]
    names = stretch_names(own)
    at, period = _squares(names)
    end, start = at + 2 * period, at - _equal_words(names, at, at + period, back=True)
    long = end - start >= np.maximum(min_length, min_repeats * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A stretch of period p has the periods 2p, 3p and so on as well.
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    return owner[start], place[start], end - start, period


def _texts_that_repeat(words: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """The texts in which some stretch of ``length`` words occurs twice; only these can have runs."""
    found, bounds = shingles(words.astype(np.uint64), begins, length)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(mixed(found) ^ mixed(owner.astype(np.uint64)))
    found, owner = found[order], owner[order]
    return np.unique(owner[1:][(found[1:] == found[:-1]) & (owner[1:] == owner[:-1])])


def stretch_names(words: np.ndarray) -> list[np.ndarray]:
    """For k from 0 on, numbers that are equal for equal stretches of 2**k words, by where they start.

    They follow the order of the stretches. In the last array all are different,
    which makes it the place of each suffix in the suffix array.
    """
    n = len(words)
    suffixes, active = np.arange(n), np.arange(n)
    names, key = [], words
    while True:
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.append(True, key[1:] != key[:-1])[:n]
        own = suffixes[active][order]
        suffixes[active] = own
        name = names[-1].copy() if names else np.zeros(n, np.int64)
        name[own] = np.maximum.accumulate(np.where(new, active, 0))
        names.append(name)
        active = active[~(new & np.append(new[1:], True)[: len(new)])]
        if not len(active):
            return names
        own = suffixes[active]
        after = own + (1 << len(names) - 1)
        key = name[own] * (n + 1) + np.where(after < n, name[np.minimum(after, n - 1)] + 1, 0)


def _equal_words(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on; with ``back``, how many before ``a`` those before ``b``."""
    same = np.zeros(len(a), np.int64)
    for k in reversed(range(len(names))):
        x, y = (a - same - (1 << k), b - same - (1 << k)) if back else (a + same, b + same)
        inside = np.flatnonzero((np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(names[k])))
        same[inside[names[k][x[inside]] == names[k][y[inside]]]] += 1 << k
    return same


def _squares(names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square whose halves go on with different words."""
    place = names[-1]
    n = len(place)
    suffixes = np.empty(n, np.int64)
    suffixes[place] = np.arange(n)
    # depth[k] is the common prefix of the suffixes at k - 1 and k; both ends are below every other.
    depth = np.full(n + 1, -1)
    depth[1:n] = _equal_words(names, suffixes[:-1], suffixes[1:])
    # An interval with several children is split into two at each border between them.
    border = np.flatnonzero(depth > 0)
    left, right = _next_lower(depth, -1)[border], _next_lower(depth, 1)[border]
    smaller_left = border - left <= right - border
    low, high = np.where(smaller_left, left, border), np.where(smaller_left, border, right)
    other_low, other_high = np.where(smaller_left, border, left), np.where(smaller_left, right, border)
    sizes = high - low
    ends = np.cumsum(sizes)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    done = 0
    while done < len(border):
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + _AT_ONCE, "right")))
        own = np.repeat(np.arange(done, upto), sizes[done:upto])
        first = ends[done:upto] - sizes[done:upto]
        suffix = suffixes[low[own] + np.arange(len(own)) + first[0] - np.repeat(first, sizes[done:upto])]
        period = depth[border[own]]
        for start, partner in ((suffix, suffix + period), (suffix - period, suffix - period)):
            inside = np.flatnonzero((partner >= 0) & (partner < n))
            there = place[partner[inside]]
            hit = inside[(there >= other_low[own[inside]]) & (there < other_high[own[inside]])]
            found.append((start[hit], period[hit]))
        done = upto
    at, period = (np.concatenate(side) for side in zip(*found))
    return at, period


def _next_lower(depth: np.ndarray, step: int) -> np.ndarray:
    """The nearest place to the left (-1) with a depth that is not greater, or to the right (1) with a smaller one."""
    towards = np.clip(np.arange(len(depth)) + step, 0, len(depth) - 1)
    open_ = np.flatnonzero(depth > 0)
    while len(open_):
        there = depth[towards[open_]]
        open_ = open_[there > depth[open_] if step < 0 else there >= depth[open_]]
        towards[open_] = towards[towards[open_]]
    return towards
