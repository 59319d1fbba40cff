"""Near-duplicate documents: a Jaccard join on word shingles with Bayesian pruning.

Texts are compared as sets of five-word shingles. Documents with the same set
form one class and only one of them is compared further. MinHash bands propose
pairs; within a band, MinHash values are compared a few at a time and a pair is
dropped as soon as the posterior probability that its similarity reaches the
threshold is below a tolerance. The survivors are verified exactly.

The bands miss a pair at a similarity of exactly 0.8 about three times in ten
thousand, and more similar pairs far less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.groups import (
    broadcast_if_small,
    by_group,
    connected_groups,
    cut_lineage,
    meeting_rows,
    pairs_to_compare,
    smallest_linked,
)
from rillet.llm.tokens import mixed, shingles, word_hashes

BANDS, ROWS = 20, 5
STEP = 20

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    tolerance: float = 1e-3,
) -> DataFrame:
    """For every document, its near-duplicate group.

    Returns ``<id_col>, class_id, n_links, group_id, kept``: the smallest id with
    the same shingle set, the number of other documents at or above
    ``threshold``, the smallest id reachable through such links, and whether the
    document is that one. A text of one to four words has a single shingle; null
    texts and texts without words link with nothing. Ids must be unique; other
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = cut_lineage(docs.mapInArrow(_signatures, "id long, set_a long, set_b long, bands array<long>, minima binary"))
    # Stored before they are joined, so that Spark can split the rows of a class with very many copies.
    classes = cut_lineage(
        signed.where("bands is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    member = cut_lineage(
        signed.select("id", "set_a", "set_b")
        .join(broadcast_if_small(classes), ["set_a", "set_b"], "left")
        .select("id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("copies", F.lit(1)).alias("copies"))
    )
    heads = member.where("id = class_id").select("id", "copies")

    keyed = signed.join(heads.select("id"), "id", "left_semi").select(F.explode("bands").alias("key"), "id")
    likely = by_group(
        meeting_rows(keyed.where("key is not null")).join(signed.select("id", "minima"), "id"),
        ["key", "lo", "hi"],
        _pruner(threshold, tolerance),
        "id long, peer long",
    )
    clusters = cut_lineage(connected_groups(likely))

    meeting = meeting_rows(clusters.select(F.col("group_id").alias("key"), "id"), max_rows=256)
    texts = docs.join(broadcast_if_small(cut_lineage(meeting.join(heads, "id"))), "id")
    linked = cut_lineage(
        by_group(texts, ["key", "lo", "hi"], _verifier(threshold), "id long, peer long, links long")
    )
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    similar = cut_lineage(links.join(connected_groups(linked), "id", "left").withColumnRenamed("id", "class_id"))
    return member.join(broadcast_if_small(similar), "class_id", "left").select(
        F.col("id").alias(id_col),
        "class_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("group_id", "class_id").alias("group_id"),
        (F.col("id") == F.coalesce("group_id", "class_id")).alias("kept"),
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates of a document with a smaller id."""
    dropped = cut_lineage(near_duplicates(docs, id_col, text_col).where("not kept").select(id_col))
    return docs.join(broadcast_if_small(dropped), id_col, "left_anti").select(docs.columns)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle-set identity, band keys and MinHash values; nulls for texts without words."""
    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            batch = whole.slice(at, 512)
            found, begins = shingles(*word_hashes([t or "" for t in batch["text"].to_pylist()]))
            filled = np.flatnonzero(np.diff(begins))
            bands = np.zeros((batch.num_rows, BANDS), np.int64)
            minima = np.zeros((batch.num_rows, BANDS * ROWS), np.uint32)
            identity = np.zeros((2, batch.num_rows), np.uint64)
            for i in filled:
                own = np.unique(found[begins[i] : begins[i + 1]])
                identity[:, i] = mixed(own).sum(), mixed(own ^ _FACTORS[0]).sum()
                minima[i] = _minima(own)
            for b in range(BANDS):
                h = np.full(batch.num_rows, b, np.uint64)
                for k in range(ROWS):
                    h = mixed(h * np.uint64(31) + minima[:, b * ROWS + k])
                bands[:, b] = h.view(np.int64)
            none = np.diff(begins) == 0
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32()), bands.ravel(), mask=pa.array(none)
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array(identity[0].view(np.int64)),
                    pa.array(identity[1].view(np.int64)),
                    lists,
                    pa.array([m.tobytes() for m in minima], pa.binary()),
                ],
                names=["id", "set_a", "set_b", "bands", "minima"],
            )


def _minima(own: np.ndarray) -> np.ndarray:
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(own), 512):
        np.minimum(lowest, (own[at : at + 512, None] * _FACTORS).min(0), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32) ^ (lowest & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def least_matches(threshold: float, tolerance: float, seen: int) -> int:
    """The fewest equal MinHash values of ``seen`` at which a pair stays a candidate.

    With a uniform prior, the posterior probability of a similarity of at least
    ``threshold`` after m matches of n is that of at most m successes in n + 1
    trials of probability ``threshold``.
    """
    total = 0.0
    for m in range(seen + 1):
        total += comb(seen + 1, m) * threshold**m * (1 - threshold) ** (seen + 1 - m)
        if total >= tolerance:
            return m
    return seen


def _pruner(threshold: float, tolerance: float):
    needed = [(n, least_matches(threshold, tolerance, n)) for n in range(STEP, BANDS * ROWS + 1, STEP)]

    def likely_links(group: pa.Table) -> pa.Table | None:
        ids = group["id"].to_numpy()
        minima = np.frombuffer(b"".join(group["minima"].to_pylist()), np.uint32).reshape(len(ids), -1)
        a, b = pairs_to_compare(group["block"].to_numpy(), group["lo"][0].as_py(), group["hi"][0].as_py())
        matches = np.zeros(len(a), np.int64)
        for n, least in needed:
            for at in range(0, len(a), 1 << 16):
                part = slice(at, at + (1 << 16))
                matches[part] += (minima[a[part], n - STEP : n] == minima[b[part], n - STEP : n]).sum(1)
            stay = matches >= least
            a, b, matches = a[stay], b[stay], matches[stay]
        root = smallest_linked(ids, a, b)
        moved = root != ids
        return pa.table({"id": ids[moved], "peer": root[moved]}) if moved.any() else None

    return likely_links


def _verifier(threshold: float):
    def exact_links(group: pa.Table) -> pa.Table | None:
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        found, begins = shingles(*word_hashes(group["text"].to_pylist()))
        shared, sizes = _shared_shingles(found, begins)
        a, b = pairs_to_compare(group["block"].to_numpy(), group["lo"][0].as_py(), group["hi"][0].as_py())
        both = shared[a, b]
        near = both >= threshold * (sizes[a] + sizes[b] - both) - 1e-9
        a, b = a[near], b[near]
        if not len(a):
            return None
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        return pa.table({"id": ids, "peer": smallest_linked(ids, a, b), "links": links.astype(np.int64)})

    return exact_links


def _shared_shingles(found: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct shingles each two texts share, and how many each text has."""
    n = len(begins) - 1
    owner = np.repeat(np.arange(n), np.diff(begins))
    order = np.lexsort((owner, found))
    found, owner = found[order], owner[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[first], owner[first]
    sizes = np.bincount(owner, minlength=n)
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    shared = np.zeros((n, n))
    columns = int(column[-1]) + 1 if len(column) else 0
    for at in range(0, columns, 4096):
        x, y = np.searchsorted(column, [at, at + 4096])
        has = np.zeros((n, min(4096, columns - at)), np.float32)
        has[owner[x:y], column[x:y] - at] = 1
        shared += has @ has.T
    return shared, sizes
