"""Near-duplicate vectors by counting collisions on random projections.

Every vector is projected on many random directions, in effect sorting all
vectors along each of them. In the middle of a sorted projection a vector is
close to a constant share of all others, so collisions say something only at the
ends, where few vectors lie: each vector keeps the few directions on which it
lies furthest out. Two vectors collide on a direction that both have kept if
their places differ by at most a window around the querying one. A pair is
verified if it has at least two collisions, so its vectors are brought together
under pairs of directions, which unrelated vectors hardly ever share. How many
directions a vector keeps follows from a simulation of pairs at the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.groups import (
    by_group,
    connected_groups,
    cut_lineage,
    meeting_rows,
    pairs_to_compare,
    smallest_linked,
)

DIRECTIONS = 4096
NEEDED = 2


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = 0.95,
    recall: float = 0.97,
) -> DataFrame:
    """For every vector, how many others are near it and the group it belongs to.

    Returns ``<id_col>, n_links, component_id, kept``: the number of other vectors
    with a cosine of at least ``min_cosine`` in double precision, the smallest id
    reachable through such links, and whether the vector has that id. ``recall``
    is the share of pairs exactly at the threshold that are found; closer pairs
    are found more often. Null and zero vectors, and vectors with null or
    non-finite components, link with nothing, nor do vectors of different
    lengths. Ids must be unique; other columns are ignored.
    """
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("vector", lambda x: x != 0))
    same = usable.groupBy("vector").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("copies"))
    same = cut_lineage(same)
    length = usable.select(F.max(F.size("vector"))).first()[0]
    kept = directions_to_keep(length, min_cosine, recall) if length else 1

    signed = cut_lineage(
        same.select(F.col("head").alias("id"), "copies", "vector").mapInArrow(
            _furthest(kept),
            "id long, copies long, vector binary, kept array<int>, places array<double>, keys array<long>",
        )
    )
    meeting = meeting_rows(signed.select(F.explode("keys").alias("key"), "id"))
    linked = cut_lineage(
        by_group(
            meeting.join(signed.drop("keys"), "id"),
            ["key", "lo", "hi"],
            _linker(min_cosine, window(min_cosine)),
            "id long, peer long, links long",
        )
    )
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    heads = (
        same.join(links, same["head"] == links["id"], "left")
        .drop("id")
        .join(connected_groups(linked), F.col("head") == F.col("id"), "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("group_id", "head").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "id")
    return vectors.join(heads, "vector", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def window(min_cosine: float) -> float:
    """Three standard deviations of the difference between the projections of a pair at the threshold."""
    return 3 * float(np.sqrt(2 - 2 * min_cosine))


@lru_cache
def _directions(length: int) -> np.ndarray:
    return np.random.default_rng(length).standard_normal((length, DIRECTIONS))


def _kept_directions(unit: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """The signed directions on which each unit vector lies furthest out, in order, and its places there."""
    places = unit @ _directions(unit.shape[1])
    furthest = np.sort(np.argpartition(-np.abs(places), kept - 1, axis=1)[:, :kept], axis=1)
    places = np.take_along_axis(places, furthest, 1)
    return 2 * furthest + (places < 0), np.abs(places)


def _collisions(kept_a, places_a, kept_b, places_b, reach: float) -> np.ndarray:
    """For each pair and each direction the first vector keeps: do they collide there?"""
    same = kept_a[:, :, None] == kept_b[:, None, :]
    return (same & (np.abs(places_a[:, :, None] - places_b[:, None, :]) <= reach)).any(2)


@lru_cache
def directions_to_keep(length: int, min_cosine: float, recall: float, pairs: int = 2000) -> int:
    """The fewest directions per vector at which enough simulated pairs at the threshold collide twice."""
    rng = np.random.default_rng(3)
    a, other = rng.standard_normal((2, pairs, length))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (a * other).sum(1, keepdims=True) * a
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    b = min_cosine * a + np.sqrt(1 - min_cosine**2) * other
    for kept in range(NEEDED + 1, 17):
        met = _collisions(*_kept_directions(a, kept), *_kept_directions(b, kept), window(min_cosine)).sum(1)
        if (met >= NEEDED).mean() >= recall:
            break
    return kept


def _furthest(kept: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                vectors = [np.array(v) for v in batch["vector"].to_pylist()]
                out = []
                for i, v in enumerate(vectors):
                    v = v / np.abs(v).max()
                    out.append(v / np.linalg.norm(v))
                codes = np.zeros((len(out), kept), np.int64)
                places = np.zeros((len(out), kept))
                lengths = np.array([len(v) for v in out])
                for length in np.unique(lengths):
                    own = np.flatnonzero(lengths == length)
                    codes[own], places[own] = _kept_directions(np.stack([out[i] for i in own]), kept)
                pairs = list(combinations(range(kept), NEEDED))
                keys = np.stack([_pair_key(codes[:, i], codes[:, j], lengths) for i, j in pairs], 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"],
                        batch["copies"],
                        pa.array([v.tobytes() for v in out], pa.binary()),
                        _lists(codes.astype(np.int32)),
                        _lists(places),
                        _lists(keys),
                    ],
                    names=["id", "copies", "vector", "kept", "places", "keys"],
                )

    return run


def _pair_key(first, second, length):
    return (length * 2 * DIRECTIONS + first) * 2 * DIRECTIONS + second


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def _linker(min_cosine: float, reach: float):
    def links(group: pa.Table) -> pa.Table | None:
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        vectors = np.frombuffer(b"".join(group["vector"].to_pylist())).reshape(len(ids), -1)
        a, b = pairs_to_compare(group["block"].to_numpy(), group["lo"][0].as_py(), group["hi"][0].as_py())
        near = (vectors @ vectors.T)[a, b] >= min_cosine
        a, b = a[near], b[near]
        if not len(a):
            return None
        kept = np.array(group["kept"].to_pylist())
        places = np.array(group["places"].to_pylist())
        counted = np.zeros(len(a), bool)
        for at in range(0, len(a), 1 << 15):
            x, y = a[at : at + (1 << 15)], b[at : at + (1 << 15)]
            met = _collisions(kept[x], places[x], kept[y], places[y], reach)
            # A pair with enough collisions counts under its first two, and nowhere else.
            rank = np.cumsum(met, 1)
            first = np.take_along_axis(kept[x], np.argmax(rank == 1, 1)[:, None], 1)[:, 0]
            second = np.take_along_axis(kept[x], np.argmax(rank == 2, 1)[:, None], 1)[:, 0]
            here = _pair_key(first.astype(np.int64), second, vectors.shape[1]) == group["key"][0].as_py()
            counted[at : at + (1 << 15)] = (rank[:, -1] >= NEEDED) & here
        a, b = a[counted], b[counted]
        if not len(a):
            return None
        n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        return pa.table({"id": ids, "peer": smallest_linked(ids, a, b), "links": n.astype(np.int64)})

    return links
