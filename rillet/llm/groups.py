"""Helpers for comparing rows that share a key, in groups of bounded size.

Near-duplicate operators first give every row a few keys, then compare the
rows that meet under a key, and finally merge linked rows into groups. Any of
those keys may hold a large share of all rows, so nothing here gathers a whole
key in one task: big keys are cut into blocks and every pair of blocks becomes
a group of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import shared_root

# A table this small is sent to every executor instead of being shuffled.
BROADCAST_ROWS = 500_000

# Bits in one value of Spark's bitmap functions.
_BITS_A_ROW = 1 << 15


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, stored: DataFrame | None = None, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df``, a table of a few narrow columns, for broadcast if its row count allows.

    Counted are the rows of ``stored``, a stored table that ``df`` was made from
    without adding to it, or else those of ``df``, which then is the stored table.
    """
    counted = df if stored is None else stored
    return F.broadcast(df) if counted.limit(max_rows + 1).count() <= max_rows else df


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value evaluated once per row, even where ``use`` needs it in a lambda."""
    return F.transform(F.array(value), use)[0]


def shared_keys(keyed: DataFrame) -> DataFrame:
    """``key`` and the number ``n`` of its rows, for keys with more than one."""
    return keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def bits_of(values: DataFrame, n: int) -> np.ndarray:
    """A filter for :func:`may_be_in` that knows the ``n`` values, evenly spread longs, of the only column.

    It takes at most 32 MB, so it can be sent to every task; with more than some
    fifty million values it lets more others pass.
    """
    size = 1 << min(max(32 * n, _BITS_A_ROW).bit_length(), 28)
    value = F.col(values.columns[0])
    places = F.array(*[v.bitwiseAND(F.lit(size - 1)) for v in (value, F.shiftrightunsigned(value, 32))])
    rows = (
        values.select(F.explode(places).alias("at"))
        .select(F.shiftright("at", 15).alias("row"), F.col("at").bitwiseAND(F.lit(_BITS_A_ROW - 1)).alias("at"))
        .repartition("row")
        .groupBy("row")
        .agg(F.bitmap_construct_agg("at").alias("bits"))
    )
    bits = np.zeros((size // _BITS_A_ROW, _BITS_A_ROW // 8), np.uint8)
    for row in rows.toLocalIterator():
        bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def may_be_in(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False only for values that the filter doesn't know; of the others, a few are true as well."""
    values, known = values.view(np.uint64), np.ones(values.shape, bool)
    for at in (values, values >> np.uint64(32)):
        at = at & np.uint64(8 * len(bits) - 1)
        known &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return known


def meeting_rows(keyed: DataFrame, max_rows: int = 1024, shared: DataFrame | None = None) -> DataFrame:
    """Rows that share a key with another row, dealt into groups of at most ``2 * max_rows``.

    ``keyed`` has the columns ``key`` and ``id`` (both long, each pair once).
    The result has ``key, lo, hi, block, id``: a group is one (key, lo, hi), and
    it is there to compare the rows of block ``lo`` with those of block ``hi``,
    so that every pair of rows of a key meets in exactly one of its groups. Keys
    with a single row vanish. ``shared`` is the stored result of :func:`shared_keys`,
    if that is known already.
    """
    sizes = shared_keys(keyed) if shared is None else broadcast_if_small(shared)
    sizes = sizes.select("key", F.ceil(F.col("n") / max_rows).cast("int").alias("blocks"))
    dealt = keyed.join(sizes, "key").withColumn(
        "block", F.when(F.col("blocks") == 1, 0).otherwise(F.pmod(F.xxhash64("id"), F.col("blocks"))).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return dealt.select("key", "block", "id", other).select(
        "key", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), "block", "id"
    )


def over_groups(
    rows: DataFrame, keys: list[str], each: Callable[[pa.Table, np.ndarray], pa.Table | None], schema: str
) -> DataFrame:
    """Apply ``each`` to Arrow tables of whole groups, with the row numbers that bound the groups.

    ``keys`` are integer columns. Groups arrive one after the other from sorted
    partitions, so a task holds few groups at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, keys):
            made = each(table, np.append(_group_starts(table, keys), table.num_rows))
            if made is not None:
                yield from made.combine_chunks().to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def by_group(rows: DataFrame, keys: list[str], each: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``each`` to the rows of every single group as one Arrow table."""

    def run(table: pa.Table, cuts: np.ndarray) -> pa.Table | None:
        made = [out for a, b in zip(cuts[:-1], cuts[1:]) if (out := each(table.slice(a, b - a))) is not None]
        return pa.concat_tables(made) if made else None

    return over_groups(rows, keys, run, schema)


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(max(table.num_rows - 1, 0), bool)
    for k in keys:
        values = table[k].to_numpy()
        changed |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(changed) + 1]).astype(np.int64)


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables in which no group is cut by a batch boundary."""
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        last = int(_group_starts(table, keys)[-1])
        if last:
            yield table.slice(0, last)
        held = table.slice(last)
    if held is not None:
        yield held


def pairs_to_compare(block: np.ndarray, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of a group: all pairs of one block, or those across two blocks."""
    if lo == hi:
        a, b = np.triu_indices(len(block), 1)
        return a, b
    left, right = np.flatnonzero(block == lo), np.flatnonzero(block == hi)
    return np.repeat(left, len(right)), np.tile(right, len(left))


def pairs_within_groups(table: pa.Table, cuts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs that :func:`pairs_to_compare` gives for each group, for all groups of a table at once."""
    end = np.repeat(cuts[1:], np.diff(cuts))
    one_block = table["lo"].to_numpy() == table["hi"].to_numpy()
    block = table["block"].to_numpy()
    a = np.arange(len(end))
    for step in range(1, len(end)):
        a = a[a + step < end[a]]
        if not len(a):
            break
        across = one_block[a] | (block[a] != block[a + step])
        yield a[across], a[across] + step


def smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row, the smallest id that the index pairs (a, b) connect it with, itself included."""
    label = ids.copy()
    while len(a):
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, label[a])
        if np.array_equal(before, label):
            break
    return label


def connected_groups(edges: DataFrame, a: str = "id", b: str = "peer") -> DataFrame:
    """Connected groups of an edge list: ``id`` and the smallest id of its group, ``group_id``.

    Every id that occurs in an edge between two different ids gets one row. Each
    pass links all larger neighbours of an id, and then all its smaller ones, to
    its smallest neighbour, until every group is a star; the number of passes
    grows with the logarithm of the longest chain.
    """
    edges = cut_lineage(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )
    mark = _fingerprint(edges)
    while mark[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(lowest, "u")
        smaller = joined.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(smaller.union(lowest.select("u", F.col("m").alias("v"))).distinct())
        before, mark = mark, _fingerprint(edges)
        if mark == before:
            break
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("group_id"))
    return stars.union(stars.select(F.col("group_id").alias("id"), "group_id").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)
