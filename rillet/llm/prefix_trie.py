"""Prefix trie of conversations: which of them begin with the same turns, and what sharing these saves.

Every conversation becomes a path of turn hashes. Sorted paths are range-partitioned
into shards, so the conversations below a node of the trie stand side by side, and
only nodes on the paths at the borders of two shards reach into more than one. These
form the skeleton, a small trie that every task gets. A shard finishes all its
other nodes by itself and adds its share to those of the skeleton, whose shares are
then summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.groups import broadcast_if_small, cut_lineage

# Bytes of a turn's hash.
_KEY = 16

_SHARE = (
    "shard int, number int, conv_id long, depth long, parent_number int, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_words long, ends array<long>"
)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at them.

    A node of depth d stands for d first turns that some conversation has; the root
    has depth 0. The nodes have ``conv_id``, the smallest id of a conversation
    through them, which together with ``depth`` identifies them; ``parent_conv_id``,
    that of the node above (null for the root); ``n_convs``; ``n_children``;
    ``n_leaves``, the nodes without children among them and those below; and
    ``saved_words``, the words that need no second reading if this node and those
    below are read once and not once for each conversation. Words are set apart by the
    white space of ASCII.

    The second table has ``conv_id, depth, part, ends``: ids of the conversations
    that end at a node, ascending within a part and from one part to the next.

    Turns are compared by role and text, of which null equals empty, and ordered by
    turn, nulls first, then by role and by a hash of both. Repeated rows are
    repeated turns. ``conversations`` may add ids (in ``id_col``) that have no turns.
    Rows without an id are left out; ids must be integers. Without any conversation
    there is no node. A task holds a whole path at a time, 20 bytes for each turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in (role_col, text_col))
    rows = turns.select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(
            F.col(turn_col).alias("turn"),
            role.alias("role"),
            F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)).alias("key"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        ).alias("turn"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).cast("long").alias("id")), allowMissingColumns=True)
    paths = (
        rows.where("id is not null")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select("id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.words").alias("words"))
    )
    shards = cut_lineage(
        paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id").withColumn("shard", F.spark_partition_id())
    )
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    borders = _skeleton([tuple(r) for r in ends.orderBy("shard").select("shard", "first", "last").collect()])
    shares = cut_lineage(shards.mapInArrow(_finish(borders), _SHARE))

    skeleton = cut_lineage(
        shares.where("number is not null")
        .groupBy("number")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.max("depth").alias("depth"),
            F.max("parent_number").alias("parent_number"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_words")],
        )
    )
    names = skeleton.select("number", F.col("conv_id").alias("node_conv_id"))
    above = broadcast_if_small(names.select(F.col("number").alias("parent_number"), F.col("node_conv_id").alias("above")), skeleton)
    nodes = (
        shares.where("number is null")
        .unionByName(skeleton, allowMissingColumns=True)
        .join(above, "parent_number", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words")
    )
    ended = (
        shares.where(F.size("ends") > 0)
        .join(broadcast_if_small(names, skeleton), "number", "left")
        .select(F.coalesce("node_conv_id", "conv_id").alias("conv_id"), "depth", F.col("shard").alias("part"), "ends")
    )
    return nodes, ended


def _skeleton(shards: list[tuple[int, bytes, bytes]]) -> dict[int, tuple[list[int], list[int]]]:
    """For each shard, the numbers of the nodes that it shares with the shard before and with the one after.

    The lists go from the root, which all shards share, down the path at the border;
    nothing follows the last shard.
    """
    numbers: dict[tuple[int, bytes], int] = {}
    borders = [[0]]
    for (_, _, last), (_, first, _) in zip(shards, shards[1:]):
        path = [0]
        for at in range(0, min(len(last), len(first)), _KEY):
            key = first[at : at + _KEY]
            if last[at : at + _KEY] != key:
                break
            path.append(numbers.setdefault((path[-1], key), len(numbers) + 1))
        borders.append(path)
    borders.append([])
    return {shard: (borders[i], borders[i + 1]) for i, (shard, _, _) in enumerate(shards)}


def _finish(borders: dict[int, tuple[list[int], list[int]]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if batch.num_rows]
        if filled:
            rows = pa.Table.from_batches(filled)
            shard = rows["shard"][0].as_py()
            yield from _shares(rows, shard, *borders[shard]).to_batches(max_chunksize=1 << 16)

    return run


def _shares(rows: pa.Table, shard: int, before: list[int], after: list[int]) -> pa.Table:
    """All nodes of a shard; those that other shards have too (with a number) hold this shard's share."""
    ids = rows["id"].to_numpy()
    paths = rows["path"].to_pylist()
    keys = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    words = rows["words"].combine_chunks().flatten().to_numpy()
    length = np.array([len(path) // _KEY for path in paths])
    begin = np.cumsum(length) - length
    common = _common_turns(keys, begin, length)

    # A row opens the nodes that the row before lacks, so they come in preorder, after the root.
    opened = length - common
    row = np.repeat(np.arange(len(ids)), opened)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(opened) - opened, opened) + common[row] + 1
    own_words = np.append(0, words[begin[row] + depth - 1])
    depth = np.append(0, depth)
    end = np.maximum.accumulate(np.where(opened > 0, np.cumsum(opened), 0))

    n = len(depth)
    by_depth = np.argsort(depth, kind="stable")
    levels = np.split(by_depth, np.cumsum(np.bincount(depth))[:-1])
    parent = np.full(n, -1)
    for upper, lower in zip(levels, levels[1:]):
        parent[lower] = upper[np.searchsorted(upper, lower) - 1]

    number = np.full(n, -1)
    # The first row opens the nodes at its border in order; those of the last row are above its end.
    number[: len(before)] = before
    node, goes_on = end[-1], np.zeros(n, bool)
    while node >= 0:
        if depth[node] < len(after):
            number[node], goes_on[node] = after[depth[node]], True
        node = parent[node]
    began = np.arange(n) >= len(before)

    convs = np.bincount(end, minlength=n)
    lowest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(lowest, end, ids)
    children = np.bincount(parent[1:], began[1:], n).astype(np.int64)
    has_children = np.bincount(parent[1:], minlength=n) > 0
    leaves = (~has_children & ~goes_on).astype(np.int64)
    saved = np.zeros(n, np.int64)
    for level in reversed(levels):
        saved[level] += (convs[level] - began[level]) * own_words[level]
        if level[0]:
            for total in (convs, leaves, saved):
                np.add.at(total, parent[level], total[level])
            np.minimum.at(lowest, parent[level], lowest[level])

    order = np.argsort(end, kind="stable")
    lists = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(np.bincount(end, minlength=n))), pa.int32()), pa.array(ids[order])
    )
    above = np.maximum(parent, 0)
    inner = (parent >= 0) & (number[above] < 0)
    return pa.table(
        {
            "shard": pa.array(np.full(n, shard, np.int32)),
            "number": pa.array(number.astype(np.int32), mask=number < 0),
            "conv_id": lowest,
            "depth": depth,
            "parent_number": pa.array(number[above].astype(np.int32), mask=inner | (parent < 0)),
            "parent_conv_id": pa.array(lowest[above], mask=~inner),
            "n_convs": convs,
            "n_children": children,
            "n_leaves": leaves,
            "saved_words": saved,
            "ends": lists,
        }
    )


def _common_turns(keys: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the row before it."""
    common = np.zeros(len(begin), np.int64)
    rows, depth = np.arange(1, len(begin)), 0
    while len(rows):
        rows = rows[np.minimum(length[rows], length[rows - 1]) > depth]
        rows = rows[(keys[begin[rows] + depth] == keys[begin[rows - 1] + depth]).all(1)]
        depth += 1
        common[rows] = depth
    return common
