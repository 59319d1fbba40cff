"""Sorting, top-k, positions and sampling.

Top-k keeps ``orderBy`` next to ``limit`` so Catalyst plans a
``TakeOrderedAndProject``: every task keeps only its k best rows and no full
sort happens. Whole-table positions use a distributed range sort plus a
per-partition offset table instead of an unpartitioned window, which would
pull every row into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.sources.sinks import materialize

_LOCAL_INDEX_MASK = (1 << 33) - 1


def top_rows(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered from 1 in ``rank_name``.

    The numbering window runs over at most ``k`` rows, after the limit.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_name, *df.columns)


def sorted_with_positions(
    df: DataFrame,
    order: Sequence[Column],
    work_path: str,
    name: str = "pos",
) -> DataFrame:
    """Every row with its 1-based position under ``order``, computed in parallel.

    The table is range-partitioned and sorted once; each row records its task
    partition and its index inside it. The sorted rows are written to
    ``work_path`` so the sort runs once. Partition sizes (one row per
    partition, a bounded table) give each partition's starting offset.
    """
    sorted_rows = df.orderBy(*order).select(
        *df.columns,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_INDEX_MASK)).alias("_local"),
    )
    stored = materialize(sorted_rows, work_path)
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_offset"
        ),
    )
    positioned = stored.join(F.broadcast(offsets), "_part")
    return positioned.select((F.col("_offset") + F.col("_local") + 1).alias(name), *df.columns)


def sample_fraction(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (seeded)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_exact(df: DataFrame, n: int, seed: int, key: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, uniformly, without replacement.

    Orders by a seeded random key and keeps the first ``n``, which Spark runs
    as a per-task top-n, so memory is bounded by ``n``. With ``key`` (columns
    that identify a row) the random key is a seeded hash of them, so the same
    seed draws the same rows however the table is split into partitions;
    otherwise it is ``rand(seed)``, which depends on the split.
    """
    if key:
        ranks = [F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), *[F.col(k) for k in key]]
        return df.orderBy(*ranks).limit(n)
    return df.orderBy(F.rand(seed)).limit(n)


def first_rows_by_file(lines: DataFrame, n: int, path: str = "path", line_no: str = "line_no") -> DataFrame:
    """The first ``n`` rows ordered by ``(path, line_no)``, pruned by file first.

    Per-file row counts give each file's starting offset in that order; only
    files starting before row ``n`` can contribute, and there are at most
    ``n`` of them, so that file list is a bounded broadcast. The top-n then
    runs over those files' rows only instead of the whole table.
    """
    # Every file has a row at least, so the first n files are enough.
    per_file = lines.groupBy(path).agg(F.count(F.lit(1)).alias("_n")).orderBy(path).limit(n)
    running = F.sum("_n").over(Window.orderBy(path).rowsBetween(Window.unboundedPreceding, 0))
    wanted = per_file.select(path, (running - F.col("_n")).alias("_start")).where(F.col("_start") < n).select(path)
    candidates = lines.join(F.broadcast(wanted), path, "left_semi")
    return candidates.orderBy(path, line_no).limit(n)


def top_rows_by_key(df: DataFrame, key: str, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every key under ``order``, with their rank from 1.

    Every task first drops all but its own best ``k`` rows of a key, so a key
    with very many rows never comes together in one place.
    """
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn(rank_name, place).where(F.col(rank_name) <= k)
