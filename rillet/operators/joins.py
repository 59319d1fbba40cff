"""Joins that keep whole records.

Joins are plain equi-joins. Catalyst checks the size of each side from
statistics and broadcasts it only when it is below
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles both sides.
Adaptive execution re-checks sizes at run time and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_with(
    left: DataFrame,
    right: DataFrame,
    condition_keys: tuple[str, str],
    how: str = "inner",
    names: tuple[str, str] = ("_1", "_2"),
) -> DataFrame:
    """Join and keep each side whole as a nested record, one column per side."""
    lname, rname = names
    lk, rk = condition_keys
    lrec = left.select(F.struct(*[F.col(c) for c in left.columns]).alias(lname), F.col(lk).alias("_lk"))
    rrec = right.select(F.struct(*[F.col(c) for c in right.columns]).alias(rname), F.col(rk).alias("_rk"))
    return lrec.join(rrec, F.col("_lk") == F.col("_rk"), how).select(lname, rname)
