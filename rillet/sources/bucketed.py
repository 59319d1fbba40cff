"""Stored tables that later runs join without shuffling them again.

Rows are dealt over a fixed number of files by a hash of the join columns and sorted
by them within each file. How a table is laid out is known to the catalog, not to
the files, so a session whose catalog doesn't keep tables opens the folder again
with the same columns and number of buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _table_name(path: str) -> str:
    return f"bucketed_{hashlib.sha256(path.encode()).hexdigest()[:32]}"


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str], n_buckets: int) -> DataFrame:
    """Store ``df`` in a new folder, one sorted file per bucket, and return it as a bucketed table.

    ``keys`` should name all columns of the later joins, and begin with the one by
    which rows are to lie together: rows that agree on it are neighbours in every
    file, and still spread over all buckets if there are very many.
    """
    dealt = df.repartition(n_buckets, *keys)
    writer = dealt.write.format("parquet").bucketBy(n_buckets, *keys).sortBy(*keys).option("path", path)
    writer.saveAsTable(_table_name(path))
    return df.sparkSession.table(_table_name(path))


def open_bucketed(spark: SparkSession, path: str, keys: Sequence[str], n_buckets: int) -> DataFrame:
    """The table stored in ``path`` as it lies, also in a session that didn't write it."""
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        by = ", ".join(f"`{k}`" for k in keys)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {n_buckets} BUCKETS"
            f" LOCATION '{path}'"
        )
    return spark.table(name)
