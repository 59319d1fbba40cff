"""Outputs that are replaced as a whole, without deleting or overwriting anything.

Every run writes a new version into a folder of its own. Only when it is complete,
a one-row file that names it is added to a small table of versions; the newest
entry is the current version. Readers therefore see the old output or
the new one, never a mix, and earlier versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rillet.session import shared_root


def output_root(spark: SparkSession, name: str) -> str:
    """The folder under the shared root in which a job publishes its output, the same in every run."""
    return f"{shared_root(spark)}/rillet/published/{name}"


def versions(spark: SparkSession, root: str) -> list[str]:
    """The folders of all complete versions under ``root``, the current one first; none before the first run."""
    try:
        listed = spark.read.schema("version long, path string").parquet(f"{root}/versions")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [row.path for row in listed.orderBy("version", "path", ascending=False).collect()]


def publish(spark: SparkSession, root: str, write: Callable[[str], DataFrame]) -> DataFrame:
    """Let ``write`` store a new version in the folder that it gets, and make that the current one.

    Returns what ``write`` does, which should read from that folder. If it fails, the
    current version stays. Of several runs that end at the same time, one wins.
    """
    before = versions(spark, root)
    path = f"{root}/data/{uuid.uuid4().hex}"
    stored = write(path)
    entry = spark.createDataFrame([(len(before) + 1, path)], "version long, path string")
    entry.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return stored
