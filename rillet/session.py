"""Session-level helpers: table loading and shared work folders.

Jobs that must write (text sinks, quarantines, iterative checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared storage on a real cluster, so written tables survive
the loss of any executor. When the setting is absent (a bare local session)
the SQL warehouse folder is used instead and registered as the checkpoint
folder, so that both kinds of output land on the same storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Where a Parquet table lies: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and lineage cuts.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset, a local session
    uses ``<spark.sql.warehouse.dir>/rillet-work`` and registers it as the
    checkpoint folder; on a cluster that folder might not be shared, so it fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/rillet-work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/rillet/{name}/{uuid.uuid4().hex}"
