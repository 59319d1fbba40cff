"""Writers: text lines, JSON Lines and Parquet work tables.

All writers go through Spark's file sources, so output is committed
atomically per job and written in parallel by the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def format_pair(key: Column | str, value: Column | str) -> Column:
    """Render a key/value pair as the text ``(key,value)``; NULL prints as ``null``."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(
        F.lit("("),
        F.coalesce(k.cast("string"), F.lit("null")),
        F.lit(","),
        F.coalesce(v.cast("string"), F.lit("null")),
        F.lit(")"),
    )


def write_text_lines(lines: Column | str, df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one text line per row into a folder of part files."""
    col = F.col(lines) if isinstance(lines, str) else lines
    df.select(col.alias("value")).write.mode(mode).text(path)


def write_json_lines(json_col: Column | str, df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write already rendered JSON text, one object per line."""
    write_text_lines(json_col, df, path, mode)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and return a DataFrame reading it back.

    This cuts the lineage: later actions read the written table from shared
    storage instead of recomputing the plan, and survive executor loss.
    """
    df.write.mode("overwrite").parquet(path)
    spark = SparkSession.getActiveSession() or df.sparkSession
    return spark.read.parquet(path)


def write_with_quarantine(flagged: DataFrame, path: str, flag: str = "accepted") -> tuple[DataFrame, DataFrame]:
    """Write accepted and rejected rows in one pass and read both back.

    ``flagged`` holds every input row with a boolean ``flag`` column. The rows
    are written once, partitioned by the flag (``<path>/<flag>=true`` and
    ``<path>/<flag>=false``), so the input is parsed a single time however
    many outputs are read. Returns ``(accepted, rejected)`` over the written
    table, without the flag column.
    """
    flagged.write.mode("overwrite").partitionBy(flag).parquet(path)
    spark = flagged.sparkSession
    stored = spark.read.schema(flagged.schema).parquet(path)
    columns = [c for c in flagged.columns if c != flag]
    return stored.where(F.col(flag)).select(*columns), stored.where(~F.col(flag)).select(*columns)
