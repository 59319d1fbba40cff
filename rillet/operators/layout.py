"""Output layout: host buckets, resizing and per-part profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import split_on_whitespace
from rillet.functions.urls import host_bucket, url_host


def with_host_bucket(df: DataFrame, url: str, n_buckets: int) -> DataFrame:
    """Add ``host`` and ``bucket`` so that all URLs of one host share a bucket."""
    host = url_host(url)
    return df.withColumn("host", host).withColumn("bucket", host_bucket(F.col("host"), n_buckets))


def write_buckets(df: DataFrame, bucket: str, path: str, mode: str = "overwrite") -> None:
    """Write rows into one folder per bucket value.

    No repartition by bucket first: every task writes its own rows into each
    bucket folder, so a bucket holding a hot host is still written by all
    tasks in parallel.
    """
    df.write.mode(mode).partitionBy(bucket).parquet(path)


def write_resized(df: DataFrame, n_files: int, path: str, mode: str = "overwrite") -> None:
    """Write a table as exactly ``n_files`` data files (given at least that many rows).

    A round-robin repartition gives ``n_files`` non-empty, evenly sized parts;
    the writer is told not to split files by record count.
    """
    (
        df.repartition(n_files)
        .write.mode(mode)
        .option("maxRecordsPerFile", 0)
        .parquet(path)
    )


def part_profile(df: DataFrame, text: str, part: Column | None = None) -> DataFrame:
    """Lines, whitespace tokens and token characters per part.

    ``part`` defaults to the physical partition (``spark_partition_id``); pass
    a column to profile logical parts such as source files. Parts with no rows
    give no row.
    """
    p = F.spark_partition_id() if part is None else part
    tokens = df.select(p.alias("part"), split_on_whitespace(F.col(text)).alias("_t"))
    token_chars = F.aggregate("_t", F.lit(0).cast("bigint"), lambda acc, t: acc + F.length(t))
    return tokens.groupBy("part").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.size("_t")).cast("bigint").alias("n_tokens"),
        F.sum(token_chars).cast("bigint").alias("n_chars"),
    )


def largest_part_chars(df: DataFrame, text: str, part: Column | None = None) -> DataFrame:
    """Character total (code points over whole values) of the largest part."""
    p = F.spark_partition_id() if part is None else part
    per_part = df.groupBy(p.alias("part")).agg(F.sum(F.length(text)).cast("bigint").alias("chars"))
    return per_part.agg(F.max("chars").alias("max_chars"))
