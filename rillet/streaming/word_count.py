"""Running word counts over arriving text lines, with Structured Streaming.

Lines arrive as Parquet files ``(path, line_no, value)`` in a source folder.
The stream tokenises each line on single spaces and keeps one running count
per word in Spark's state store (update output mode), so each micro-batch
emits only the words whose counts changed.

Those changes are upserted into a durable table: every micro-batch writes
its changed rows to ``<table>/epoch=<id>``, replacing that folder if the
batch is re-run after a failure, so a restart never double-counts. The
current table keeps, for each word, the row of the latest epoch.
Progress (source offsets, state and committed epochs) lives in the
checkpoint folder, so a stopped query resumes where it left off.

The running counts are keyed state with one entry per distinct word. For a
vocabulary that outgrows executor memory, run the session with the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``)
before the query first starts; the choice is recorded in the checkpoint.
The current-table read groups every epoch's changes by word; compact it by
writing ``current_word_counts`` out as a new table when the epoch folders
pile up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.text import split_on_space
from rillet.session import fresh_dir

LINE_SCHEMA = "path string, line_no bigint, value string"


def word_count_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of all corpus lines, taken in as a stream of their Parquet files."""
    # A stream accepts a table that is a single file only by a pattern.
    source = f"{tables_dir.rstrip('/')}/corpus_lines.parque[t]"
    return run_word_count_incremental(spark, source, fresh_dir(spark, "word_count_incremental"), 1000)


def start_running_word_count(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    table_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once all files are counted."""
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    counts = (
        lines.select(F.explode(split_on_space("value")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )

    def upsert(changed: DataFrame, epoch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table_dir}/epoch={epoch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The durable table's current content: each word's count from its latest epoch."""
    changes = spark.read.schema("word string, count bigint, epoch bigint").parquet(table_dir)
    latest = changes.groupBy("word").agg(F.max_by("count", "epoch").alias("count"))
    return latest.select("word", F.col("count").cast("bigint").alias("count"))


def run_word_count_incremental(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Count every file now in ``source_dir`` incrementally and return the current counts.

    Re-running with the same ``work_dir`` resumes from the checkpoint and
    counts only files that arrived since.
    """
    query = start_running_word_count(
        spark,
        source_dir,
        f"{work_dir}/checkpoint",
        f"{work_dir}/table",
        max_files_per_trigger,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_word_counts(spark, f"{work_dir}/table")
