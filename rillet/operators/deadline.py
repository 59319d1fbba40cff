"""Totals that end at a time limit, estimated from the files that could be read in time.

Files are drawn at random, each with a chance that grows with its size, and read in
rounds of doubling size. Only whole rounds count: what a round finds says nothing
about which files are in it, whereas the first tasks to end are those with little
to do. A round still running when the time is up is cancelled.
"""

from __future__ import annotations

import math
import random
import uuid
from urllib.parse import unquote

from pyspark import InheritableThread
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST_DRAWS = 16
# Half the width of the bounds in standard errors; wide, as few files tell little about their spread.
ERRORS = 4.0


class _Count:
    """Draws a table's files and sums a value over them, round by round, until all are read or it is stopped."""

    def __init__(self, table: DataFrame, sizes: dict[str, int], value: Column, seed: int | None):
        self.spark, self.schema, self.sizes, self.value = table.sparkSession, table.schema, sizes, value
        self.random = random.Random(seed)
        self.tag = f"deadline-{uuid.uuid4().hex}"
        # Replaced as a whole after each round, so that a reader never sees half of one.
        self.known: tuple[dict[str, float], list[str]] = ({}, [])
        self.stopped = False
        self.error: Exception | None = None

    def run(self) -> None:
        self.spark.addTag(self.tag)
        try:
            while not self.stopped and len(self.known[0]) < len(self.sizes):
                self._round()
        except Exception as error:
            # A cancelled job ends here too, when the outcome is already settled.
            self.error = error

    def _round(self) -> None:
        totals, drawn = self.known
        more = max(FIRST_DRAWS, len(drawn))
        if len(drawn) + more < len(self.sizes):
            drawn = drawn + self.random.choices(list(self.sizes), list(self.sizes.values()), k=more)
            unread = set(drawn) - totals.keys()
        else:
            unread = self.sizes.keys() - totals.keys()
        rows = self.spark.read.schema(self.schema).parquet(*unread)
        by_file = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.sum(self.value).alias("total"))
        found = {_plain(unquote(r.file)): float(r.total or 0) for r in by_file.collect()}
        self.known = (totals | {file: found.get(_plain(file), 0.0) for file in unread}, drawn)


def _plain(path: str) -> str:
    return path.replace(":///", ":/", 1)


def bounds(sizes: dict[str, int], totals: dict[str, float], drawn: list[str]) -> tuple:
    """``estimate, low, high, complete`` from the totals of the files read and the draws that led to them."""
    read = sum(totals.values())
    if len(totals) == len(sizes):
        return read, read, read, True
    if not drawn:
        return None, 0.0, None, False
    per_byte = [totals[file] / sizes[file] for file in drawn]
    n, all_bytes = len(drawn), sum(sizes.values())
    mean = sum(per_byte) / n
    # Two more draws, of nothing and of twice the mean, keep the bounds apart if all draws are alike.
    spread = sum((x - mean) ** 2 for x in per_byte) + 2 * mean**2
    half = ERRORS * all_bytes * math.sqrt(spread / (n * (n + 1)))
    estimate = max(read, all_bytes * mean)
    return estimate, max(read, estimate - half), estimate + half, False


def total_by_deadline(spark: SparkSession, path: str, value: Column, seconds: float, seed: int | None = None) -> DataFrame:
    """The sum of ``value`` over a Parquet table, from what can be read within ``seconds``.

    One row ``estimate, low, high, complete``. If all files were read in time, the three numbers
    are the exact sum; otherwise it lies within the bounds in at least 95 of 100
    runs. If not even the first round ended in time, ``low`` is 0 and the others are null.
    ``value`` must not be negative; nulls count as 0. The clock starts when the files are listed. A table
    of few files is read in a single round, so it gives all or nothing.
    """
    listed = spark.read.format("binaryFile").load(path).select("path", "length").collect()
    sizes = {r.path: r.length for r in listed}
    count = _Count(spark.read.parquet(path), sizes, value, seed)
    work = InheritableThread(target=count.run, session=spark, daemon=True)
    work.start()
    work.join(seconds)
    totals, drawn = count.known
    if count.error is not None:
        raise count.error
    count.stopped = True
    while work.is_alive():
        # Repeated, as a round that is still being planned has no job to cancel yet.
        spark.interruptTag(count.tag)
        work.join(0.02)
    row = bounds(sizes, totals, drawn)
    return spark.createDataFrame([row], "estimate double, low double, high double, complete boolean")
