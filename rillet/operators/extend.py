"""Hooks for user code that Spark expressions cannot state.

These are the slow path: rows cross into Python workers as Arrow batches.
Use them for logic with real per-partition set-up, user-supplied folds or
external programs, never for what a built-in expression can do.
"""

from __future__ import annotations

import contextlib
import os
import subprocess
import threading
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def map_partitions(
    df: DataFrame,
    fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: str,
) -> DataFrame:
    """Transform each partition as a stream of pandas batches after one set-up."""
    return df.mapInPandas(fn, schema)


def map_column(
    df: DataFrame,
    column: str,
    set_up: Callable[[], Callable[[pd.Series], pd.Series]],
    result: str,
) -> DataFrame:
    """Add a column that the user's own code makes from another.

    ``set_up`` runs once in every partition that has rows, and may load whatever
    the code needs; the function that it returns then gets the values batch by
    batch. ``result`` is the name and type of the new column, as in ``"folded string"``.
    """
    name = result.split(" ")[0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        apply = None
        for batch in batches:
            apply = apply or set_up()
            yield batch.assign(**{name: apply(batch[column])})

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return map_partitions(df, run, f"{columns}, {result}")


def fold_by_key(
    df: DataFrame,
    key: str,
    value: str,
    zero: Callable[[], tuple],
    step: Callable[[tuple, pd.Series], tuple],
    merge: Callable[[tuple, tuple], tuple],
    state_schema: str,
) -> DataFrame:
    """Per-key fold with a user's own zero, step and merge functions.

    ``step`` gets a state and the values that a key has in one batch of rows.
    Runs like ``aggregateByKey``: every task folds its own rows into one state
    per key (map-side combine), only those partial states are shuffled, and
    ``merge`` combines the states of a key. A hot key therefore sends one
    small state per task instead of all its rows. ``state_schema`` is the
    DDL of the state fields; the result has ``key`` followed by them.
    """
    state_fields = [f.strip().split(" ")[0] for f in state_schema.split(",")]
    # Keys travel as text: pandas would turn integers into floats beside a null.
    partial_schema = f"{key} string, {state_schema}"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[str | None, tuple] = {}
        for pdf in batches:
            for k, values in pdf.groupby(key, dropna=False, sort=False)[value]:
                k = None if pd.isna(k) else k
                states[k] = step(states[k] if k in states else zero(), values)
        if states:
            yield pd.DataFrame([(k, *s) for k, s in states.items()], columns=[key, *state_fields])

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        state = zero()
        for row in pdf[state_fields].itertuples(index=False, name=None):
            state = merge(state, tuple(None if (isinstance(x, float) and x != x) else x for x in row))
        return pd.DataFrame([(pdf[key].iloc[0], *state)], columns=[key, *state_fields])

    partials = map_partitions(df.select(F.col(key).cast("string"), value), partial, partial_schema)
    folded = partials.groupBy(key).applyInPandas(combine, partial_schema)
    return folded.withColumn(key, F.col(key).cast(df.schema[key].dataType))


def ship_script(spark, path: str) -> str:
    """Send a script file to every executor; returns the name to pass as ``shipped``."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def pipe_through(
    df: DataFrame,
    text: str,
    command: Sequence[str],
    shipped: str | None = None,
) -> DataFrame:
    """Stream each partition's text lines through an external command.

    One process per partition reads one line per row on stdin; each line it
    prints becomes a row ``line``. The command is resolved on the executor
    and a non-zero exit status fails the task. With ``shipped``, the name of
    a file sent by :func:`ship_script`, its local path on the executor is
    appended to the command (for example ``["sh"]`` or ``["Rscript"]``).
    Values must not contain line breaks, as the protocol is line based.
    """
    base = list(command)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cmd = base + [SparkFiles.get(shipped)] if shipped is not None else base
        proc = subprocess.Popen(cmd, stdin=subprocess.PIPE, stdout=subprocess.PIPE)

        failures: list[BaseException] = []

        def feed() -> None:
            try:
                for batch in batches:
                    values = batch.column(0).to_pylist()
                    chunk = "".join(("" if v is None else v) + "\n" for v in values)
                    proc.stdin.write(chunk.encode("utf-8"))
            except BrokenPipeError:
                pass  # The command may stop reading early; its exit status tells whether that is an error.
            except BaseException as e:
                failures.append(e)
            finally:
                with contextlib.suppress(BrokenPipeError):
                    proc.stdin.close()

        writer = threading.Thread(target=feed, daemon=True)
        writer.start()
        out: list[str] = []
        for raw in proc.stdout:
            out.append(raw.decode("utf-8").rstrip("\n"))
            if len(out) >= 8192:
                yield pa.RecordBatch.from_pydict({"line": out}, schema=pa.schema([("line", pa.string())]))
                out = []
        writer.join()
        code = proc.wait()
        if failures:
            raise RuntimeError("the rows for the command could not be read") from failures[0]
        if code != 0:
            raise RuntimeError(f"command {cmd!r} exited with status {code}")
        if out:
            yield pa.RecordBatch.from_pydict({"line": out}, schema=pa.schema([("line", pa.string())]))

    return df.select(text).mapInArrow(run, "line string")


def observed_count(df: DataFrame, predicate: Column, name: str) -> tuple[DataFrame, Observation]:
    """Attach a counter of rows matching ``predicate`` to the next action on ``df``.

    Read the value with ``observation.get[name]`` after that action has run.
    """
    observation = Observation(name)
    return df.observe(observation, F.count_if(predicate).alias(name)), observation
