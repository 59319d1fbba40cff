"""Totals that end at a time limit: exact when there is time, and bounds that hold when there isn't."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from rillet.operators.deadline import bounds, total_by_deadline
from rillet.plans import corpus


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_words_are_exact_with_enough_time(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{tables_dir}/corpus_lines.parquet").select("value").collect()
    exact = sum(len([w for w in r.value.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]) for r in lines)
    found = corpus.word_total_by_deadline(spark, tables_dir, seconds=600)
    assert found.dtypes == [("estimate", "double"), ("low", "double"), ("high", "double"), ("complete", "boolean")]
    assert [tuple(r) for r in found.collect()] == [(exact, exact, exact, True)]
    assert [tuple(r) for r in corpus.word_total_by_deadline(spark, tables_dir, seconds=0).collect()] == [(None, 0.0, None, False)]


def test_counting_stops_at_the_limit_with_bounds_that_hold(spark, tmp_path):
    # Files of very different sizes, with a space in their path.
    path = f"{tmp_path}/many files"
    rows = spark.range(60_000).select((F.col("id") % 50).alias("n"), F.xxhash64("id").alias("x"))
    rows.repartitionByRange(120, F.sqrt(F.abs("x"))).write.parquet(path)
    exact = spark.read.parquet(path).agg(F.sum("n")).first()[0]
    # Every row takes a while, so that the limit ends amid the table.
    slow = F.col("n") + F.expr("aggregate(sequence(1, 3000), 0L, (s, i) -> s + i % 2) * 0").cast("long")
    partial = 0
    for seconds in (1.0, 2.0, 3.0, 600.0):
        begin = time.monotonic()
        row = total_by_deadline(spark, path, slow, seconds, seed=3).first()
        assert time.monotonic() - begin < seconds + 10
        assert row.low <= exact and (row.high is None or row.low <= row.estimate <= row.high and exact <= row.high)
        partial += row.high is not None and not row.complete
    assert row.complete and row.estimate == exact and partial > 0


@pytest.mark.parametrize("draws", [16, 32, 128])
def test_bounds_hold_in_nearly_all_runs(draws):
    rng = random.Random(1)
    sizes = {str(i): int(rng.lognormvariate(10, 1.5)) + 500 for i in range(400)}
    sizes["hot"] = sum(sizes.values()) // 2
    # Some files are dense, some nearly empty, and the largest is unlike the rest.
    totals = {f: float(int(n * rng.choice([0.01, 0.2, 0.3]))) for f, n in sizes.items()} | {"hot": sizes["hot"] * 0.05}
    exact, held = sum(totals.values()), 0
    for _ in range(500):
        drawn = rng.choices(list(sizes), list(sizes.values()), k=draws)
        estimate, low, high, complete = bounds(sizes, {f: totals[f] for f in set(drawn)}, drawn)
        assert low <= estimate <= high and not complete
        held += low <= exact <= high
    assert held >= 475
