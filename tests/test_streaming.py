"""Incremental word count: equals the batch count, also across a restart."""

from __future__ import annotations

import os

from rillet.functions.text import split_on_space
from rillet.plans import corpus
from rillet.session import fresh_dir
from rillet.streaming.word_count import run_word_count_incremental, word_count_incremental


def _data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_incremental_equals_batch(spark):
    d = _data("sf0.01")
    got = sorted(map(tuple, word_count_incremental(spark, d).collect()))
    want = sorted(map(tuple, corpus.word_count(spark, d).collect()))
    assert got == want


def test_restart_resumes_without_loss_or_double_count(spark):
    d = _data("odd")
    lines = spark.read.parquet(f"{d}/corpus_lines.parquet").select("path", "line_no", "value")
    source = fresh_dir(spark, "arrivals_restart")
    work = fresh_dir(spark, "wc_restart")
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.parquet(f"{source}/part=1")
    mid = run_word_count_incremental(spark, source, work, 1)
    assert mid.count() > 0
    second.repartition(3).write.parquet(f"{source}/part=2")
    final = run_word_count_incremental(spark, source, work, 1)
    want = sorted(map(tuple, corpus.count_words(lines, split_on_space("value")).collect()))
    assert sorted(map(tuple, final.collect())) == want
