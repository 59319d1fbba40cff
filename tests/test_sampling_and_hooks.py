"""Jobs without a fixed output: checked by their laws and by brute force."""

from __future__ import annotations

import math

import pandas as pd
from conftest import duck_for

from rillet.operators.aggregates import count_approx
from rillet.operators.extend import fold_by_key, pipe_through
from rillet.plans import corpus, wordlists


def test_sample_lines_fraction_bounds_and_determinism(spark, sf001):
    n = duck_for(sf001).execute("SELECT count(*) FROM corpus_lines").fetchone()[0]
    a = corpus.sample_lines_fraction(spark, sf001)
    k = a.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, corpus.sample_lines_fraction(spark, sf001).collect()))
    assert a.subtract(spark.read.parquet(f"{sf001}/corpus_lines.parquet")).count() == 0


def test_sample_words_exact(spark, sf001):
    rows = wordlists.sample_words_exact(spark, sf001).collect()
    assert len(rows) == 1000
    assert len({(r.path, r.line_no) for r in rows}) == 1000
    again = wordlists.sample_words_exact(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_keyed_exact_sample_ignores_partitioning(spark, sf001):
    from rillet.operators.ordering import sample_exact

    words = spark.read.parquet(f"{sf001}/word_list.parquet")
    draws = [
        sorted(map(tuple, sample_exact(words.repartition(n), 100, 5, key=["path", "line_no"]).collect()))
        for n in (1, 7)
    ]
    assert draws[0] == draws[1] and len(draws[0]) == 100
    other_seed = sorted(map(tuple, sample_exact(words, 100, 6, key=["path", "line_no"]).collect()))
    assert other_seed != draws[0]


def test_sample_words_exact_small_input(spark):
    df = spark.createDataFrame([("p", i, str(i)) for i in range(10)], "path string, line_no long, value string")
    from rillet.operators.ordering import sample_exact

    assert sample_exact(df, 1000, 3).count() == 10


def test_count_approx(spark, sf001):
    n = duck_for(sf001).execute("SELECT count(*) FROM corpus_lines").fetchone()[0]
    exact = corpus.count_approx_lines(spark, sf001).first()
    assert exact.estimate == exact.low == exact.high == n
    lines = spark.read.parquet(f"{sf001}/corpus_lines.parquet")
    sampled = count_approx(lines, fraction=0.5, seed=5).first()
    assert sampled.low <= n <= sampled.high


def test_pipe_command_matches_field_counts(spark):
    # Made-up lines, including empty and whitespace-only ones.
    values = ["a b c", "", "   ", "one", "x\ty  z"]
    df = spark.createDataFrame([(v,) for v in values], "value string").repartition(3)
    got = sorted(r.line for r in pipe_through(df, "value", ["awk", '{ print NF "\\t" $0 }']).collect())
    want = sorted(f"{len(v.split())}\t{v}" for v in values)
    assert got == want


def test_pipe_command_failure_fails_the_job(spark):
    import pytest

    df = spark.createDataFrame([("a",)], "value string")
    with pytest.raises(Exception):
        pipe_through(df, "value", ["sh", "-c", "cat >/dev/null; exit 3"]).collect()


def test_fold_by_key_matches_brute_force(spark):
    rows = [(k % 3 if k % 7 else None, float(k) if k % 5 else None) for k in range(200)]
    df = spark.createDataFrame(rows, "k long, v double").repartition(7)
    got = fold_by_key(
        df,
        "k",
        "v",
        lambda: (0, 0.0),
        lambda s, values: (s[0] + values.count(), s[1] + values.sum()),
        lambda a, b: (a[0] + b[0], a[1] + b[1]),
        "n bigint, total double",
    )
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    want = {}
    for k, v in rows:
        n, t = want.get(k, (0, 0.0))
        want[k] = (n + (v is not None), t + (v or 0.0))
    assert {r.k: (r.n, r.total) for r in got.collect()} == want
    assert len(pdf) == 200


def test_pipe_through_a_shipped_script(spark, tmp_path):
    from rillet.operators.extend import ship_script

    # A made-up user script: prints each line upper-cased, and one extra
    # line per partition so output may outnumber input.
    script = tmp_path / "shout.sh"
    script.write_text("tr '[:lower:]' '[:upper:]'\necho END\n")
    name = ship_script(spark, str(script))
    df = spark.createDataFrame([("ab",), ("c d",), ("",)], "value string").repartition(2)
    got = sorted(r.line for r in pipe_through(df, "value", ["sh"], shipped=name).collect())
    n_parts = df.rdd.getNumPartitions()
    assert sorted(x for x in got if x != "END") == sorted(["AB", "C D", ""])
    assert got.count("END") == n_parts


def test_python_side_jobs_need_no_package_on_workers(tmp_path, sf001):
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "run_jobs.py"
    script.write_text(
        "import sys\n"
        f"sys.path.insert(0, {repo!r})\n"
        "from pyspark.sql import SparkSession\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "from rillet.plans import corpus, staff\n"
        f"assert staff.user_fold_by_key(spark, {sf001!r}).count() > 0\n"
        f"assert corpus.pipe_command(spark, {sf001!r}).count() > 0\n"
        "print('jobs ran')\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900
    )
    assert "jobs ran" in done.stdout, done.stderr[-3000:]
