"""Published outputs: one current version after every run, and no trace of failed ones."""

from __future__ import annotations

import pytest

from rillet.plans import corpus, people, staff
from rillet.session import fresh_dir
from rillet.sources.published import output_root, publish, versions
from rillet.sources.sinks import materialize


def test_a_run_replaces_the_current_version_and_keeps_the_one_before(spark):
    root = fresh_dir(spark, "test_published")
    assert versions(spark, root) == []
    for n in (3, 5):
        stored = publish(spark, root, lambda path, n=n: materialize(spark.range(n), path))
        assert stored.count() == n
    assert [spark.read.parquet(path).count() for path in versions(spark, root)] == [5, 3]


def test_a_failed_run_changes_nothing(spark):
    root = fresh_dir(spark, "test_failed")
    publish(spark, root, lambda path: materialize(spark.range(3), path))

    def fail(path: str):
        materialize(spark.range(9), path)
        raise RuntimeError("stopped half-way")

    with pytest.raises(RuntimeError):
        publish(spark, root, fail)
    (current,) = versions(spark, root)
    assert spark.read.parquet(current).count() == 3


def test_word_counts_of_the_last_run_are_found(spark, odd):
    root = output_root(spark, "word_count")
    before = len(versions(spark, root))
    counts = corpus.word_count(spark, odd)
    assert len(versions(spark, root)) == before + 1
    assert spark.read.parquet(f"{versions(spark, root)[0]}/table").count() == counts.count()
    assert spark.read.option("lineSep", "\n").text(f"{versions(spark, root)[0]}/text").count() == counts.count()


def test_directory_rules(spark):
    # Made-up people; outer spaces and case don't matter, and most records decide.
    rows = [
        ("json", " Ann ", True),
        ("text", "ann", False),
        ("staff", "ann", None),
        ("json", "Bo", True),
        ("json", "bO", None),
        ("staff", "\t ", None),
        ("staff", None, None),
    ]
    found = people.merge_people(spark.createDataFrame(rows, "source string, name string, loves_pandas boolean"))
    assert {tuple(r) for r in found.collect()} == {("ann", "ann", 1, 1, 1, None), ("bo", "Bo", 2, 0, 0, True)}


def test_twice_delivered_records_match_nulls_and_nan(spark, tmp_path):
    nan = float("nan")
    rows = [(None, None, None, nan, b) for b in (1, 2, 2, 3, None)] + [("A", 1, 7, 1.0, 1), ("a", 1, 7, 1.0, 2)]
    table = spark.createDataFrame(rows, "name string, age int, department_id long, salary double, batch int")
    table.write.parquet(f"{tmp_path}/staff.parquet")
    (found,) = staff.staff_delivered_twice(spark, str(tmp_path)).collect()
    assert tuple(found)[:3] == (None, None, None) and tuple(found)[4:] == (1, 2)
