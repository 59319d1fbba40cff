"""Library operators on small hand-made inputs with known answers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rillet.operators.aggregates import conform, count_rows, keyed_stats, max_row
from rillet.operators.extend import map_partitions, observed_count
from rillet.operators.joins import join_with
from rillet.operators.layout import largest_part_chars, part_profile
from rillet.operators.ordering import sorted_with_positions, top_rows
from rillet.session import fresh_dir
from rillet.sources.sinks import format_pair

# Random values with ties.
KEYED = [(k, v) for k, v in enumerate(random.Random(4).choices(range(40), k=60))]


@pytest.fixture(scope="module")
def keyed(spark):
    return spark.createDataFrame(KEYED, "k int, v int")


def test_max_row_and_top_k(keyed):
    assert max_row(keyed, "v").first().v == max(v for _, v in KEYED)
    top = top_rows(keyed, [F.col("v").desc(), F.col("k")], 5).collect()
    assert [(r["rank"], r.k) for r in top] == [(i + 1, k) for i, (k, _) in enumerate(sorted(KEYED, key=lambda r: (-r[1], r[0]))[:5])]


def test_max_row_of_all_nulls_gives_no_row(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k int, v int")
    assert max_row(df, "v").count() == 0


def test_keyed_stats(keyed):
    groups = {}
    for k, v in KEYED:
        groups.setdefault(k % 7, []).append(v)
    stats = keyed_stats(keyed.withColumn("g", F.col("k") % 7), ["g"], "v").collect()
    assert {r.g: tuple(r)[1:] for r in stats} == {g: (len(v), len(v), sum(v), min(v), max(v)) for g, v in groups.items()}


def test_join_with_keeps_records(spark):
    staff = spark.createDataFrame([("Ann", 1), ("Bo", 2)], "name string, dept int")
    depts = spark.createDataFrame([(1, "Eng")], "id int, title string")
    rows = join_with(staff, depts, ("dept", "id")).collect()
    assert [(r._1.name, r._2.title) for r in rows] == [("Ann", "Eng")]


def test_positions_match_on_any_partitioning(spark):
    rows = [*KEYED, (100, None)]
    df = spark.createDataFrame(rows, "k int, v int")
    results = []
    for n in (1, 7):
        rows = sorted_with_positions(
            df.repartition(n), [F.col("v").asc_nulls_last(), F.col("k")], fresh_dir(spark, "test_positions")
        ).collect()
        results.append(sorted((r.pos, r.k) for r in rows))
    assert results[0] == results[1]
    assert [k for _, k in results[0]] == [k for k, _ in sorted(KEYED, key=lambda r: (r[1], r[0]))] + [100]


def test_numbers_ordered_as_text(spark):
    numbers = [305, 7, 71, 1000, 9]
    df = spark.createDataFrame([(n,) for n in numbers], "k int")
    rows = sorted_with_positions(df, [F.col("k").cast("string")], fresh_dir(spark, "test_text_order")).collect()
    assert [r.k for r in sorted(rows, key=lambda r: r.pos)] == sorted(numbers, key=str)


def test_part_profile_and_largest_part(spark):
    df = spark.createDataFrame([("a", "x y"), ("a", ""), ("b", "  z  ")], "part string, v string")
    got = {r.part: (r.n_lines, r.n_tokens, r.n_chars) for r in part_profile(df, "v", F.col("part")).collect()}
    assert got == {"a": (2, 3, 2), "b": (1, 2, 1)}
    assert largest_part_chars(df, "v", F.col("part")).first().max_chars == 5
    physical = part_profile(df.repartition(2), "v").agg(F.sum("n_lines")).first()[0]
    assert physical == 3


def test_counts_sums_and_observed_counter(spark):
    df = spark.createDataFrame([("a",), ("",), ("  ",), ("b",)], "v string")
    assert count_rows(df).first().n == 4
    observed, obs = observed_count(df, F.col("v") == "", "empty")
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get["empty"] == 1


def test_map_partitions(spark):
    df = spark.createDataFrame([(k % 3, float(k)) for k in range(30)], "k long, v double").repartition(4)

    def doubled(batches):
        for pdf in batches:
            yield pdf.assign(v=pdf.v * 2)

    assert map_partitions(df, doubled, "k long, v double").agg(F.sum("v")).first()[0] == 2 * sum(range(30))


def test_conform_and_pair_text(spark):
    df = spark.createDataFrame([("1", "Ann"), ("2", "Bo"), ("3", "Cy")], "_1 string, _2 string")
    typed = conform(df, "id int, name string")
    assert typed.schema.simpleString() == "struct<id:int,name:string>" and typed.count() == 3
    with pytest.raises(Exception):
        conform(spark.createDataFrame([("x", "y")], "_1 string, _2 string"), "id int, name string").collect()
    pairs = spark.createDataFrame([("de", 21), ("", 5), ("a,b", 1)], "w string, n long")
    assert [r[0] for r in pairs.select(format_pair("w", "n")).collect()] == ["(de,21)", "(,5)", "(a,b,1)"]


def test_first_rows_by_file_matches_plain_top_n(spark):
    from rillet.operators.ordering import first_rows_by_file

    rows = [(f"f{p}", i, f"w{p}-{i}") for p in (3, 1, 2) for i in range(1, 6 + p)]
    df = spark.createDataFrame(rows, "path string, line_no long, value string").repartition(4)
    for n in (1, 6, 7, 13, 100):
        got = [tuple(r) for r in first_rows_by_file(df, n).collect()]
        assert got == sorted(rows)[:n]
