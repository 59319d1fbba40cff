"""Whole-file car CSV parsing against a plain-Python parse of the same files."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from csv_brute_force import NUMBER, car_records, car_scan, scanned_records, strip_control
from pyspark.sql import functions as F

from rillet.plans import cars
from rillet.session import fresh_dir
from rillet.sources.csv import csv_fields, csv_records


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_car_records_load_matches_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    files = duckdb.connect().execute(f"SELECT path, content FROM '{tables_dir}/car_files.parquet'").fetchall()
    got = sorted(tuple(r) for r in cars.car_records_load(spark, tables_dir).collect())
    assert got == sorted(car_records(files))


def test_records_and_fields(spark):
    # Made-up CSV texts: quoted commas, quoted line breaks, doubled quotes,
    # CRLF endings, blank lines, an unclosed quote and no final newline.
    texts = [
        ('a,b\n1,2\n', [["a", "b"], ["1", "2"]]),
        ('"x,y",2\r\n3,"4\n5"\r\n', [["x,y", "2"], ["3", "4\n5"]]),
        ('a\n\nb', [["a"], [""], ["b"]]),
        ('"say ""hi""",1\n', [['say "hi"', "1"]]),
        ('"open,1\n2,3\n', [['"open', "1"], ["2", "3"]]),
        ("", []),
        ("\n", [[""]]),
        ("1,,3,\n", [["1", "", "3", ""]]),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "content string")
    got = df.select(csv_records("content").alias("r")).collect()
    for (text, want), row in zip(texts, got):
        recs = spark.createDataFrame([(r,) for r in row.r], "record string") if row.r else None
        fields = [r[0] for r in recs.select(csv_fields(F.col("record"))).collect()] if recs else []
        assert fields == want, text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return tables_dir, duckdb.connect().execute(f"SELECT path, content FROM '{tables_dir}/car_files.parquet'").fetchall()


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_scans_match_brute_force(spark, tables):
    tables_dir, files = tables
    scan = car_scan(files)
    assert rows(cars.car_csv_scan(spark, tables_dir)) == sorted(scan, key=repr)
    regular = [(p, *[x or None for x in r]) for p, r in scanned_records(files) if len(r) == 11]
    assert rows(cars.car_csv_drop_malformed(spark, tables_dir)) == sorted(regular, key=repr)


def test_queries_on_scanned_rows(spark, tables):
    def number(x):
        return float(strip_control(x)) if x is not None and NUMBER.match(strip_control(x)) else None

    tables_dir, files = tables
    scan = car_scan(files)
    counts = {r.vs: r["count"] for r in cars.car_count_by_vs(spark, tables_dir).collect()}
    assert counts == Counter(r[8] for r in scan)
    numbers = [(r[0], number(r[1]), None if number(r[8]) is None else number(r[8]) + 1) for r in scan]
    assert rows(cars.car_mpg_vs_plus_one(spark, tables_dir)) == sorted(numbers, key=repr)
    below = [r for r in scan if number(r[1]) is not None and number(r[1]) < 22]
    assert below and rows(cars.cars_below_22_mpg(spark, tables_dir)) == sorted(below, key=repr)


def test_inferred_types_keep_every_value(spark, tables):
    tables_dir, files = tables
    inferred = cars.car_csv_infer_schema(spark, tables_dir)
    counts = inferred.select([F.count(c) for c in cars.CAR_COLUMNS]).first()
    assert list(counts) == [sum(r[i] is not None for r in car_scan(files)) for i in range(1, 12)]


def test_irregular_records_stop_the_strict_job(spark, sf001):
    clean = duckdb.connect().execute(f"SELECT path, content FROM '{sf001}/car_files_clean.parquet'").fetchall()
    assert rows(cars.car_csv_failfast(spark, sf001)) == sorted(car_scan(clean), key=repr)
    # A made-up file with a short record.
    short = spark.createDataFrame([("f", "a,b\n" + ",".join("1" * 11) + "\n1,2\n")], "path string, content string")
    with pytest.raises(Exception, match="eleven fields in f: 1,2"):
        cars.fail_on_irregular(cars.car_data_records(short)).collect()


def test_only_records_that_begin_with_a_hash_are_comments(spark):
    # Made-up files: the line separator U+2028 ends no record, and a quoted field may hold a line with a hash.
    content = "a,b\n#x,y\n1,two\u2028#three\n\"4\n#5\",6\r\n# last"
    found = cars.car_data_records(spark.createDataFrame([("f", content)], "path string, content string"))
    assert sorted(r["fields"] for r in found.collect()) == [["1", "two\u2028#three"], ["4\n#5", "6"]]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_strict_records_are_the_numbers_of_the_checked_files(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    clean = duckdb.connect().execute(f"SELECT path, content FROM '{tables_dir}/car_files_clean.parquet'").fetchall()
    expected = [(path, *[float(strip_control(x)) for x in fields]) for path, fields in scanned_records(clean)]
    assert rows(cars.car_records_strict(spark, tables_dir)) == sorted(expected, key=repr)


@pytest.mark.parametrize("value", ["NA", "", "1d", "NaN", "1,5", "0x1"])
def test_one_bad_value_fails_the_whole_load(spark, value):
    # Made-up files, one of them with a value that is no number.
    good = ",".join(["1", " +.5e1 ", "2."] + ["3"] * 8)
    files = [("good", f"h\n{good}\n"), ("bad", f"h\n{good}\n" + good.replace("2.", f'"{value}"') + "\n")]
    records = cars.car_data_records(spark.createDataFrame(files, "path string, content string"))
    with pytest.raises(Exception, match="not a number: "):
        cars.typed_records(records, fresh_dir(spark, "test_strict"))
    kept = cars.typed_records(records.where("path = 'good'"), fresh_dir(spark, "test_strict"))
    assert [tuple(r) for r in kept.collect()] == [("good", 1.0, 5.0, 2.0, *[3.0] * 8)]
