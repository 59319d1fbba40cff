"""Readers over files the tests write, and jobs run on small hand-made tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import duck_for

from rillet.plans import corpus, files, staff
from rillet.session import fresh_dir
from rillet.sources.csv import read_csv
from rillet.sources.text import read_json_lines, read_text_lines, read_whole_files


def _write(folder: str, name: str, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_text_lines_keep_blank_lines(spark):
    d = tempfile.mkdtemp(prefix="rillet-text-")
    _write(d, "a.txt", b"one two\n\n  \nlast")
    rows = read_text_lines(spark, d, min_partitions=3).collect()
    assert sorted(r.value for r in rows) == sorted(["one two", "", "  ", "last"])
    assert all(r.path.endswith("a.txt") for r in rows)


def test_whole_files_and_file_means(spark):
    d = tempfile.mkdtemp(prefix="rillet-whole-")
    # Made-up amounts; the empty file yields no row.
    amounts = {"jan": [i * 0.25 for i in range(9)], "feb": [100 - i * 7.5 for i in range(5)]}
    for name, values in amounts.items():
        _write(d, name, (" ".join(map(str, values)) + "\n").encode())
    _write(d, "bad", b"1 n/a\n")
    _write(d, "empty", b"")
    whole = read_whole_files(spark, d)
    assert sorted(os.path.basename(r.path) for r in whole.collect()) == ["bad", "feb", "jan"]
    valid, rejected = files.parse_amount_files(whole)
    means = {os.path.basename(r.path): round(r.total / r.n_values, 6) for r in valid.collect()}
    assert means == {name: round(sum(v) / len(v), 6) for name, v in amounts.items()}
    assert [r.first_bad_token for r in rejected.collect()] == ["n/a"]


def test_json_lines_reader(spark):
    d = tempfile.mkdtemp(prefix="rillet-json-")
    _write(d, "p.json", b'{"name": "Ann", "lovesPandas": true}\n{"name": "Bo"}\n{"name": "Cy", "lov\n')
    df = read_json_lines(spark, d)
    assert {"name", "lovesPandas", "_corrupt_record"} <= set(df.columns)
    rows = df.select("name", "_corrupt_record").collect()
    assert sorted(r.name for r in rows if r._corrupt_record is None) == ["Ann", "Bo"]


def test_csv_dialect(spark):
    d = tempfile.mkdtemp(prefix="rillet-csv-")
    # Made-up car rows: comment line, quoted delimiter, quoted line break,
    # a short row, an empty field and a Latin-1 encoded file with a header.
    _write(d, "a.csv", b'mpg,name\n# note\n21.4,"Mazda, RX4"\n18.1,"two\nlines"\n22.8\n,empty\n')
    _write(d, "b.csv", "mpg,name\n30.4,Citroën\n".encode("latin-1"))
    rows = read_csv(spark, os.path.join(d, "a.csv"), header=True, schema="mpg string, name string").collect()
    assert [(r.mpg, r.name) for r in rows] == [("21.4", "Mazda, RX4"), ("18.1", "two\nlines"), ("22.8", None), (None, "empty")]
    latin = read_csv(spark, os.path.join(d, "b.csv"), header=True, encoding="ISO-8859-1").collect()
    assert [(r.mpg, r.name) for r in latin] == [("30.4", "Citroën")]
    inferred = read_csv(spark, os.path.join(d, "b.csv"), header=True, infer_schema=True, encoding="ISO-8859-1")
    assert dict(inferred.dtypes)["mpg"] == "double"
    dropped = read_csv(
        spark, os.path.join(d, "a.csv"), header=True, mode="DROPMALFORMED", schema="mpg string, name string"
    ).collect()
    assert len(dropped) == 3


def test_department_average_on_small_tables(spark):
    d = tempfile.mkdtemp(prefix="rillet-dept-")
    # Made-up staff with salaries and ages that follow from their number.
    people = [(f"person {i}", 15 + i, i % 4, 1000.0 * i * i, 1 + i % 2) for i in range(30)]
    spark.createDataFrame(people, "name string, age int, department_id long, salary double, batch int").write.parquet(
        f"{d}/staff.parquet"
    )
    spark.createDataFrame([(i, f"team {i}") for i in range(1, 6)], "id long, name string").write.parquet(
        f"{d}/departments.parquet"
    )
    got = {(r.department_id, r.department_name): r.avg_salary for r in staff.department_average(spark, d).collect()}
    paid = {i: [p[3] for p in people if p[2] == i and p[1] > 25] for i in range(1, 4)}
    assert got == pytest.approx({(i, f"team {i}"): sum(v) / len(v) for i, v in paid.items()})


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_blank_line_audit(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{tables_dir}/corpus_lines.parquet")
    blank, vocabulary = corpus.write_tokens_with_audit(lines, fresh_dir(spark, "test_audit"))
    want = duck_for(tables_dir).execute(
        "SELECT count(*) FROM corpus_lines WHERE regexp_matches(value, '^[\\x00-\\x20]*$')"
    ).fetchone()[0]
    assert blank == want
    assert vocabulary.count() > 0
