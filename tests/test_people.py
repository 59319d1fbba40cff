"""Person parsing jobs against reference SQL, plus parser edge cases."""

from __future__ import annotations

import json

import pytest
from conftest import assert_same_bag, duck_for, duck_rows, spark_rows

from rillet.plans import people
from rillet.session import fresh_dir
from rillet.sources.people import parse_people_json, parse_people_text

CASES = [
    (people.json_filter_roundtrip, people.JSON_FILTER_ROUNDTRIP_SQL),
    (people.people_sentences, people.PEOPLE_SENTENCES_SQL),
    (people.distinct_people, people.DISTINCT_PEOPLE_SQL),
    (people.people_text_load, people.PEOPLE_TEXT_LOAD_SQL),
    (people.people_union_all, people.PEOPLE_UNION_ALL_SQL),
    (people.people_directory, people.PEOPLE_DIRECTORY_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_bag(spark_rows(job(spark, tables_dir)), duck_rows(duck_for(tables_dir), sql))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_staff_to_json_round_trip(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = [json.loads(r.json) for r in people.staff_to_json(spark, tables_dir).collect()]
    assert all(set(o) == {"name", "age", "department_id", "salary", "batch"} for o in got)
    parsed = [(o["name"], o["age"], o["department_id"], o["salary"], o["batch"]) for o in got]
    want = duck_rows(duck_for(tables_dir), "SELECT name, age, department_id, salary, batch FROM staff")
    assert_same_bag([tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in parsed], want)


# Made-up person lines covering each acceptance rule.
JSON_LINES = [
    ('{"name": "A","lovesPandas": true}', ("A", True)),
    (' {"lovesPandas": false, "name": "B"} ', ("B", False)),
    ('{"name": "C"}', ("C", False)),
    ('{"name": null, "lovesPandas": null, "extra": [1, {"x": 2}]}', (None, False)),
    ('{"LovesPandas": true, "name": "D"}', ("D", False)),
    ('{"name": "first", "lovesPandas": false, "name": "last", "lovesPandas": true}', ("last", True)),
    ('{"extra": {"x": {"y": 1}}, "name": "L"}', ("L", False)),
    ("{'name': 'M'}", None),
    ('{"name": "N", "extra": NaN}', None),
    ('{"name": 5, "lovesPandas": true}', None),
    ('{"name": "E", "lovesPandas": "true"}', None),
    ('{"name": "F", "lovesPandas": 1}', None),
    ('{"name": "G", "lovesPandas": TRUE}', None),
    ('{"name": "H", "lovesPandas": true} trailing', None),
    ('[{"name": "I"}]', None),
    ('{"name": "K"} {"x": 1}', None),
    ('{"name": "K"}, {"x": 1}', None),
    ('{"name": "K"}}', None),
    ('{"name": "K"}] x}', None),
    ('{"name": "K"}, "w": {"x": 1}', None),
    ("null", None),
    ("", None),
    ("   ", None),
    ('{"name": "J", "lov', None),
]


def test_parse_people_json_rules(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(JSON_LINES)], "line_no long, line string")
    accepted, rejected = parse_people_json(df)
    got = {r.line_no: (r.name, r.loves_pandas) for r in accepted.collect()}
    want = {i: exp for i, (_, exp) in enumerate(JSON_LINES) if exp is not None}
    assert got == want
    assert {r.line_no for r in rejected.collect()} == {i for i, (_, e) in enumerate(JSON_LINES) if e is None}


TEXT_LINES = [
    ("Ann true", ("Ann", True)),
    ("Bo  FALSE", ("Bo", False)),
    ("Cy\ttrue extra", ("Cy", True)),
    (" Di true", None),
    (" true", ("", True)),
    ("Ed yes", None),
    ("Fa 1", None),
    ("Gi tru", None),
    ("Ho", None),
    ("", None),
    ("Ike true ", ("Ike", True)),
]


def test_parse_people_text_rules(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(TEXT_LINES)], "line_no long, line string")
    accepted, _ = parse_people_text(df)
    got = {r.line_no: (r.name, r.loves_pandas) for r in accepted.collect()}
    assert got == {i: e for i, (_, e) in enumerate(TEXT_LINES) if e is not None}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_people_json_infer(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    df = people.people_json_infer(spark, tables_dir)
    assert {"name", "lovesPandas", "_corrupt_record"} <= set(df.columns)
    n_nonblank = duck_for(tables_dir).execute(
        "SELECT count(*) FROM person_json WHERE NOT regexp_matches(line, '^[\\x00-\\x20]*$')"
    ).fetchone()[0]
    stored = fresh_dir(spark, "test_infer")
    df.write.parquet(stored)
    df = spark.read.parquet(stored)
    assert all(df.select(c).columns == [c] for c in df.columns)
    assert df.count() == n_nonblank
    accepted = duck_rows(duck_for(tables_dir), "SELECT count(*) FROM person_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'")
    assert df.where("_corrupt_record IS NULL").count() == accepted[0][0]


def test_quarantine_keeps_rejected_text(spark):
    from rillet.sources.people import flag_people_json
    from rillet.sources.sinks import write_with_quarantine

    # Made-up lines: one valid person, one truncated line and one blank line.
    lines = spark.createDataFrame(
        [("f", 1, '{"name": "A", "lovesPandas": true}'), ("f", 2, '{"name": "B", "lov'), ("f", 3, "  ")],
        "path string, line_no long, line string",
    )
    accepted, rejected = write_with_quarantine(flag_people_json(lines), fresh_dir(spark, "test_quarantine"))
    assert [(r.line_no, r.name, r.loves_pandas) for r in accepted.collect()] == [(1, "A", True)]
    assert sorted((r.line_no, r.line) for r in rejected.collect()) == [(2, '{"name": "B", "lov'), (3, "  ")]
