"""Jobs over person records from JSON Lines files and whitespace-separated files.

Input tables ``person_json(path, line_no, line)`` and
``person_text(path, line_no, line)``, one row per line of a file. Every job
parses with the strict rules of ``rillet.sources.people``; jobs that own the
parse also quarantine the rejected lines under a fresh output folder.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views
``person_json`` and ``person_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import strip_control
from rillet.session import fresh_dir, read_table
from rillet.sources.people import (
    flag_people_json,
    flag_people_text,
    parse_people_json,
    parse_people_text,
    person_json_text,
)
from rillet.sources.published import output_root, publish
from rillet.sources.sinks import materialize, write_json_lines, write_with_quarantine
from rillet.sources.text import infer_json_columns


def accepted_json_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, line_no, name, loves_pandas)`` for every accepted JSON line."""
    accepted, _ = parse_people_json(read_table(spark, tables_dir, "person_json").select("path", "line_no", "line"))
    return accepted.select("path", "line_no", "name", "loves_pandas")


def accepted_text_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, line_no, name, loves_pandas)`` for every accepted text line."""
    accepted, _ = parse_people_text(read_table(spark, tables_dir, "person_text").select("path", "line_no", "line"))
    return accepted.select("path", "line_no", "name", "loves_pandas")


def json_filter_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panda lovers re-rendered as compact JSON lines; bad lines quarantined."""
    lines = read_table(spark, tables_dir, "person_json").select("path", "line_no", "line")
    return write_panda_lovers(lines, fresh_dir(spark, "json_filter_roundtrip"))


def write_panda_lovers(lines: DataFrame, out_dir: str) -> DataFrame:
    """Keep panda lovers among JSON person lines and write them as JSON Lines.

    Each line is parsed once. Kept and rejected rows are written together,
    partitioned by outcome, under ``<out_dir>/parsed`` (rejects, with their
    original text, in ``accepted=false``); the kept rows are then written as
    JSON Lines to ``<out_dir>/json``. Returns ``(path, line_no, json)`` of
    the kept rows.
    """
    flagged = flag_people_json(lines)
    accepted = F.col("accepted")
    rows = flagged.where(~accepted | F.col("loves_pandas")).select(
        "path",
        "line_no",
        F.when(~accepted, F.col("line")).alias("line"),
        F.when(accepted, person_json_text("name", "loves_pandas")).alias("json"),
        "accepted",
    )
    kept, _ = write_with_quarantine(rows, f"{out_dir}/parsed")
    write_json_lines("json", kept, f"{out_dir}/json")
    return kept.select("path", "line_no", "json")


# DuckDB spelling of the acceptance rule, used by the reference SQL below.
_JSON_ACCEPTED = """
SELECT path, line_no, line,
       CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS name,
       coalesce(json_type(line, '$.lovesPandas') = 'BOOLEAN' AND json_extract(line, '$.lovesPandas')::BOOLEAN,
                false) AS loves_pandas
FROM (SELECT * FROM person_json WHERE json_valid(line))
WHERE json_type(line) = 'OBJECT'
  AND coalesce(json_type(line, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(line, '$.lovesPandas'), 'NULL') IN ('BOOLEAN', 'NULL')
"""

JSON_FILTER_ROUNDTRIP_SQL = f"""
SELECT path, line_no, '{{"name":' || coalesce(to_json(name), 'null') || ',"lovesPandas":true}}' AS json
FROM ({_JSON_ACCEPTED}) AS p
WHERE loves_pandas
"""


def people_json_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All JSON person lines as a table with columns and types inferred from the lines."""
    return infer_json_columns(read_table(spark, tables_dir, "person_json"), "line")


def people_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sentence per accepted JSON person saying whether they love pandas."""
    people = accepted_json_people(spark, tables_dir)
    sentence = F.concat(
        F.coalesce(F.col("name"), F.lit("null")),
        F.when(F.col("loves_pandas"), F.lit(" loves pandas")).otherwise(F.lit(" does not love pandas")),
    )
    return people.select("path", "line_no", sentence.alias("sentence"))


PEOPLE_SENTENCES_SQL = f"""
SELECT path, line_no,
       coalesce(name, 'null') || CASE WHEN loves_pandas THEN ' loves pandas' ELSE ' does not love pandas' END
       AS sentence
FROM ({_JSON_ACCEPTED}) AS p
"""


def distinct_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(name, loves_pandas)`` pairs among accepted JSON people."""
    return accepted_json_people(spark, tables_dir).select("name", "loves_pandas").distinct()


DISTINCT_PEOPLE_SQL = f"SELECT DISTINCT name, loves_pandas FROM ({_JSON_ACCEPTED}) AS p"


def people_text_load(spark: SparkSession, tables_dir: str, view_name: str = "people") -> DataFrame:
    """Typed people from text lines, served through a named SQL view.

    Lines are parsed once; accepted and rejected rows are written together,
    partitioned by outcome (rejects with their text in ``accepted=false``).
    The accepted records are registered as the temporary view ``view_name``
    and returned by a SQL query over it.
    """
    lines = read_table(spark, tables_dir, "person_text").select("path", "line_no", "line")
    flagged = flag_people_text(lines).select(
        "path", "line_no", F.when(~F.col("accepted"), F.col("line")).alias("line"), "name", "loves_pandas", "accepted"
    )
    accepted, _ = write_with_quarantine(flagged, f"{fresh_dir(spark, 'people_text_load')}/parsed")
    accepted.select("path", "line_no", "name", "loves_pandas").createOrReplaceTempView(view_name)
    return spark.sql(f"SELECT path, line_no, name, loves_pandas FROM {view_name}")


_WS = r"[ \t\n\x0B\f\r]"
_TEXT_TOKENS = (
    f"(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '{_WS}+$', '') = '' THEN []::VARCHAR[] "
    f"ELSE regexp_split_to_array(regexp_replace(line, '{_WS}+$', ''), '{_WS}+') END)"
)

PEOPLE_TEXT_LOAD_SQL = f"""
SELECT path, line_no, t[1] AS name, lower(t[2]) = 'true' AS loves_pandas
FROM (SELECT path, line_no, {_TEXT_TOKENS} AS t FROM person_text)
WHERE len(t) >= 2 AND lower(t[2]) IN ('true', 'false')
"""


def people_union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All accepted people from both sources, duplicates kept, tagged by source."""
    from_json = accepted_json_people(spark, tables_dir).select(F.lit("json").alias("source"), "*")
    from_text = accepted_text_people(spark, tables_dir).select(F.lit("text").alias("source"), "*")
    return from_json.unionByName(from_text)


PEOPLE_UNION_ALL_SQL = f"""
SELECT 'json' AS source, path, line_no, name, loves_pandas FROM ({_JSON_ACCEPTED}) AS j
UNION ALL
SELECT 'text', path, line_no, name, loves_pandas FROM ({PEOPLE_TEXT_LOAD_SQL}) AS t
"""


def merge_people(records: DataFrame) -> DataFrame:
    """One row per person from ``source, name, loves_pandas``; see :func:`people_directory`.

    Records are first counted per spelling of a name, so a very common name is
    reduced in every task, and then per person.
    """
    spelled = strip_control("name")
    sources = {f"n_{source}": F.col("source") == source for source in ("json", "text", "staff")}
    counts = {**sources, "fans": F.col("loves_pandas"), "others": ~F.col("loves_pandas")}
    spellings = (
        records.where(spelled != "")
        .groupBy(spelled.alias("spelling"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(test).alias(name) for name, test in counts.items()])
    )
    people = spellings.groupBy(F.lower("spelling").alias("person")).agg(
        F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("display_name"),
        *[F.sum(name).alias(name) for name in counts],
    )
    flag = F.when(F.col("fans") != F.col("others"), F.col("fans") > F.col("others"))
    return people.select("person", "display_name", *sources, flag.alias("loves_pandas"))


def people_directory(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All people from the JSON, text and staff records, one row each, published as one complete directory.

    A person is a name without regard to case and outer spaces, shown as most of its
    records spell it, with the number of records from each source and whether most
    JSON and text records say that they love pandas (null on a tie). The directory
    under ``root`` is replaced as a whole, and the one before stays readable.
    """
    staff = read_table(spark, tables_dir, "staff").select(F.lit("staff").alias("source"), "name")
    records = people_union_all(spark, tables_dir).select("source", "name", "loves_pandas")
    directory = merge_people(records.unionByName(staff, allowMissingColumns=True))
    return publish(
        spark, root or output_root(spark, "people_directory"), lambda path: materialize(directory, path)
    )


PEOPLE_DIRECTORY_SQL = f"""
WITH named AS (
    SELECT source, loves_pandas, regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS spelling
    FROM (SELECT source, name, loves_pandas FROM ({PEOPLE_UNION_ALL_SQL}) AS u
          UNION ALL SELECT 'staff', name, NULL FROM staff)
), spellings AS (
    SELECT lower(spelling) AS person, spelling,
           row_number() OVER (PARTITION BY lower(spelling) ORDER BY n DESC, encode(spelling)) AS place
    FROM (SELECT spelling, count(*) AS n FROM named WHERE spelling <> '' GROUP BY spelling)
), people AS (
    SELECT lower(spelling) AS person,
           count(*) FILTER (source = 'json') AS n_json,
           count(*) FILTER (source = 'text') AS n_text,
           count(*) FILTER (source = 'staff') AS n_staff,
           count(*) FILTER (loves_pandas) AS fans,
           count(*) FILTER (NOT loves_pandas) AS others
    FROM named WHERE spelling <> '' GROUP BY 1
)
SELECT person, spelling AS display_name, n_json, n_text, n_staff,
       CASE WHEN fans <> others THEN fans > others END AS loves_pandas
FROM people JOIN spellings USING (person)
WHERE place = 1
"""


def staff_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff record as one JSON line with nulls written out."""
    staff = read_table(spark, tables_dir, "staff").select("name", "age", "department_id", "salary", "batch")
    return write_records_as_json(staff, fresh_dir(spark, "staff_to_json"))


def write_records_as_json(records: DataFrame, out_dir: str) -> DataFrame:
    """Write every row as one JSON object per line, NULL fields written as null.

    Returns the written lines as a ``json`` column, read back from the
    folder; JSON escapes line breaks inside strings, so each object is one
    line.
    """
    rendered = records.select(F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}).alias("json"))
    write_json_lines("json", rendered, out_dir)
    spark = records.sparkSession
    return spark.read.option("lineSep", "\n").text(out_dir).select(F.col("value").alias("json"))
