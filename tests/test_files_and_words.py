"""Whole-file, word-list and lexicon jobs against reference SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same_bag, duck_for, duck_rows, spark_rows
from pyspark.sql import Row

from rillet.plans import files, wordlists

CASES = [
    (files.token_stats, files.TOKEN_STATS_SQL),
    (files.mail_word_counts, files.MAIL_WORD_COUNTS_SQL),
    (files.mail_word_count_by_label, files.MAIL_WORD_COUNT_BY_LABEL_SQL),
    (files.mail_line_lengths, files.MAIL_LINE_LENGTHS_SQL),
    (files.file_means, files.FILE_MEANS_SQL),
    (files.sales_total_by_shop_month, files.SALES_TOTAL_BY_SHOP_MONTH_SQL),
    (files.late_sales_files, files.LATE_SALES_FILES_SQL),
    (wordlists.initial_histogram, wordlists.INITIAL_HISTOGRAM_SQL),
    (wordlists.take_first_words, wordlists.TAKE_FIRST_WORDS_SQL),
    (wordlists.verbs_starting_with_a, wordlists.VERBS_STARTING_WITH_A_SQL),
    (wordlists.noun_verb_pairs_by_initial, wordlists.NOUN_VERB_PAIRS_BY_INITIAL_SQL),
    (wordlists.lexicon_value_counts, wordlists.LEXICON_VALUE_COUNTS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_bag(spark_rows(job(spark, tables_dir)), duck_rows(duck_for(tables_dir), sql))


def test_mail_lines_and_tokens(spark):
    from pyspark.sql import functions as F

    from rillet.functions.text import line_tokens

    # Made-up message bodies covering line-break styles and blank lines.
    cases = [
        ("", []),
        ("\n", [""]),
        ("Subject: hi\n\nbody text", ["Subject:", "hi", "", "body", "text"]),
        ("a\r\n\r\nb\r\n", ["a", "", "b"]),
        ("a\rb", ["a", "b"]),
        ("  x  \ny", ["", "x", "y"]),
        ("a b c", ["a b", "c"]),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "content string")
    got = [r[0] for r in df.select(line_tokens(F.col("content"))).collect()]
    assert got == [want for _, want in cases]


def test_mail_words_are_counted_within_each_file(spark, sf001, capsys):
    capsys.readouterr()
    files.mail_word_counts(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan, plan


def test_mail_word_counts_of_odd_files(spark, tmp_path):
    # Made-up message bodies; "a" has two rows, and so has the file without a path.
    rows = [("a", "x y\nx"), ("a", "x"), ("b", None), ("c", ""), ("d", "\n"), (None, "x"), (None, "x z"), ("e", "B b b")]
    single = [r for i, r in enumerate(rows) if r[0] not in [path for path, _ in rows[:i]]]
    expected = {("d", "", 1), ("e", "B", 1), ("e", "b", 2)}
    for name, mail, more in (
        ("repeated", rows, {("a", "x", 3), ("a", "y", 1), (None, "x", 2), (None, "z", 1)}),
        ("single", single, {("a", "x", 2), ("a", "y", 1), (None, "x", 1)}),
    ):
        spark.createDataFrame(mail, "path string, content string").write.parquet(f"{tmp_path}/{name}/mail_files.parquet")
        found = files.mail_word_counts(spark, f"{tmp_path}/{name}")
        assert found.dtypes == [("path", "string"), ("word", "string"), ("count", "bigint")]
        assert sorted(map(str, found.collect())) == sorted(str(Row(path=p, word=w, count=n)) for p, w, n in expected | more)


def test_amount_parsing(spark):
    from rillet.plans.files import parse_amount_files

    # Made-up sales file contents: valid spellings and each kind of defect.
    rows = [
        ("ok1", "1 2.5 -3\n"),
        ("ok2", "1e3 2.5E-1 +4 .5 5."),
        ("ok3", "7\r\n"),
        ("bad_empty", ""),
        ("bad_double_space", "1  2\n"),
        ("bad_token", "1 n/a 2"),
        ("bad_comma", "1,5"),
        ("bad_lines", "1\n2\n"),
        ("bad_dots", "12.3.4"),
    ]
    df = spark.createDataFrame(rows, "path string, content string")
    valid, rejected = parse_amount_files(df)
    got = {r.path: (r.n_values, round(r.total, 6)) for r in valid.collect()}
    assert got == {"ok1": (3, 0.5), "ok2": (5, 1009.75), "ok3": (1, 7.0)}
    assert {r.path for r in rejected.collect()} == {p for p, _ in rows if p.startswith("bad")}


def test_late_sales_files_ignore_the_session_time_zone(spark, sf001):
    want = duck_rows(duck_for(sf001), files.LATE_SALES_FILES_SQL)
    previous = spark.conf.get("spark.sql.session.timeZone")
    for zone in ("America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert_same_bag(spark_rows(files.late_sales_files(spark, sf001)), want)
        finally:
            spark.conf.set("spark.sql.session.timeZone", previous)
