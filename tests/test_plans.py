"""Physical plans: no Python in native jobs, pushed filters, pruned columns, top-k."""

from __future__ import annotations

import pytest

from rillet.plans import corpus, files, links, staff, wordlists

PYTHON_OPERATORS = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_text(df, capsys, mode: str = "formatted") -> str:
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        corpus.word_count_whitespace,
        corpus.file_text_pieces,
        corpus.partition_profile,
        files.token_stats,
        files.mail_word_counts,
        links.link_in_degree,
        links.url_hosts,
        staff.department_batch_totals,
        staff.top_salary_by_name,
    ],
    ids=lambda f: f.__name__,
)
def test_native_jobs_stay_in_the_jvm(spark, sf001, capsys, job):
    text = plan_text(job(spark, sf001), capsys)
    assert not any(op in text for op in PYTHON_OPERATORS), text


def test_lookup_pushes_filter_and_prunes_columns(spark, sf001, capsys):
    text = plan_text(staff.lookup_department_salaries(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(department_id), EqualTo(department_id,7)]" in text
    assert "ReadSchema: struct<department_id:bigint,salary:double>" in text


def test_department_average_aggregates_before_joining(spark, sf001, capsys):
    text = plan_text(staff.department_average(spark, sf001), capsys)
    assert "GreaterThan(age,25)" in text
    tree = text.split("\n\n")[0]
    join = "BroadcastHashJoin" if "BroadcastHashJoin" in tree else "SortMergeJoin"
    assert tree.index(join) < tree.index("HashAggregate"), tree
    assert "partial_avg" in text
    assert "ReadSchema: struct<age:int,department_id:bigint,salary:double>" in text


@pytest.mark.parametrize("job", [corpus.top_words, staff.top_paid_staff, wordlists.take_first_words], ids=lambda f: f.__name__)
def test_top_k_is_not_a_full_sort(spark, sf001, capsys, job):
    text = plan_text(job(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in text


def test_word_count_reads_only_the_text_column(spark, sf001, capsys):
    lines = spark.read.parquet(f"{sf001}/corpus_lines.parquet")
    from rillet.functions.text import split_on_space

    text = plan_text(corpus.count_words(lines, split_on_space("value")), capsys)
    assert "ReadSchema: struct<value:string>" in text
    assert "partial_count" in text


@pytest.mark.parametrize("edges_per_split", [1, 10**12], ids=["salted", "plain"])
def test_pagerank_rounds_do_not_reshuffle_edges(spark, sf001, capsys, edges_per_split):
    import re

    from rillet.session import fresh_dir
    from rillet.sources.sinks import materialize

    adjacency = spark.read.parquet(f"{sf001}/link_rows.parquet")
    graph = links.RankGraph(adjacency, 8, edges_per_split)
    ranks = materialize(links.initial_ranks(adjacency), fresh_dir(spark, "test_round"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(graph.round(ranks, 0.85), capsys, mode="simple")
        keys = list(graph.keys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        graph.release()
    assert "SortMergeJoin" in text
    key_pattern = ", ".join(rf"{k}#\d+" for k in keys)
    shuffles = re.findall(rf"Exchange hashpartitioning\({key_pattern}, 8\), ENSURE_REQUIREMENTS", text)
    assert len(shuffles) == 1, text


def test_first_lines_need_no_sort_of_the_corpus(spark, sf001, capsys):
    assert "SortAggregate" not in plan_text(corpus.first_line_per_file(spark, sf001), capsys)
