"""The crawl queue and the stored table of fetched pages that it is matched against."""

from __future__ import annotations

import re

import pytest
from conftest import assert_same_bag, duck_for, duck_rows, spark_rows
from pyspark.sql import Row

from rillet.plans import links
from rillet.session import fresh_dir
from rillet.sources.bucketed import open_bucketed


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_queue_equals_the_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    found = links.crawl_queue(spark, tables_dir)
    assert found.dtypes == [("host", "string"), ("rank", "int"), ("url", "string"), ("n_sources", "bigint")]
    assert_same_bag(spark_rows(found), duck_rows(duck_for(tables_dir), links.CRAWL_QUEUE_SQL))


def test_queue_rules(spark):
    rows = [
        ("http://a/1", ["http://a/2", "http://a/2", None, "HTTPS://b/x", "ftp://a/3", "http://", "http://a/1"]),
        ("http://a/1", ["http://a/2", "http://b/y"]),
        ("no address", ["http://b/y", "http://a/4", "http://A/2"]),
        ("http://a/4", None),
    ]
    adjacency = spark.createDataFrame(rows, "src string, dsts array<string>")
    fetched = links.store_fetched_pages(adjacency, fresh_dir(spark, "test_fetched"), 3)
    found = {tuple(r) for r in links.next_pages(adjacency, fetched, per_host=1).collect()}
    assert found == {("a", 1, "http://a/2", 1), ("b", 1, "http://b/y", 2), ("A", 1, "http://A/2", 1)}
    assert links.next_pages(adjacency.limit(0), fetched).count() == 0


def test_links_of_often_fetched_pages_count_once(spark):
    often = [("http://a/home", [f"http://b/{i % 7}", "http://b/0", None]) for i in range(300)]
    rare = [(f"http://a/{i}", ["http://b/0", "http://b/0", "mailto:x"]) for i in range(3000)]
    rows = [*often, *rare, *rare[:5], (None, ["http://b/1"]), (None, ["http://b/1", "http://b/2"]), ("http://a/none", None)]
    adjacency = spark.createDataFrame(rows, "src string, dsts array<string>").repartition(5)
    found = links.distinct_web_links(adjacency)
    expected = {(src, url) for src, urls in rows for url in urls or [] if url and url.startswith("http")}
    assert sorted(map(str, found.collect())) == sorted(str(Row(src=src, url=url)) for src, url in expected)
    assert links.distinct_web_links(adjacency.limit(0)).count() == 0


def test_rows_of_a_page_are_shuffled_whole(spark, sf001, capsys):
    adjacency = spark.read.parquet(f"{sf001}/link_rows.parquet").select("src", "dsts")
    capsys.readouterr()
    links.distinct_web_links(adjacency).explain()
    plan = capsys.readouterr().out
    assert re.search(r"Exchange hashpartitioning\(src#\d+, \d+\)", plan), plan


def test_stored_pages_are_joined_as_they_lie(spark, sf001, capsys):
    adjacency = spark.read.parquet(f"{sf001}/link_rows.parquet").select("src", "dsts")
    path = fresh_dir(spark, "test_layout")
    links.store_fetched_pages(adjacency, path, 8)
    # Under another spelling of the path, the catalog doesn't know the table yet.
    stored = open_bucketed(spark, f"{path}/", ["host", "url"], 8)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        links.next_pages(adjacency, stored).explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    table_side = plan[plan.rindex("+- Sort") :]
    assert "Bucketed: true" in table_side and "Exchange" not in table_side, plan
