"""Link-graph jobs: reference SQL, a hand-checked PageRank graph and URL rules."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from conftest import assert_same_bag, duck_for, duck_rows, spark_rows
from pyspark.sql import functions as F

from rillet.functions.urls import host_bucket, java_string_hash, url_host
from rillet.plans import links
from rillet.session import fresh_dir

CASES = [
    (links.pagerank, links.PAGERANK_SQL),
    (links.host_rank_totals, links.HOST_RANK_TOTALS_SQL),
    (links.link_closure, links.LINK_CLOSURE_SQL),
    (links.link_in_degree, links.LINK_IN_DEGREE_SQL),
    (links.link_targets_text, links.LINK_TARGETS_TEXT_SQL),
    (links.link_row_stats, links.LINK_ROW_STATS_SQL),
    (links.url_hosts, links.URL_HOSTS_SQL),
    (links.bucket_by_host, links.BUCKET_BY_HOST_SQL),
    (links.host_bucket_sizes, links.HOST_BUCKET_SIZES_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_bag(spark_rows(job(spark, tables_dir)), duck_rows(duck_for(tables_dir), sql))


def random_graph(pages: int = 30, rows: int = 60) -> list[tuple[str, list[str]]]:
    """Made-up adjacency rows; some pages have several, some none."""
    rng = random.Random(8)
    names = [f"page{i}" for i in range(pages)]
    return [(rng.choice(names), rng.choices(names, k=rng.randint(1, 6))) for _ in range(rows)]


def plain_ranks(graph: list[tuple[str, list[str]]], iterations: int = 10) -> dict[str, float]:
    """The ranking as a plain loop: a page starts with one point per row, and every row shares its page's rank."""
    ranks: dict[str, float] = Counter(src for src, _ in graph)
    for _ in range(iterations):
        received: dict[str, float] = {}
        for src, targets in graph:
            for target in targets if src in ranks else []:
                received[target] = received.get(target, 0.0) + ranks[src] / len(targets)
        ranks = {page: 0.15 + 0.85 * r for page, r in received.items()}
    return ranks


def test_pagerank_equals_a_plain_loop(spark):
    adjacency = spark.createDataFrame(random_graph(), "src string, dsts array<string>")
    got = dict(links.pagerank_ranks(adjacency, fresh_dir(spark, "test_pagerank")).collect())
    assert got == pytest.approx(plain_ranks(random_graph()))


@pytest.mark.parametrize("edges_per_split", [1, 2])
def test_pagerank_with_salted_hot_sources(spark, edges_per_split):
    adjacency = spark.createDataFrame(random_graph(), "src string, dsts array<string>")
    work = fresh_dir(spark, "test_pagerank_salted")
    got = dict(links.pagerank_ranks(adjacency, work, edges_per_split=edges_per_split).collect())
    assert got == pytest.approx(plain_ranks(random_graph()))


def test_hot_sources_are_bounded(spark):
    edges = spark.createDataFrame(
        [("hub", f"t{i}", 1.0) for i in range(100)] + [(f"s{i}", "hub", 1.0) for i in range(20)],
        "src string, dst string, w double",
    )
    hot = {r.src: r.n_splits for r in links.split_hot_sources(edges, 4).collect()}
    assert hot == {"hub": 15}
    assert len(hot) <= 4 * 4


def test_pagerank_drops_pages_that_receive_nothing(spark):
    adjacency = spark.createDataFrame(
        [("a", ["b"]), ("b", ["a", "b"]), ("c", ["a"]), ("d", []), ("e", None)], "src string, dsts array<string>"
    )
    got = dict(links.pagerank_ranks(adjacency, fresh_dir(spark, "test_pagerank"), iterations=2).collect())
    assert set(got) == {"a", "b"}


def test_java_string_hash_and_buckets(spark):
    df = spark.createDataFrame([("example.org",), ("",), (None,), ("é😀x",)], "h string")
    got = df.select(java_string_hash("h").alias("x"), host_bucket("h", 4).alias("b")).collect()
    assert got[0].x == -1944001440
    assert got[1].x == 0
    assert got[2].x is None and got[2].b == 0
    assert got[3].x == java_hash_py("é😀x")


def java_hash_py(s: str) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (h * 31 + int.from_bytes(units[i : i + 2], "big")) % (1 << 32)
    return h - (1 << 32) if h >= (1 << 31) else h


@pytest.mark.parametrize(
    "url,host",
    [
        ("http://hub.portal.example:8080/", "hub.portal.example"),
        ("HTTP://Hub.Portal.Example/x?y#z", "Hub.Portal.Example"),
        ("https://user@site.test:443?q", "site.test"),
        ("http:///nohost", None),
        ("mailto:desk@portal.example", None),
        ("/relative/page.html", None),
        ("http://bad host.example/x", None),
        ("http://[broken", "[broken"),
        ("", None),
    ],
)
def test_url_host(spark, url, host):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(url_host(F.col("u"))).first()[0] == host
