"""Jobs over web link adjacency rows.

Input table ``link_rows(src, dsts)``: one row per fetch of a page, listing the
URLs it links to in page order. A page may have several rows, lists may be
empty or NULL, and a few hub pages take a large share of in-links.

PageRank is iterated as joins and aggregations. The adjacency rows are
collapsed once into weighted edges ``(src, dst, w)``, where ``w`` sums
``occurrences / row size`` over the source's rows. Because each round is
linear in the sender's rank, this sends exactly what pairing every rank entry
with every adjacency row would send, without producing those pairs. The
edges are hash-partitioned by source and persisted (a lost block is rebuilt
from the source table), so each round shuffles only the rank table. Sources
with very many edges are split over several salted partitions, and sums
per target are pre-aggregated in every map task, which absorbs hub targets.
The ranks are written to shared storage every few rounds to keep the plan
and the recovery lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.urls import url_host
from rillet.operators.layout import with_host_bucket, write_buckets
from rillet.operators.ordering import top_rows_by_key
from rillet.session import fresh_dir, read_table
from rillet.sources.bucketed import write_bucketed
from rillet.sources.sinks import materialize


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_rows").select("src", "dsts")


# ---------------------------------------------------------------- PageRank


def weighted_edges(adjacency: DataFrame) -> DataFrame:
    """``(src, dst, w)`` with ``w`` = sum over the source's rows of occurrences / row size.

    Rows with a NULL or empty list are dropped.
    """
    rows = adjacency.where(F.col("dsts").isNotNull() & (F.size("dsts") > 0))
    sent = rows.select(
        "src",
        F.explode("dsts").alias("dst"),
        (F.lit(1.0) / F.size("dsts")).alias("w"),
    )
    return sent.groupBy("src", "dst").agg(F.sum("w").alias("w"))


def initial_ranks(adjacency: DataFrame) -> DataFrame:
    """Rank 1.0 per adjacency row, summed per source."""
    rows = adjacency.where(F.col("dsts").isNotNull() & (F.size("dsts") > 0))
    return rows.groupBy("src").agg(F.count(F.lit(1)).cast("double").alias("rank"))


def split_hot_sources(edges: DataFrame, n_parts: int, edges_per_split: int | None = None) -> DataFrame:
    """``(src, n_splits)`` for sources with more than ``edges_per_split`` edges.

    By default a split holds ``total_edges / (4 * n_parts)`` edges, so at most
    ``4 * n_parts`` sources can be hot whatever the size of the graph; that
    bound is what lets the table be broadcast.
    """
    if edges_per_split is None:
        edges_per_split = max(1, edges.count() // (4 * n_parts))
    per_src = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_n"))
    return per_src.where(F.col("_n") > edges_per_split).select(
        "src", F.ceil(F.col("_n") / F.lit(edges_per_split)).cast("int").alias("n_splits")
    )


class RankGraph:
    """Weighted edges laid out for repeated rank rounds.

    ``partitioned`` holds the edges hash-partitioned and sorted on ``keys``
    (``src``, plus ``salt`` when hub sources are split), persisted;
    ``senders`` turns a rank table into the rows that meet it.
    """

    def __init__(self, adjacency: DataFrame, n_parts: int, edges_per_split: int | None = None):
        self.edges = weighted_edges(adjacency).persist()
        self.hot_table = split_hot_sources(self.edges, n_parts, edges_per_split).persist()
        if self.hot_table.count() > 0:
            hot = F.broadcast(self.hot_table)
            salt = F.when(F.col("n_splits").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("dst"), F.col("n_splits")))
            sending = self.edges.join(hot, "src", "left").select("src", salt.cast("int").alias("salt"), "dst", "w")
            self.keys = ["src", "salt"]
            self._hot = hot
        else:
            sending = self.edges
            self.keys = ["src"]
            self._hot = None
        # Partitioned and sorted on exactly the join keys: small rank tables
        # are broadcast, and larger ones meet the edges in a sort-merge join
        # that neither shuffles nor sorts the cached edges again. The cache is
        # filled now, so rounds are planned against its known layout.
        self.partitioned = sending.repartition(n_parts, *self.keys).sortWithinPartitions(*self.keys).persist()
        self.partitioned.count()

    def senders(self, ranks: DataFrame) -> DataFrame:
        if self._hot is None:
            return ranks
        splits = F.coalesce(F.col("n_splits"), F.lit(1))
        return ranks.join(self._hot, "src", "left").select(
            "src", F.explode(F.sequence(F.lit(0), splits - 1)).alias("salt"), "rank"
        )

    def targets(self, pages: DataFrame) -> DataFrame:
        """``url`` of every page that one of ``pages`` (``src``) links to."""
        met = self.senders(pages.withColumn("rank", F.lit(None))).join(self.partitioned, self.keys)
        return met.select(F.col("dst").alias("url")).where("url is not null").distinct()

    def round(self, ranks: DataFrame, damping: float) -> DataFrame:
        """One round: every rank sends along its edges; receivers get (1 - d) + d * total."""
        received = (
            self.senders(ranks)
            .join(self.partitioned, self.keys)
            .groupBy(F.col("dst").alias("src"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("received"))
        )
        return received.select("src", (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank"))

    def release(self) -> None:
        self.partitioned.unpersist()
        self.hot_table.unpersist()
        self.edges.unpersist()


def pagerank_ranks(
    adjacency: DataFrame,
    work_dir: str,
    iterations: int = 10,
    damping: float = 0.85,
    checkpoint_every: int = 5,
    edges_per_split: int | None = None,
) -> DataFrame:
    """Ranks after ``iterations`` rounds of ``rank = (1 - d) + d * received``.

    Ranks start at 1.0 per adjacency row and are never normalised. A node that
    receives nothing in a round drops out; a node without adjacency rows
    keeps its rank but sends nothing. Returns ``(url, rank)``.

    Sources with very many edges (hub pages) are salted: their edges are
    spread over ``n_splits`` salts by target hash and their rank row is
    repeated once per salt, so no join partition holds a whole hub.
    """
    n_parts = int(adjacency.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    graph = RankGraph(adjacency, n_parts, edges_per_split)
    ranks = initial_ranks(adjacency)
    try:
        for i in range(1, iterations + 1):
            ranks = graph.round(ranks, damping)
            if i % checkpoint_every == 0 or i == iterations:
                ranks = materialize(ranks, f"{work_dir}/ranks_{i}")
    finally:
        graph.release()
    return ranks.select(F.col("src").alias("url"), "rank")


def pagerank(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """Ten rounds of damped link ranking over the adjacency rows."""
    return pagerank_ranks(_links(spark, tables_dir), fresh_dir(spark, "pagerank"), iterations)


def _pagerank_sql(iterations: int = 10, damping: float = 0.85) -> str:
    ctes = [
        "rows_ AS (SELECT src, dsts FROM link_rows WHERE dsts IS NOT NULL AND len(dsts) > 0)",
        "edges AS (SELECT src, dst, sum(1.0 / len(dsts)) AS w "
        "FROM (SELECT src, dsts, unnest(dsts) AS dst FROM rows_) GROUP BY src, dst)",
        "r0 AS (SELECT src AS url, count(*)::DOUBLE AS rank FROM rows_ GROUP BY src)",
    ]
    for i in range(1, iterations + 1):
        ctes.append(
            f"r{i} AS (SELECT e.dst AS url, {1 - damping} + {damping} * sum(r.rank * e.w) AS rank "
            f"FROM r{i - 1} AS r JOIN edges AS e ON r.url = e.src GROUP BY e.dst)"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT url, rank FROM r{iterations}"


PAGERANK_SQL = _pagerank_sql()


def host_rank_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of PageRank ranks and number of ranked pages per host."""
    ranks = pagerank(spark, tables_dir)
    return ranks.groupBy(url_host("url").alias("host")).agg(
        F.count(F.lit(1)).alias("n_urls"), F.sum("rank").alias("rank_sum")
    )


# DuckDB spelling of the host rule, used by the reference SQL below.
def _sql_host(u: str) -> str:
    h = f"regexp_replace(regexp_replace(regexp_extract({u}, '://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')"
    return f"(CASE WHEN contains({u}, '://') AND NOT contains({u}, ' ') AND {h} <> '' THEN {h} END)"


def _sql_bucket(host: str, n: int) -> str:
    h = (
        f"list_reduce(list_transform(str_split({host}, ''), lambda c: unicode(c)::BIGINT), "
        f"lambda h, c: (h * 31 + c) % 4294967296, 0::BIGINT)"
    )
    return f"coalesce(((({h}) % {n}) + {n}) % {n}, 0)::INTEGER"


HOST_RANK_TOTALS_SQL = f"""
SELECT {_sql_host('url')} AS host, count(*)::BIGINT AS n_urls, sum(rank) AS rank_sum
FROM ({PAGERANK_SQL}) AS ranks
GROUP BY 1
"""


# ---------------------------------------------------------------- structure


def link_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs that are only a source or only a target; empty when the graph is closed."""
    links = _links(spark, tables_dir)
    sources = links.select(F.col("src").alias("url"), F.lit(True).alias("s"), F.lit(False).alias("t"))
    targets = links.select(F.explode("dsts").alias("url"), F.lit(False).alias("s"), F.lit(True).alias("t")).where(
        F.col("url").isNotNull()
    )
    flags = sources.unionByName(targets).groupBy("url").agg(
        F.bool_or("s").alias("is_source"), F.bool_or("t").alias("is_target")
    )
    return flags.where(F.col("is_source") != F.col("is_target"))


LINK_CLOSURE_SQL = """
WITH s AS (SELECT DISTINCT src AS url FROM link_rows),
t AS (SELECT DISTINCT u AS url FROM (SELECT unnest(dsts) AS u FROM link_rows) WHERE u IS NOT NULL)
SELECT coalesce(s.url, t.url) AS url, s.url IS NOT NULL AS is_source, t.url IS NOT NULL AS is_target
FROM s FULL OUTER JOIN t ON s.url = t.url
WHERE s.url IS NULL OR t.url IS NULL
"""


def link_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target URL: links pointing to it and distinct pages linking to it.

    Counted in two levels, first per ``(target, source)`` and then per
    target, so a hub target's links are spread over many tasks.
    """
    links = _links(spark, tables_dir)
    pairs = links.select("src", F.explode("dsts").alias("url")).where(F.col("url").isNotNull())
    per_pair = pairs.groupBy("url", "src").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("url").agg(
        F.sum("n").cast("bigint").alias("n_links"), F.count(F.lit(1)).alias("n_sources")
    )


LINK_IN_DEGREE_SQL = """
SELECT url, count(*)::BIGINT AS n_links, count(DISTINCT src)::BIGINT AS n_sources
FROM (SELECT src, unnest(dsts) AS url FROM link_rows)
WHERE url IS NOT NULL
GROUP BY url
"""


def link_targets_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's targets joined by commas, in list order."""
    links = _links(spark, tables_dir)
    return links.select("src", F.array_join("dsts", ",").alias("targets_text"))


LINK_TARGETS_TEXT_SQL = "SELECT src, array_to_string(dsts, ',') AS targets_text FROM link_rows"


def link_row_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, distinct size, first element and total length of each target list."""
    links = _links(spark, tables_dir)
    d = F.col("dsts")
    present = d.isNotNull()
    return links.select(
        "src",
        F.when(present, F.size(d)).alias("n_targets"),
        F.when(present, F.size(F.array_distinct(d))).alias("n_distinct"),
        F.get(d, 0).alias("first_target"),
        F.when(
            present, F.aggregate(d, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(F.length(x), F.lit(0)))
        ).alias("total_chars"),
    )


LINK_ROW_STATS_SQL = """
SELECT src, len(dsts)::INTEGER AS n_targets, len(list_distinct(dsts))::INTEGER AS n_distinct,
       dsts[1] AS first_target,
       CASE WHEN dsts IS NOT NULL
            THEN coalesce(list_sum(list_transform(dsts, lambda x: length(x))), 0) END::BIGINT AS total_chars
FROM link_rows
"""


# ---------------------------------------------------------------- hosts


def url_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The host of every distinct URL seen as a source or a target."""
    links = _links(spark, tables_dir)
    urls = links.select(F.col("src").alias("url")).unionByName(
        links.select(F.explode("dsts").alias("url"))
    ).where(F.col("url").isNotNull())
    return urls.distinct().select("url", url_host("url").alias("host"))


URL_HOSTS_SQL = f"""
SELECT url, {_sql_host('url')} AS host
FROM (SELECT src AS url FROM link_rows UNION SELECT unnest(dsts) FROM link_rows)
WHERE url IS NOT NULL
"""


def bucket_by_host(spark: SparkSession, tables_dir: str, n_buckets: int = 4) -> DataFrame:
    """Adjacency rows written into host buckets; returns ``(src, host, bucket)`` read back."""
    links = with_host_bucket(_links(spark, tables_dir), "src", n_buckets)
    out = fresh_dir(spark, "bucket_by_host")
    write_buckets(links.select("src", "dsts", "host", "bucket"), "bucket", out)
    written = spark.read.parquet(out)
    return written.select("src", "host", F.col("bucket").cast("int").alias("bucket"))


BUCKET_BY_HOST_SQL = f"""
SELECT src, {_sql_host('src')} AS host, {_sql_bucket(_sql_host('src'), 4)} AS bucket
FROM link_rows
"""


def host_bucket_sizes(spark: SparkSession, tables_dir: str, n_buckets: int = 4) -> DataFrame:
    """Rows, link targets and distinct source hosts in each host bucket.

    Shows how evenly host bucketing spreads the adjacency rows. Hosts are
    counted in two levels, first per ``(bucket, host)``, so a bucket holding
    a very common host is still reduced in parallel.
    """
    links = with_host_bucket(_links(spark, tables_dir), "src", n_buckets)
    per_host = links.groupBy("bucket", "host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.size("dsts"), F.lit(0))).alias("t")
    )
    return per_host.groupBy("bucket").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum("t").cast("bigint").alias("n_targets"),
        F.count("host").alias("n_hosts"),
    )


HOST_BUCKET_SIZES_SQL = f"""
SELECT bucket, count(*)::BIGINT AS n_rows, sum(coalesce(len(dsts), 0))::BIGINT AS n_targets,
       count(DISTINCT host)::BIGINT AS n_hosts
FROM (SELECT dsts, {_sql_host('src')} AS host, {_sql_bucket(_sql_host('src'), 4)} AS bucket FROM link_rows)
GROUP BY bucket
"""


# ---------------------------------------------------------------- click depth

HOME_PAGE = "http://hub.portal.example/"


def click_depths(adjacency: DataFrame, start: str, work_dir: str) -> DataFrame:
    """``url, depth`` of every page that can be reached from ``start``, with the fewest clicks it takes.

    The search goes out level by level: only pages that are new in a round follow
    their links in the next, and it ends when a round finds none. The links stay
    where they are; a round moves the new pages and what they link to, and looks up
    only these among the pages found before. Every level is a written table under
    ``work_dir``.
    """
    spark = adjacency.sparkSession
    known = adjacency.where((F.col("src") == start) | F.array_contains("dsts", start)).select(F.lit(start).alias("url")).limit(1)
    level = materialize(known, f"{work_dir}/depth=0")
    graph = RankGraph(adjacency, int(spark.conf.get("spark.sql.shuffle.partitions")))
    depth = 0
    try:
        while not level.isEmpty():
            reached = graph.targets(level.select(F.col("url").alias("src")))
            before = spark.read.schema("url string, depth int").parquet(work_dir)
            found = before.join(reached, "url", "left_semi")
            depth += 1
            level = materialize(reached.join(found, "url", "left_anti"), f"{work_dir}/depth={depth}")
    finally:
        graph.release()
    return spark.read.schema("url string, depth int").parquet(work_dir)


def link_click_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest clicks from the portal's home page to every page that can be reached from it."""
    return click_depths(_links(spark, tables_dir), HOME_PAGE, fresh_dir(spark, "link_click_depth"))


# ---------------------------------------------------------------- crawl queue


def store_fetched_pages(adjacency: DataFrame, path: str, n_buckets: int) -> DataFrame:
    """Every fetched page once, stored by host: a bucketed table ``host, url``.

    Pages whose URL has no host are left out, as nothing is ever fetched for them again.
    """
    pages = adjacency.select(url_host("src").alias("host"), F.col("src").alias("url")).where("host is not null")
    return write_bucketed(pages.distinct(), path, ["host", "url"], n_buckets)


def distinct_web_links(adjacency: DataFrame) -> DataFrame:
    """``src, url`` of every link to a web page, once however often ``src`` was fetched.

    The rows of a page are shuffled whole, which moves its own URL once and not with every
    link. The links of pages with more than a thousandth of all rows are shuffled one by
    one, so that none of them fills a task; there are at most a thousand such pages.
    """

    def web_links(rows: DataFrame) -> DataFrame:
        return rows.select("src", F.explode("dsts").alias("url")).where(F.col("url").rlike("^(?i)https?://")).distinct()

    n_parts = int(adjacency.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = adjacency.stat.freqItems(["src"], 0.001).first()[0]
    is_frequent = F.coalesce(F.col("src").isin(frequent), F.lit(False))
    rare = adjacency.where(~is_frequent).repartition(n_parts, "src")
    return web_links(rare).union(web_links(adjacency.where(is_frequent)))


def next_pages(adjacency: DataFrame, fetched: DataFrame, per_host: int = 10) -> DataFrame:
    """For every host, the web pages that most fetched pages link to and that aren't fetched themselves.

    Links are reduced to one row per target before they meet ``fetched``. That table
    has the layout of the join, so only the targets are shuffled. Returns ``host, rank,
    url, n_sources``; ties go to the URL that comes first in code-point order.
    """
    linked = distinct_web_links(adjacency).withColumn("host", url_host("url")).where("host is not null")
    counted = linked.groupBy("host", "url").agg(F.count(F.lit(1)).alias("n_sources"))
    waiting = counted.join(fetched, ["host", "url"], "left_anti")
    best = top_rows_by_key(waiting, "host", [F.desc("n_sources"), F.asc("url")], per_host)
    return best.select("host", "rank", "url", "n_sources")


def crawl_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the list of fetched pages and plan the next crawl from it, ten pages per host."""
    links = _links(spark, tables_dir)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return next_pages(links, store_fetched_pages(links, fresh_dir(spark, "fetched_pages"), n_buckets))


CRAWL_QUEUE_SQL = f"""
WITH counted AS (
    SELECT url, count(DISTINCT src)::BIGINT AS n_sources
    FROM (SELECT src, unnest(dsts) AS url FROM link_rows)
    WHERE regexp_matches(url, '^https?://', 'i') AND url NOT IN (SELECT src FROM link_rows)
    GROUP BY url
),
ranked AS (
    SELECT host, row_number() OVER (PARTITION BY host ORDER BY n_sources DESC, url)::INTEGER AS rank, url, n_sources
    FROM (SELECT *, {_sql_host('url')} AS host FROM counted)
    WHERE host IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
"""
