"""URL filtering by rules and, where no rule applies, by the words of a URL.

Host names run words together, so they are first split into words: the most
probable split under word frequencies, found by Viterbi decoding. A multinomial
naive Bayes model then weighs the words of host and path. It is trained on labelled
URLs; without any, on the URLs at hand, those with a word from a list of unwanted
topics serving as examples of what to block.

Pages of one host share all the work on the host name.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.groups import cut_lineage

# Words that mark a URL as an example of an unwanted page.
UNWANTED = "adult ads bet bets betting casino escort gambling jackpot pills poker porn sex slots spam viagra xxx".split()

LONGEST_LABEL = 63

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    words: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    unwanted: Sequence[str] = tuple(UNWANTED),
    labelled: DataFrame | None = None,
) -> DataFrame:
    """A verdict for every URL: ``<id_col>, host, path, rule, verdict, block_score``.

    ``rules`` are pairs of ``block`` or ``allow`` and a host with a path, as in
    ``example.com/de/``. A rule fits the host and its subdomains where the URL's path
    begins with the rule's; the longest one decides. Otherwise ``block_score``, the
    log-odds of the naive Bayes model, does: above 0 blocks. ``words`` has
    ``word, count``, by which host names are split. ``labelled`` has examples ``url, blocked``
    to learn from; rows with a null in either are ignored. Without it, URLs with a word of
    ``unwanted`` are the examples of what to block. A null URL or one without ``://`` has an empty
    host and path and is allowed unless the model blocks what has no words at all.
    """
    shaped = _shapes(pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url")))
    # One row per host and words of its paths: a site's pages differ mostly in numbers.
    seen = shaped.select("host", "path_words", F.lit(None).cast("boolean").alias("blocked"))
    if labelled is not None:
        examples = _shapes(labelled.select("url", F.col("blocked").cast("boolean").alias("blocked")).dropna())
        seen = seen.union(examples.select("host", "path_words", "blocked"))
    shapes = cut_lineage(
        seen.groupBy("host", "path_words").agg(
            F.count(F.lit(1)).alias("urls"), F.count_if("blocked").alias("bad"), F.count("blocked").alias("n")
        )
    )
    known = words.select("word", "count").union(
        words.sparkSession.createDataFrame([(w, 1) for w in unwanted], "word string, count long")
    )
    hosts = host_words(shapes.select("host").distinct(), known.groupBy("word").agg(F.sum("count").alias("count")))
    shapes = shapes.join(hosts, "host").withColumn("words", F.concat("host_words", "path_words"))
    if labelled is None:
        listed = F.arrays_overlap("words", F.array(*[F.lit(w) for w in unwanted]))
        shapes = shapes.withColumn("n", F.col("urls")).withColumn("bad", F.when(listed, F.col("urls")).otherwise(0))

    scored = _block_scores(cut_lineage(shapes))
    return shaped.join(scored, ["host", "path_words"]).select(
        F.col("page").alias(id_col),
        "host",
        "path",
        _longest_rule(rules)["rule"].alias("rule"),
        F.coalesce(_longest_rule(rules)["verdict"], F.when(F.col("block_score") > 0, "block").otherwise("allow")).alias("verdict"),
        "block_score",
    )


def _shapes(urls: DataFrame) -> DataFrame:
    """``urls`` with the ``host`` and ``path`` of their ``url``, and the words of the path."""
    after = F.when(F.contains("url", F.lit("://")), F.substr("url", F.instr("url", "://") + 3)).otherwise("")
    rest = F.coalesce(after, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), _CAPITALS, _SMALL)
    parsed = urls.withColumn("host", host).withColumn("path", F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1))
    return parsed.withColumn("path_words", _plain_words(F.col("path")))


def _longest_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct; null if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, slash, path = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit(f".{host}")) & F.startswith("path", F.lit(slash + path))
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _plain_words(c: Column) -> Column:
    return F.filter(F.split(F.lower(c), r"[^\p{L}]+"), lambda w: w != "")


def host_words(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """``host, host_words``: the words of each ``host`` without its last label, split where letters run together.

    ``words`` has ``word, count`` and may be of any size, as every name only gets the words that
    occur in it. Stretches of letters longer than a host label may be stay whole.
    """
    parts = _plain_words(F.regexp_replace("host", r"(?:\A|\.)[^.]*\z", ""))
    named = hosts.select("host", parts.alias("parts"))

    def stretches(part: Column) -> Column:
        n = F.length(part)
        starts = F.when(n.between(1, LONGEST_LABEL), F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
        return F.flatten(
            F.transform(starts, lambda at: F.transform(F.sequence(F.lit(1), n - at + 1), lambda size: F.substr(part, at, size)))
        )

    inside = named.select("host", F.explode(F.array_distinct(F.flatten(F.transform("parts", stretches)))).alias("word"))
    found = inside.join(words, "word").groupBy("host").agg(F.collect_list(F.struct("word", "count")).alias("found"))
    total = (words.agg(F.sum("count")).first()[0] or 0) + 1

    @F.pandas_udf("array<string>")
    def split(parts: pd.Series, words: pd.Series, counts: pd.Series) -> pd.Series:
        rows = []
        for own, inside, n in zip(parts, words, counts):
            cost = {} if inside is None else {w: math.log(total / c) for w, c in zip(inside, n)}
            longest = max(map(len, cost), default=1)
            rows.append([w for p in own for w in (segment(p, cost, longest, total) if len(p) <= LONGEST_LABEL else [p])])
        return pd.Series(rows, dtype=object)

    return named.join(found, "host", "left").select("host", split("parts", "found.word", "found.count").alias("host_words"))


def segment(name: str, cost: dict[str, float], longest: int, total: int) -> list[str]:
    """The cheapest split of a name into words; unknown stretches cost more the longer they are."""
    best, came_from = [0.0], [0]
    for end in range(1, len(name) + 1):
        choices = []
        for start in range(max(0, end - max(longest, 20)), end):
            word = name[start:end]
            price = cost.get(word, math.log(total) + 2.5 * len(word))
            choices.append((best[start] + price, start))
        price, start = min(choices)
        best.append(price)
        came_from.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[came_from[end] : end])
        end = came_from[end]
    return words[::-1]


def _block_scores(shapes: DataFrame) -> DataFrame:
    """``host, path_words, block_score``: log-odds of "block" by naive Bayes with add-one smoothing.

    ``n`` tells how many examples a row stands for and ``bad`` how many of them are to be blocked. Words
    without an example say nothing.
    """
    tokens = shapes.select("host", "path_words", "n", "bad", F.explode("words").alias("word"))
    counts = cut_lineage(tokens.where("n > 0").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")))
    sums = counts.agg(F.sum("bad"), F.sum(F.col("n") - F.col("bad")), F.count(F.lit(1))).first()
    bad_words, good_words, distinct = (int(x or 0) for x in sums)
    bad_urls, all_urls = (int(x or 0) for x in shapes.agg(F.sum("bad"), F.sum("n")).first())
    prior = math.log((bad_urls + 1) / (all_urls - bad_urls + 1))
    weight = F.log((F.col("bad") + 1) / (bad_words + distinct)) - F.log((F.col("n") - F.col("bad") + 1) / (good_words + distinct))
    weights = (
        tokens.select("host", "path_words", "word")
        .join(counts.select("word", weight.alias("weight")), "word")
        .groupBy("host", "path_words")
        .agg(F.sum("weight").alias("weight"))
    )
    return shapes.select("host", "path_words").join(weights, ["host", "path_words"], "left").select(
        "host", "path_words", (F.coalesce("weight", F.lit(0.0)) + prior).alias("block_score")
    )
