"""Click depths, keywords, mail scores, spellings and the linear fit against plain Python."""

from __future__ import annotations

import math
import re
import unicodedata
import uuid
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from rillet.operators.aggregates import linear_fit
from rillet.plans import cars, corpus, files, links
from rillet.session import fresh_dir


def words_of(text: str) -> list[str]:
    return [w for w in re.split("[ \t\n\x0b\f\r]+", text.lower()) if w]


def depths_by_queue(rows, start: str) -> dict[str, int]:
    links_of = defaultdict(set)
    for src, dsts in rows:
        links_of[src].update(d for d in dsts or [] if d is not None)
    if start not in links_of and not any(start in dsts for dsts in links_of.values()):
        return {}
    depths, queue = {start: 0}, [start]
    for page in queue:
        for target in links_of[page] if page in links_of else ():
            if target not in depths:
                depths[target] = depths[page] + 1
                queue.append(target)
    return depths


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_click_depths_of_the_link_table(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{tables_dir}/link_rows.parquet").select("src", "dsts").collect()
    found = links.link_click_depth(spark, tables_dir)
    assert found.dtypes == [("url", "string"), ("depth", "int")]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(dict(found)) and dict(found) == depths_by_queue(rows, links.HOME_PAGE)


def test_click_depths_of_a_long_chain_and_of_unknown_pages(spark):
    chain = [(str(i), [str(i + 1), None, str(i), "0"]) for i in range(12)] + [("alone", None), ("other", ["alone"])]
    adjacency = spark.createDataFrame(chain, "src string, dsts array<string>")

    def found(start: str) -> dict:
        return dict(tuple(r) for r in links.click_depths(adjacency, start, fresh_dir(spark, "test_depths")).collect())

    assert found("0") == {str(i): i for i in range(13)}
    assert found("alone") == {"alone": 0} and found("missing") == {}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_keywords_of_every_file(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    lines = {(r.path, r.line_no): r.value for r in spark.read.parquet(f"{tables_dir}/corpus_lines.parquet").collect()}
    counts = {path: Counter() for path, _ in lines}
    for (path, _), value in lines.items():
        counts[path].update(words_of(value))
    spread = Counter(w for own in counts.values() for w in own)
    found = defaultdict(list)
    for row in corpus.corpus_file_keywords(spark, tables_dir).orderBy("path", "rank").collect():
        found[row.path].append((row["rank"], row.word, row.n, row.score))
    assert found.keys() == {path for path, own in counts.items() if own}
    for path, own in counts.items():
        scores = sorted((-round(n * math.log(len(counts) / spread[w]), 6), w, n) for w, n in own.items())
        for (rank, word, n, score), (at, (low, _, _)) in zip(found[path], enumerate(scores, 1), strict=False):
            assert (rank, n) == (at, own[word]) and score == pytest.approx(-low, abs=2e-6)
        assert len(found[path]) == min(10, len(own))


def test_copies_of_lines_count_once(spark):
    rows = [("a", 1, "x y"), ("a", 1, "x y"), ("a", 2, "x y"), ("b", 1, "z"), ("b", 1, "z"), ("b", 1, "z")]
    lines = spark.createDataFrame(rows, "path string, line_no long, value string")
    assert sorted(map(tuple, corpus.without_copies(lines).collect())) == [("a", "x y"), ("a", "x y"), ("b", "z")]


def test_lines_without_a_place_are_no_copies(spark):
    rows = [("a", None, "x"), ("a", None, "x"), (None, 1, "y"), (None, 1, "y"), ("a", 1, None), ("a", 1, "z"), ("b", 1, None)]
    lines = spark.createDataFrame(rows, "path string, line_no long, value string")
    kept = Counter(map(tuple, corpus.without_copies(lines).collect()))
    assert kept == {("a", "x"): 2, (None, "y"): 2, ("a", "z"): 1, ("b", None): 1}
    assert corpus.without_copies(lines.limit(0)).count() == 0


def test_copies_meet_in_every_run_of_a_file(spark):
    lines = spark.range(50).selectExpr("'a' AS path", "id AS line_no", "string(id) AS value")
    kept = corpus.without_copies(lines.union(lines), lines_per_run=8)
    assert sorted(int(r.value) for r in kept.collect()) == list(range(50))


def test_keywords_shuffle_texts_and_counts_once(spark, sf001, capsys):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = corpus.corpus_file_keywords(spark, sf001)
        found.collect()
        capsys.readouterr()
        found.explain()
        plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan, plan


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mail_scores_follow_the_formula(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    mail = spark.read.parquet(f"{tables_dir}/mail_files.parquet").collect()
    older = [r for r in mail if r.modified_at < datetime(2026, 10, 1)]
    n_files = Counter(r.path.split("/")[1] for r in older)
    counts = {"ham": Counter(), "spam": Counter()}
    for row in older:
        counts[row.path.split("/")[1]].update(words_of(row.content))
    known = counts["ham"].keys() | counts["spam"].keys()
    totals = {label: sum(own.values()) + len(known) for label, own in counts.items()}

    def score(text: str) -> float:
        part = {label: sum(math.log((own[w] + 1) / totals[label]) for w in words_of(text) if w in known) for label, own in counts.items()}
        return math.log(n_files["spam"] / n_files["ham"]) + part["spam"] - part["ham"]

    found = {r.path: r for r in files.mail_spam_scores(spark, tables_dir).collect()}
    assert found.keys() == {r.path for r in mail} - {r.path for r in older}
    for row in mail:
        if row.path in found:
            own = found[row.path]
            assert own.score == pytest.approx(score(row.content), abs=1e-6)
            assert own.label == row.path.split("/")[1] and own.predicted == ("spam" if own.score > 0 else "ham")


def test_mail_is_not_scored_without_spam_to_learn_from(spark, tmp_path):
    rows = [("mail/ham/1.txt", datetime(2026, 1, 1), "a b"), ("mail/spam/2.txt", datetime(2026, 12, 1), "a c")]
    spark.createDataFrame(rows, "path string, modified_at timestamp, content string").write.parquet(f"{tmp_path}/mail_files.parquet")
    assert [tuple(r) for r in files.mail_spam_scores(spark, str(tmp_path)).collect()] == [("mail/spam/2.txt", "spam", None, None)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_words_with_differing_accents(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    counts = Counter(w for r in spark.read.parquet(f"{tables_dir}/corpus_lines.parquet").collect() for w in words_of(r.value))
    spellings = defaultdict(list)
    for word, n in counts.items():
        plain = "".join(c for c in unicodedata.normalize("NFD", word) if unicodedata.category(c) != "Mn")
        spellings[plain].append((-n, word))
    expected = {(f, len(own), -sum(n for n, _ in own), min(own)[1]) for f, own in spellings.items() if len(own) > 1}
    assert {tuple(r) for r in corpus.accent_variants(spark, tables_dir).collect()} == expected


def test_folding_code_is_set_up_once_per_partition(spark):
    def set_up():
        name = uuid.uuid4().hex
        return lambda words: words.map(lambda _: name)

    counts = spark.range(50_000, numPartitions=3).selectExpr("string(id) as word", "id as count")
    found = corpus.spelling_variants(counts, set_up).collect()
    assert len(found) == 3 and sum(r.n_spellings for r in found) == 50_000


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fuel_economy_fit_equals_least_squares(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    valid = np.array([[r.mpg, r.wt, r.hp] for r in cars.car_records_load(spark, tables_dir).collect()])
    (found,) = cars.car_mpg_regression(spark, tables_dir).collect()
    x = np.column_stack([np.ones(len(valid)), valid[:, 1:]])
    best, rest, *_ = np.linalg.lstsq(x, valid[:, 0], rcond=None)
    assert found.n_records == len(valid)
    assert [found.intercept, found.b_wt, found.b_hp] == pytest.approx(best.tolist(), rel=1e-6)
    assert found.r_squared == pytest.approx(1 - rest[0] / ((valid[:, 0] - valid[:, 0].mean()) ** 2).sum(), rel=1e-6)


@pytest.mark.parametrize(
    "rows,unique,has_r",
    [
        ([], False, False),
        ([(1.0, 2.0, 3.0), (2.0, 1.0, 0.0)], False, False),
        ([(float(i), 0.1 * i, 0.3 * i + 7) for i in range(50)], False, False),
        ([(float(i), 5.0, float(i * i)) for i in range(50)], False, False),
        ([(4.0, float(i), float(i * i)) for i in range(50)], True, False),
        ([(3.0 + i - i * i, float(i), float(i * i)) for i in range(50)] + [(None, 1.0, 2.0)], True, True),
    ],
)
def test_fit_is_null_where_it_is_not_unique(spark, rows, unique, has_r):
    (found,) = linear_fit(spark.createDataFrame(rows, "y double, a double, b double"), "y", "a", "b").collect()
    assert found.n == len([r for r in rows if r[0] is not None])
    assert [v is not None for v in found[1:]] == [unique] * 3 + [has_r]
