"""Periodic runs against a search that tries every period at every word."""

import random

import numpy as np
import pytest

from rillet.llm import periodic_runs


def runs_by_trying(words: list, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(min_length, min_repeats * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def some_words(pick: random.Random) -> list[int]:
    words = [pick.randrange(pick.randint(1, 4)) for _ in range(pick.randint(0, 70))]
    if words and pick.random() < 0.7:
        first = pick.randrange(len(words))
        period = pick.randint(1, max(1, (len(words) - first) // 3))
        words = [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)]
        words[pick.randrange(len(words))] = pick.choice([9, words[0]])
    return words


@pytest.mark.parametrize("limits", [(24, 3), (4, 2), (1, 2), (6, 3), (10, 5)])
def test_all_runs_of_many_texts_are_found(limits):
    pick = random.Random(repr(limits))
    for _ in range(200):
        texts = [some_words(pick) for _ in range(pick.randint(0, 5))]
        begins = np.cumsum([0] + [len(words) for words in texts])
        words = np.array([w for words in texts for w in words], np.int64)
        found = list(zip(*[c.tolist() for c in periodic_runs.find_runs(words, begins, *limits)]))
        assert found == [(i, *run) for i, words in enumerate(texts) for run in runs_by_trying(words, *limits)]


def test_texts_keep_the_first_period_of_each_run(spark):
    rows = [
        ("a", "start " + "x y\tz " * 10 + "end"),
        ("b", "again " * 23),
        ("c", "again " * 24),
        ("d", None),
        ("e", " \n "),
        ("c", "twice"),
        (None, "x y  z"),
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id string, text string, runs int")
    found = sorted((tuple(r) for r in periodic_runs.periodic_runs(docs).collect()), key=repr)
    assert found == sorted(
        [
            ("a", 32, [(1, 30, 3)], "start x y z end"),
            ("b", 23, [], " ".join(["again"] * 23)),
            ("c", 24, [(0, 24, 1)], "again"),
            ("d", 0, [], ""),
            ("e", 0, [], ""),
            ("c", 1, [], "twice"),
            (None, 2, [], "x y z"),
        ],
        key=repr,
    )
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_long_repetitive_texts_take_near_linear_work():
    """Words of one kind have as many nested intervals as words; only the smaller side of each is looked up."""
    words = np.zeros(300_000, np.int64)
    found = periodic_runs.find_runs(words, np.array([0, len(words)]), 24, 3)
    assert [c.tolist() for c in found] == [[0], [0], [len(words)], [1]]
