"""Laws that hold for any input: generated strings, repartitioning and totals."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.functions.text import line_tokens, split_on_space, split_on_whitespace
from rillet.plans import corpus, people

# Characters that exercise the tokenisers: separators, a no-break space,
# accents, an astral emoji and plain letters.
ALPHABET = [" ", "\t", "\n", "\r", "\x0b", "\x0c", " ", "a", "B", "é", "😀", ","]
texts = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=25)


def java_split(s: str, pattern: str) -> list[str]:
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_line_tokens(content: str) -> list[str]:
    if content == "":
        return []
    body = re.sub(r"(\r\n|\r|\n)\Z", "", content)
    return [t for line in re.split(r"\r\n|\r|\n", body) for t in java_split(line, r"[ \t\n\x0b\f\r]+")]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_tokenisers_match_the_jvm_split_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(split_on_space("v"), split_on_whitespace("v"), line_tokens("v")).collect()
    for v, (space, ws, lines) in zip(values, rows):
        assert space == java_split(v, " ")
        assert ws == java_split(v, r"[ \t\n\x0b\f\r]+")
        assert lines == python_line_tokens(v)


def test_word_count_does_not_depend_on_partitioning(spark, odd):
    lines = spark.read.parquet(f"{odd}/corpus_lines.parquet")
    one = corpus.count_words(lines.repartition(1), split_on_space("value"))
    seven = corpus.count_words(lines.repartition(7), split_on_space("value"))
    assert one.exceptAll(seven).count() == 0 and seven.exceptAll(one).count() == 0
    tokens = lines.select(F.size(split_on_space("value")).alias("n")).agg(F.sum("n")).first()[0]
    assert one.agg(F.sum("count")).first()[0] == tokens


def test_union_count_is_the_sum_of_its_parts(spark, odd):
    union = people.people_union_all(spark, odd).count()
    parts = people.accepted_json_people(spark, odd).count() + people.accepted_text_people(spark, odd).count()
    assert union == parts


def test_file_lengths_sum_to_the_total_length(spark, sf001):
    per_file = corpus.line_lengths_by_file(spark, sf001).agg(F.sum("total_chars")).first()[0]
    assert per_file == corpus.total_line_length(spark, sf001).first()[0]
