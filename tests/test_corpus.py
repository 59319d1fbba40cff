"""Corpus jobs against their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_bag, duck_for, duck_rows, spark_rows

from rillet.plans import corpus

CASES = [
    (corpus.word_count, corpus.WORD_COUNT_SQL),
    (corpus.word_count_whitespace, corpus.WORD_COUNT_WHITESPACE_SQL),
    (corpus.word_count_folded, corpus.WORD_COUNT_FOLDED_SQL),
    (corpus.word_count_folded_whitespace, corpus.WORD_COUNT_FOLDED_WHITESPACE_SQL),
    (corpus.top_words, corpus.TOP_WORDS_SQL),
    (corpus.tokenize_with_audit, corpus.TOKENIZE_WITH_AUDIT_SQL),
    (corpus.prefix_vocabulary, corpus.PREFIX_VOCABULARY_SQL),
    (corpus.distinct_words_by_initial, corpus.DISTINCT_WORDS_BY_INITIAL_SQL),
    (corpus.keyword_lines, corpus.KEYWORD_LINES_SQL),
    (corpus.count_matching_lines, corpus.COUNT_MATCHING_LINES_SQL),
    (corpus.lines_by_first_token, corpus.LINES_BY_FIRST_TOKEN_SQL),
    (corpus.first_line_per_file, corpus.FIRST_LINE_PER_FILE_SQL),
    (corpus.file_text_pieces, corpus.FILE_TEXT_PIECES_SQL),
    (corpus.line_lengths_by_file, corpus.LINE_LENGTHS_BY_FILE_SQL),
    (corpus.partition_profile, corpus.PARTITION_PROFILE_SQL),
    (corpus.largest_partition, corpus.LARGEST_PARTITION_SQL),
    (corpus.total_line_length, corpus.TOTAL_LINE_LENGTH_SQL),
    (corpus.corpus_line_count, corpus.CORPUS_LINE_COUNT_SQL),
    (corpus.resize_output, corpus.RESIZE_OUTPUT_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    con = duck_for(tables_dir)
    assert_same_bag(spark_rows(job(spark, tables_dir)), duck_rows(con, sql))
