"""Jobs over a corpus of text files stored one row per line.

Input table ``corpus_lines(path, line_no, value)``. Repeated rows (files
ingested twice) count each time unless a job says otherwise; rows that agree
on ``(path, line_no)`` are copies of one line.

Word counts explode tokens and group by word; Spark pre-aggregates each word
inside every map task, so frequent words are reduced before the shuffle.
Per-file jobs group by path and keep only numbers per file; texts are rebuilt
in pieces of bounded size, so a very large file never lands in one task.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view
``corpus_lines``; the tests compare both.
"""

from __future__ import annotations

import logging
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import (
    first_char,
    is_blank,
    key_by_first_token,
    non_empty,
    split_on_space,
    split_on_whitespace,
)
from rillet.operators.aggregates import count_approx, count_rows
from rillet.operators.deadline import total_by_deadline
from rillet.operators.extend import map_column, observed_count, pipe_through
from rillet.operators.layout import largest_part_chars, part_profile, write_resized
from rillet.operators.ordering import sample_fraction, top_rows, top_rows_by_key
from rillet.session import fresh_dir, read_table, table_path
from rillet.sources.published import output_root, publish
from rillet.sources.sinks import format_pair, materialize, write_text_lines

# DuckDB spellings of the tokenisers, used by the reference SQL below.
_WS = r"[ \t\n\x0B\f\r]"


def _sql_split_space(v: str) -> str:
    return (
        f"(CASE WHEN {v} = '' THEN [''] WHEN regexp_replace({v}, ' +$', '') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(regexp_replace({v}, ' +$', ''), ' ') END)"
    )


def _sql_split_ws(v: str) -> str:
    return (
        f"(CASE WHEN {v} = '' THEN [''] WHEN regexp_replace({v}, '{_WS}+$', '') = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array(regexp_replace({v}, '{_WS}+$', ''), '{_WS}+') END)"
    )


# ---------------------------------------------------------------- word counts


def count_words(lines: DataFrame, tokens, fold_case: bool = False) -> DataFrame:
    """``(word, count)`` over every row's tokens, one row per distinct word."""
    words = lines.select(F.explode(tokens).alias("word"))
    if fold_case:
        words = words.select(F.lower("word").alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def save_word_counts(counts: DataFrame, out_dir: str) -> DataFrame:
    """Store counts as a table and as text lines ``(word,count)`` under ``out_dir``.

    Returns the stored table, so reading the result does not recount.
    """
    stored = materialize(counts, f"{out_dir}/table")
    write_text_lines(format_pair("word", "count"), stored, f"{out_dir}/text")
    return stored


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive counts of space-separated words, saved as text lines in place of those of the last run."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    counts = count_words(lines, split_on_space("value"))
    return publish(spark, output_root(spark, "word_count"), lambda path: save_word_counts(counts, path))


WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_sql_split_space('value')}) AS word FROM corpus_lines)
GROUP BY word
"""


def word_count_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive counts of words split on runs of ASCII whitespace."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    return count_words(lines, split_on_whitespace("value"))


WORD_COUNT_WHITESPACE_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_sql_split_ws('value')}) AS word FROM corpus_lines)
GROUP BY word
"""


def word_count_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased counts of space-separated words, empty tokens ignored."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    return count_words(lines, non_empty(split_on_space("value")), fold_case=True)


WORD_COUNT_FOLDED_SQL = """
SELECT lower(word) AS word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM corpus_lines)
WHERE word <> ''
GROUP BY lower(word)
"""


def word_count_folded_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased counts of whitespace-split words, the empty token kept."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    return count_words(lines, split_on_whitespace("value"), fold_case=True)


WORD_COUNT_FOLDED_WHITESPACE_SQL = f"""
SELECT lower(word) AS word, count(*)::BIGINT AS count
FROM (SELECT unnest({_sql_split_ws('value')}) AS word FROM corpus_lines)
GROUP BY lower(word)
"""


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent space-separated words, ranked, ties by word."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    counts = count_words(lines, split_on_space("value"))
    ranked = top_rows(counts, [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "word", "count")


TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM ({WORD_COUNT_SQL}) AS c
ORDER BY count DESC, word
LIMIT 20
"""


def tokenize_with_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tokens of non-blank lines, log the number of blank lines, return the vocabulary."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    out_dir = fresh_dir(spark, "tokenize_with_audit")
    blank, vocabulary = write_tokens_with_audit(lines, out_dir)
    logging.getLogger(__name__).info("%d blank lines; the tokens of all others are in %s/tokens", blank, out_dir)
    return vocabulary


def write_tokens_with_audit(lines: DataFrame, out_dir: str) -> tuple[int, DataFrame]:
    """Write every token of every non-blank line, one per text line, to ``out_dir/tokens``.

    The blank-line counter is an observed metric of that same write, so it
    costs no second pass; it is also stored in ``out_dir/audit``. The write
    is a single result stage, and Spark applies a result task's metrics only
    once per partition, so retried tasks do not inflate the count. Returns the
    blank count and the distinct tokens, read back from the written files
    (tokens never contain a line feed, so the text round trip is exact).
    """
    spark = lines.sparkSession
    observed, observation = observed_count(lines, is_blank("value"), "blank_lines")
    tokens = observed.where(~is_blank("value")).select(F.explode(split_on_space("value")).alias("word"))
    write_text_lines("word", tokens, f"{out_dir}/tokens")
    blank = int(observation.get["blank_lines"])
    spark.createDataFrame([(blank,)], "blank_lines bigint").write.mode("overwrite").parquet(f"{out_dir}/audit")
    written = spark.read.option("lineSep", "\n").text(f"{out_dir}/tokens")
    vocabulary = materialize(written.select(F.col("value").alias("word")).distinct(), f"{out_dir}/vocabulary")
    return blank, vocabulary


TOKENIZE_WITH_AUDIT_SQL = f"""
SELECT DISTINCT unnest({_sql_split_space('value')}) AS word
FROM corpus_lines
WHERE NOT regexp_matches(value, '^[\\x00-\\x20]*$')
"""


def prefix_vocabulary(spark: SparkSession, tables_dir: str, prefix: str = "a") -> DataFrame:
    """Distinct whitespace tokens that start with ``prefix`` exactly."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    words = lines.select(F.explode(split_on_whitespace("value")).alias("word"))
    return words.where(F.col("word").startswith(prefix)).distinct()


PREFIX_VOCABULARY_SQL = f"""
SELECT DISTINCT word
FROM (SELECT unnest({_sql_split_ws('value')}) AS word FROM corpus_lines)
WHERE starts_with(word, 'a')
"""


def distinct_words_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct whitespace tokens per first character, the empty token left out."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    words = lines.select(F.explode(split_on_whitespace("value")).alias("word")).where("word != ''").distinct()
    return words.groupBy(first_char("word").alias("initial")).agg(F.count(F.lit(1)).alias("n_words"))


DISTINCT_WORDS_BY_INITIAL_SQL = f"""
SELECT left(word, 1) AS initial, count(DISTINCT word)::BIGINT AS n_words
FROM (SELECT unnest({_sql_split_ws('value')}) AS word FROM corpus_lines)
WHERE word <> ''
GROUP BY 1
"""


# ---------------------------------------------------------------- line filters


def keyword_lines(spark: SparkSession, tables_dir: str, keywords=("Veloria", "préalable")) -> DataFrame:
    """Lines containing each keyword, once per keyword contained, in one scan."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    kw = F.array(*[F.lit(k) for k in keywords])
    matched = lines.select(
        F.explode(F.filter(kw, lambda k: F.col("value").contains(k))).alias("keyword"),
        "path",
        "line_no",
        "value",
    )
    return matched


KEYWORD_LINES_SQL = """
SELECT k.keyword, c.path, c.line_no, c.value
FROM corpus_lines AS c
JOIN (VALUES ('Veloria'), ('préalable')) AS k(keyword) ON contains(c.value, k.keyword)
"""


def count_matching_lines(spark: SparkSession, tables_dir: str, needle: str = "en") -> DataFrame:
    """Number of lines containing ``needle``."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    return lines.agg(F.count_if(F.col("value").contains(needle)).alias("n_lines"))


COUNT_MATCHING_LINES_SQL = """
SELECT count(*) FILTER (WHERE contains(value, 'en'))::BIGINT AS n_lines FROM corpus_lines
"""


def lines_by_first_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line keyed by the text before its first whitespace character."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    return lines.select("path", "line_no", key_by_first_token("value").alias("key"), "value")


LINES_BY_FIRST_TOKEN_SQL = f"""
SELECT path, line_no, regexp_extract(value, '^[^ \\t\\n\\x0B\\f\\r]*') AS key, value
FROM corpus_lines
"""


# ---------------------------------------------------------------- per file


def first_line_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line with the smallest line number of every file.

    The smallest number is found first, from two narrow columns; only the rows
    that have it, which are copies of one another, are then reduced to one.
    """
    lines = read_table(spark, tables_dir, "corpus_lines").select("path", "line_no", "value")
    first = lines.groupBy("path").agg(F.min("line_no").alias("line_no"))
    return lines.join(first, ["path", "line_no"]).dropDuplicates(["path", "line_no", "value"])


FIRST_LINE_PER_FILE_SQL = """
SELECT path, min(line_no) AS line_no, arg_min(value, line_no) AS value
FROM corpus_lines GROUP BY path
"""


def file_text_pieces(spark: SparkSession, tables_dir: str, lines_per_piece: int = 256) -> DataFrame:
    """Each file's text in ordered pieces: the lines whose numbers share a range, joined by line feeds.

    Copies of a line count once. Pieces are numbered by their range, so a range
    without lines leaves out a number; no piece has more than ``lines_per_piece``
    lines, however long the file is.
    """
    lines = read_table(spark, tables_dir, "corpus_lines")
    pieces = lines.groupBy("path", F.floor(F.col("line_no") / lines_per_piece).alias("piece")).agg(
        F.array_sort(F.collect_set(F.struct("line_no", "value"))).alias("lines")
    )
    return pieces.select("path", "piece", F.array_join("lines.value", "\n").alias("text"))


FILE_TEXT_PIECES_SQL = """
SELECT path, (line_no // 256)::BIGINT AS piece, string_agg(value, chr(10) ORDER BY line_no) AS text
FROM (SELECT DISTINCT path, line_no, value FROM corpus_lines)
GROUP BY path, line_no // 256
"""


def line_lengths_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, total characters and longest line of every file, copies of a line counting each time."""
    lines = read_table(spark, tables_dir, "corpus_lines").select("path", F.length("value").alias("length"))
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("length").alias("total_chars"), F.max("length").alias("longest")
    )


LINE_LENGTHS_BY_FILE_SQL = """
SELECT path, count(*)::BIGINT AS n_lines, sum(length(value))::BIGINT AS total_chars,
       max(length(value))::INTEGER AS longest
FROM corpus_lines GROUP BY path
"""


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, whitespace tokens and token characters of each file."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    return part_profile(lines, "value", F.col("path")).withColumnRenamed("part", "path")


PARTITION_PROFILE_SQL = f"""
SELECT path, count(*)::BIGINT AS n_lines, sum(len(t))::BIGINT AS n_tokens,
       sum(list_sum(list_transform(t, lambda x: length(x))))::BIGINT AS n_chars
FROM (SELECT path, {_sql_split_ws('value')} AS t FROM corpus_lines)
GROUP BY path
"""


def largest_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character total of the largest file, over whole line lengths."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    return largest_part_chars(lines, "value", F.col("path"))


LARGEST_PARTITION_SQL = """
SELECT max(chars)::BIGINT AS max_chars
FROM (SELECT sum(length(value)) AS chars FROM corpus_lines GROUP BY path)
"""


# ---------------------------------------------------------------- totals


def total_line_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total characters over all lines, in code points."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    return lines.agg(F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("total_chars"))


TOTAL_LINE_LENGTH_SQL = """
SELECT coalesce(sum(length(value)), 0)::BIGINT AS total_chars FROM corpus_lines
"""


def corpus_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of lines."""
    return count_rows(read_table(spark, tables_dir, "corpus_lines"), "n_lines")


CORPUS_LINE_COUNT_SQL = "SELECT count(*)::BIGINT AS n_lines FROM corpus_lines"


def count_approx_lines(spark: SparkSession, tables_dir: str, fraction: float = 1.0) -> DataFrame:
    """Estimated line count with bounds.

    The default counts every row, which on Parquet reads only file metadata,
    so estimate, low and high coincide. A fraction below one samples rows
    and widens the bounds accordingly.
    """
    return count_approx(read_table(spark, tables_dir, "corpus_lines"), fraction=fraction)


def word_total_by_deadline(spark: SparkSession, tables_dir: str, seconds: float = 0.1) -> DataFrame:
    """The number of words in the corpus, or bounds for it from what can be counted within ``seconds``."""
    words = F.size(non_empty(split_on_whitespace("value")))
    return total_by_deadline(spark, table_path(tables_dir, "corpus_lines"), words, seconds)


# ---------------------------------------------------------------- layout and sampling


def resize_output(spark: SparkSession, tables_dir: str, n_files: int = 16) -> DataFrame:
    """Rewrite the corpus as ``n_files`` files, in place of those of the last run, and return the rows read back."""
    lines = read_table(spark, tables_dir, "corpus_lines").select("path", "line_no", "value")

    def write(path: str) -> DataFrame:
        write_resized(lines, n_files, path)
        return spark.read.parquet(path)

    return publish(spark, output_root(spark, "resize_output"), write)


RESIZE_OUTPUT_SQL = "SELECT path, line_no, value FROM corpus_lines"


def sample_lines_fraction(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Each line kept independently with probability ``fraction`` (seeded)."""
    lines = read_table(spark, tables_dir, "corpus_lines").select("path", "line_no", "value")
    return sample_fraction(lines, fraction, seed)


# Prints each line prefixed by its number of whitespace-separated fields and
# a tab: a stand-in for a user's per-line script.
FIELD_COUNT_COMMAND = ("awk", '{ print NF "\\t" $0 }')


def pipe_command(spark: SparkSession, tables_dir: str, command=FIELD_COUNT_COMMAND) -> DataFrame:
    """Every line streamed through an external command; its output lines as rows."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    return pipe_through(lines, "value", command)


# ---------------------------------------------------------------- keywords and spellings


def without_copies(lines: DataFrame, lines_per_run: int = 1024) -> DataFrame:
    """``path, value`` of every line once, where rows that agree on ``path`` and ``line_no`` are copies.

    Every text is shuffled once, by runs of neighbouring lines. The lines of a run stay
    together, so that what is counted per file next is small before it is shuffled, and a
    very large file is still spread. Rows without a path or a number are copies of no other.
    """
    unplaced = F.col("path").isNull() | F.col("line_no").isNull()
    dealt = lines.select(
        "path",
        F.floor(F.col("line_no") / lines_per_run).alias("run"),
        "line_no",
        F.when(unplaced, F.monotonically_increasing_id()).alias("own_id"),
        "value",
    ).repartition("path", "run")
    return dealt.groupBy("path", "run", "line_no", "own_id").agg(F.min("value").alias("value")).select("path", "value")


def corpus_file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The words that characterise each file best: frequent in it and rare in other files.

    A word's count in the file is weighted by the logarithm of the share of files
    that have it. Ties go to the word that comes first in code-point order.

    The number of files with a word is taken from the shuffled counts, and looked up in
    a hash table of one partition's distinct words, so the counts needn't be sorted.
    """
    lines = read_table(spark, tables_dir, "corpus_lines")
    n_files = lines.select("path").distinct().count()
    words = without_copies(lines).select("path", F.explode(non_empty(split_on_whitespace(F.lower("value")))).alias("word"))
    counts = words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))
    # Both sides of the join need n, so they read the same shuffle instead of counting twice.
    spread = counts.groupBy("word").agg(F.count_if(F.col("n") > 0).alias("files"))
    score = F.round(F.col("n") * F.log(F.lit(n_files) / F.col("files")), 6)
    scored = counts.join(spread.hint("shuffle_hash"), "word").select("path", "word", "n", score.alias("score"))
    return top_rows_by_key(scored, "path", [F.desc("score"), F.asc("word")], k).select("path", "rank", "word", "n", "score")


def accent_folding() -> Callable[[pd.Series], pd.Series]:
    """Folding code that removes accents: marks that are set apart by canonical decomposition."""
    marks = dict.fromkeys(i for i in range(0x110000) if unicodedata.category(chr(i)) == "Mn")
    return lambda words: words.map(lambda word: unicodedata.normalize("NFD", word).translate(marks))


def spelling_variants(counts: DataFrame, set_up: Callable[[], Callable[[pd.Series], pd.Series]]) -> DataFrame:
    """Words of ``counts`` (``word, count``) that the user's folding code makes equal.

    Returns ``folded, n_spellings, count, usual`` for every folded form of two words or
    more; ``usual`` is the most frequent, and the first in code-point order of
    several such. Only distinct words reach the folding code, whose ``set_up`` runs once per partition.
    """
    folded = map_column(counts, "word", set_up, "folded string").groupBy("folded")
    return folded.agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("count").alias("count"),
        F.min(F.struct(-F.col("count"), "word"))["word"].alias("usual"),
    ).where("n_spellings > 1")


def accent_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased words that are written with differing accents, with their usual spelling."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    counts = count_words(lines, non_empty(split_on_whitespace("value")), fold_case=True)
    return spelling_variants(counts, accent_folding)
