"""Jobs over word-list files and the noun and verb lexicon.

Input tables ``word_list(path, line_no, value)`` (one row per line of a
word-list file) and ``lexicon(list_name, value)``. "First n lines in file
order" is a top-n under ``(path, line_no)``, which Spark runs with a bounded
per-task buffer rather than a full sort.

Each ``*_SQL`` constant states the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import first_char
from rillet.operators.ordering import first_rows_by_file, sample_exact, top_rows
from rillet.session import read_table


def _word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_list").select("path", "line_no", "value")


def initial_histogram(spark: SparkSession, tables_dir: str, n_lines: int = 150_000) -> DataFrame:
    """Words per first character among the first ``n_lines`` lines in file order.

    Empty lines count toward ``n_lines`` but are not grouped. Files that
    start after the first ``n_lines`` rows are pruned before the top-n.
    """
    first = first_rows_by_file(_word_list(spark, tables_dir), n_lines)
    return (
        first.where(F.col("value") != "")
        .groupBy(first_char("value").alias("initial"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


INITIAL_HISTOGRAM_SQL = """
SELECT left(value, 1) AS initial, count(*)::BIGINT AS n
FROM (SELECT value FROM word_list ORDER BY path, line_no LIMIT 150000)
WHERE value <> ''
GROUP BY 1
"""


def take_first_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` word-list lines in file order, numbered from 1."""
    first = top_rows(_word_list(spark, tables_dir), [F.col("path"), F.col("line_no")], n, "pos")
    return first.select(F.col("pos").cast("int"), "path", "line_no", "value")


TAKE_FIRST_WORDS_SQL = """
SELECT (row_number() OVER (ORDER BY path, line_no))::INTEGER AS pos, path, line_no, value
FROM word_list ORDER BY path, line_no LIMIT 20
"""


def sample_words_exact(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 11) -> DataFrame:
    """Exactly ``min(n, rows)`` word-list lines drawn uniformly without replacement.

    Lines are identified by ``(path, line_no)``, so the draw depends only on
    the seed and the table, not on how it is partitioned.
    """
    return sample_exact(_word_list(spark, tables_dir), n, seed, key=["path", "line_no"])


def verbs_starting_with_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon verbs that start with lower-case ``a``, repeats kept."""
    lexicon = read_table(spark, tables_dir, "lexicon")
    verbs = lexicon.where((F.col("list_name") == "verbs") & F.col("value").startswith("a"))
    return verbs.select("value")


VERBS_STARTING_WITH_A_SQL = "SELECT value FROM lexicon WHERE list_name = 'verbs' AND starts_with(value, 'a')"


def noun_verb_pairs_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many noun-verb pairs share each first character, from counts instead of the pairs."""
    entries = read_table(spark, tables_dir, "lexicon").where("value != ''")
    counts = entries.groupBy(first_char("value").alias("initial")).agg(
        F.count_if(F.col("list_name") == "nouns").alias("nouns"), F.count_if(F.col("list_name") == "verbs").alias("verbs")
    )
    return counts.select("initial", (F.col("nouns") * F.col("verbs")).alias("n_pairs")).where("n_pairs > 0")


NOUN_VERB_PAIRS_BY_INITIAL_SQL = """
SELECT left(n.value, 1) AS initial, count(*)::BIGINT AS n_pairs
FROM lexicon AS n JOIN lexicon AS v ON left(n.value, 1) = left(v.value, 1)
WHERE n.list_name = 'nouns' AND v.list_name = 'verbs' AND n.value <> ''
GROUP BY 1
"""


def lexicon_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each entry occurs in each lexicon list (repeated entries show up)."""
    lexicon = read_table(spark, tables_dir, "lexicon")
    return lexicon.groupBy("list_name", "value").agg(F.count(F.lit(1)).alias("count"))


LEXICON_VALUE_COUNTS_SQL = """
SELECT list_name, value, count(*)::BIGINT AS count FROM lexicon GROUP BY list_name, value
"""
