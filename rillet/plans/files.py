"""Jobs over whole files: e-mail messages and monthly sales amounts.

Input tables hold one row per file, ``(path, modified_at, content)``, as a
whole-file reader returns them (``read_whole_files`` reads such a table from
a folder). A file is one value, so per-file work is a projection over
arrays; per-label and per-shop totals are ordinary partial aggregations.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views
``mail_files`` and ``sales_files``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import (
    is_alphanumeric,
    is_number,
    line_tokens,
    non_empty,
    split_on_space,
    split_on_whitespace,
    strip_control,
    text_lines,
)
from rillet.session import fresh_dir, read_table
from rillet.sources.sinks import write_with_quarantine

_WS = r"[ \t\n\x0B\f\r]"
# DuckDB spelling of the per-line whitespace tokens of a whole file.
_SQL_LINE_TOKENS = (
    "flatten(list_transform("
    "CASE WHEN content = '' THEN []::VARCHAR[] "
    "ELSE regexp_split_to_array(regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END, "
    f"lambda l: CASE WHEN l = '' THEN [''] WHEN regexp_replace(l, '{_WS}+$', '') = '' THEN []::VARCHAR[] "
    f"ELSE regexp_split_to_array(regexp_replace(l, '{_WS}+$', ''), '{_WS}+') END))"
)


# ---------------------------------------------------------------- mail


def token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per e-mail file: whitespace tokens and purely alphanumeric tokens."""
    mail = read_table(spark, tables_dir, "mail_files")
    tokens = mail.select("path", line_tokens("content").alias("t"))
    return tokens.select(
        "path",
        F.size("t").cast("bigint").alias("n_words"),
        F.size(F.filter("t", is_alphanumeric)).cast("bigint").alias("n_alnum"),
    )


TOKEN_STATS_SQL = f"""
SELECT path, len(t)::BIGINT AS n_words,
       len(list_filter(t, lambda x: NOT regexp_matches(x, '[^A-Za-z0-9]')))::BIGINT AS n_alnum
FROM (SELECT path, {_SQL_LINE_TOKENS} AS t FROM mail_files)
"""


def count_in_files(tokens: DataFrame) -> DataFrame:
    """``path, word, count`` of every distinct token in the array of each row (``path, tokens``).

    Equal tokens are neighbours once they are sorted, so a word's count is the distance
    from where it starts to where the next one does. Nothing is shuffled.
    """
    words = tokens.select("path", F.sort_array("tokens").alias("words"))
    first = F.transform("words", lambda word, i: F.when((i == 0) | (word != F.get("words", i - 1)), i))
    starts = words.select("path", "words", F.array_compact(first).alias("starts"))

    def counted(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("words"))
        return F.struct(F.get("words", start).alias("word"), (end - start).cast("bigint").alias("count"))

    return starts.select("path", F.inline(F.transform("starts", counted)))


def mail_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per e-mail file, the count of each distinct whitespace token.

    Counts are added up by path only if a file has several rows, which takes a shuffle.
    """
    mail = read_table(spark, tables_dir, "mail_files")
    counts = count_in_files(mail.select("path", line_tokens("content").alias("tokens")))
    if mail.groupBy("path").count().where("count > 1").isEmpty():
        return counts
    return counts.groupBy("path", "word").agg(F.sum("count").alias("count"))


MAIL_WORD_COUNTS_SQL = f"""
SELECT path, word, count(*)::BIGINT AS count
FROM (SELECT path, unnest({_SQL_LINE_TOKENS}) AS word FROM mail_files)
GROUP BY path, word
"""


def mail_label(path: Column | str) -> Column:
    """The folder a mail file sits in: the second ``/``-separated path segment."""
    p = F.col(path) if isinstance(path, str) else path
    return F.get(F.split(p, "/"), 1)


def mail_word_count_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word frequencies per folder label (ham or spam)."""
    mail = read_table(spark, tables_dir, "mail_files")
    words = mail.select(mail_label("path").alias("label"), F.explode(non_empty(line_tokens("content"))).alias("w"))
    return words.groupBy("label", F.lower("w").alias("word")).agg(F.count(F.lit(1)).alias("count"))


MAIL_WORD_COUNT_BY_LABEL_SQL = f"""
SELECT split_part(path, '/', 2) AS label, lower(word) AS word, count(*)::BIGINT AS count
FROM (SELECT path, unnest({_SQL_LINE_TOKENS}) AS word FROM mail_files)
WHERE word <> ''
GROUP BY 1, 2
"""


def mail_line_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per e-mail file, the length of each line in order, their number and total.

    Lines split at LF, CRLF or a lone CR, with no extra line after a final
    terminator; lengths are in code points.
    """
    mail = read_table(spark, tables_dir, "mail_files")
    lengths = mail.select("path", F.transform(text_lines("content"), lambda line: F.length(line)).alias("lengths"))
    return lengths.select(
        "path",
        "lengths",
        F.size("lengths").cast("bigint").alias("n_lines"),
        F.aggregate("lengths", F.lit(0).cast("bigint"), lambda acc, n: acc + n).alias("total_chars"),
    )


MAIL_LINE_LENGTHS_SQL = """
SELECT path, list_transform(l, lambda x: length(x)::INTEGER) AS lengths, len(l)::BIGINT AS n_lines,
       coalesce(list_sum(list_transform(l, lambda x: length(x))), 0)::BIGINT AS total_chars
FROM (SELECT path, CASE WHEN content = '' THEN []::VARCHAR[]
             ELSE regexp_split_to_array(regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END AS l
      FROM mail_files)
"""


# Mail from before this moment teaches the word model that later mail is scored with.
SCORED_FROM = "2026-10-01T00:00:00Z"


def learn_word_scores(words: DataFrame) -> DataFrame:
    """``word, score`` of every word: how much likelier it is in spam than in ham, as a logarithm.

    ``words`` has one row per occurrence, ``label, word``. Every word counts once more
    than it occurs in each label, so that no probability is zero.
    """
    counts = words.groupBy("word").agg(*[F.count_if(F.col("label") == label).alias(label) for label in ("spam", "ham")])
    totals = counts.agg(F.struct(*[(F.sum(c) + F.count(F.lit(1))).alias(c) for c in ("spam", "ham")])).scalar()
    spam, ham = (F.log((F.col(c) + 1) / totals[c]) for c in ("spam", "ham"))
    return counts.select("word", (spam - ham).alias("score"))


def mail_spam_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newer mail scored and classified by how older ham and spam differ in their words.

    The model is a table of words. Each newer file sends every distinct word once,
    with its count, to meet it.
    """
    mail = read_table(spark, tables_dir, "mail_files").select(
        "path",
        F.split("path", "/")[1].alias("label"),
        (F.col("modified_at") < F.lit(SCORED_FROM).cast("timestamp")).alias("older"),
        F.lower("content").alias("content"),
    )
    words = mail.select("path", "label", "older", F.explode(non_empty(split_on_whitespace("content"))).alias("word"))
    scores = learn_word_scores(words.where("older and label in ('ham', 'spam')"))
    files = mail.where("older").agg(*[F.count_if(F.col("label") == label).alias(label) for label in ("spam", "ham")])
    spam, ham = files.first()
    prior = F.lit(math.log(spam / ham) if spam and ham else None).cast("double")
    by_file = (
        words.where("not older")
        .groupBy("path", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(scores, "word")
        .groupBy("path")
        .agg(F.sum(F.col("n") * F.col("score")).alias("words"))
    )
    scored = mail.where("not older").select("path", "label").join(by_file, "path", "left")
    return scored.select("path", "label", (prior + F.coalesce("words", F.lit(0.0))).alias("score")).withColumn(
        "predicted", F.when(F.col("score") > 0, "spam").when(F.col("score") <= 0, "ham")
    )


# ---------------------------------------------------------------- sales


def flag_amount_files(files: DataFrame) -> DataFrame:
    """Parse sales files, flagging each as accepted or not.

    Tokens are cut at every single space, then stripped of control
    characters and spaces at both ends; a file is accepted when every token
    is a number. Accepted rows carry ``n_values`` and ``total``, rejected
    rows ``first_bad_token``.
    """
    tokens = F.transform(split_on_space("content"), strip_control)
    parsed = files.select("path", tokens.alias("_t"))
    checked = parsed.withColumn("_bad", F.filter("_t", lambda t: ~is_number(t)))
    ok = F.size("_bad") == 0
    total = F.aggregate(F.transform("_t", lambda t: t.cast("double")), F.lit(0.0), lambda a, x: a + x)
    return checked.select(
        "path",
        F.when(ok, F.size("_t").cast("bigint")).alias("n_values"),
        F.when(ok, total).alias("total"),
        F.when(~ok, F.get(F.col("_bad"), 0)).alias("first_bad_token"),
        ok.alias("accepted"),
    )


def parse_amount_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` sales files; see :func:`flag_amount_files`."""
    flagged = flag_amount_files(files)
    valid = flagged.where("accepted").select("path", "n_values", "total")
    rejected = flagged.where(~F.col("accepted")).select("path", "first_bad_token")
    return valid, rejected


def file_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the amounts of every valid sales file; invalid files quarantined.

    Files are parsed once and written together with their outcome; invalid
    files keep their path and first bad token in ``accepted=false``.
    """
    flagged = flag_amount_files(read_table(spark, tables_dir, "sales_files"))
    valid, _ = write_with_quarantine(flagged, f"{fresh_dir(spark, 'file_means')}/parsed")
    return valid.select("path", "n_values", (F.col("total") / F.col("n_values")).alias("mean"))


_SQL_AMOUNTS = """
SELECT path, list_transform(
         CASE WHEN content = '' THEN [''] WHEN regexp_replace(content, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(content, ' +$', ''), ' ') END,
         lambda t: regexp_replace(t, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS t
FROM sales_files
"""

_SQL_VALID_FILES = f"""
SELECT path, len(t)::BIGINT AS n_values, list_sum(list_transform(t, lambda x: x::DOUBLE)) AS total
FROM ({_SQL_AMOUNTS}) AS a
WHERE len(list_filter(t, lambda x: NOT regexp_full_match(x,
      '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0
"""

FILE_MEANS_SQL = f"SELECT path, n_values, total / n_values AS mean FROM ({_SQL_VALID_FILES}) AS v"


def sales_total_by_shop_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, amounts and their total per shop and month, from valid files."""
    valid, _ = parse_amount_files(read_table(spark, tables_dir, "sales_files"))
    parts = F.split("path", "/")
    keyed = valid.select(
        F.get(parts, 2).alias("shop"),
        F.substring_index(F.get(parts, 4), "_", 1).alias("month"),
        "n_values",
        "total",
    )
    return keyed.groupBy("shop", "month").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_values").cast("bigint").alias("n_values"),
        F.sum("total").alias("total"),
    )


SALES_TOTAL_BY_SHOP_MONTH_SQL = f"""
SELECT split_part(path, '/', 3) AS shop, split_part(split_part(path, '/', 5), '_', 1) AS month,
       count(*)::BIGINT AS n_files, sum(n_values)::BIGINT AS n_values, sum(total) AS total
FROM ({_SQL_VALID_FILES}) AS v
GROUP BY 1, 2
"""


# Month names as they appear in sales file names, January first.
MONTH_NAMES = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def late_sales_files(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Sales files last modified more than ``days`` days after their month ended.

    The month comes from the path (``sales/<region>/<shop>/<year>/<month>_<n>``).
    Days are whole UTC days between the end of the month and the modification
    instant, so the result does not depend on the session time zone. Files
    whose path names no known month are left out.
    """
    sales = read_table(spark, tables_dir, "sales_files").select("path", "modified_at")
    parts = F.split("path", "/")
    month = F.substring_index(F.get(parts, 4), "_", 1)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), month)
    year = F.get(parts, 3).try_cast("int")
    month_end = F.last_day(F.make_date(year, month_no.cast("int"), F.lit(1)))
    modified_day = F.floor(F.unix_seconds("modified_at") / 86400)
    dated = sales.select(
        "path",
        F.get(parts, 2).alias("shop"),
        month.alias("month"),
        (modified_day - F.unix_date(month_end)).cast("int").alias("days_late"),
        month_no.alias("_m"),
        year.alias("_y"),
    )
    return dated.where((F.col("_m") > 0) & F.col("_y").isNotNull() & (F.col("days_late") > days)).drop("_m", "_y")


LATE_SALES_FILES_SQL = """
SELECT path, shop, month, days_late
FROM (
    SELECT path, split_part(path, '/', 3) AS shop, split_part(split_part(path, '/', 5), '_', 1) AS month,
           (floor(epoch(modified_at) / 86400)
            - date_diff('day', DATE '1970-01-01',
                        last_day(make_date(TRY_CAST(split_part(path, '/', 4) AS INTEGER),
                                           list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug',
                                                          'sep', 'oct', 'nov', 'dec'],
                                                         split_part(split_part(path, '/', 5), '_', 1)),
                                           1))))::INTEGER AS days_late
    FROM sales_files
    WHERE list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                        split_part(split_part(path, '/', 5), '_', 1)) IS NOT NULL
      AND TRY_CAST(split_part(path, '/', 4) AS INTEGER) IS NOT NULL
)
WHERE days_late > 30
"""
