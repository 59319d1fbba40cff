"""CSV input: Spark's CSV reader with a chosen dialect, and CSV held in whole files.

``read_csv`` is the reader a user points at a folder of CSV files. Its
defaults are no header, comma separator, double-quote quoting, UTF-8 and
``#`` comment lines. Each row carries the file it came from.

``csv_records`` and ``csv_fields`` split CSV text that is already held as one
value per file (a whole-file read) into records and fields with Java regular
expressions, so the parse runs inside Spark's JVM with no Python. They use
possessive quantifiers and a ``\\G`` anchor, which keeps the scan linear and
every match contiguous with the previous one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# One field: a quoted field (doubled quotes inside, anything after the
# closing quote up to the next comma is kept), or unquoted text up to the
# next comma or line feed. An unclosed quote falls back to unquoted text.
_FIELD = r'(?:"(?:[^"]|"")*+"[^,\n]*+|[^,\n]*+)'
# One record: fields separated by commas, ended by a line feed (a CR before
# it is removed afterwards).
_RECORD = rf"\G({_FIELD}(?:,{_FIELD})*+)\n"
_QUOTED = r'^"((?:[^"]|"")*+)"([^,\n]*+)\z'


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    header: bool = False,
    sep: str = ",",
    quote: str = '"',
    encoding: str = "UTF-8",
    comment: str = "#",
    mode: str = "PERMISSIVE",
    infer_schema: bool = False,
    schema: StructType | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with Spark's reader and add ``source_file``.

    ``mode`` is ``PERMISSIVE`` (short rows padded with NULLs, long rows
    truncated), ``DROPMALFORMED`` (rows whose field count differs from the
    schema dropped) or ``FAILFAST`` (the job fails on the first such row).
    With ``header`` the first non-comment, non-blank record of every file is
    its header. ``multiline`` lets quoted fields hold line breaks; each file
    is then read whole by one task. Select every schema column when using
    ``DROPMALFORMED``: with column pruning Spark checks field counts only
    over the columns a query reads.
    """
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", quote)
        .option("encoding", encoding)
        .option("comment", comment)
        .option("mode", mode)
        .option("inferSchema", infer_schema)
        .option("multiLine", multiline)
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def csv_records(content: Column | str) -> Column:
    """The CSV records of a whole file as an array of raw record texts.

    Records end at LF or CRLF outside quotes; a final terminator opens no
    further record and empty content has none. A blank line is a record
    holding one empty field.
    """
    c = F.col(content) if isinstance(content, str) else content
    terminated = F.when(c.endswith("\n"), c).otherwise(F.concat(c, F.lit("\n")))
    records = F.regexp_extract_all(terminated, F.lit(_RECORD), 1)
    cleaned = F.transform(records, lambda r: F.regexp_replace(r, r"\r\z", ""))
    return F.when(c == "", F.array().cast("array<string>")).otherwise(cleaned)


def unquote(field: Column) -> Column:
    """A field's value: quotes removed and doubled quotes undone when quoted."""
    inner = F.regexp_replace(F.regexp_extract(field, _QUOTED, 1), '""', '"')
    rest = F.regexp_extract(field, _QUOTED, 2)
    return F.when(field.rlike(_QUOTED), F.concat(inner, rest)).otherwise(field)


def csv_fields(record: Column | str) -> Column:
    """The unquoted field values of one CSV record (at least one field)."""
    r = F.col(record) if isinstance(record, str) else record
    raw = F.regexp_extract_all(F.concat(r, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1)
    return F.transform(raw, unquote)
