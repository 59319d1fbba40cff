"""Parsers for person records given as JSON Lines or whitespace-separated text.

Both parsers return ``(accepted, rejected)``: accepted rows are typed
records; rejected rows keep their location and original text so they can be
quarantined instead of failing the job.

The fields of JSON lines are parsed into Spark's VARIANT type, which keeps each
field's JSON type, so a quoted ``"true"`` or a numeric name can be told apart
from the real thing without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.casts import is_boolean_text
from rillet.functions.text import split_on_whitespace


_PERSON = "struct<name:variant,lovesPandas:variant>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _one_person(text: Column) -> Column:
    """The two known fields of a JSON object, if the text is that and nothing else."""

    def parsed(before: str, after: str, kind: str) -> Column:
        return F.from_json(F.concat(F.lit(before), text, F.lit(after)), f"v {kind}", _STRICT)["v"]

    person = parsed('{"v":', "}", _PERSON)
    # What follows the object could be more keys, or a brace after which nothing is read; both are errors in an array.
    alone = F.when(text.rlike(r"\}\s*[,}]"), F.size(parsed('{"v":[', "]}", f"array<{_PERSON}>")) == 1).otherwise(True)
    return F.when(alone, person)


def flag_people_json(lines: DataFrame, text: str = "line") -> DataFrame:
    """Parse JSON person lines, flagging each row instead of splitting them.

    Adds ``accepted`` and, for accepted rows, ``name string`` and
    ``loves_pandas boolean``. A line is accepted when it is exactly one JSON
    object (surrounding whitespace allowed) whose ``name`` is a string, null
    or absent and whose ``lovesPandas`` is a boolean, null or absent; an
    absent or null flag means false. Keys match case-sensitively, unknown keys are
    ignored, and of a repeated key the last value counts. Everything else (blank lines, invalid or truncated
    JSON, non-objects, wrongly typed fields) is rejected.
    """
    parsed = lines.select(F.struct(*lines.columns).alias("row"), _one_person(F.col(text)).alias("person"))

    def has_type(field: str, kind: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.col("person")[field]).isin(kind, "VOID"), F.lit(True))

    accepted = F.col("person").isNotNull() & has_type("name", "STRING") & has_type("lovesPandas", "BOOLEAN")
    checked = parsed.select("row", "person", accepted.alias("accepted"))
    name, flag = (F.variant_get(F.col("person")[f], "$", t) for f, t in (("name", "string"), ("lovesPandas", "boolean")))
    return checked.select(
        "row.*",
        "accepted",
        F.when(F.col("accepted"), name).alias("name"),
        F.when(F.col("accepted"), F.coalesce(flag, F.lit(False))).alias("loves_pandas"),
    )


def parse_people_json(lines: DataFrame, text: str = "line") -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` JSON person lines; see :func:`flag_people_json`.

    Accepted rows gain ``name`` and ``loves_pandas``; both outputs keep the
    columns of ``lines``.
    """
    return _split(flag_people_json(lines, text), lines.columns, ["name", "loves_pandas"])


def person_json_text(name: Column | str, loves_pandas: Column | str) -> Column:
    """Compact JSON ``{"name":...,"lovesPandas":...}``; a NULL name is written as null."""
    n = F.col(name) if isinstance(name, str) else name
    f = F.col(loves_pandas) if isinstance(loves_pandas, str) else loves_pandas
    return F.to_json(F.struct(n.alias("name"), f.alias("lovesPandas")), {"ignoreNullFields": "false"})


def flag_people_text(lines: DataFrame, text: str = "line") -> DataFrame:
    """Parse ``name flag`` lines split on runs of ASCII whitespace, flagging each row.

    Accepted when there are at least two tokens and the second is ``true``
    or ``false`` in any ASCII case; further tokens are ignored. ``name`` is
    the first token (empty when the line starts with whitespace).
    """
    tokens = split_on_whitespace(F.col(text))
    parsed = lines.withColumn("_t", tokens).withColumn(
        "accepted", F.coalesce((F.size("_t") >= 2) & is_boolean_text(F.get(F.col("_t"), 1)), F.lit(False))
    )
    return parsed.select(
        *lines.columns,
        "accepted",
        F.when(F.col("accepted"), F.get(F.col("_t"), 0)).alias("name"),
        F.when(F.col("accepted"), F.lower(F.get(F.col("_t"), 1)) == "true").alias("loves_pandas"),
    )


def parse_people_text(lines: DataFrame, text: str = "line") -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` text person lines; see :func:`flag_people_text`."""
    return _split(flag_people_text(lines, text), lines.columns, ["name", "loves_pandas"])


def _split(flagged: DataFrame, keep: list[str], parsed: list[str]) -> tuple[DataFrame, DataFrame]:
    accepted = flagged.where("accepted").select(*keep, *parsed)
    rejected = flagged.where(~F.col("accepted")).select(*keep)
    return accepted, rejected
