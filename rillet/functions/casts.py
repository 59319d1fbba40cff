"""Strict conversions that fail the job on bad input, as JVM parsers do.

Spark's ANSI casts already reject malformed numbers; booleans need care
because Spark also accepts ``yes``, ``1``, ``t`` and similar spellings, while
``String.toBoolean`` accepts only ``true`` and ``false`` in any case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.text import is_number, strip_control


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_boolean_text(c: Column | str) -> Column:
    """True when the text is ``true`` or ``false`` ignoring ASCII case."""
    return F.lower(_col(c)).isin("true", "false")


def strict_boolean(c: Column | str) -> Column:
    """``true``/``false`` in any case to a boolean; anything else fails the job."""
    c = _col(c)
    return F.when(is_boolean_text(c), F.lower(c) == "true").otherwise(
        F.raise_error(F.concat(F.lit("not a boolean: "), F.coalesce(c, F.lit("NULL"))))
    )


def strict_double(c: Column | str) -> Column:
    """Text to double, failing the job on malformed input; NULL stays NULL."""
    c = _col(c)
    parsed = c.try_cast("double")
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a number: "), c))
    )


def strict_number(c: Column | str) -> Column:
    """A decimal number, with any outer spaces, to double; all other text and NULL fail the job."""
    text = strip_control(c)
    return F.when(is_number(text), text.cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("not a number: "), F.coalesce(_col(c), F.lit("NULL"))))
    )
