"""Text Column expressions with JVM string semantics.

Every function here returns a native Spark ``Column``; nothing leaves the JVM.
The tokenisers reproduce ``java.lang.String.split``: leading and inner empty
tokens are kept, trailing empty tokens are dropped, and an empty string
yields one empty token. Spark's own
``split`` keeps trailing empties, so plain ``F.split`` would over-count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Java's regex class \s matches: space, tab, line feed,
# vertical tab, form feed and carriage return. U+00A0 is deliberately absent.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"

# A decimal number: optional sign, digits with an optional decimal point (at
# least one digit overall), optional exponent.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# The ASCII whitespace characters above, and the characters at or below
# U+0020 that java.lang.String.trim removes, for Spark's non-regex trims.
_WHITESPACE_CHARS = " \t\n\x0b\f\r"
_CONTROL_OR_SPACE_CHARS = "".join(chr(i) for i in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def split_like_java(c: Column | str, pattern: str, separator_chars: str | None = None) -> Column:
    """Split on a regex the way ``String.split(pattern)`` does.

    ``""`` gives ``[""]``; a value made only of separators gives ``[]``;
    otherwise trailing separators are ignored and leading ones give a leading
    empty token. When every separator is a single character from
    ``separator_chars``, trailing separators are removed with a plain trim
    instead of a regular expression.
    """
    c = _col(c)
    if separator_chars is not None:
        stripped = F.rtrim(c, F.lit(separator_chars))
    else:
        stripped = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", _empty_strings())
        .otherwise(F.split(stripped, pattern, -1))
    )


def split_on_space(c: Column | str) -> Column:
    """Tokens cut at every single U+0020 space (``split(" ")``)."""
    return split_like_java(c, " ", " ")


def split_on_whitespace(c: Column | str) -> Column:
    """Tokens cut at runs of ASCII whitespace (``split("\\\\s+")``)."""
    return split_like_java(c, ASCII_WHITESPACE + "+", _WHITESPACE_CHARS)


def non_empty(tokens: Column) -> Column:
    """Drop empty strings from an array of tokens."""
    return F.filter(tokens, lambda t: t != "")


def text_lines(c: Column | str) -> Column:
    """Lines of a whole-file text: split at LF, CRLF or a lone CR.

    A terminator at the very end opens no further line and empty content has
    no lines at all.
    """
    c = _col(c)
    body = F.regexp_replace(c, r"(?:\r\n|\r|\n)\z", "")
    return F.when(c == "", _empty_strings()).otherwise(F.split(body, r"\r\n|\r|\n", -1))


def line_tokens(content: Column | str) -> Column:
    """Whitespace tokens of every line of a whole-file text, flattened.

    Each line is tokenised on its own, so an empty line contributes one empty
    token and an indented line a leading empty token.
    """
    return F.flatten(F.transform(text_lines(content), split_on_whitespace))


def is_blank(c: Column | str) -> Column:
    """True when nothing is left after removing characters at or below U+0020.

    This is ``String.trim().isEmpty``; Spark's ``trim`` only removes spaces.
    """
    return F.ltrim(_col(c), F.lit(_CONTROL_OR_SPACE_CHARS)) == ""


def strip_control(c: Column | str) -> Column:
    """Remove characters at or below U+0020 from both ends (``String.trim``)."""
    return F.trim(_col(c), F.lit(_CONTROL_OR_SPACE_CHARS))


def is_alphanumeric(c: Column | str) -> Column:
    """True when every character is an ASCII letter or digit; true for ``""``."""
    return ~_col(c).rlike("[^A-Za-z0-9]")


def is_number(c: Column | str) -> Column:
    """True when the whole string is a decimal number (see ``NUMBER_PATTERN``)."""
    return _col(c).rlike(f"^{NUMBER_PATTERN}\\z")


def to_number(c: Column | str) -> Column:
    """The double value of a number surrounded by control characters or spaces.

    Anything that is not a number after stripping, including NULL and ``""``,
    gives NULL.
    """
    s = strip_control(c)
    return F.when(is_number(s), s.cast("double"))


def first_char(c: Column | str) -> Column:
    """The first code point of a string; ``""`` for an empty string."""
    return F.substring(_col(c), 1, 1)


def characters(c: Column | str) -> Column:
    """The code points of a string as an array of one-character strings.

    ``posexplode`` it to get one row per character with its position; an
    emoji is one character, and ``""`` gives an empty array.
    """
    c = _col(c)
    return F.when(c == "", _empty_strings()).otherwise(F.split(c, ""))


def key_by_first_token(c: Column | str) -> Column:
    """The text before the first ASCII whitespace character, or the whole value.

    An empty value, or one that starts with whitespace, gives ``""``.
    """
    return F.regexp_extract(_col(c), r"^[^ \t\n\x0B\f\r]*", 0)
