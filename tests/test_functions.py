"""Column functions on hand-made edge cases, checked against plain Python."""

from __future__ import annotations

import re

import pytest

from rillet.functions.casts import strict_boolean, strict_double
from rillet.functions.text import (
    first_char,
    is_alphanumeric,
    is_blank,
    is_number,
    key_by_first_token,
    split_on_space,
    split_on_whitespace,
    strip_control,
    to_number,
)

EDGE_TEXTS = [
    "",
    " ",
    "   ",
    " a",
    "a b ",
    "a  b",
    "\t",
    "\ta\tb\t",
    "a b c",
    "élan ñandú straße",
    "emoji 😀 here ",
    "x\x0by\x0cz",
    "trailing\t \t",
    "ONE",
]


def java_split(s: str, pattern: str) -> list[str]:
    """String.split(pattern) with limit 0, written out in Python."""
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(t,) for t in EDGE_TEXTS], "v string")


def test_split_on_space(texts):
    got = [r[0] for r in texts.select(split_on_space("v")).collect()]
    assert got == [java_split(t, " ") for t in EDGE_TEXTS]


def test_split_on_whitespace(texts):
    got = [r[0] for r in texts.select(split_on_whitespace("v")).collect()]
    assert got == [java_split(t, r"[ \t\n\x0b\f\r]+") for t in EDGE_TEXTS]


def test_blank_strip_and_first_token(texts):
    rows = texts.select(
        is_blank("v"), strip_control("v"), key_by_first_token("v"), first_char("v"), is_alphanumeric("v")
    ).collect()
    for t, (blank, stripped, key, first, alnum) in zip(EDGE_TEXTS, rows):
        assert blank == (t.strip("".join(chr(i) for i in range(33))) == "")
        assert stripped == t.strip("".join(chr(i) for i in range(33)))
        assert key == re.match(r"[^ \t\n\x0b\f\r]*", t).group(0)
        assert first == t[:1]
        assert alnum == (re.search(r"[^A-Za-z0-9]", t) is None)


NUMBERS = {
    "1": 1.0,
    "-2.5": -2.5,
    "+4": 4.0,
    ".5": 0.5,
    "5.": 5.0,
    "1e3": 1000.0,
    "2.5E-1": 0.25,
    " 7 ": 7.0,
    "\t8\r\n": 8.0,
    "": None,
    "NA": None,
    "1,5": None,
    "--": None,
    "12.3.4": None,
    "n/a": None,
    "e5": None,
    "Infinity": None,
    "NaN": None,
}


def test_number_rule(spark):
    df = spark.createDataFrame([(k,) for k in NUMBERS], "s string")
    got = dict(df.select("s", to_number("s")).collect())
    assert got == NUMBERS
    assert df.where(is_number("s")).count() == sum(1 for k, v in NUMBERS.items() if v is not None and k == k.strip())


def test_strict_casts(spark):
    ok = spark.createDataFrame([("true",), ("FALSE",), ("True",)], "s string")
    assert [r[0] for r in ok.select(strict_boolean("s")).collect()] == [True, False, True]
    for bad in ["yes", "1", "t", "tru"]:
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "s string").select(strict_boolean("s")).collect()
    assert spark.createDataFrame([("2.5",), (None,)], "s string").select(strict_double("s")).collect()[0][0] == 2.5
    with pytest.raises(Exception):
        spark.createDataFrame([("abc",)], "s string").select(strict_double("s")).collect()
