"""Chat formatting: conversations as single training texts with a loss mask.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Adjacent rows of one
role become one turn, their texts set apart by ``<|part|>``. Wherever a role or a
text itself has ``<``, any number of backslashes and ``|``, one more backslash is
put before the ``|``, so a text can never forge a control string, and every
conversation can be read back exactly. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>"

# Characters that are looked up, or numbers that are added up, together.
_BLOCK = 512


def format_conversations(
    rows: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``<id_col>, formatted, loss_spans``.

    ``loss_spans`` lists the places of the texts of ``learned_role``, in code points
    with an exclusive end; control strings are never under the loss. Rows are
    ordered by turn, then role, then text, nulls first, so ties have a fixed order
    and repeated rows are kept. A null role or text counts as empty. Other columns
    are ignored. Time grows with the length of a conversation, not with its square.
    """
    turns = F.array_sort(
        F.collect_list(F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")))
    )
    merged = rows.groupBy(F.col(id_col)).agg(_merge(turns).alias("turns"))
    written = F.transform(
        "turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), F.array_join(t["parts"], PART), F.lit(END))
    )
    return merged.select(
        id_col, F.array_join(written, "").alias("formatted"), _spans(F.col("turns"), learned_role).alias("loss_spans")
    )


def read_conversations(formatted: Column) -> Column:
    """The rows of a formatted conversation, as an array of ``role, text``."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")

    def rows(turn: Column) -> Column:
        halves = F.split(F.substr(turn, F.lit(len(TURN) + 1)), r"<\|text\|>", -1)
        role = _unescape(halves[0])
        return F.transform(F.split(halves[1], r"<\|part\|>", -1), lambda p: F.struct(role.alias("role"), _unescape(p).alias("text")))

    return F.flatten(F.transform(turns, rows))


def read_spans(formatted: Column, spans: Column) -> Column:
    """The texts at the given places of a formatted conversation, as an array."""

    def read(blocks: Column) -> Column:
        def text(span: Column) -> Column:
            def within(block: Column) -> Column:
                begin = F.greatest(span["start"] - block * _BLOCK, F.lit(0))
                return F.substr(F.get(blocks, block), begin + 1, span["end"] - block * _BLOCK - begin)

            touched = F.sequence(_block_of(span["start"]), _block_of(span["end"]))
            return _unescape(F.array_join(F.transform(touched, within), ""))

        return F.transform(spans, text)

    # A place in a long text is only found by counting from its beginning, so the text is cut up first.
    return _once(F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0)), read)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed a single time even if it stands inside a loop over an array."""
    return F.get(F.transform(F.array(value), use), 0)


def _block_of(place: Column) -> Column:
    return F.floor(place / _BLOCK).cast("int")


def _escape(c: Column) -> Column:
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def _unescape(c: Column) -> Column:
    return F.regexp_replace(c, r"<(\\*)\\\|", "<$1|")


def _merge(turns: Column) -> Column:
    """Escaped turns, those that follow one of the same role joined to it."""

    def merge(rows: Column) -> Column:
        def opens(i: Column) -> Column:
            return (i == 0) | (F.get(rows, i)["role"] != F.get(rows, i - 1)["role"])

        def join(openings: Column) -> Column:
            def turn(first: Column, k: Column) -> Column:
                last = F.coalesce(F.get(openings, k + 1), F.size(rows)) - 1
                parts = F.transform(F.sequence(first, last), lambda i: F.get(rows, i)["text"])
                return F.struct(F.get(rows, first)["role"].alias("role"), parts.alias("parts"))

            return F.transform(openings, turn)

        return _once(F.filter(F.sequence(F.lit(0), F.size(rows) - 1), opens), join)

    return _once(
        F.transform(turns, lambda t: F.struct(_escape(t["role"]).alias("role"), _escape(t["text"]).alias("text"))), merge
    )


def _spans(turns: Column, learned_role: str) -> Column:
    """Where the parts of the turns of a role stand in the formatted conversation."""

    def sizes(turn: Column) -> Column:
        opening = F.length(turn["role"]) + len(TURN) + len(TEXT)
        return F.transform(
            turn["parts"],
            lambda part, k: F.struct(
                F.length(part).alias("own"),
                F.when(k == 0, opening).otherwise(len(PART)).alias("before"),
                F.when(k == F.size(turn["parts"]) - 1, len(END)).otherwise(0).alias("after"),
                (turn["role"] == learned_role).alias("learned"),
            ),
        )

    def place(parts: Column) -> Column:
        def spans(totals: Column) -> Column:
            def span(i: Column) -> Column:
                end = F.get(totals, i) - F.get(parts, i)["after"]
                return F.struct((end - F.get(parts, i)["own"]).alias("start"), end.alias("end"))

            learned = F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.get(parts, i)["learned"])
            return F.transform(learned, span)

        return _once(_running_totals(F.transform(parts, lambda p: p["before"] + p["own"] + p["after"])), spans)

    return _once(F.flatten(F.transform(turns, sizes)), place)


def _running_totals(numbers: Column) -> Column:
    """The sum of a non-empty array up to each of its places.

    Adding to an array copies it, so the sums are made in blocks, which then move up by what is before them.
    """

    def sums(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array().cast("array<int>"),
            lambda done, x: F.concat(done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + x)),
        )

    def in_blocks(values: Column) -> Column:
        def block(k: Column) -> Column:
            last = F.least((k + 1) * _BLOCK, F.size(values)) - 1
            return sums(F.transform(F.sequence(k * _BLOCK, last), lambda i: F.get(values, i)))

        return F.transform(F.sequence(F.lit(0), _block_of(F.size(values) - 1)), block)

    def move_up(blocks: Column) -> Column:
        ends = sums(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        return _once(
            ends,
            lambda before: F.flatten(
                F.transform(blocks, lambda b, k: F.transform(b, lambda x: x + F.coalesce(F.get(before, k - 1), F.lit(0))))
            ),
        )

    return _once(_once(numbers, in_blocks), move_up)
