"""Personal data in texts: fixed patterns, and identifiers learned from their contexts.

Addresses, phone and card numbers are found by patterns. They seed the search for
identifiers that no pattern describes, such as customer numbers: the words before
a seed are a context; contexts and the values that follow them form a graph, and
scores pass back and forth along it. A context is as good as the values it is
followed by, and a value as good as the contexts it follows. Values whose score
ends above a limit are reported too. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.groups import bound, cut_lineage

# Possessive quantifiers and the look-behinds keep the time in proportion to the
# text; they match what the plain patterns do. \G is where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# What may be an identifier: at most six letters, then a digit and four or more digits, letters or joints.
IDENTIFIER = r"(?<![0-9A-Za-z])[A-Za-z]{0,6}+[-_/#]?[0-9][0-9A-Za-z_/-]{4,}+"

_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"
_STATE = f"struct<at:int,found:{_FOUND}>"
_BLOCK = 1000


def personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = 3,
    min_score: float = 0.8,
) -> DataFrame:
    """All personal data of every document: ``<id_col>, spans, learned``.

    Both are arrays of ``kind, start, end``, by start and then kind, in code points
    with an exclusive end. ``spans`` has what the patterns find, per kind from left
    to right and without overlaps: e-mail addresses, IP addresses with parts up to
    255, card numbers of 12 to 19 digits with a right check digit, and phone numbers
    of 9 to 15 digits. ``learned`` has further identifiers, of kind ``id``, outside
    of those. Null texts have none. Ids must be unique.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = [
        F.transform(
            F.filter(_matches(text, pattern, "@" if kind == "email" else None), _CHECKS[kind]), _labelled(kind, i)
        )
        for i, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    found = cut_lineage(
        docs.select(
            F.col(id_col).alias("doc"),
            F.array_sort(F.concat(*kinds)).alias("spans"),
            _matches(text, IDENTIFIER).alias("others"),
        )
    )
    outside = F.filter(
        "others", lambda o: ~F.exists("spans", lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"]))
    )
    seeds = found.select("doc", F.explode("spans").alias("m"), F.lit(1.0).alias("seed"))
    others = found.select("doc", F.explode(outside).alias("m"), F.lit(0.0).alias("seed"))
    columns = ["doc", "seed", "m.start", "m.end", "m.value", "m.before"]
    mentions = cut_lineage(seeds.select(columns).union(others.select(columns)))
    values = _score_values(mentions.where("before != ''"), rounds).where(F.col("score") >= min_score)
    learned = (
        mentions.where("seed = 0")
        .join(values, "value", "left_semi")
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("learned"))
    )
    return found.join(learned, "doc", "left").select(
        F.col("doc").alias(id_col),
        F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"),
        F.transform(
            F.coalesce("learned", F.array().cast("array<struct<start:int,end:int>>")),
            lambda s: F.struct(F.lit("id").alias("kind"), s["start"], s["end"]),
        ).alias("learned"),
    )


def _score_values(mentions: DataFrame, rounds: int) -> DataFrame:
    """``value, score`` of the values without a pattern, from the graph of contexts and values."""
    # Contexts that no seed ever follows can't pass anything on in the first round.
    edges = cut_lineage(mentions.groupBy("before", "value").agg(F.max("seed").alias("seed")))
    scores = edges.groupBy("value").agg(F.max("seed").alias("score"))
    for _ in range(rounds):
        # Two is added to the count, so that a context seen once or twice proves little.
        contexts = (
            edges.join(scores, "value")
            .groupBy("before")
            .agg((F.sum("score") / (F.count(F.lit(1)) + 2)).alias("trust"))
            .where("trust > 0")
        )
        # A value is wrong only if all its contexts are.
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
        scores = cut_lineage(
            edges.join(contexts, "before")
            .groupBy("value")
            .agg(F.greatest(F.max("seed"), 1 - doubt).alias("score"), F.max("seed").alias("seed"))
        )
    return scores.where("seed = 0").select("value", "score")


def _matches(text: Column, pattern: str, needs: str | None = None) -> Column:
    """All matches with their places and the last two words before each, lower-cased."""
    none = F.array().cast(_FOUND)
    possible = F.contains(text, F.lit(needs)) if needs else text.rlike("[0-9]")

    def places(found: Column) -> Column:
        def over_block(state: Column, first: Column) -> Column:
            inner = F.aggregate(
                F.slice(found, first, _BLOCK), F.struct(state["at"].alias("at"), none.alias("found")).cast(_STATE), add
            )
            return F.struct(inner["at"].alias("at"), F.concat(state["blocks"], F.array(inner["found"])).alias("blocks")).cast(
                f"struct<at:int,blocks:array<{_FOUND}>>"
            )

        def add(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["gap"])
            end = start + F.length(pair["value"])
            before = F.array_join(F.slice(F.split(F.trim(F.lower(F.right(pair["gap"], F.lit(60)))), r"\s+"), -2, 2), " ")
            match = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"))
            return F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found")).cast(_STATE)

        # Places add up block by block, as appending to one long array would take quadratic time.
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_FOUND}>").alias("blocks"))
        blocks = F.sequence(F.lit(1), F.size(found), F.lit(_BLOCK))
        done = F.aggregate(blocks, start.cast(f"struct<at:int,blocks:array<{_FOUND}>>"), over_block)
        return F.when(F.size(found) > 0, F.flatten(done["blocks"])).otherwise(none)

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(values.alias("value"), gaps.alias("gap"))
    return F.when(possible, bound(F.filter(pairs, lambda p: p["value"].isNotNull()), places)).otherwise(none)


def _labelled(kind: str, rank: int):
    """Matches as spans of one kind, which sort by start and then by the rank of the kind."""
    return lambda m: F.struct(
        m["start"].alias("start"),
        F.lit(rank).alias("rank"),
        F.lit(kind).alias("kind"),
        *[m[c].alias(c) for c in ("end", "value", "before")],
    )


def _digits(match: Column) -> Column:
    return F.regexp_replace(match["value"], "[^0-9]", "")


def _valid_card(match: Column) -> Column:
    def checksum(digits: Column) -> Column:
        # Every second digit from the right counts double, less nine if that is over nine.
        doubled = F.array(*[F.lit(2 * d - 9 * (d > 4)) for d in range(10)])

        def add(total: Column, i: Column) -> Column:
            digit = F.substr(digits, i, F.lit(1)).cast("int")
            return total + F.when((F.length(digits) - i) % 2 == 1, F.get(doubled, digit)).otherwise(digit)

        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0

    digits = _digits(match)
    return F.when(F.length(digits).between(12, 19), bound(digits, checksum)).otherwise(False)


_CHECKS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m["value"], r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False))),
    "card": _valid_card,
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
}
