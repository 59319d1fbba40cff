"""Benchmark decontamination: find documents that contain passages of test items.

The normalised word windows of all benchmark items form a hash set that every
executor gets. Training texts are scanned window by window against it; windows
that hit are then compared word for word. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.groups import bound, broadcast_if_small, cut_lineage

# What separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """How much of every document occurs in benchmark items.

    Returns ``<id_col>, n_words, n_hit, items``: the document's words, those inside
    a window of ``window`` consecutive words that some item has too, and the
    distinct ids of these items. A shorter item counts as one window; an item
    without words has none. Words are runs of ASCII letters, digits and any
    characters outside ASCII, and only A to Z is lower-cased. A null text has no
    words. Rows that share a document id count as one document.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    grams = cut_lineage(_item_windows(benchmark, item_id_col, item_text_col, window))
    lengths = sorted(r["length"] for r in grams.select("length").distinct().collect())
    hits = docs.select("doc", F.lit(0).alias("at"), F.lit(0).alias("length")).limit(0)
    for length in lengths:
        known = grams.where(F.col("length") == length).select("hash").distinct()
        windows = docs.select("doc", F.posexplode(_window_hashes(_words(F.col("text")), length)).alias("at", "hash"))
        found = windows.join(broadcast_if_small(known, grams), "hash")
        hits = hits.union(found.select("doc", "at", F.lit(length).alias("length")))
    hits = cut_lineage(hits.distinct())
    places = hits.groupBy("doc").agg(F.collect_list(F.struct("at", "length")).alias("places"))

    # Hits are hashes so far; now the words themselves must be those of an item.
    def passages(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n"),
            F.transform(
                "places",
                lambda p: F.struct(
                    p["at"], p["length"], _lower_ascii(F.slice(words, p["at"] + 1, p["length"])).alias("words")
                ),
            ).alias("passages"),
        )

    counted = docs.join(broadcast_if_small(places, hits), "doc", "left").select(
        "doc", bound(_words(F.col("text")), passages).alias("found")
    )
    verified = (
        counted.select("doc", "found.n", F.explode_outer("found.passages").alias("passage"))
        .join(broadcast_if_small(grams.select("words", "item"), grams), F.col("passage.words") == F.col("words"), "left")
        .groupBy("doc")
        .agg(
            F.max("n").alias("n"),
            F.collect_set(F.when(F.col("words").isNotNull(), F.struct("passage.at", "passage.length"))).alias("places"),
            F.collect_set("item").alias("items"),
        )
    )
    return verified.select(
        F.col("doc").alias(id_col),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_words"),
        _covered(F.array_sort("places")).cast("long").alias("n_hit"),
        "items",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that share no window of words with any benchmark item."""
    found = cut_lineage(contamination(docs, benchmark, id_col, **options).where("n_hit > 0").select(id_col))
    return docs.join(broadcast_if_small(found), id_col, "left_anti").select(docs.columns)


def _item_windows(benchmark: DataFrame, item_id_col: str, item_text_col: str, window: int) -> DataFrame:
    """``item, length, words, hash`` of every distinct window of every item."""

    def windows(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(window))
        return F.transform(F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: F.slice(words, i, length))

    words = _lower_ascii(_words(F.col("text")))
    return (
        benchmark.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
        .select("item", words.alias("all"))
        .where(F.size("all") > 0)
        .select("item", F.explode(bound(F.col("all"), windows)).alias("words"))
        .distinct()
        .select("item", F.size("words").alias("length"), "words", F.xxhash64(_word_hashes(F.col("words"))).alias("hash"))
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


def _lower_ascii(words: Column) -> Column:
    return F.transform(words, lambda w: F.translate(w, _CAPITALS, _SMALL))


def _word_hashes(words: Column) -> Column:
    """Hashes that ignore the case of all letters: cheap, and they tell apart no equal words."""
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def _window_hashes(words: Column, length: int) -> Column:
    def windows(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= length, F.sequence(F.lit(1), F.size(hashes) - (length - 1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, length)))

    return bound(_word_hashes(words), windows)


def _covered(places: Column) -> Column:
    """How many words lie in at least one of the places, which are sorted by their start."""

    def add(seen: Column, place: Column) -> Column:
        end = F.greatest(seen["end"], place["at"] + place["length"])
        return F.struct(end.alias("end"), (seen["n"] + end - F.greatest(seen["end"], place["at"])).alias("n"))

    return F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda seen: seen["n"])
