"""Each operator applied to its whole table.

Every function is ``query(spark, tables_dir) -> DataFrame`` and reads Parquet
tables named after their content from ``tables_dir``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (
    byte_tokens,
    chat,
    decontamination,
    language,
    line_dedup,
    ngram_join,
    packing,
    pages,
    periodic_runs,
    personal_data,
    prefix_trie,
    urls,
    vectors,
)
from rillet.session import read_table


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates and the smallest id of its group."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(packing.token_pieces(docs, packing.tokenizer_file(), with_ids=False))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of near duplicates and the smallest id of its group."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and of which."""
    found = decontamination.contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    items = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that similar ones come before."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a fifth of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.train(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language.language("text", model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", F.col("found.accepted")
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of what all conversations say and what of it is under the loss, read back from their formatted texts."""
    formatted = chat.format_conversations(conversations)

    def digest(parts: Column) -> Column:
        return F.sha2(F.array_join(parts, ""), 256)

    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        "formatted",
        chat.read_conversations(F.col("formatted")).alias("turns"),
        F.array_join(chat.read_spans(F.col("formatted"), F.col("loss_spans")), "").alias("learned"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(turns).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all personal data in every document, with counts per kind."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = personal_data.personal_data(read_table(spark, tables_dir, "documents"))
    ranks = F.create_map(*[F.lit(x) for i, k in enumerate([*personal_data.PATTERNS, "id"]) for x in (k, i)])
    ordered = F.array_sort(
        F.transform(
            F.concat("spans", "learned"),
            lambda s: F.struct(s["start"].alias("start"), ranks[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
        )
    )
    return found.select(
        "doc_id",
        *[
            (F.size("spans") - F.size(F.array_remove("spans.kind", kind))).cast("long").alias(f"n_{kind}")
            for kind in personal_data.PATTERNS
        ],
        F.sha2(written(F.col("spans")), 256).alias("base_sha256"),
        written(ordered).alias("spans"),
    )


# The rules of the whole-table URL query, by action, host and path.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL with the rule or the word model's verdict on it."""
    table = read_table(spark, tables_dir, "pages")
    shown = F.regexp_replace("html", "<[^<>]*>", " ")
    words = table.select(F.explode(F.split(F.lower(shown), r"[^\p{L}]+")).alias("word")).where("word != ''")
    return urls.judge_urls(table, URL_RULES, words.groupBy("word").count())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    table = read_table(spark, tables_dir, "pages")
    found = table.select("page_id", "url", pages.main_text("html", pages.default_model()).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes that they decode to."""
    ranks = packing.tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_tokens.encode(read_table(spark, tables_dir, "documents"), ranks)
    return byte_tokens.decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs every document has, the one that repeats most, and digests of all runs and of the text without them."""
    found = periodic_runs.periodic_runs(docs)
    written = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    ranked = F.transform(
        "runs",
        lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"]),
    )
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_min(ranked).alias("most"), written.alias("written"), "collapsed"
    ).select(
        "doc_id",
        "n_runs",
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join("written", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the prefix trie of all conversations, each with a digest of the ids that end there."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    node = ["conv_id", "depth"]
    digests = (
        ends.repartition(*node)
        .sortWithinPartitions(*node, "part")
        .select(*node, "ends")
        .mapInArrow(_digests_of_lists, "conv_id long, depth long, ends_sha256 string")
    )
    return nodes.join(digests, node, "left").select(
        *node,
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_words").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _digests_of_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each two-column key, over the lists of its rows joined by commas; never holds more than a batch."""
    names = ["conv_id", "depth", "ends_sha256"]
    last, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv, depth, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if (conv, depth) == last:
                digest.update(b",")
            else:
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = (conv, depth), hashlib.sha256()
            digest.update(",".join(map(str, ids)).encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*last, digest.hexdigest())], names=names)
