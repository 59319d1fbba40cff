"""From raw documents to packed training sequences, one stage after the other.

Every stage gets the documents that the one before kept. Its result is written
to shared storage before the next stage reads it, so a lost executor never costs
more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import decontamination, language, line_dedup, ngram_join, packing
from rillet.session import fresh_dir, read_table


def accept_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without letters or with a very unsure guess."""
    model = language.train(docs)
    return docs.where(language.language("text", model)["accepted"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one occurrence of every group of similar lines, and correct the character counts."""
    shorter = line_dedup.drop_repeated_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return ngram_join.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain passages of benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the remaining documents and give every piece its place in a training sequence."""
    return packing.pack(packing.token_pieces(docs, packing.tokenizer_file(), with_ids=False))


STAGES = [
    ("language", accept_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result places every piece that is left."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"pipeline/{name.replace(' ', '_')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
