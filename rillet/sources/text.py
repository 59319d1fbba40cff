"""Text, whole-file and JSON Lines readers.

``read_text_lines`` and ``read_whole_files`` return the two table shapes the
jobs in this library consume: one row per line, or one row per file with its
path, modification time and content.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_text_lines(spark: SparkSession, path: str | list[str], min_partitions: int | None = None) -> DataFrame:
    """One row per line (blank lines kept): ``path, value``.

    ``min_partitions`` spreads the lines over at least that many tasks.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), "value")
    if min_partitions is not None and lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(min_partitions)
    return lines


def read_whole_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per file: ``path, modified_at, content``.

    A whole file is one value, so each file must fit in a task's memory.
    Zero-byte files give no row.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def read_json_lines(spark: SparkSession, path: str | list[str], schema: str | None = None) -> DataFrame:
    """JSON Lines with the schema inferred from every line unless one is given.

    Lines that do not parse keep their text in ``_corrupt_record``.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def infer_json_columns(lines: DataFrame, text: str) -> DataFrame:
    """Columns and types inferred from JSON text held one document per row.

    Every non-blank row is parsed into a VARIANT; the object schemas of all
    rows are merged by a distributed aggregate (``schema_of_variant_agg``), and
    each key becomes a column of its merged type; keys with values of several
    types become text. As column names ignore case, a key that differs from an
    earlier one only in case gets a number (``name``, ``Name_2``). Rows that are
    not a JSON object keep their text in ``_corrupt_record``; fields of other
    rows are NULL there.
    """
    parsed = lines.where(~F.col(text).rlike(r"^[\x00-\x20]*\z")).select(
        F.col(text).alias("_text"), F.try_parse_json(F.col(text)).alias("_v")
    )
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT<"), F.lit(False))
    merged = parsed.where(is_object).agg(F.schema_of_variant_agg("_v")).first()[0]
    if merged is None:
        return parsed.select(F.col("_text").alias("_corrupt_record"))
    struct_type = re.sub(r"\bVOID\b", "STRING", re.sub(r"\bOBJECT<", "STRUCT<", merged))
    columns, taken = [], {"_corrupt_record"}
    for field in sorted(StructType.fromDDL(f"s {struct_type}")[0].dataType, key=lambda f: f.name.swapcase()):
        kind = field.dataType.simpleString()
        name, n = field.name, 2
        while name.lower() in taken:
            name, n = f"{field.name}_{n}", n + 1
        taken.add(name.lower())
        value = F.variant_get("_v", f'$["{field.name}"]', "string" if "variant" in kind else kind)
        columns.append(F.when(is_object, value).alias(name))
    return parsed.select(*columns, F.when(~is_object, F.col("_text")).alias("_corrupt_record"))
