"""Jobs over CSV files of car measurements.

The ``car_files`` table holds one row per file, ``(path, content)``; records and
fields are parsed in place with Spark expressions, so the number of files does
not matter. ``car_records_load`` drops every file's first record and quarantines
records that are not eleven numbers. The ``car_csv_*`` jobs treat files as CSV
with a header and comments, and differ in what they do with irregular records;
the jobs after them work on the rows of ``car_csv_scan``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.casts import strict_number
from rillet.functions.text import is_number, strip_control, to_number
from rillet.operators.aggregates import linear_fit
from rillet.session import fresh_dir, read_table
from rillet.sources.csv import csv_fields, csv_records
from rillet.sources.sinks import materialize, write_with_quarantine

CAR_COLUMNS = ["mpg", "cyl", "disp", "hp", "drat", "wt", "qsec", "vs", "am", "gear", "carb"]


# ---------------------------------------------------------------- whole files


def flag_car_records(files: DataFrame) -> DataFrame:
    """Car records from whole CSV files ``(path, content)``, each flagged.

    Every file's first record is dropped, header or not. A remaining record
    is accepted when it has at least eleven fields and every field, stripped
    of control characters and spaces, is a number. Rows carry ``path`` and
    ``record_no``; accepted rows the eleven doubles, rejected rows the
    record text in ``record``.
    """
    records = files.select("path", F.posexplode(csv_records("content")).alias("pos", "record")).where("pos > 0")
    fields = F.transform(csv_fields("record"), strip_control)
    checked = records.select(
        "path",
        (F.col("pos") + 1).cast("bigint").alias("record_no"),
        "record",
        fields.alias("_f"),
    ).withColumn("accepted", (F.size("_f") >= 11) & F.forall("_f", is_number))
    ok = F.col("accepted")
    return checked.select(
        "path",
        "record_no",
        *[F.when(ok, F.get(F.col("_f"), i).cast("double")).alias(name) for i, name in enumerate(CAR_COLUMNS)],
        F.when(~ok, F.col("record")).alias("record"),
        "accepted",
    )


def parse_car_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` car records; see :func:`flag_car_records`."""
    flagged = flag_car_records(files)
    valid = flagged.where("accepted").select("path", "record_no", *CAR_COLUMNS)
    rejected = flagged.where(~F.col("accepted")).select("path", "record_no", "record")
    return valid, rejected


def car_records_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed car records from every car file; bad records quarantined.

    Files are parsed once; valid and rejected records are written together,
    rejects with their text in ``accepted=false``.
    """
    flagged = flag_car_records(read_table(spark, tables_dir, "car_files").select("path", "content"))
    valid, _ = write_with_quarantine(flagged, f"{fresh_dir(spark, 'car_records_load')}/parsed")
    return valid.select("path", "record_no", *CAR_COLUMNS)


def car_mpg_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuel economy as a linear function of weight and horsepower, over all valid car records."""
    valid, _ = parse_car_records(read_table(spark, tables_dir, "car_files").select("path", "content"))
    return linear_fit(valid, "mpg", "wt", "hp").select(
        F.col("n").alias("n_records"),
        "intercept",
        F.col("slope_a").alias("b_wt"),
        F.col("slope_b").alias("b_hp"),
        "r_squared",
    )


# ---------------------------------------------------------------- files with headers


def car_data_records(files: DataFrame) -> DataFrame:
    """``path, fields`` of every data record: without comment lines, blank lines and each file's header."""
    records = F.filter(csv_records("content"), lambda r: (r != "") & ~r.startswith("#"))
    rows = files.select("path", F.posexplode(records).alias("pos", "record")).where("pos > 0")
    return rows.select("path", csv_fields("record").alias("fields"))


def _text_columns() -> list[Column]:
    return [F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(CAR_COLUMNS)]


def _data_records(spark: SparkSession, tables_dir: str, table: str = "car_files") -> DataFrame:
    return car_data_records(read_table(spark, tables_dir, table).select("path", "content"))


def car_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All data records as text columns; short rows padded, long rows truncated, empty fields null."""
    return _data_records(spark, tables_dir).select("path", *_text_columns())


def car_csv_drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records with exactly eleven fields; others dropped silently."""
    return _data_records(spark, tables_dir).where(F.size("fields") == len(CAR_COLUMNS)).select("path", *_text_columns())


def car_csv_failfast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records of the checked files as text; the job fails at the first record without eleven fields."""
    return fail_on_irregular(_data_records(spark, tables_dir, "car_files_clean")).select("path", *_text_columns())


def fail_on_irregular(records: DataFrame) -> DataFrame:
    """The same records, but reading them fails if one does not have eleven fields."""
    message = F.concat(F.lit("not eleven fields in "), "path", F.lit(": "), F.array_join("fields", ","))
    regular = F.size("fields") == len(CAR_COLUMNS)
    return records.where(F.when(regular, True).otherwise(F.raise_error(message).cast("boolean")))


def typed_records(records: DataFrame, path: str) -> DataFrame:
    """Data records as eleven doubles by position, whatever their headers say.

    They are written to ``path`` before any is returned, so a record without
    eleven fields, or with a field that is not a number, fails the job as a whole.
    """
    numbers = [strict_number(F.get("fields", F.lit(i))).alias(name) for i, name in enumerate(CAR_COLUMNS)]
    return materialize(fail_on_irregular(records).select("path", *numbers), path)


def car_records_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checked car files as typed records; the job fails at the first value that is not a number."""
    return typed_records(_data_records(spark, tables_dir, "car_files_clean"), fresh_dir(spark, "car_records_strict"))


def car_csv_infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records with each column as whole numbers, numbers or text, whichever fits all its values."""
    scan = car_csv_scan(spark, tables_dir)
    fits = [
        F.coalesce(F.bool_and(F.col(c).isNull() | F.trim(c).try_cast(kind).isNotNull()), F.lit(False)).alias(f"{c} {kind}")
        for c in CAR_COLUMNS
        for kind in ("bigint", "double")
    ]
    found = scan.agg(*fits).first()
    kinds = {c: next((k for k in ("bigint", "double") if found[f"{c} {k}"]), "string") for c in CAR_COLUMNS}
    return scan.select("path", *[(F.col(c) if k == "string" else F.trim(c).cast(k)).alias(c) for c, k in kinds.items()])


def car_mpg_vs_plus_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuel economy and the engine-shape flag plus one, as numbers."""
    scan = car_csv_scan(spark, tables_dir)
    return scan.select("path", to_number("mpg").alias("mpg"), (to_number("vs") + F.lit(1.0)).alias("vs_plus_one"))


def cars_below_22_mpg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned rows whose fuel economy is a number below 22, values as read."""
    return car_csv_scan(spark, tables_dir).where(to_number("mpg") < 22)


def car_count_by_vs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned rows per engine-shape flag exactly as read (NULLs one group)."""
    return car_csv_scan(spark, tables_dir).groupBy("vs").agg(F.count(F.lit(1)).alias("count"))
