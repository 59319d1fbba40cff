"""Written outputs: text pairs, token files, file counts, buckets and JSON Lines."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from rillet.functions.text import split_on_space
from rillet.operators.layout import with_host_bucket, write_buckets, write_resized
from rillet.plans import corpus, people
from rillet.session import fresh_dir


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


@pytest.fixture(scope="module")
def lines(spark, odd):
    return spark.read.parquet(f"{odd}/corpus_lines.parquet")


def test_word_count_text_lines_round_trip(spark, lines):
    out = fresh_dir(spark, "test_wc_text")
    counts = corpus.save_word_counts(corpus.count_words(lines, split_on_space("value")), out)
    text = spark.read.option("lineSep", "\n").text(f"{out}/text")
    parsed = text.select(
        F.regexp_extract("value", r"^\((.*),([0-9]+)\)$", 1).alias("word"),
        F.regexp_extract("value", r"^\((.*),([0-9]+)\)$", 2).cast("bigint").alias("count"),
    )
    assert text.count() == counts.count()
    assert parsed.exceptAll(counts).count() == 0 and counts.exceptAll(parsed).count() == 0


def test_token_files_hold_every_token(spark, lines):
    out = fresh_dir(spark, "test_tokens")
    corpus.write_tokens_with_audit(lines, out)
    written = spark.read.option("lineSep", "\n").text(f"{out}/tokens").count()
    from rillet.functions.text import is_blank

    want = lines.where(~is_blank("value")).select(F.explode(split_on_space("value"))).count()
    assert written == want


def test_resize_writes_exact_file_count(spark, lines):
    out = fresh_dir(spark, "test_resize")
    write_resized(lines, 16, out)
    assert len(glob.glob(os.path.join(_local(out), "part-*.parquet"))) == 16
    back = spark.read.parquet(out)
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_host_buckets_are_folders_and_hosts_do_not_straddle(spark, odd):
    links = spark.read.parquet(f"{odd}/link_rows.parquet")
    out = fresh_dir(spark, "test_buckets")
    write_buckets(with_host_bucket(links, "src", 4), "bucket", out)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(_local(out), "bucket=*")))
    assert set(folders) <= {f"bucket={b}" for b in range(4)}
    back = spark.read.parquet(out)
    assert back.count() == links.count()
    straddling = back.where(F.col("host").isNotNull()).groupBy("host").agg(F.countDistinct("bucket").alias("n"))
    assert straddling.where("n > 1").count() == 0


def test_panda_lovers_json_lines_folder(spark, odd):
    out = fresh_dir(spark, "test_json_out")
    lines = spark.read.parquet(f"{odd}/person_json.parquet").select("path", "line_no", "line")
    kept = people.write_panda_lovers(lines, out)
    objects = [json.loads(r.value) for r in spark.read.option("lineSep", "\n").text(f"{out}/json").collect()]
    assert len(objects) == kept.count()
    assert all(list(o) == ["name", "lovesPandas"] and o["lovesPandas"] is True for o in objects)
    rejects = spark.read.parquet(f"{out}/parsed").where("NOT accepted")
    assert rejects.where(F.col("line").isNull()).count() == 0
