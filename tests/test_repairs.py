"""Models side by side, long runs of white space, missing stored texts and the kept run log."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from registry import query
from rowcompare import data_dir
from supportlake.functions.text import sentences, tokens
from supportlake.operators.reindex import reindex_changed


def _constant_model(value: float):
    class Model:
        def encode(self, texts):
            return np.full((len(texts), 2), value)

    return Model


def test_a_long_run_of_spaces_takes_no_time(spark):
    df = spark.range(1).select(F.concat(F.lit("One."), F.repeat(F.lit(" "), 40_000), F.lit("two")).alias("t"))
    assert df.select(sentences(F.col("t")).alias("s")).first()["s"] == ["One.", "two"]
    start = time.perf_counter()
    df.select(sentences(F.concat(F.lit("x"), "t", F.lit("y"))).alias("s")).collect()
    assert time.perf_counter() - start < 5


def test_lower_case_follows_python(spark):
    words = ["ʰΣ", "ΑΣ", "ΑΣΑ", "Σ", "İX", "ΑΣ.Α"]
    df = spark.createDataFrame([(w,) for w in words], "t string")
    assert [r["x"] for r in df.select(tokens(F.col("t")).alias("x")).collect()] == [[w.lower()] for w in words]


def test_a_stored_point_without_text_counts_as_changed(spark):
    silver = spark.createDataFrame([(1, " ")], "tweet_id long, text string")
    points = spark.createDataFrame(
        [(7, 1, 0, None, [1.0])], "point_id long, tweet_id long, chunk_no int, text string, vector array<float>"
    )
    rows, _ = reindex_changed(silver, points, dim=1)
    assert rows.collect() == []


def test_the_run_log_keeps_its_events(spark, scratch):
    tables, log = data_dir("sf0.001"), f"{scratch}/log"
    spark.read.parquet(f"{tables}/run_events.parquet").write.parquet(log)
    before = spark.read.parquet(log).count()
    events = query("audited_zone_refresh")(spark, tables, log_dir=log).collect()
    assert sorted(e["event_type"] for e in events) == ["COMPLETE", "START"]
    assert spark.read.parquet(log).count() == before + 2
