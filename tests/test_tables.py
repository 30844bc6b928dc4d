"""Merges, gold, caps and numbering."""

from __future__ import annotations
from pyspark.sql import functions as F
from supportlake.operators.numbering import number_rows

KV = "tweet_id long, author_id string"  # made-up (ticket, author) rows throughout


def _rows(df):
    return sorted(df.collect(), key=lambda r: (r[0] is None, r[0], r[1]))


def test_numbering_is_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("k"), F.col("id").alias("v"))
    for parts in (1, 7):
        out = number_rows(df.repartition(parts), [F.col("k"), F.col("v")], "n").collect()
        pairs = sorted((r.n, r.k, r.v) for r in out)
        assert [p[0] for p in pairs] == list(range(500))
        assert [(p[1], p[2]) for p in pairs] == sorted((r.k, r.v) for r in out)


def test_change_summary_laws_on_tables(spark):
    from registry import query
    from rowcompare import data_dir

    for scale in ("sf0.01", "odd"):
        sf = data_dir(scale)
        got = dict(query("merge_change_summary")(spark, sf).collect())
        target = spark.read.parquet(f"{sf}/silver_tickets.parquet").count()
        merged = query("merge_latest_into_silver")(spark, sf).count()
        assert got["kept"] + got["replaced"] == target
        assert got["kept"] + got["updated"] + got["inserted"] == merged
