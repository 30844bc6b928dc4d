"""Publishing, fallback sources, counts, payloads, vector upserts and hybrid search on the stored tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import numpy as np
import pytest

from registry import query
from rowcompare import data_dir
from supportlake.schemas import EXPORT_SCHEMA
from supportlake.sources import csv_files, zones


def test_hybrid_search_fuses_both_rankings(spark):
    sf = data_dir("sf0.001")
    points = spark.read.parquet(f"{sf}/chunk_points.parquet").orderBy("point_id").collect()
    matrix = np.array([p["vector"] for p in points], float)
    lengths = np.linalg.norm(matrix, axis=1)
    ids = [p["point_id"] for p in points]
    first_seen, scores = defaultdict(dict), defaultdict(lambda: defaultdict(float))
    for row in spark.read.parquet(f"{sf}/support_questions.parquet").where("vector IS NOT NULL").collect():
        question = np.array(row["vector"], float)
        norms = lengths * np.linalg.norm(question)
        cosine = np.where(norms > 0, matrix @ question / np.where(norms > 0, norms, 1), 0)
        for rank, i in enumerate(sorted(range(len(ids)), key=lambda i: (-round(cosine[i], 9), ids[i]))[:10], 1):
            scores[row["query_id"]][ids[i]] += 1 / (60 + rank)
            first_seen[row["query_id"]].setdefault(ids[i], (0, rank))
    for row in query("bm25_top_k_chunks")(spark, sf).collect():
        scores[row["query_id"]][row["point_id"]] += 1 / (60 + row["rank"])
        first_seen[row["query_id"]].setdefault(row["point_id"], (1, row["rank"]))
    expected = {}
    for question, found in scores.items():
        best = sorted(found, key=lambda p: (-round(found[p], 12), first_seen[question][p]))[:5]
        expected |= {(question, rank): point for rank, point in enumerate(best, 1)}
    rows = query("hybrid_search_questions")(spark, sf).collect()
    assert {(r["query_id"], r["rank"]): r["point_id"] for r in rows} == expected


def test_a_failed_overwrite_leaves_the_old_zone(spark, scratch):
    zone = f"{scratch}/zone"
    zones.overwrite_zone(spark.range(3), zone)
    with pytest.raises(Exception):
        zones.overwrite_zone(spark.range(3).selectExpr("assert_true(id < 2) AS id"), zone)
    assert zones.scan_zone(spark, zone).count() == 3
    assert zones.overwrite_zone(spark.range(5), zone).count() == zones.scan_zone(spark, zone).count() == 5


def test_only_new_csv_files_are_read(spark, scratch):
    # made-up export rows
    piece = lambda i: spark.createDataFrame([(str(i), "a", True, "t", f'say "{i}",\n then go', None)], EXPORT_SCHEMA)
    follow = lambda: csv_files.follow_csv_tree(spark, f"{scratch}/tree", EXPORT_SCHEMA, f"{scratch}/table", f"{scratch}/checkpoint")
    csv_files.write_csv(piece(1), f"{scratch}/tree/a/b")
    piece(9).write.json(f"{scratch}/tree/json")
    assert [r["tweet_id"] for r in follow().collect()] == ["1"]
    csv_files.write_csv(piece(2), f"{scratch}/tree/c")
    rows = follow().collect()
    assert sorted((r["tweet_id"], r["text"]) for r in rows) == [("1", 'say "1",\n then go'), ("2", 'say "2",\n then go')]
    assert follow().count() == 2
