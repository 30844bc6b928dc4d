"""The whole preparation of a small corpus, stage by stage."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from rowcompare import data_dir
from supportlake.llm import decontamination, simhash
from supportlake.llm.common import saved


def test_each_stage_keeps_its_promise(spark):
    sf = data_dir("sf0.001")
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf}/benchmark.parquet")
    columns, kept = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, sf), "stage")
        assert docs.columns == columns
        ids = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and kept >= set(ids) and ids
        kept = set(ids)
        if name == "near duplicates":
            groups = simhash.near_duplicates(docs)
            assert groups.select("component_id").distinct().count() == len(ids)
        if name == "decontamination":
            report = decontamination.contamination_report(docs, benchmark)
            assert report.where("contaminated").isEmpty()
        if name == "secrets":
            assert docs.where(F.length("text") != F.col("n_chars")).isEmpty()

    name, pack = corpus_pipeline.STAGES[-1]
    sequences = defaultdict(list)
    pieces = pack(spark, docs, sf).collect()
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    assert {p["doc_id"] for p in pieces} == kept
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 4096
