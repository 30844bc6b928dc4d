"""Physical plans: native operators stay in the JVM and never collapse into one task."""

from __future__ import annotations

import pytest

from registry import query
from rowcompare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark):
    plan = _plan(query("top_authors")(spark, data_dir("sf0.01")))
    assert "struct<author_id:string>" in plan


def test_lexical_scores_broadcast_question_terms(spark):
    plan = _plan(query("bm25_chunk_scores")(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_lexical_top_k_shuffles_postings_and_best_rows_only(spark):
    plan = _plan(query("bm25_top_k_chunks")(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan
