"""BM25, cosine, fusion, snippets and prompts on small made-up corpora."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from registry import query
from rowcompare import data_dir

# Made-up support chunks and questions.
DOCS = ["reset my password", "my order is late", "My password? my login", "refund please"]


def _questions(spark, qs):
    return spark.createDataFrame(list(enumerate(qs)), "query_id long, query string")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bm25_top_k_matches_brute_force(spark, scale):
    sf = data_dir(scale)
    pts = duckdb.sql(f"select point_id, text from '{sf}/chunk_points.parquet'").fetchall()
    qs = duckdb.sql(f"select query_id, query from '{sf}/support_questions.parquet'").fetchall()
    toks = {p: (t.lower().split() if t else []) for p, t in pts}
    n, avgdl = len(toks), sum(map(len, toks.values())) / len(toks)
    df = Counter(t for v in toks.values() for t in set(v))
    raw = {t: math.log(n - d + 0.5) - math.log(d + 0.5) for t, d in df.items()}
    mean = sum(raw.values()) / len(raw)
    idf = {t: r if r >= 0 else 0.25 * mean for t, r in raw.items()}
    tfs = {p: Counter(v) for p, v in toks.items()}

    def score(q, p):
        dl = len(toks[p])
        return sum(idf[t] * tfs[p][t] * 2.5 / (tfs[p][t] + 1.5 * (0.25 + 0.75 * dl / avgdl))
                   for t in (q.lower().split() if q else []) if t in idf)

    got = {}
    for r in query("bm25_top_k_chunks")(spark, sf).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.point_id))
    for qid, q in qs:
        expected = sorted(toks, key=lambda p: (-round(score(q, p), 9), p))[:10]
        assert [p for _, p in sorted(got[qid])] == expected


def test_approximate_search_recall(spark):
    sf = data_dir("sf0.01")
    exact = query("cosine_top_k_chunks")(spark, sf).collect()
    approx = query("approx_nearest_chunks")(spark, sf).collect()
    kth = {}
    truth = {}
    for r in exact:
        truth.setdefault(r.query_id, set()).add(r.point_id)
        if r.rank == 10:
            kth[r.query_id] = r.score
    hits = {}
    for r in approx:
        ok = r.point_id in truth[r.query_id] or r.score >= kth[r.query_id] - 1e-12
        hits.setdefault(r.query_id, []).append(ok)
    recall = sum(sum(v) / len(v) for v in hits.values()) / len(hits)
    assert recall >= 0.9 and set(hits) == set(truth)
