"""Searches that score blocks of questions at once, against plain readings of the same rules."""

from __future__ import annotations

import numpy as np
import pytest
from supportlake.operators.best import Best

DOCS = [(1, "card lost again"), (2, "my card my card"), (3, "where is my parcel"), (4, None), (5, "parcel lost"), (6, "my")]
# Ids go by 7, so that they differ from the places of the questions.
QUESTIONS = [(7, "my card card"), (14, "LOST parcel"), (21, None), (28, " "), (35, "unheard words"), (42, "my")]


def _expected(index):
    """BM25 of every question and document that share a term, read off the postings."""
    idf = {r["term"]: r["idf"] for r in index.terms.collect()}
    avgdl, scores = index.corpus.first()["avgdl"], {}
    for p in index.postings.collect():
        weight = p["tf"] * 2.5 / (p["tf"] + 1.5 * (0.25 + 0.75 * p["dl"] / avgdl))
        for query_id, text in QUESTIONS:
            if times := (text or "").lower().split().count(p["term"]):
                pair = query_id, p["point_id"]
                scores[pair] = scores.get(pair, 0.0) + times * idf[p["term"]] * weight
    return scores


def test_best_keeps_ties_with_low_ids():
    rng = np.random.default_rng(3)
    scores, ids = rng.integers(0, 6, (500, 8)) / 4, rng.permutation(500)
    best = Best(8, 5, 9)
    for at in range(0, 500, 20):
        best.offer(slice(0, 4), scores[at:at + 20, :4], ids[at:at + 20])
        best.offer(np.array([4, 5, 6, 7]), scores[at:at + 20, 4:], ids[at:at + 20])
    found = best.batch(np.arange(8), ["question", "id", "score"]).to_pydict()
    for q in range(8):
        order = np.lexsort((ids, -scores[:, q]))[:5]
        assert [i for n, i in zip(found["question"], found["id"]) if n == q] == ids[order].tolist()


def test_documents_that_are_not_better_take_no_memory():
    best = Best(3, 2, 9)
    best.offer(slice(0, 3), np.ones((2, 3)), np.array([1, 2]))
    for document in range(3, 100):
        best.offer(slice(0, 3), np.ones((1, 3)), np.array([document]))
    assert not best._waiting


def test_few_pieces_wait_when_there_are_many_questions(monkeypatch):
    monkeypatch.setattr("supportlake.operators.best.MOST_WAITING", 5)
    best = Best(100, 2, 9)
    for question in range(20):
        best.offer(slice(question, question + 1), np.ones((1, 1)), np.array([question]))
        assert len(best._waiting) < 5
    assert best.batch(np.arange(100), ["query_id", "point_id", "score"]).column(1).to_pylist() == list(range(20))
