"""Source mixing, run detection and whitening against brute force, on small rows that include odd ones."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from supportlake.llm import mixing, repeats, whitening

ODD = [(None, "no id"), (1, None), (2, ""), (3, " \n\t "), (4, "same text here now"), (4, "same text here now")]


def _brute_runs(words: list, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(least_words, least_repeats * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(600):
        words = [rng.randrange(rng.choice([1, 2, 3, 5, 20])) for _ in range(rng.randint(0, 60))]
        for i in range(max(5, len(words) // 2), len(words)):
            words[i] = words[i - rng.choice([3, 3, 3, 3, 3, 3, 3, 3, 5])]
        for limits in [(2, 2), (6, 3), (24, 3)]:
            found = repeats.find_runs(np.array([*words, 99]), *limits)
            assert [tuple(r) for r in found.tolist()] == _brute_runs(words, *limits)


def test_long_runs_take_little_time():
    words = np.zeros(300_000, int)
    assert repeats.find_runs(np.append(words, 1)).tolist() == [[0, 300_000, 1]]


def test_collapsed_texts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_WORDS", 50)  # several batches within one partition
    rng = random.Random(3)
    texts = list(ODD)
    for i in range(10, 60):
        part = [rng.choice("abcdeé") for _ in range(rng.randint(1, 12))]
        texts.append((i, "\n " + " \t".join(part * rng.randint(1, 9) + ["x y", "end"]) + " "))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, runs string").coalesce(1)
    expected = Counter()
    for doc_id, text in texts:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = _brute_runs(words, 24, 3)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        expected[doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)] += 1
    rows = repeats.collapse_repeats(docs).collect()
    assert Counter((r["doc_id"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in rows) == expected
    assert sum(bool(r["runs"]) for r in rows) > 10
    report = {r["doc_id"]: r for r in repeats.repeat_report(docs).collect()}
    assert report[1]["n_runs"] == 0 and report[1]["start"] is None
    assert report[1]["runs_sha256"] == report[2]["collapsed_sha256"]
    assert repeats.repeat_report(docs.limit(0)).count() == 0


def _sources(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(1, 40)), rng.choice(["b", "b", "b", "b", "a", "ä", None]), 7.0) for i in range(10, 3000)]
    rows += [(i, t, "odd", 7.0) for i, t in ODD] + [(9999, None, "silent", 7.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target double").repartition(5)


def test_mix_meets_targets_and_limits(spark):
    docs = _sources(spark)
    plan = mixing.plan_mix(docs, (3, 1, 2)).collect()
    names = {(r["doc_id"], r["text"]): r["source"] for r in docs.collect()}
    assert len(plan) == len(names) + 1  # one row is there twice
    sizes, taken, targets = Counter(), Counter(), {}
    by_id = {i: s for (i, _), s in names.items()}
    for r in plan:
        source = by_id[r["doc_id"]]
        sizes[source] += r["size"]
        taken[source] += r["size"] * r["copies"]
        targets[source] = r["target"]
        assert r["copies"] <= 2

    order, weights = ["a", "b", "odd", "silent", "ä", None], [3, 1, 2, 3, 1, 2]
    low, high = 0.0, 1e9  # the words for each unit of weight, by bisection
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(2 * sizes[s], w * level) for s, w in zip(order, weights, strict=True))
        low, high = (level, high) if total < 1.5 * sum(sizes.values()) else (low, level)
    for source, weight in zip(order, weights, strict=True):
        assert targets[source] == pytest.approx(min(2 * sizes[source], weight * low))
        assert taken[source] == pytest.approx(targets[source], rel=0.02, abs=5)
    assert sorted(map(str, mixing.plan_mix(docs.repartition(2), (3, 1, 2)).collect())) == sorted(map(str, plan))


def test_mixed_documents_are_repeated_whole(spark):
    docs = _sources(spark)
    copies = Counter()
    for r in mixing.plan_mix(docs, (3, 1, 2)).collect():
        copies[r["doc_id"]] += r["copies"]
    mixed = mixing.mix_documents(docs, (3, 1, 2))
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == +copies
    assert mixing.mix_documents(docs.limit(0), (3, 1, 2)).count() == 0


def _vectors(spark):
    rng = np.random.default_rng(4)
    wide = rng.integers(-50, 50, (400, 6)) @ rng.integers(-2, 3, (6, 5)) + 10**6
    rows = np.concatenate([wide, np.repeat(wide[:1], 300, axis=0), wide[5:8]])  # one vector holds a third of all rows
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)], "vec_id long, vector array<long>, key string")
    return rows, table.union(spark.createDataFrame([(-1, None, "x"), (-2, [], "x")], table.schema)).repartition(4)


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitening_equals_plain_algebra(spark, weigh_copies):
    rows, table = _vectors(spark)
    fit = whitening.whiten(table, 3, weigh_copies)
    fitted = rows if weigh_copies else np.unique(rows, axis=0)
    assert fit.n == len(fitted)
    offsets = len(fitted) * rows - fitted.sum(0)
    centred = (len(fitted) * fitted - fitted.sum(0)) / len(fitted)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(fitted))
    expected = offsets / len(fitted) @ (axes / np.sqrt(variances))[:, ::-1][:, :3]
    found = {r["vec_id"]: r for r in fit.rows.collect()}
    assert sorted(found) == list(range(len(rows)))
    assert [int(found[i]["deviation"]) for i in range(len(rows))] == (offsets**2).sum(1).tolist()
    whitened = np.array([found[i]["whitened"] for i in range(len(rows))])
    assert np.abs(whitened * np.sign(whitened[1] * expected[1]) - expected).max() < 1e-9
    assert fit.explained == pytest.approx((variances / variances.sum())[::-1][:3])
    assert fit.identity_error < 1e-9


def test_whitening_of_odd_vectors(spark):
    _, table = _vectors(spark)
    assert whitening.whiten(table.limit(0)).rows.count() == 0
    alike = whitening.whiten(spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id long, vector array<long>"))
    assert [r["whitened"] for r in alike.rows.collect()] == [[0.0, 0.0]] * 2
    far = spark.createDataFrame([(1, [2**61]), (2, [-(2**61)])], "vec_id long, vector array<long>")
    assert {int(r["deviation"]) for r in whitening.whiten(far).rows.collect()} == {int(2**124)}
    with pytest.raises(ValueError, match="2 to 3 entries"):
        whitening.whiten(spark.createDataFrame([(1, [5, 6]), (2, [5, 6, 7])], "vec_id long, vector array<long>"))
    floats = spark.createDataFrame(
        [(1, [1.0, 2.0]), (2, [None, 1.0]), (3, None), (4, [float("nan"), 1.0]), (5, [1.0, float("-inf")])],
        "vec_id long, v array<float>",
    )
    assert [r["vec_id"] for r in whitening.finite_vectors(floats, "v").select(F.col("vec_id")).collect()] == [1]
