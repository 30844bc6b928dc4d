"""Suggested replies against a plain search over all answered tickets."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from registry import query
from rowcompare import data_dir
from supportlake.operators.contract import cast_ticket_id
from supportlake.operators.replies import suggest_replies

EXPORT = "tweet_id string, author_id string, inbound boolean, created_at string, text string, in_response_to_tweet_id long"


def _plain_search(questions, export, k=10):
    replies = defaultdict(set)
    for row in export:
        if row["inbound"] is False and row["text"] is not None and row["in_response_to_tweet_id"] is not None:
            replies[row["in_response_to_tweet_id"]].add(row["text"])
    tickets = sorted({(r["id"], r["text"]) for r in export if r["inbound"] and r["text"] is not None and r["id"] in replies})
    words = [Counter(text.lower().split()) for _, text in tickets]
    n, average = len(words), sum(w.total() for w in words) / len(words)
    holding = Counter(term for w in words for term in w)
    raw = {term: math.log(n - df + 0.5) - math.log(df + 0.5) for term, df in holding.items()}
    floor = 0.25 * sum(raw.values()) / len(raw)
    postings = defaultdict(list)
    for place, counts in enumerate(words):
        for term in counts:
            postings[term].append(place)
    found = {}
    for row in questions:
        scores = defaultdict(float)
        for term, times in Counter((row["query"] or "").lower().split()).items():
            for place in postings[term]:
                tf, length = words[place][term], words[place].total()
                idf = raw[term] if raw[term] >= 0 else floor
                scores[place] += times * idf * tf * 2.5 / (tf + 1.5 * (0.25 + 0.75 * length / average))
        best = sorted(scores, key=lambda p: (-round(scores[p], 9), p))[:k]
        for rank, place in enumerate(best, 1):
            ticket, text = tickets[place]
            found[row["query_id"], rank] = (ticket, text, sorted(replies[ticket]), scores[place])
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_equal_a_plain_search(spark, scale):
    sf = data_dir(scale)
    export = spark.read.parquet(f"{sf}/tweet_export.parquet").withColumn("id", cast_ticket_id(F.col("tweet_id")))
    expected = _plain_search(spark.read.parquet(f"{sf}/support_questions.parquet").collect(), export.collect())
    rows = query("suggest_past_replies")(spark, sf).collect()
    found = {(r["query_id"], r["rank"]): (r["tweet_id"], r["text"], r["replies"]) for r in rows}
    assert len(found) == len(rows) > 0
    assert found == {key: hit[:3] for key, hit in expected.items()}
    assert all(r["score"] == pytest.approx(expected[r["query_id"], r["rank"]][3]) for r in rows)


def test_white_space_case_and_repeats_change_nothing(spark):
    # made-up export rows
    rows = [("1", "7", True, "t", "My phone is broken", None), ("2", "help", False, "t", "Try turning it off", 1),
            ("3", "help", False, "t", "Send it in", 1), ("4", "8", True, "t", "phone unanswered", None)]
    plain = spark.createDataFrame(rows, EXPORT)
    questions = spark.createDataFrame([(1, "phone broken"), (2, "  PHONE \t broken "), (3, " "), (4, None)], "query_id long, query string")
    for export in (plain, plain.union(plain)):
        hits = {r["query_id"]: (r["tweet_id"], round(r["score"], 9), r["replies"]) for r in suggest_replies(questions, export).collect()}
        assert set(hits) == {1, 2} and hits[1] == hits[2]
        assert hits[1][0] == 1 and hits[1][2] == ["Send it in", "Try turning it off"]
