"""Contract-dependent queries against a plain-Python reading of the same rules."""

from __future__ import annotations

import json
from collections import Counter

import duckdb
import pytest

from registry import query
from rowcompare import data_dir


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _ticket(value):
    """The ticket a message value holds, or None when it breaks the contract."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj, _ = json.JSONDecoder(object_pairs_hook=_no_repeats).raw_decode(text.lstrip(" \t\n\r"))
    except (UnicodeDecodeError, ValueError):
        return None
    if type(obj) is not dict:
        return None
    for field, typ in (("tweet_id", int), ("author_id", str), ("text", str), ("created_at", str)):
        if obj.get(field) is None or type(obj[field]) is not typ:
            return None
    if not -(2 ** 63) <= obj["tweet_id"] < 2 ** 63:
        return None
    return obj["tweet_id"], obj["author_id"], obj["text"], obj["created_at"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    sf = data_dir(request.param)
    rows = duckdb.sql(f'select "partition", "offset", "timestamp", value from \'{sf}/topic_messages.parquet\'').fetchall()
    valid = [(p, o, ts, _ticket(v)) for p, o, ts, v in rows if _ticket(v) is not None]
    latest, first = {}, {}
    for p, o, ts, t in valid:
        if t[0] not in latest or (ts, p, o) > latest[t[0]][0]:
            latest[t[0]] = ((ts, p, o), t)
        if t not in first or (ts, p, o) < first[t]:
            first[t] = (ts, p, o)
    silver = duckdb.sql(f"select tweet_id, author_id, text, created_at from '{sf}/silver_tickets.parquet'").fetchall()
    merged = [r for r in silver if r[0] is None or r[0] not in latest] + [t for _, t in latest.values()]
    return sf, valid, latest, first, merged


def _same(spark, name, sf, expected):
    got = sorted(tuple(r) for r in query(name)(spark, sf).collect())
    assert got == sorted(expected)


def test_merged_silver_and_gold(spark, case):
    sf, *_, merged = case
    _same(spark, "merge_latest_into_silver", sf, merged)
    _same(spark, "refresh_medallion_zones", sf, list(Counter(r[1] for r in merged).items()))
