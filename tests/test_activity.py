"""Versions, replies, threads and batch merges against plain Python, on whole tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import groupby
from statistics import median

import duckdb
import pytest

from registry import query
from rowcompare import data_dir
from supportlake.sources.csv_files import read_csv

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def _rows(scale: str, table: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"select {columns} from '{data_dir(scale)}/{table}.parquet'").fetchall()


def _result(spark, name: str, scale: str) -> list[tuple]:
    return sorted((tuple(r) for r in query(name)(spark, data_dir(scale)).collect()), key=repr)


def _id(raw: str | None) -> int | None:
    found = re.fullmatch(r"(-?[0-9]+)(\.0*)?", (raw or "").strip())
    return int(found[1]) if found and -(2**63) <= int(found[1]) < 2**63 else None


@SCALES
def test_reply_threads(spark, scale):
    rows = [(_id(i), to) for i, to in _rows(scale, "tweet_export", "tweet_id, in_response_to_tweet_id")]
    links = defaultdict(set)
    for a, b in rows:
        if a is not None and b is not None:
            links[a].add(b)
            links[b].add(a)
    exported = {a for a, _ in rows if a is not None}
    expected, seen = [], set()
    for start in exported - seen:
        if start in seen:
            continue
        todo, thread = [start], {start}
        while todo:
            for other in links[todo.pop()] - thread:
                thread.add(other)
                todo.append(other)
        seen |= thread
        tickets = thread & exported
        expected += [(t, min(tickets), len(tickets)) for t in tickets]
    assert _result(spark, "rebuild_reply_threads", scale) == sorted(expected, key=repr)


def _time(value: str | None) -> int | None:
    if re.fullmatch(r"[A-Za-z]{3} [A-Za-z]{3} \d\d \d\d:\d\d:\d\d \+0000 \d{4}", value or ""):
        value, form = value[4:], "%b %d %H:%M:%S %z %Y"
    elif re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", value or ""):
        form = "%Y-%m-%dT%H:%M:%S%z"
    else:
        return None
    return int(datetime.strptime(value, form).astimezone(UTC).timestamp())


@SCALES
def test_response_times(spark, scale):
    rows = _rows(scale, "tweet_export", "tweet_id, author_id, inbound, created_at, in_response_to_tweet_id")
    asked, first = {}, {}
    for raw, _, inbound, created, _ in rows:
        if inbound and _id(raw) is not None and _time(created) is not None:
            asked[_id(raw)] = min(asked.get(_id(raw), 2**62), _time(created))
    for _, author, inbound, created, to in rows:
        at = _time(created)
        if inbound is False and author is not None and at is not None and to in asked and at >= asked[to]:
            first[to] = min(first.get(to, (2**62, "")), (at, author))
    seconds = defaultdict(list)
    for ticket, (at, author) in first.items():
        seconds[author].append(at - asked[ticket])
    expected = [(a, len(s), float(median(s)), max(s)) for a, s in seconds.items()]
    assert expected and _result(spark, "brand_response_times", scale) == sorted(expected, key=repr)


@SCALES
def test_ticket_versions(spark, scale):
    from supportlake.operators.contract import check_messages

    valid = check_messages(spark.read.parquet(f"{data_dir(scale)}/topic_messages.parquet")).where("valid")
    columns = ("tweet_id", "timestamp", "partition", "offset", "author_id", "text", "created_at")
    expected = []
    for ticket, rows in groupby(sorted(tuple(r) for r in valid.select(*columns).collect()), lambda r: r[0]):
        runs = [list(run) for _, run in groupby(rows, lambda r: r[4:])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        expected += [(ticket, n, *run[0][4:], run[0][1], end, len(run)) for n, (run, end) in enumerate(zip(runs, ends, strict=True), 1)]
    assert _result(spark, "ticket_version_history", scale) == sorted(expected, key=repr)


@SCALES
def test_counts_over_batches(spark, scale):
    fields = "tweet_id, author_id"
    silver = _rows(scale, "silver_tickets", fields)
    before, added, removed = Counter(a for _, a in silver), Counter(), Counter()
    batches = _rows(scale, "ticket_batches", f"batch_no, arrival_id, {fields}")
    for _, batch in groupby(sorted(batches, key=lambda r: r[:2]), lambda r: r[0]):
        latest = {ticket: author for _, _, ticket, author in batch}
        added.update(latest.values())
        removed.update(a for t, a in silver if t in latest)
        silver = [r for r in silver if r[0] not in latest] + list(latest.items())
    now = Counter(a for _, a in silver)
    expected = [(a, before[a], added[a], removed[a], now[a]) for a in before.keys() | added.keys()]
    assert _result(spark, "incremental_author_counts", scale) == sorted(expected, key=repr)


def test_reordered_csv_columns_are_an_error(spark, scratch):
    spark.createDataFrame([("bob", "7")], "author_id string, tweet_id string").write.option("header", True).csv(f"{scratch}/t")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, f"{scratch}/t", spark.createDataFrame([], "tweet_id string, author_id string").schema).collect()


@SCALES
def test_every_point_lies_in_one_list(spark, scale):
    found = [r.point_id for r in query("build_vector_index")(spark, data_dir(scale)).collect()]
    assert sorted(found) == sorted(i for i, in _rows(scale, "chunk_points", "point_id"))
