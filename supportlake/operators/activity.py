"""What happened to tickets over time: versions, replies, threads and merges of later batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.operators.components import connected_components
from supportlake.operators.contract import cast_ticket_id
from supportlake.operators.tables import author_counts
from supportlake.schemas import TICKET_FIELDS
from supportlake.sources import zones
from supportlake.sources.segments import Segments
from supportlake.workspace import saved

CONTENT = ["author_id", "text", "created_at"]


def ticket_versions(messages: DataFrame) -> DataFrame:
    """One row per ticket version: its number from 1, content, time of validity and messages.

    A version is a run of messages with equal content, in broker order. ``messages`` holds
    valid tickets with their ``timestamp``, ``partition`` and ``offset``.
    """
    order = Window.partitionBy("tweet_id").orderBy("timestamp", "partition", "offset")
    content = F.struct(*CONTENT)
    starts = messages.withColumn("_starts", (~F.lag(content).over(order).eqNullSafe(content)).cast("int"))
    numbered = starts.withColumn("version_no", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy("tweet_id", F.col("version_no").cast("int").alias("version_no")).agg(
        *(F.first(c).alias(c) for c in CONTENT), F.min("timestamp").alias("valid_from"), F.count(F.lit(1)).alias("messages"))
    following = F.lead("valid_from").over(Window.partitionBy("tweet_id").orderBy("version_no"))
    return versions.select("tweet_id", "version_no", *CONTENT, "valid_from", following.alias("valid_to"), "messages")


def parse_time(value: Column) -> Column:
    """Seconds since 1970 of ``Thu Jan 01 00:01:55 +0000 2026`` or ``2026-01-01T00:01:55Z``, else null."""
    exported = r"^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4})$"
    iso = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z)$"
    return F.unix_seconds(F.coalesce(
        F.try_to_timestamp(F.regexp_extract(value, exported, 1), F.lit("MMM dd HH:mm:ss Z yyyy")),
        F.try_to_timestamp(F.regexp_extract(value, iso, 1), F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    ))


def response_times(export: DataFrame) -> DataFrame:
    """Per support account: tickets it answered first, median and longest seconds to that answer.

    Rows with an unreadable time are left out, and so are replies stamped before their ticket.
    """
    timed = export.withColumn("_at", parse_time(F.col("created_at"))).where("_at IS NOT NULL")
    tickets = (
        timed.where("inbound").select(cast_ticket_id(F.col("tweet_id")).alias("ticket"), "_at")
        .where("ticket IS NOT NULL").groupBy("ticket").agg(F.min("_at").alias("asked"))
    )
    replies = timed.where("NOT inbound AND author_id IS NOT NULL AND in_response_to_tweet_id IS NOT NULL").select(
        F.col("in_response_to_tweet_id").alias("ticket"), F.col("_at").alias("answered"), "author_id").distinct()
    first = (
        replies.join(tickets, "ticket").where("answered >= asked")
        .groupBy("ticket", "asked").agg(F.min(F.struct("answered", "author_id")).alias("first"))
        .select("first.author_id", (F.col("first.answered") - F.col("asked")).alias("seconds"))
    )
    return first.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.percentile("seconds", 0.5).alias("median_seconds"),
        F.max("seconds").alias("longest_seconds"))


def reply_threads(export: DataFrame) -> DataFrame:
    """The thread of every exported ticket, named by its smallest exported ticket, and that thread's size.

    Reply links join tickets at any depth and in either direction, also through tickets that were not exported.
    """
    rows = saved(export.select(cast_ticket_id(F.col("tweet_id")).alias("a"), F.col("in_response_to_tweet_id").alias("b"))
                 .where("a IS NOT NULL").distinct(), "reply-links")
    groups = connected_components(rows.where("b IS NOT NULL AND a <> b"))
    tickets = rows.select(F.col("a").alias("tweet_id")).distinct()
    placed = saved(tickets.join(groups, tickets["tweet_id"] == groups["node"], "left").select(
        "tweet_id", F.coalesce("group", "tweet_id").alias("group")), "ticket-groups")
    threads = placed.groupBy("group").agg(F.min("tweet_id").alias("thread_id"), F.count(F.lit(1)).alias("thread_size"))
    return placed.join(threads, "group").select("tweet_id", "thread_id", "thread_size")


def merge_batches(silver: DataFrame, batches: DataFrame, zone_dir: str) -> DataFrame:
    """Merge batches into silver in order, keeping gold current from what each merge adds and removes.

    Under ``zone_dir`` each batch appends its tickets to silver and writes a version of gold; silver is never counted
    or written again.
    Returns per author its rows ``before``, ``added``, ``removed`` and the final ``count``.
    """
    store = Segments(silver.sparkSession, f"{zone_dir}/silver")
    start = store.change()
    silver = start.write("tickets", silver.select(*TICKET_FIELDS))
    start.replace_all()
    gold = before = zones.write_version(author_counts(silver), f"{zone_dir}/gold", 0)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    history = before.select("author_id", F.col("count").alias("before"), zero.alias("added"), zero.alias("removed"))
    numbers = sorted(r[0] for r in batches.select("batch_no").distinct().collect())
    for version, number in enumerate(numbers, 1):
        change = store.change()
        latest = change.write(
            "tickets",
            batches.where(F.col("batch_no") == number).groupBy("tweet_id")
            .agg(F.max_by(F.struct(*CONTENT), "arrival_id").alias("_row"))
            .select("tweet_id", "_row.*").select(*TICKET_FIELDS))
        replaced = silver.join(latest.select("tweet_id"), "tweet_id", "left_semi")
        changes = saved(
            latest.select("author_id", one.alias("added"), zero.alias("removed"))
            .unionByName(replaced.select("author_id", zero.alias("added"), one.alias("removed")))
            .groupBy("author_id").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed")), "author-changes")
        history = history.unionByName(changes.withColumn("before", zero))
        counts = gold.unionByName(changes.select("author_id", (F.col("added") - F.col("removed")).alias("count")))
        counts = counts.groupBy("author_id").agg(F.sum("count").alias("count")).where("count > 0")
        gold = zones.write_version(counts, f"{zone_dir}/gold", version)
        change.replace(latest)
        silver = store.read("tickets")
    final = gold.select("author_id", *(zero.alias(c) for c in ("before", "added", "removed")), "count")
    columns = ("before", "added", "removed", "count")
    return history.withColumn("count", zero).unionByName(final).groupBy("author_id").agg(*(F.sum(c).alias(c) for c in columns))
