"""Queries on what happened to tickets over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlake.operators import activity
from supportlake.operators.contract import check_messages
from supportlake.workspace import fresh_dir, read_table, saved


def ticket_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each ticket with the time it was valid, written as a table."""
    valid = check_messages(read_table(spark, sf_dir, "topic_messages")).where("valid")
    return saved(activity.ticket_versions(valid), "ticket-versions")


def brand_response_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How fast each support account answers."""
    return activity.response_times(read_table(spark, sf_dir, "tweet_export"))


def rebuild_reply_threads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The conversation that each exported ticket belongs to."""
    return activity.reply_threads(read_table(spark, sf_dir, "tweet_export"))


def incremental_author_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold author counts kept current over the merges of later batches."""
    silver, batches = read_table(spark, sf_dir, "silver_tickets"), read_table(spark, sf_dir, "ticket_batches")
    return activity.merge_batches(silver, batches, fresh_dir(spark, "merged-batches"))
