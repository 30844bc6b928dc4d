"""Suggest answers to new questions from the replies that similar tickets got."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.operators.contract import cast_ticket_id
from supportlake.operators.lexical import LexicalIndex
from supportlake.operators.numbering import number_rows
from supportlake.workspace import fresh_dir, saved


def answered_tickets(export: DataFrame) -> DataFrame:
    """Each distinct text of a customer's ticket that got a reply, numbered by ``point_id`` in the order of id and text."""
    tickets = export.where("inbound AND text IS NOT NULL").select(cast_ticket_id(F.col("tweet_id")).alias("tweet_id"), "text")
    answered = _replies(export).select("tweet_id").distinct()
    return number_rows(tickets.distinct().join(answered, "tweet_id", "left_semi"), ["tweet_id", "text"], "point_id")


def _replies(export: DataFrame) -> DataFrame:
    return export.where("NOT inbound AND text IS NOT NULL AND in_response_to_tweet_id IS NOT NULL").select(
        F.col("in_response_to_tweet_id").alias("tweet_id"), F.col("text").alias("reply"))


def suggest_replies(questions: DataFrame, export: DataFrame, k: int = 10) -> DataFrame:
    """For each question the ``k`` answered tickets that match it best by BM25, with the replies they got.

    Only tickets that share a word with the question count. Equal scores go by id, then text. Replies are only gathered
    for the tickets found.
    """
    tickets = saved(answered_tickets(export), "answered-tickets")
    index = LexicalIndex.build_to(tickets.select("point_id", "text"), fresh_dir(export.sparkSession, "answered-index"))
    hits = saved(index.best_matches(questions, k).join(tickets, "point_id"), "similar-tickets")
    found = _replies(export).join(hits.select("tweet_id").distinct(), "tweet_id", "left_semi")
    replies = found.groupBy("tweet_id").agg(F.array_sort(F.collect_set("reply")).alias("replies"))
    return hits.join(replies, "tweet_id").select("query_id", "rank", "tweet_id", "score", "text", "replies")
