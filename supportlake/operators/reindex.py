"""Re-chunking tickets whose text no longer matches their stored chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlake.operators.chunking import chunk_tickets
from supportlake.operators.models import embed
from supportlake.operators.numbering import number_rows


def _positions(points: DataFrame) -> DataFrame:
    """Stored chunks with their 0-based position in chunk_no order, per ticket.

    When a ticket's chunk numbers are exactly 0..n-1 the position is the
    chunk number, found with aggregates only. Tickets numbered otherwise
    (gaps or repeats) are ranked by a window over just those tickets.
    """
    old = points.where(F.col("tweet_id").isNotNull()).select("tweet_id", "chunk_no", "text")
    stats = old.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("chunk_no").alias("_d"),
        F.min("chunk_no").alias("_lo"),
        F.max("chunk_no").alias("_hi"),
    )
    regular = (F.col("_n") == F.col("_d")) & (F.col("_lo") == 0) & (F.col("_hi") == F.col("_n") - 1)
    tagged = old.join(stats.select("tweet_id", regular.alias("_regular")), "tweet_id")
    plain = tagged.where("_regular").select("tweet_id", F.col("chunk_no").alias("_pos"), "text")
    w = Window.partitionBy("tweet_id").orderBy(F.col("chunk_no").asc_nulls_first(), F.col("text"))
    ranked = tagged.where(~F.col("_regular")).select(
        "tweet_id", (F.row_number().over(w) - 1).cast("int").alias("_pos"), "text")
    return plain.unionByName(ranked), stats


def reindex_changed(silver: DataFrame, points: DataFrame, encoder=None, dim: int | None = None):
    """What a refresh does to the rows of the collection, and the refreshed collection.

    A ticket's current text is its smallest silver text. It is changed when
    its chunk list differs from its stored chunk texts in chunk_no order, or
    when it has no stored points. Its old points are removed and its new
    chunks added (point_id null, status 'new'); every other point is kept.
    In the refreshed collection new points have ids above all old ones.
    Only the new chunks are embedded. Lists are compared position by position
    with a join and aggregates, never gathered into one row.
    """
    current = silver.where(F.col("tweet_id").isNotNull()).groupBy("tweet_id").agg(F.min("text").alias("text"))
    fresh = chunk_tickets(current)
    old_pos, stats = _positions(points)
    new_pos = fresh.select("tweet_id", F.col("chunk_no").alias("_pos"), F.col("text").alias("_new"))
    mismatched = (
        new_pos.withColumn("_has_new", F.lit(True))
        .join(
            old_pos.withColumnRenamed("text", "_old").withColumn("_has_old", F.lit(True)),
            ["tweet_id", "_pos"], "full_outer",
        )
        .where(F.col("_has_new").isNull() | F.col("_has_old").isNull() | ~F.col("_new").eqNullSafe(F.col("_old")))
        .select("tweet_id")
        .distinct()
    )
    changed = (
        current.select("tweet_id")
        .join(stats.select("tweet_id", "_n"), "tweet_id", "left")
        .join(mismatched.withColumn("_diff", F.lit(True)), "tweet_id", "left")
        .where(F.col("_n").isNull() | F.col("_diff").isNotNull())
        .select("tweet_id")
    )
    remaining = points.join(changed, "tweet_id", "left_anti")
    kept = remaining.select(
        "tweet_id", "chunk_no", "text", "point_id", F.lit("kept").alias("status"))
    added = fresh.join(changed, "tweet_id", "left_semi").select(
        "tweet_id", "chunk_no", "text", F.lit(None).cast("long").alias("point_id"), F.lit("new").alias("status"))
    if dim is None:
        first = points.select(F.size("vector")).first()
        dim = first[0] if first else 64
    highest = points.agg(F.max("point_id")).first()[0]
    numbered = number_rows(added.select("tweet_id", "chunk_no", "text"), ["tweet_id", "chunk_no"], "point_id",
                           start=0 if highest is None else highest + 1)
    new_points = embed(numbered, "text", "vector", encoder, dim)
    return kept.unionByName(added), remaining.unionByName(new_points, allowMissingColumns=True)
