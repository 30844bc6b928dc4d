"""Joins that hold when a few keys have a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_KEYS = 1000


def join_by_key(rows: DataFrame, table: DataFrame, key: str, held: str) -> DataFrame:
    """Join each row to the one row of ``table`` that has its ``key``; null keys match.

    The column ``held`` of ``table`` tells how many rows have each key. At most ``HEAVY_KEYS`` keys can have more than
    that part of all rows, so their rows are joined by broadcast and never meet in one task. The others are joined by key.
    """
    total = table.agg(F.sum(held)).first()[0] or 0
    table = table.withColumnRenamed(key, "_key")
    same_key = F.col(key).eqNullSafe(F.col("_key"))
    heavy = table.where(F.col(held) > total / HEAVY_KEYS)
    light = table.where(F.col(held) <= total / HEAVY_KEYS)
    by_broadcast = rows.join(F.broadcast(heavy), same_key)
    by_shuffle = rows.join(F.broadcast(heavy.select("_key")), same_key, "left_anti").join(light, same_key)
    return by_broadcast.unionByName(by_shuffle).drop("_key")
