"""Dense 0-based row numbers in a total order, without a global window.

A window with no partition key moves every row into one task. Instead the
rows are range-partitioned by the order (Spark samples the full composite key,
so one hot value of the first column still spreads over many partitions),
each row gets its position inside its partition, and a small table of
per-partition offsets (one row per partition) turns positions into global
numbers. The sorted rows are checkpointed first so that both passes see the
same partitions even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlake.workspace import checkpoint_root

TOTALS_BLOCK = 10_000  # rows whose weights are summed in one window
_PART_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order_cols: list, id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` numbering the rows start, start+1, ... in ``order_cols`` order."""
    checkpoint_root(df.sparkSession)
    # the range partitioner samples its input before sorting it; cache the
    # input so both passes read it once
    cached = df.persist()
    mono = cached.orderBy(*order_cols).withColumn("_mono", F.monotonically_increasing_id())
    mono = mono.checkpoint(eager=True)
    cached.unpersist()
    part = F.shiftright("_mono", _PART_BITS)
    sizes = mono.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a bounded table, safe to order in one task and broadcast
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_mono").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    return (
        mono.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + local + F.lit(start)).cast("long"))
        .drop("_part", "_offset", "_mono")
    )


def totals_before(df: DataFrame, order_cols: list, weight: str, total_col: str) -> DataFrame:
    """Add ``total_col``: the sum of ``weight`` over all rows that come before in ``order_cols`` order."""
    placed = number_rows(df, order_cols, "_row")
    block = F.floor(F.col("_row") / TOTALS_BLOCK)
    sums = placed.groupBy(block.alias("_block")).agg(F.sum(weight).alias("_sum"))
    # sums of sums: one row for each block, then for each block of blocks
    outer = F.floor(F.col("_block") / TOTALS_BLOCK).alias("_outer")
    tops = sums.groupBy(outer).agg(F.sum("_sum").alias("_top"))
    tops = tops.select("_outer", (F.sum("_top").over(Window.orderBy("_outer")) - F.col("_top")).alias("_above"))
    within = Window.partitionBy("_outer").orderBy("_block")
    offsets = (
        sums.select("*", outer).join(tops, "_outer")
        .select("_block", (F.col("_above") + F.sum("_sum").over(within) - F.col("_sum")).alias("_offset"))
    )
    inside = Window.partitionBy("_block").orderBy("_row")
    return (
        placed.withColumn("_block", block).join(offsets, "_block")
        .withColumn(total_col, F.col("_offset") + F.sum(weight).over(inside) - F.col(weight))
        .drop("_row", "_block", "_offset")
    )
