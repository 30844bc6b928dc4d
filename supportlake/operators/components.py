"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.workspace import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``group``; ``links`` has ``a`` and ``b``.

    In each round a node takes the smallest label among its neighbours and then that label's own label, so labels
    travel twice as far as in the round before. Each round is written to the shared folder.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        offered = (
            both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("offer"))
        )
        lowered = labels.join(offered, F.col("node") == F.col("a")).select(
            "node", "label", F.least("label", "offer").alias("lower")
        )
        further = labels.select(F.col("node").alias("_node"), F.col("label").alias("_label"))
        jumped = saved(
            lowered.join(further, F.col("lower") == F.col("_node")).select(
                "node", F.least("lower", "_label").alias("label"), (F.least("lower", "_label") < F.col("label")).alias("moved")
            ),
            "labels",
        )
        labels = jumped.select("node", "label")
        if jumped.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "group")
