"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stage_table


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node``, ``root`` for every node with a link, ``root`` being the smallest node it can reach.

    Each round, every node takes the smallest label among its neighbours and
    then the label of its label, so labels travel twice as far each time.
    Labels are aggregated before they are shuffled, and every join reads
    written tables, so Spark can split the links of a node that has very many.
    """
    ends = links.select(F.col(a).alias("source"), F.col(b).alias("node")).filter("source != node")
    both = stage_table(
        ends.unionByName(ends.select(F.col("node").alias("source"), F.col("source").alias("node"))).distinct(), "links"
    )
    labels = stage_table(both.groupBy("node").agg(F.least(F.min("source"), F.col("node")).alias("root")), "labels")
    while True:
        heard = stage_table(
            both.join(labels.withColumnRenamed("node", "source"), "source").groupBy("node").agg(F.min("root").alias("heard")),
            "heard",
        )
        lower = stage_table(labels.join(heard, "node").select("node", F.least("root", "heard").alias("root"), F.col("root").alias("was")), "lower")
        next_root = lower.select(F.col("node").alias("root"), F.col("root").alias("next_root"))
        jumped = stage_table(lower.join(next_root, "root").select("node", F.col("next_root").alias("root"), "was"), "labels")
        labels = jumped.select("node", "root")
        if jumped.filter("root != was").isEmpty():
            return labels
