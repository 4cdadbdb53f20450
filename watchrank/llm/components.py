"""Connected components of a graph of links, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchrank.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node, component.

    `links` has columns a and b, in any direction, repeated or not. Each round
    every node takes the smallest label among its neighbours, then the label of
    that label, so that long chains shrink by doubling steps. Each round is a
    written table, from which a lost executor's work is taken up again.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("least"))
        nearest = written(labels.join(seen, "node").select(
            "node", F.least("component", "least").alias("component"), (F.col("least") < F.col("component")).alias("moved")), "nearest")
        if nearest.where("moved").isEmpty():
            return labels
        onward = nearest.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = written(nearest.join(onward, "component").select("node", F.col("next").alias("component")), "labels")
