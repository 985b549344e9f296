"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfall.llm.runtime import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node with a link; ``links`` has the bigint columns a and b.

    A component is named by its smallest node. Each round hands every node on to its
    smallest neighbour's smallest neighbour and contracts the graph, so chains shrink by a
    factor. Hubs are safe: their links are aggregated, never gathered.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        near = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("to")), "neighbours")
        far = stored(near.join(near.select(F.col("node").alias("to"), F.col("to").alias("next")), "to").select("node", F.col("next").alias("component")), "neighbours")
        if labels is None:
            labels = far
        else:
            moved = far.select(F.col("node").alias("component"), F.col("component").alias("moved"))
            labels = stored(labels.join(moved, "component", "left").select("node", F.coalesce("moved", "component").alias("component")), "components")
        a, b = far.select(F.col("node").alias("a"), F.col("component").alias("c")), far.select(F.col("node").alias("b"), F.col("component").alias("d"))
        left = links.join(a, "a").join(b, "b").where("c <> d")
        links = stored(left.select(F.greatest("c", "d").alias("a"), F.least("c", "d").alias("b")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) if labels is None else labels
