"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for all linked nodes.

    ``links`` has the columns a and b. Each round attaches every node's larger neighbours, then
    its smaller ones, to the smallest node in sight, until all are attached to their root. Both
    steps aggregate before they join, so a node with very many links is no burden, and long
    chains shrink by more than half per round. A link of a node with itself yields that node.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while state != (state := _state(links)):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b >= a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionByName(links.where("a = b")).distinct()
        # Every node now points to smaller ones; attach those, and itself, to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        links = materialize(small)
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
