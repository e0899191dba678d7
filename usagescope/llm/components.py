"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagescope.sources.storage import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """Each node of `edges` (a, b) with the smallest node that it can reach: columns node, root.

    Every round ties the neighbours of a node to the smallest among them, first the larger ones, then the
    smaller ones, so that chains shorten by a factor and no node ever gathers its neighbours in memory. The
    edges of a round are written to the session's checkpoint folder, which keeps the plan short and survives
    lost executors.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        tied = large.join(lowest, "a")
        small = tied.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        # Stars have settled when a round returns the edges that it was given.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
