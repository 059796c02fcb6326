"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node in ``links`` (a, b) to the least node it can reach: node, root.

    Each round hangs a node's larger neighbours on its least neighbour, then does the
    same for its smaller ones.  Paths shorten by half or more, so long chains need few
    rounds.  No neighbour list is ever gathered; each round is written, so that lost
    executors cost one round at most.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(lowest, "a")
        edges = stored(smaller.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(lowest.select("a", F.col("least").alias("b"))).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
