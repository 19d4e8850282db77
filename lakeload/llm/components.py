"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.storage import saved


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add to each link the smallest neighbour of its node `a`, found by task before anything is shuffled."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of `links` (columns a, b; long) to the smallest node it reaches.

    Returns columns node, root for every node but the roots themselves. Each pass joins
    neighbours to the smallest one around them, from both sides (large star, then small
    star), so the number of passes grows with the logarithm of the longest path. No node's
    neighbours are gathered in a row, and nothing but two figures a pass reaches the driver.
    Null nodes and links of a node to itself are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    edges = saved(edges.distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = _with_smallest(both).withColumn("low", F.least("a", "low"))
        large = around.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        below = _with_smallest(large)
        small = below.select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        ).select("e.*")
        edges = saved(small.where("a != b").distinct(), "links")
        new = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = new
