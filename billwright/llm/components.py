"""Connected components of a graph held in a DataFrame.

Every round hangs each node's neighbours on the smallest node it knows, first for
larger and then for smaller neighbours, until each component is a star around its
smallest node. The number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.sources.scratch import written


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Join the larger (or the smaller) neighbours of each node, and it, to its least one."""
    both = edges if not larger else edges.union(edges.select("v", "u")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    joined = both.join(least, "u")
    if larger:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("least").alias("v")).union(
            least.select("u", "least"))
    return moved.where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node but the least of its component, which names it.

    Takes pairs of longs in two columns. Repeated pairs, both directions and loops are allowed.
    """
    a, b = edges.columns
    stars = written(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        seen = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
                         ).first()
        if seen == state:
            return stars.toDF("node", "component")
        state, stars = seen, written(_hang(_hang(stars, larger=True), larger=False))
