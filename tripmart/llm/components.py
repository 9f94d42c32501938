"""Connected components of a graph given as a table of links.

Every round lets each node point its larger neighbours, then its smaller
ones, at the smallest node it sees.  Both steps keep components unchanged and
flatten them into stars; the rounds end when no link changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import stored


def _toward_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
    """Links from each node's larger (or not larger) neighbours to its smallest neighbour."""
    if larger:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = both.join(low, "a")
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        out = out.union(low.select("a", F.col("low").alias("b")))
    return out.where("a != b").distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with a link; a component is named by its smallest node.

    Links to a node itself and links with a null end are left out.
    """
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    pairs = stored(pairs, "links")
    mark = None
    while True:
        pairs = stored(_toward_smallest(_toward_smallest(pairs, True), False), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if tuple(now) == mark:
            break
        mark = tuple(now)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
