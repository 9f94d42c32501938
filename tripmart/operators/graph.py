"""Graph jobs over zones: PageRank of the trip flow and touching-zone components.

Both iterate DataFrame joins and aggregations over an edge table whose size
is bounded by the zone graph (at most the square of the zone count for the
flow graph, the zone vertices for adjacency), never by the trips.  Each
iteration's small result is checkpointed so the plan does not grow with the
number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.storage import materialize


def flow(silver: DataFrame) -> DataFrame:
    """Trips per pickup and drop-off zone, missing ids included; stored, as nodes and edges both read it."""
    return materialize(silver.groupBy("pickup_location_id", "dropoff_location_id").agg(F.count(F.lit(1)).alias("trips")))


def flow_edges(flow: DataFrame) -> DataFrame:
    """(src, dst, w): trips per pickup and drop-off zone pair, both ids present."""
    return (flow.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
            .select(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"),
                    F.col("trips").cast("double").alias("w")))


def flow_nodes(flow: DataFrame) -> DataFrame:
    """Zone ids appearing as a pickup or a drop-off."""
    pu = flow.select(F.col("pickup_location_id").alias("node"))
    do = flow.select(F.col("dropoff_location_id").alias("node"))
    return pu.union(do).where(F.col("node").isNotNull()).distinct()


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 300, check_every: int = 5,
             checkpoint_every: int = 10) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    rank(v) = (1 - d)/N + d * (sum_u rank(u) w(u,v)/out(u) + D/N), D the rank
    held by nodes without out-edges.  Iterates until the L1 change between
    checks is below ``tol``.
    """
    nodes = materialize(nodes.select("node"))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("location_id"), F.lit(0.0).alias("rank"))
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    # One row per node with its out-links and transition shares; empty for dangling nodes.
    adj = (edges.join(out, "src")
           .groupBy(F.col("src").alias("node"))
           .agg(F.collect_list(F.struct(F.col("dst"), (F.col("w") / F.col("out")).alias("p"))).alias("links")))
    empty = F.array().cast("array<struct<dst:int,p:double>>")
    adj = materialize(nodes.join(adj, "node", "left").withColumn("links", F.coalesce("links", empty)))
    ranks = materialize(nodes.withColumn("rank", F.lit(1.0 / n)))
    whole = Window.partitionBy(F.lit(0))  # over the N node rows only
    cached = []
    for i in range(1, max_iter + 1):
        # The previous ranks are read once per step, so chained steps grow the plan linearly.
        per_node = (ranks.join(adj, "node")
                    .withColumn("dangling", F.sum(F.when(F.size("links") == 0, F.col("rank"))
                                                  .otherwise(0.0)).over(whole)))
        msgs = per_node.select("dangling", F.inline(F.array_union(
            F.array(F.struct(F.col("node").alias("target"), F.lit(0.0).alias("c"),
                             F.col("rank").alias("own"))),
            F.transform("links", lambda e: F.struct(e["dst"].alias("target"),
                                                    (e["p"] * F.col("rank")).alias("c"),
                                                    F.lit(None).cast("double").alias("own"))))))
        step = (msgs.groupBy(F.col("target").alias("node"))
                .agg(F.sum("c").alias("c"), F.max("own").alias("rank"), F.max("dangling").alias("dangling"))
                .select("node", "rank",
                        ((1 - damping) / n + damping * (F.col("c") + F.col("dangling") / n)).alias("new")))
        # Cache each step; cut the lineage with a checkpoint every few steps.
        step = materialize(step) if i % checkpoint_every == 0 else step.cache()
        cached.append(step)
        ranks = step.select("node", F.col("new").alias("rank"))
        if i % check_every == 0:
            change = step.agg(F.sum(F.abs(F.col("new") - F.col("rank")))).first()[0]
            for old in cached[:-1]:
                old.unpersist()
            cached = cached[-1:]
            if change < tol:
                break
    else:
        raise RuntimeError(f"ranks did not settle within {max_iter} steps")
    return ranks.select(F.col("node").alias("location_id"), "rank")


def shared_vertex_edges(vertices: DataFrame) -> DataFrame:
    """(node, root) links from (node, x, y) rows: each node sharing a vertex with
    others links to the lowest node at that vertex (a star, never all pairs)."""
    at = vertices.select("node", "x", "y").distinct()
    lowest = at.groupBy("x", "y").agg(F.min("node").alias("root"))
    return at.join(lowest, ["x", "y"]).where(F.col("node") != F.col("root")).select("node", "root").distinct()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component): the lowest node of each connected component.

    Min-label propagation over undirected links until no label changes.
    """
    und = materialize(links.select(F.col("node").alias("a"), F.col("root").alias("b"))
                      .union(links.select(F.col("root").alias("a"), F.col("node").alias("b"))).distinct())
    labels = materialize(nodes.select("node", F.col("node").alias("label")))
    while True:
        incoming = (und.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b")
                    .groupBy(F.col("a").alias("node")).agg(F.min("nl").alias("nl")))
        step = materialize(labels.join(incoming, "node", "left")
                           .select("node", "label", F.least("label", F.coalesce("nl", "label")).alias("new")))
        changed = step.where(F.col("new") < F.col("label")).count()
        labels = step.select("node", F.col("new").alias("label"))
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
