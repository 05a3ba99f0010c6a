"""Connected components of an edge list, by alternating large-star and small-star
rounds (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).

Every round is two aggregations and joins over edges.  A node with many neighbours never
gathers them in one task: its least neighbour is found by partial aggregation and sent to
the tasks that hold its edges.  The number of rounds grows with the logarithm of the
component size, not its diameter.  Each round's edges are checkpointed to the cluster's
checkpoint folder to cut lineage.  Nodes may be of any orderable type (structs included);
each node's component is the smallest node in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _with_least(edges: DataFrame, hub_degree: int) -> DataFrame:
    """Edges with ``_m``, the least neighbour of ``u``.

    A node with more than ``hub_degree`` edges would bring them all to one task of a join.
    There are few such nodes, as all edges together bound their number.  So their least
    neighbours go to every task, and their edges are dealt to the join by both ends."""
    least = edges.groupBy("u").agg(F.min("v").alias("_m"), F.count(F.lit(1)).alias("_d"))
    hubs = least.where(F.col("_d") > hub_degree).select("u", F.col("_m").alias("_hub"))
    marked = edges.join(F.broadcast(hubs), "u", "left").withColumn("_lane", F.when(F.col("_hub").isNull(), 0).otherwise(F.xxhash64("v")))
    found = marked.join(least.select("u", "_m", F.lit(0).cast("long").alias("_lane")), ["u", "_lane"], "left")
    return found.select("u", "v", F.least(F.coalesce("_hub", "_m"), F.col("u")).alias("_m"))


def _large_star(edges: DataFrame, hub_degree: int) -> DataFrame:
    # Repeated edges are harmless here: the small-star step aggregates and de-duplicates.
    return _with_least(_symmetric(edges), hub_degree).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("_m").alias("v"))


def _small_star(edges: DataFrame, hub_degree: int) -> DataFrame:
    joined = _with_least(_symmetric(edges).where(F.col("v") <= F.col("u")), hub_degree)
    out = joined.select(F.col("v").alias("u"), F.col("_m").alias("v")).unionByName(joined.select("u", F.col("_m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one edge to a smaller node and that node has
    none: each component is then a star around its smallest node."""
    degree = edges.groupBy("u").agg(F.count(F.lit(1)).alias("_d"))
    branching = degree.where(F.col("_d") > 1).select("u")
    # A centre is looked up once, not once for each of its edges.
    chained = edges.select(F.col("v").alias("u")).distinct().join(degree, "u", "left_semi")
    return branching.unionByName(chained).limit(1).count() == 0


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """``edges`` (u, v) undirected; returns (node, component) for every node of the
    edges and of ``nodes`` (a single ``node`` column, for isolated nodes).

    A checkpoint has a file for each partition, empty ones too.  A caller who knows that the
    edges are few gives the number of ``parts`` to keep them in."""

    def kept(frame: DataFrame) -> DataFrame:
        return (frame if parts is None else frame.repartition(parts)).checkpoint()

    # The work behind the edges runs once: nodes are listed from the checkpoint too.
    edges = kept(edges.select("u", "v").distinct())
    current = edges.where(F.col("u") != F.col("v"))
    # Rounds add no edges beyond one per node, so a few thousand nodes at most exceed this.
    hub_degree = 1 + edges.count() // 1000
    while not _is_star_forest(current):
        current = kept(_small_star(kept(_large_star(current, hub_degree)), hub_degree))
    # Every edge now points from a node to its component's smallest node.
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    everyone = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node")))
    if nodes is not None:
        everyone = everyone.unionByName(nodes.select("node"))
    everyone = everyone.distinct()
    out = everyone.join(labels, "node", "left")
    return out.withColumn("component", F.coalesce(F.col("component"), F.col("node")))
