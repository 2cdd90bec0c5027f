"""Connected components of large sparse graphs with DataFrames.

Groups that link many nodes (every release of a song, every artist on a
record) become star edges to the group's smallest node, never all pairs,
so the edge count is linear in the rows.  Components are then found by
alternating large-star and small-star steps, which hang every node on an
ever smaller neighbour: the number of rounds grows with the logarithm of
the graph's size, also for long chains, and no step holds more edges than
it was given.  Each round's edges are checkpointed to the shared
checkpoint folder, cutting the lineage so a lost executor recomputes one
round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.sources import lake


def star_edges(members: DataFrame, group: list[str], node: str) -> DataFrame:
    """Edges from every node of a group to the group's smallest node.

    *members* holds one row per (group, node) occurrence; NULL nodes are
    ignored and repeats removed before the join.  The group minimum is a
    map-side combined aggregation.
    """
    m = members.where(F.col(node).isNotNull()).select(*group, F.col(node).alias("node")).distinct()
    centres = m.groupBy(*group).agg(F.min("node").alias("centre"))
    return (m.join(centres, group).where(F.col("node") != F.col("centre"))
            .select(F.col("node").alias("src"), F.col("centre").alias("dst")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour (or itself)."""
    both = links.select(F.col("node").alias("hub"), F.col("parent").alias("other")).unionByName(
        links.select(F.col("parent").alias("hub"), F.col("node").alias("other")))
    lowest = both.groupBy("hub").agg(F.min("other").alias("lowest"))
    # Rows (node, parent) are exactly the pairs of a hub and a larger neighbour.
    return (links.select(F.col("parent").alias("hub"), "node").join(lowest, "hub")
            .select("node", F.least("hub", "lowest").alias("parent")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("parent").alias("lowest"))
    moved = (links.join(lowest, "node").where(F.col("parent") != F.col("lowest"))
             .select(F.col("parent").alias("node"), F.col("lowest").alias("parent")))
    return moved.unionByName(lowest.select("node", F.col("lowest").alias("parent"))).distinct()


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component = smallest node of its component.

    *nodes* has a ``node`` column; *edges* ``src`` and ``dst`` columns of
    the same type.  Nodes without edges are their own component; every edge end must
    be a node.
    """
    lake.shared_dir(nodes.sparkSession)
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("parent"))
             .distinct().checkpoint())
    before, now = None, _signature(links)
    while now != before and now[0]:
        links = _small_star(_large_star(links)).checkpoint()
        before, now = now, _signature(links)
    return (nodes.select("node").distinct().join(links, "node", "left")
            .select("node", F.coalesce("parent", "node").alias("component")))


def with_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes in each node's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
