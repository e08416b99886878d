"""Connected components of an edge list, as iterated DataFrame joins.

The edges are rewired by alternating two steps until nothing changes. The large-star step
links every larger neighbour of a node to the smallest node next to it; the small-star step
links a node and its smaller neighbours to the smallest of them. Both keep the components
and shorten every path, also along a chain whose ids are in the worst order, so the rounds
grow with the logarithm of the longest chain. What remains is one star per component,
centred on its smallest node.

Groups of linked rows are turned into star edges (each member to the group's smallest id),
never into all pairs. Hub nodes are hot keys; their joins go through ``split_join`` so no
single task receives them. Lineage is cut each round with ``checkpoint()`` into the
session's checkpoint folder, so a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.skew import hot_keys, split_join
from starforge.session import checkpoint_root

# A node with fewer edges than this is no burden for one task, so its join isn't salted.
HUB_EDGES = 100_000


def star_edges(df: DataFrame, node: str, group: str) -> DataFrame:
    """Link every node of a group to the group's smallest node (NULL groups link nothing)."""
    g = df.where(F.col(group).isNotNull()).select(node, group)
    hub = g.groupBy(group).agg(F.min(node).alias("_hub"))
    return split_join(g, hub, group).select(F.col(node).alias("src"), F.col("_hub").alias("dst")).where(
        F.col("src") != F.col("dst")
    )


def _smallest_neighbour(edges: DataFrame, hubs: list) -> DataFrame:
    """``edges`` (node, other) with ``low``, the smallest ``other`` of each node."""
    low = edges.groupBy("node").agg(F.min("other").alias("low"))
    return split_join(edges, low, "node", hot=hubs)


def _round(edges: DataFrame, rows: int) -> DataFrame:
    """One large-star and one small-star step over ``rows`` distinct edges (node > other)."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    hubs = hot_keys(both, "node") if rows >= HUB_EDGES else []
    large = _smallest_neighbour(both, hubs).where(F.col("other") > F.col("node")).select(
        F.col("other").alias("node"), F.least("node", "low").alias("other")
    ).distinct().persist()
    hubs = hot_keys(large, "node") if rows >= HUB_EDGES else []
    small = _smallest_neighbour(large, hubs).select(
        F.explode(
            F.array(
                F.struct(F.col("node"), F.col("low").alias("other")),
                F.struct(F.col("other").alias("node"), F.col("low").alias("other")),
            )
        ).alias("edge")
    ).select("edge.*").where(F.col("node") != F.col("other")).distinct().checkpoint()
    large.unpersist()
    return small


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and two order-free sums of row hashes: equal for equal edge sets."""
    sums = [F.sum(F.xxhash64(F.lit(seed), "node", "other").cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(edges.agg(F.count(F.lit(1)), *sums).first())


def component_stars(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge and isn't its component's smallest.

    ``edges`` has ``src`` and ``dst`` (undirected); NULL ends and loops link nothing.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other")
    ).distinct().checkpoint()
    before, now = None, _fingerprint(current)
    while now != before:
        current = _round(current, now[0])
        before, now = now, _fingerprint(current)
    return current.select("node", F.col("other").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component = the smallest node id of the node's component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` (undirected).
    """
    return nodes.select("node").distinct().join(component_stars(edges), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
