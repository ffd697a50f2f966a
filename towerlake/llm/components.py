"""Connected components of an edge list, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    when,
)

from towerlake.llm.frames import broadcast_if_small, materialise


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. That smallest node gets no row itself.

    ``edge_list`` has two columns of the same orderable type. Alternating large-star and small-star steps (Kiveris
    et al., 2014) converges in a polylogarithmic number of iterations and never increases the edge count. A node's
    neighbours are only ever aggregated to their minimum, so high-degree nodes do not cause oversized tasks.
    """
    pairs = edge_list.toDF("one", "other").filter(col("one") != col("other"))
    edges = pairs.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("component")
    )
    edges = materialise(edges.distinct())
    while (non_star_nodes := materialise(_find_non_star_nodes(edges))).count():
        edges = materialise(_small_star(_large_star(edges, non_star_nodes)))
    return edges


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def find_unresolved_members(members: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return the members of buckets that still span multiple components.

    ``members`` has the columns ``bucket`` and ``component``. The result adds ``bucket_size``, ``stray`` (whether the
    member is outside the bucket's largest component) and ``strays`` (the bucket's count of such members). Only edges
    that involve such a member can still change the components. Counts are weighted by ``weight``.
    """
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum(lit(weight)).alias("count")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("bucket_size"),
        (F.sum("count") - F.max("count")).alias("strays"),
        max_by("component", "count").alias("largest"),
    )
    unresolved = bucket_stats.filter(col("strays") > 0)
    outside_largest = col("component") != col("largest")
    return (
        members.join(broadcast_if_small(materialise(unresolved)), "bucket")
        .withColumn("stray", outside_largest)
        .drop("largest")
    )


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have a smaller neighbour and more than one edge, with their ``lowest`` neighbour.

    An empty result means that every component is a star.
    """
    by_node = edges.union(edges.select("component", lit(None))).groupBy("node")
    return by_node.agg(
        when(count("*") > 1, F.min("component")).alias("lowest")
    ).dropna()


def _large_star(edges: DataFrame, non_star_nodes: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined = edges.join(non_star_nodes.toDF("component", "lowest"), "component", "left")
    return joined.select("node", coalesce("lowest", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    source_node = when(col("component") == col("lowest"), col("node")).otherwise(
        col("component")
    )
    joined = edges.join(
        edges.groupBy("node").agg(F.min("component").alias("lowest")), "node"
    )
    return joined.select(
        source_node.alias("node"), col("lowest").alias("component")
    ).distinct()
