"""Triangle counts, clustering coefficients and friend recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    try_divide,
    when,
)

from starmart.functions.numbers import count_or_zero
from starmart.graph.network import FriendGraph, to_bidirectional
from starmart.operators.joins import count_by, lookup_join
from starmart.operators.overlap import find_top_overlaps
from starmart.quality.consistency import classify_edge_reciprocity
from starmart.scratch import materialize


def count_triangles(graph: FriendGraph) -> DataFrame:
    """Compute each user's ``degree``, exact ``triangle_count`` and ``clustering`` coefficient.

    Each edge is oriented towards its higher-degree endpoint. This bounds the out-degree by the square root of
    twice the edge count, and each triangle is found exactly once by intersecting two adjacency lists.
    """
    edges = materialize(graph.links)
    degrees = materialize(count_by(to_bidirectional(edges), "node", "degree"))
    edges_with_degrees = lookup_join(
        lookup_join(edges, degrees, "node"),
        degrees.toDF("neighbour", "neighbour_degree"),
        "neighbour",
    )
    node = col("node")
    neighbour = col("neighbour")
    is_forward = col("degree") <= col("neighbour_degree")
    adjacency = materialize(
        edges_with_degrees.groupBy(
            when(is_forward, node).otherwise(neighbour).alias("first")
        ).agg(collect_list(when(is_forward, neighbour).otherwise(node)).alias("onward"))
    )

    paths = lookup_join(
        adjacency.withColumn("second", explode("onward")),
        adjacency.toDF("second", "further"),
        "second",
    )
    triangles = paths.withColumn("third", explode(array_intersect("onward", "further")))
    triangle_nodes = triangles.select(
        explode(array("first", "second", "third")).alias("node")
    )

    user_stats = graph.users.join(degrees, "node", "left").join(
        count_by(triangle_nodes, "node", "triangles"), "node", "left"
    )
    degree = count_or_zero("degree")
    triangle_count = count_or_zero("triangles")
    clustering = coalesce(
        try_divide(2 * triangle_count, degree * (degree - 1.0)), lit(0.0)
    )
    return user_stats.select(
        "user_id",
        degree.alias("degree"),
        triangle_count.alias("triangle_count"),
        clustering.alias("clustering"),
    )


def suggest_friends(edges: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's top ``k`` friend candidates by common friend count, from the staged edges.

    Only mutual friendships count, and pairs with an existing edge in either direction are excluded.
    """
    pairs = materialize(classify_edge_reciprocity(edges).where(col("kind") != "self"))
    friendships = (
        pairs.where(col("kind") == "mutual")
        .select("user_a", "user_b")
        .toDF("node", "neighbour")
    )
    existing_pairs = pairs.select("user_a", "user_b").toDF("item", "other")
    top_candidates = find_top_overlaps(
        to_bidirectional(friendships).toDF("item", "group"),
        k,
        "shared",
        excluded=existing_pairs,
    )
    return top_candidates.select("item", "rank", "other", "shared").toDF(
        "user_id", "rank", "candidate_id", "common_friends"
    )
