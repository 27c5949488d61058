"""Friend graph queries over the export in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from starmart.functions.numbers import listed_years
from starmart.graph.circles import suggest_friends, count_triangles
from starmart.graph.communities import find_communities
from starmart.graph.connectivity import connected_components, distance_to_nearest_target
from starmart.graph.influence import page_rank
from starmart.graph.network import FriendGraph
from starmart.plans.staging import explode_friend_edges
from starmart.sources.export import Export


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's connected component in the friend graph."""
    return connected_components(FriendGraph.of(Export(spark, data_dir).users))


def friend_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the directed friend graph, to within 1% relative error."""
    return page_rank(FriendGraph.of(Export(spark, data_dir).users))


def elite_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from each user to the nearest elite user."""
    users = Export(spark, data_dir).users
    elite_users = users.where(size(listed_years("elite")) > 0)
    return distance_to_nearest_target(
        FriendGraph.of(users), elite_users
    ).withColumnRenamed("target_id", "nearest_elite_id")


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per user to measure local clustering in the friend graph."""
    return count_triangles(FriendGraph.of(Export(spark, data_dir).users))


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five new friends per user, ranked by mutual friend count."""
    return suggest_friends(explode_friend_edges(Export(spark, data_dir).users))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users that are much more densely connected internally than externally."""
    return find_communities(FriendGraph.of(Export(spark, data_dir).users))
