"""Connected components and shortest-path distances."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, xxhash64

from starmart.graph.network import (
    FriendGraph,
    to_bidirectional,
    compose_labels,
    assign_group_ids,
    relabel_edges,
    sender,
    to_undirected,
)
from starmart.operators.joins import count_by, lookup_join
from starmart.operators.reshape import union_all
from starmart.scratch import materialize, release


def connected_components(graph: FriendGraph) -> DataFrame:
    """Return each user's connected component, identified by its minimum user id, and the component's size."""
    components = assign_group_ids(graph.users, component_labels(graph.links)).select(
        "user_id", "group_id", "group_size"
    )
    return components.toDF("user_id", "component_id", "component_size")


def min_reachable_labels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with the minimum node of its connected component as its ``label``."""
    labels = component_labels(edges)
    min_nodes = labels.groupBy("label").agg(F.min("node").alias("least"))
    return lookup_join(labels, min_nodes, "label").select(
        "node", col("least").alias("label")
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with a ``label`` that uniquely identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node selects as its representative the
    node with the minimum hash among itself and its neighbours, and nodes whose representatives selected the same
    node are merged. The graph shrinks by a constant factor per iteration, so even a long chain needs only a
    logarithmic number of progressively cheaper iterations.
    """
    label_maps = []
    remaining_edges = materialize(edges)
    while not remaining_edges.isEmpty():
        candidates = to_bidirectional(remaining_edges).select(
            "node", explode(array("node", "neighbour")).alias("label")
        )
        representatives = candidates.groupBy("node").agg(
            min_by("label", xxhash64("label", lit(len(label_maps)))).alias("label")
        )
        label_maps.append(materialize(compose_labels(representatives, representatives)))
        contracted_edges = materialize(
            to_undirected(relabel_edges(remaining_edges, label_maps[-1]))
        )
        release(remaining_edges)
        remaining_edges = contracted_edges

    labels = reduce(
        lambda acc, label_map: compose_labels(label_map, acc),
        reversed(label_maps or [remaining_edges.toDF("node", "label")]),
    )
    if len(label_maps) > 1:
        labels = materialize(labels)
        release(*label_maps)
    return labels


def distance_to_nearest_target(graph: FriendGraph, targets: DataFrame) -> DataFrame:
    """Return each user's ``hops`` to the nearest ``user_id`` in ``targets``, breaking ties by minimum ``target_id``.

    Runs a multi-source breadth-first search until the frontier is empty; unreachable users get nulls.
    Edges are bidirectional, so each iteration only needs to exclude the previous two frontiers.
    """
    edges = to_bidirectional(materialize(graph.links))
    degrees = materialize(count_by(edges, "node", "degree"))
    start_nodes = graph.users.join(targets, "user_id", "left_semi").select(
        "node", col("user_id").alias("target_id")
    )
    frontiers = []
    with sender(edges, degrees) as send_messages:
        frontier = materialize(start_nodes)
        while not frontier.isEmpty():
            frontiers.append(frontier)
            neighbours = (
                send_messages(frontier.join(degrees, "node"))
                .groupBy("node")
                .agg(F.min("target_id").alias("target_id"))
            )
            frontier = materialize(
                neighbours.join(union_all(frontiers[-2:]), "node", "left_anti")
            )

    distances = union_all(
        df.withColumn("hops", lit(hops))
        for hops, df in enumerate([*frontiers, frontier])
    )
    return graph.users.join(distances, "node", "left").select(
        "user_id", "hops", "target_id"
    )
