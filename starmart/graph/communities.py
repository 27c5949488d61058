"""Community detection using the Louvain method (Blondel et al., 2008) with parallel node moves."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, pmod, struct, when, xxhash64

from starmart.functions.numbers import count_or_zero
from starmart.graph.network import (
    FriendGraph,
    to_bidirectional,
    compose_labels,
    assign_group_ids,
    relabel_edges,
    sender,
)
from starmart.operators.joins import lookup_join, hint_shuffle_join
from starmart.operators.reshape import union_all
from starmart.scratch import materialize, materialize_with_metrics, release

# Moving all nodes at once would make pairs oscillate between each other's communities.
_INITIAL_MOVE_FRACTION = 0.75
_SAMPLING_BUCKETS = 1 << 20


class _CommunityAssignment(NamedTuple):
    """A community assignment and its modularity.

    ``nodes`` holds each node's current community (``label``) and best candidate community (``wish``).
    ``promise`` is the estimated modularity gain from moving every node to its best candidate.
    """

    nodes: DataFrame
    modularity: float
    promise: float


def find_communities(graph: FriendGraph, tolerance: float = 0.002) -> DataFrame:
    """Return each user's ``degree`` and community, identified by its minimum user id.

    In each iteration, nodes move to the neighbouring community with the highest modularity gain. Communities are
    then contracted into the nodes of the next level. Both loops stop once the gain falls below ``tolerance``.
    """
    edges = materialize(
        to_bidirectional(graph.links).withColumn("weight", lit(1).cast("bigint"))
    )
    label_maps = []
    while True:
        nodes, gain = _run_local_moves(edges, tolerance)
        label_maps.append(nodes)
        if gain < tolerance:
            break
        contracted_edges = (
            relabel_edges(edges, hint_shuffle_join(nodes))
            .groupBy("node", "neighbour")
            .agg(F.sum("weight").alias("weight"))
        )
        previous_edges = edges
        edges = materialize(contracted_edges)
        release(previous_edges)
    release(edges)

    labels = reduce(
        lambda acc, label_map: compose_labels(label_map, hint_shuffle_join(acc)),
        reversed(label_maps),
    )
    return assign_group_ids(graph.users, labels).select(
        "user_id",
        count_or_zero("degree").alias("degree"),
        col("group_id").alias("community_id"),
    )


def _run_local_moves(edges: DataFrame, tolerance: float) -> tuple[DataFrame, float]:
    """Return each non-isolated node with its ``degree`` and final ``label``, and the total modularity gain.

    Simultaneous moves can conflict. An iteration that lowers modularity is discarded, and the fraction of nodes
    that move is halved whenever the gain is below ``tolerance``.
    """
    node_stats = edges.groupBy("node").agg(
        F.count("*").alias("degree"), F.sum("weight").alias("strength")
    )
    nodes, metrics = materialize_with_metrics(
        node_stats.withColumn("label", col("node")), strength=F.sum("strength")
    )
    if not metrics["strength"]:
        return nodes, 0.0
    with sender(edges.where(col("node") != col("neighbour")), nodes) as send_messages:
        initial = best = _evaluate_assignment(nodes, send_messages, metrics["strength"])
        move_fraction, seeds = _INITIAL_MOVE_FRACTION, count()
        while move_fraction * best.promise >= tolerance:
            should_move = (
                pmod(xxhash64("node", lit(next(seeds))), lit(_SAMPLING_BUCKETS))
                < move_fraction * _SAMPLING_BUCKETS
            )
            updated_nodes = best.nodes.withColumn(
                "label", when(should_move, col("wish")).otherwise(col("label"))
            )
            candidate = _evaluate_assignment(
                updated_nodes.select(*nodes.columns), send_messages, metrics["strength"]
            )
            if candidate.modularity - best.modularity < tolerance:
                move_fraction /= 2
            discarded, best = sorted(
                [candidate, best], key=lambda assignment: assignment.modularity
            )
            release(discarded.nodes)
    release(nodes)
    return best.nodes, best.modularity - initial.modularity


def _evaluate_assignment(
    nodes: DataFrame,
    send_messages: Callable[[DataFrame], DataFrame],
    total_strength: int,
) -> _CommunityAssignment:
    """Compute an assignment's modularity and each node's best candidate community.

    The modularity excludes self-loops, whose contribution is unaffected by moves.
    """
    nodes_with_volume = lookup_join(
        nodes,
        hint_shuffle_join(
            nodes.groupBy("label").agg(F.sum("strength").alias("volume"))
        ),
        "label",
    )
    messages = send_messages(
        nodes_with_volume.select("node", "degree", "label", "volume")
    )
    candidates = (
        union_all(
            [
                messages,
                nodes_with_volume.select(
                    "node", "label", "volume", lit(0).alias("weight")
                ),
            ]
        )
        .groupBy("node", col("label").alias("option"), "volume")
        .agg(F.sum("weight").alias("weight"))
    )

    is_current = col("option") == col("label")
    strength_fraction = col("strength") / total_strength
    score = col("weight") - strength_fraction * (
        col("volume") - when(is_current, col("strength")).otherwise(0)
    )
    scored_nodes = (
        lookup_join(candidates, hint_shuffle_join(nodes), "node")
        .groupBy(*nodes.columns)
        .agg(
            min_by("option", struct(-score, "option")).alias("wish"),
            F.sum(
                when(is_current, col("weight") - strength_fraction * col("volume"))
            ).alias("fit"),
            (F.max(score) - F.sum(when(is_current, score))).alias("gain"),
        )
    )
    materialized_nodes, metrics = materialize_with_metrics(
        scored_nodes, fit=F.sum("fit"), gain=F.sum("gain")
    )
    return _CommunityAssignment(
        materialized_nodes,
        metrics["fit"] / total_strength,
        2 * metrics["gain"] / total_strength,
    )
