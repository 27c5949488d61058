"""PageRank with a guaranteed error bound."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from starmart.graph.network import FriendGraph, sender
from starmart.operators.joins import with_child_counts
from starmart.operators.reshape import union_all
from starmart.scratch import materialize, materialize_with_metrics, release

_STATE_COLUMNS = ("degree", "score", "previous")


def page_rank(
    graph: FriendGraph, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each user's ``in_degree`` and PageRank ``score``.

    Scores average 1. Dangling nodes (users with no outgoing edges) distribute their score evenly to all users.

    Iteration stops once the maximum residual is at most ``tolerance * (1 - damping)``, which bounds the
    relative error of every score by ``tolerance``. Momentum halves the number of iterations when most
    friendships are mutual. It can stall or diverge on directed cycles, so it is permanently disabled once
    convergence is slower than the rate guaranteed by plain power iteration.
    """
    edges = materialize(graph.arcs)
    incoming = edges.select(col("neighbour").alias("node"))
    nodes, metrics = materialize_with_metrics(
        with_child_counts(graph.users, "node", degree=edges, in_degree=incoming),
        users=count("*"),
        dangling_score=count_if(col("degree") == 0),
    )
    user_count = metrics["users"]
    state = nodes.select(
        "node", "degree", lit(1.0).alias("score"), lit(1.0).alias("previous")
    )
    optimal_weight = 2 / (1 + math.sqrt(1 - damping**2))
    total_errors: list[float] = []

    with sender(edges, nodes) as send_messages:
        while user_count:
            weight = (
                optimal_weight
                if total_errors and _meets_convergence_rate(total_errors, damping)
                else 1.0
            )
            base_score = (
                1 - damping + damping * (metrics["dangling_score"] or 0) / user_count
            )
            contributions = send_messages(
                state.select(
                    "node", "degree", try_divide("score", "degree").alias("received")
                )
            )
            previous_state = state
            state, metrics = materialize_with_metrics(
                _run_iteration(state, contributions, base_score, damping, weight),
                worst_error=F.max("error"),
                total_error=F.sum("error"),
                dangling_score=F.sum(when(col("degree") == 0, col("score"))),
            )
            release(previous_state)
            total_errors.append(metrics["total_error"])
            if metrics["worst_error"] <= tolerance * (1 - damping):
                break

    # Return the scores from before the last iteration, since the residuals were measured on those.
    return nodes.join(state, "node").select(
        "user_id", "in_degree", col("previous").alias("score")
    )


def _meets_convergence_rate(
    total_errors: list[float], damping: float, window_size: int = 4
) -> bool:
    """Check that the error decayed by ``damping`` per iteration, averaged over each sliding window."""
    return all(
        later <= earlier * damping**window_size
        for earlier, later in zip(total_errors, total_errors[window_size:])
    )


def _run_iteration(
    state: DataFrame,
    contributions: DataFrame,
    base_score: float,
    damping: float,
    weight: float,
) -> DataFrame:
    aggregated = (
        union_all(
            [
                state.select("node", *_STATE_COLUMNS, lit(0.0).alias("received")),
                contributions,
            ],
            fill_missing=True,
        )
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in (*_STATE_COLUMNS, "received")))
    )
    target_score = base_score + damping * col("received")
    return aggregated.select(
        "node",
        "degree",
        (weight * target_score + (1 - weight) * col("previous")).alias("score"),
        col("score").alias("previous"),
        F.abs(target_score - col("score")).alias("error"),
    )
