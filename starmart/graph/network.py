"""The friend graph and helpers for message passing along its edges."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starmart.functions.text import distinct_items
from starmart.operators.joins import lookup_join, hint_shuffle_join, translate
from starmart.operators.keys import assign_keys
from starmart.scratch import materialize

NEIGHBOURS_PER_ROW = 4096


@dataclass(frozen=True)
class FriendGraph:
    """Directed friend graph without duplicate edges, self-loops or edges to unknown users.

    Attributes:
        users: Mapping from ``user_id`` to numeric ``node`` id.
        arcs: Directed edges from each ``node`` to every ``neighbour`` in its friend list.
    """

    users: DataFrame
    arcs: DataFrame

    @classmethod
    def of(cls, users: DataFrame) -> FriendGraph:
        nodes = materialize(
            assign_keys(users.select("user_id", "friends"), "user_id", "node")
        )
        friends = nodes.select(
            "node", explode(distinct_items("friends")).alias("user_id")
        )
        matched = lookup_join(
            friends, nodes.select("user_id", col("node").alias("neighbour")), "user_id"
        )
        arcs = matched.where(col("node") != col("neighbour")).select(
            "node", "neighbour"
        )
        return cls(nodes.select("user_id", "node"), arcs)

    @property
    def links(self) -> DataFrame:
        """Distinct undirected edges, mutual or not, with the smaller id as ``node``."""
        return to_undirected(self.arcs)


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges without self-loops, with the smaller id as ``node``."""
    endpoints = ("node", "neighbour")
    pairs = edges.select(
        least(*endpoints).alias("node"), greatest(*endpoints).alias("neighbour")
    )
    return pairs.where(col("node") != col("neighbour")).distinct()


def to_bidirectional(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(struct("node", "neighbour"), reversed_edge)))


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``label`` from ``labels``."""
    return translate(edges, ("node", "neighbour"), labels.select("node", "label"))


def compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Remap each ``label`` by looking it up as a ``node`` in ``next_labels``. Unmatched labels are unchanged."""
    label_map = next_labels.select(
        col("node").alias("label"), col("label").alias("next_label")
    )
    joined = lookup_join(labels, label_map, "label", "left")
    return joined.withColumn("label", coalesce("next_label", "label")).drop(
        "next_label"
    )


def assign_group_ids(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Group users by label and add ``group_id`` (the group's minimum ``user_id``) and ``group_size`` to each."""
    joined = users.join(hint_shuffle_join(labels), "node", "left")
    labelled = materialize(joined.withColumn("label", coalesce("label", "node")))
    groups = labelled.groupBy("label").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(labelled, hint_shuffle_join(groups), "label")


@contextmanager
def sender(
    edges: DataFrame, degrees: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that takes rows of ``node``, ``degree`` and values and sends the values to each neighbour.

    Edges are grouped into adjacency lists, partitioned and cached once, so each iteration shuffles only its
    messages. To limit skew, the list of a high-degree node is split into chunks spread across tasks. Lost cache
    blocks are recomputed from ``edges``, which should be read directly from stored files.
    """
    num_partitions = max(
        edges.rdd.getNumPartitions(), edges.sparkSession.sparkContext.defaultParallelism
    )
    chunk_id = pmod(xxhash64("neighbour"), _adjacency_chunk_count())
    adjacency_lists = (
        lookup_join(edges, hint_shuffle_join(degrees.select("node", "degree")), "node")
        .withColumn("piece", chunk_id)
        .repartition(num_partitions, "node", "piece")
        .groupBy("node", "piece")
        .agg(
            collect_list(
                struct(*(name for name in edges.columns if name != "node"))
            ).alias("edges")
        )
        .sortWithinPartitions("node", "piece")
        .persist()
    )

    def send_messages(messages: DataFrame) -> DataFrame:
        replicated = messages.withColumn(
            "piece", explode(sequence(lit(0), _adjacency_chunk_count() - 1))
        )
        value_columns = [
            name for name in messages.columns if name not in ("node", "degree")
        ]
        delivered = adjacency_lists.join(
            hint_shuffle_join(replicated), ["node", "piece"]
        ).select(inline("edges"), *value_columns)
        return delivered.withColumnRenamed("neighbour", "node")

    try:
        yield send_messages
    finally:
        adjacency_lists.unpersist()


def _adjacency_chunk_count() -> Column:
    return floor(col("degree") / NEIGHBOURS_PER_ROW) + 1
