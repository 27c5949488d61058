from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from starmart.expected import with_common_ctes
from starmart.graph import network, queries
from starmart.graph.communities import find_communities
from starmart.graph.connectivity import connected_components, distance_to_nearest_target
from starmart.graph.influence import page_rank
from starmart.graph.network import FriendGraph
from starmart.scratch import materialize
from tests.comparison import assert_rows, run_sql
from tests.traffic import traffic


def _build_graph(spark, edges, loners=()):
    adjacency = {user: [] for user in itertools.chain(loners, *edges)}
    for user, friend in edges:
        adjacency[user].append(friend)
    users = [
        (user, ", ".join([*friends, user, "unknown"]))
        for user, friends in adjacency.items()
    ]
    return FriendGraph.of(
        spark.createDataFrame(users, "user_id string, friends string")
    )


def _build_chain_edges(prefix, length):
    return [(f"{prefix}{n:03}", f"{prefix}{n + 1:03}") for n in range(length)]


def _compute_exact_pagerank(users, edges):
    index = {user: i for i, user in enumerate(users)}
    adjacency = np.zeros((len(users), len(users)))
    for user, friend in edges:
        adjacency[index[friend], index[user]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    return np.linalg.solve(
        np.eye(len(users)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(users), 0.15),
    )


def test_long_chain_forms_single_component(spark):
    components = connected_components(
        _build_graph(spark, [*_build_chain_edges("a", 200), ("c", "b")], loners=["z"])
    )
    sizes = components.groupBy("component_id", "component_size").count()
    assert_rows(sizes, [("a000", 201, 201), ("b", 2, 2), ("z", 1, 1)])


def test_nearest_target_has_no_hop_limit_and_breaks_ties_by_smallest_id(spark):
    graph = _build_graph(
        spark, [*_build_chain_edges("a", 30), ("x", "y")], loners=["z"]
    )
    targets = spark.createDataFrame([("a000",), ("a030",), ("z",)], "user_id string")
    expected = [
        (f"a{n:03}", min(n, 30 - n), "a000" if n <= 15 else "a030") for n in range(31)
    ]
    assert_rows(
        distance_to_nearest_target(graph, targets),
        [*expected, ("x", None, None), ("y", None, None), ("z", 0, "z")],
    )


def test_pagerank_is_accurate_with_directed_cycles_and_split_adjacency_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(network, "NEIGHBOURS_PER_ROW", 3)
    fans = [f"fan {i}" for i in range(10)]
    edges = [
        *_build_chain_edges("c", 3),
        ("c003", "c000"),
        *((fan, "c000") for fan in fans),
        *(("star", fan) for fan in fans),
    ]
    rows = page_rank(_build_graph(spark, edges, loners=["z"])).collect()
    assert [row.score for row in rows] == pytest.approx(
        _compute_exact_pagerank([row.user_id for row in rows], edges), rel=0.01
    )


def test_pagerank_matches_exact_solution_on_sample(spark, sample_dir):
    rows = queries.friend_influence_rank(spark, sample_dir).collect()
    _, edges = run_sql(with_common_ctes("SELECT * FROM friend_arcs"), sample_dir)
    assert [row.score for row in rows] == pytest.approx(
        _compute_exact_pagerank([row.user_id for row in rows], edges), rel=0.01
    )


def test_cliques_joined_by_single_edges_form_separate_communities(spark):
    cliques = [[f"{prefix}{i}" for i in range(6)] for prefix in "abc"]
    edges = [
        pair for clique in cliques for pair in itertools.combinations(clique, 2)
    ] + [("a5", "b5"), ("b4", "c4")]
    communities = find_communities(_build_graph(spark, edges, loners=["z"])).select(
        "user_id", "community_id"
    )
    assert_rows(
        communities,
        [("z", "z"), *((user, clique[0]) for clique in cliques for user in clique)],
    )


def test_community_detection_does_not_broadcast(spark, tmp_path):
    graph = _build_graph(spark, [("a", "b"), ("b", "c"), ("c", "a"), ("x", "y")])
    graph = FriendGraph(graph.users, materialize(graph.arcs))
    with traffic(spark, tmp_path) as metrics:
        communities = find_communities(graph).select("user_id", "community_id")
        assert_rows(communities, zip("abcxy", "aaaxx"))
    assert metrics["shuffled_rows"] > 0
    assert metrics["broadcasts"] == 0


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.6), ("sf0.1", 0.63)])
def test_sample_communities_have_high_modularity(spark, sample_dir, scale, least):
    sample_dir = str(Path(sample_dir).with_name(scale))
    community_by_user = {
        row.user_id: row.community_id
        for row in queries.friend_communities(spark, sample_dir).collect()
    }
    _, edges = run_sql(with_common_ctes("SELECT * FROM friend_links"), sample_dir)
    internal_edge_fraction = sum(
        community_by_user[user] == community_by_user[friend] for user, friend in edges
    ) / len(edges)
    volumes = Counter(community_by_user[user] for user, _ in edges)
    assert (
        internal_edge_fraction
        - sum((volume / len(edges)) ** 2 for volume in volumes.values())
        > least
    )

    members = defaultdict(list)
    for user, community_id in community_by_user.items():
        members[community_id].append(user)
    assert all(community_id == min(users) for community_id, users in members.items())
