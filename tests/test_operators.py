"""Compare operators with brute-force results, using low thresholds to exercise hot-key handling."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    last,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from starmart.operators.fuzzy import find_similar_texts
from starmart.operators.joins import lookup_join, with_child_counts
from starmart.operators.ordered import OrderedGroups, as_of_join
from starmart.operators.overlap import find_top_overlaps
from starmart.operators.pairs import join_top_ranked, tiled_join
from starmart.operators.ranking import first_n_by_key
from starmart.operators.reshape import (
    conform_to_schema,
    split_long_lists,
    explode_items,
    flatten_struct,
)
from starmart.schemas.table import BIGINT, STRING, record
from starmart.scratch import materialize
from tests.comparison import assert_rows


def test_lookup_join_is_null_safe(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert_rows(
        lookup_join(df, lookup_df, "key", "left"), [("a", 1), ("", None), (None, 2)]
    )


def test_child_counts_keep_all_parents_and_include_duplicates(spark):
    parents = spark.createDataFrame([("a",), ("b",)], "key string")
    children = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "key string")
    assert_rows(
        with_child_counts(parents, "key", children=children), [("a", 2), ("b", 0)]
    )


def test_missing_schema_field_raises(spark):
    df = spark.range(1).select("id", struct(lit("x").alias("known")).alias("nested"))
    with pytest.raises(ValueError, match="name"):
        conform_to_schema(df, record(id=BIGINT, name=STRING))
    with pytest.raises(ValueError, match="absent"):
        flatten_struct(df, "nested", {"known": "a", "absent": "b"})


def test_long_list_is_split_across_partitions_with_items_intact(spark):
    items = [f"🙂 {i}\n" + "x" * (i % 70) for i in range(300)]
    df = spark.createDataFrame(
        [("long", " , ".join(items)), ("short", "a,None"), ("null", None)],
        ["id", "list"],
    )
    exploded_df = explode_items(
        split_long_lists(df, "list", piece_length=50), "list", "item"
    )
    assert_rows(exploded_df, [("short", "a"), *(("long", item) for item in items)])
    assert exploded_df.groupBy(spark_partition_id()).count().agg(
        F.max("count")
    ).first()[0] < len(items)


def test_first_n_by_key_sorts_by_code_point(spark):
    df = spark.createDataFrame([("🙂",), ("ﬁ",), ("a",), ("B",)], "id string")
    assert_rows(first_n_by_key(df, "id", 3), [(1, "B"), (2, "a"), (3, "ﬁ")])


@pytest.mark.parametrize("slices", [1, 13])
def test_ordered_groups_match_window_functions(spark, slices):
    rng = random.Random(slices)
    values = [
        (
            rng.choice(["hot"] * 6 + ["a", "z", None]),
            n,
            n if rng.random() < 0.06 else None,
        )
        for n in range(300)
    ]
    df = spark.createDataFrame(values, "group string, time int, value int")
    window = Window.partitionBy("group").orderBy("time")
    expected = df.select(
        "*",
        row_number().over(window),
        last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    ordered = OrderedGroups.of(df, ["group"], ["time"], slices)
    result = (
        ordered.with_position("position")
        .with_previous("value", "previous")
        .with_next("value", "next")
    )
    assert_rows(result.rows, expected.collect())


def test_as_of_join_returns_version_effective_at_event_time(spark):
    versions = spark.createDataFrame(
        [("a", 10, "old"), ("a", 20, None)], "key string, since int, name string"
    )
    events = spark.createDataFrame(
        [("a", t) for t in (None, 9, 10, 19, 19, 25)] + [("b", 30)],
        "key string, at int",
    )
    joined_df = as_of_join(events, versions, "key", "at", "since", "version")
    expected = [
        (None, None),
        (9, None),
        (10, 10),
        (19, 10),
        (19, 10),
        (25, 20),
        (30, None),
    ]
    assert_rows(joined_df.select("at", "version.since"), expected)


def test_tiled_join_matches_inner_join_and_splits_hot_key_across_partitions(spark):
    left = spark.range(90).select(
        least("id", lit(10)).alias("key"), col("id").alias("a")
    )
    right = spark.range(5, 60).select(
        least("id", lit(10)).alias("key"), col("id").alias("b")
    )
    joined_df = tiled_join(left, right, ["key"], tile_rows=8)
    expected = left.join(right, "key").collect()

    assert_rows(joined_df, expected)
    max_partition_size = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_size < len(expected) / 3


def test_join_top_ranked_returns_top_n_per_request(spark):
    requests = spark.createDataFrame(
        [("a", n) for n in (1, 16, 17, 64, 65, 500)], "chart string, wanted int"
    )
    ranked_df = spark.range(1, 201).select(
        lit("a").alias("chart"), col("id").alias("position")
    )
    row_counts = (
        join_top_ranked(requests, ranked_df, ["chart"], "wanted", "position")
        .groupBy("wanted")
        .count()
    )
    assert_rows(
        row_counts, [(1, 1), (16, 16), (17, 17), (64, 64), (65, 65), (500, 200)]
    )


def test_join_top_ranked_splits_hot_key_across_partitions(spark):
    requests = spark.range(6000).select(
        "id", lit("a").alias("chart"), lit(1).alias("wanted")
    )
    ranked_df = spark.range(3000).selectExpr(
        "id AS leader", "'a' AS chart", "1 AS position"
    )
    joined_df = join_top_ranked(
        materialize(requests), materialize(ranked_df), ["chart"], "wanted", "position"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 * 3000 > 3 * max(partition_sizes)


@pytest.mark.parametrize(
    ("hub_size", "overlapping_hubs"), [(2, 0), (25, 0), (1000, 0), (25, 30), (25, 200)]
)
@pytest.mark.parametrize(("rank_by", "min_shared"), [("shared", 1), ("similarity", 2)])
def test_top_overlaps_match_brute_force_across_hub_thresholds(
    spark, hub_size, overlapping_hubs, rank_by, min_shared
):
    rng = random.Random(hub_size)
    items = [f"item {i}" for i in range(120)]
    sizes = (
        [110, 100, 60, 30]
        + [rng.randint(1, 6) for _ in range(110)]
        + [26] * overlapping_hubs
    )
    members = [
        (item, f"group {group}")
        for group, size in enumerate(sizes)
        for item in rng.sample(items, size)
    ]
    pairs = list(itertools.combinations(sorted(items), 2))
    excluded = {*rng.sample(pairs, 300), *pairs[:100]}

    groups_by_item = defaultdict(set)
    for item, group in members:
        groups_by_item[item].add(group)
    expected = []
    for item, groups in groups_by_item.items():
        scores = {
            other: {
                "shared": len(groups & other_groups),
                "similarity": len(groups & other_groups) / len(groups | other_groups),
            }
            for other, other_groups in groups_by_item.items()
            if other != item
            and len(groups & other_groups) >= min_shared
            and tuple(sorted((item, other))) not in excluded
        }
        top_matches = sorted(
            (-score[rank_by], other) for other, score in scores.items()
        )[:3]
        expected += [
            (item, rank, other, *scores[other].values())
            for rank, (_, other) in enumerate(top_matches, 1)
        ]

    result = find_top_overlaps(
        spark.createDataFrame(members, "item string, group string"),
        3,
        rank_by,
        min_shared,
        spark.createDataFrame(list(excluded), "item string, other string"),
        hub_size,
    )
    assert_rows(
        result.select("item", "rank", "other", "shared", "similarity"), expected
    )


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("direct_limit", [1, 1000])
def test_similar_texts_match_brute_force_across_block_size_thresholds(
    spark, direct_limit
):
    rng = random.Random(3)
    texts = [
        (rng.choice("pq"), "".join(rng.choices("aé🙂", k=rng.randint(0, 10))))
        for _ in range(300)
    ]
    expected = [
        (place, a, b, distance)
        for (place, a), (other_place, b) in itertools.combinations(
            sorted(set(texts)), 2
        )
        if place == other_place and (distance := _edit_distance(a, b)) <= 2
    ]
    df = spark.createDataFrame(texts, "place string, name string")
    assert_rows(find_similar_texts(df, ["place"], "name", direct_limit), expected)
