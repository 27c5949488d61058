"""For each item, the other items with which it shares the most groups. The result is exact.

Pairing the members of a group costs the square of its size, so the large groups, the hubs, are left out at first.
Each item carries the list of its hubs instead, from which a pair's shared hubs are counted. That leaves the pairs
that share nothing but hubs. Such a pair is looked for only in the smallest hub that it shares, where its score
follows from the two lists of larger hubs. Three things cut that search:

- An item skips a hub if even all of its larger hubs could not match the partners that it has already.
- Members with the same larger hubs differ only in the tie order, so only the first few of each such class are met.
- The remaining meetings are tiled over tasks, each of which passes on only an item's best few.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from starmart.functions.numbers import count_or_zero
from starmart.operators.joins import count_by, lookup_join, translate
from starmart.operators.ordered import OrderedGroups
from starmart.operators.pairs import join_top_ranked, tiled_join
from starmart.operators.ranking import top_k_per_group
from starmart.scratch import materialize

OverlapMetric = Literal["shared", "similarity"]

_PAIR_COLUMNS = ("item", "other")
_OTHER_SIDE_RENAMES = {"item": "other", "size": "other_size", "hubs": "other_hubs"}


def find_top_overlaps(
    members: DataFrame,
    k: int,
    rank_by: OverlapMetric,
    min_shared: int = 1,
    excluded: DataFrame | None = None,
    hub_size: int = 500,
) -> DataFrame:
    """Each ``item``'s ``k`` best partners: ``other``, ``rank``, ``shared`` groups and Jaccard ``similarity``.

    Args:
        members: Distinct, non-null rows of ``item`` and ``group``.
        rank_by: The measure to rank by. Ties go to the least ``other``.
        excluded: Distinct pairs of ``item`` < ``other`` that may not be partners.
        hub_size: The size above which a group counts as a hub. It affects speed, never the result.
    """
    members = materialize(members)
    large = count_by(members, "group", "members").where(col("members") > hub_size)
    hubs = materialize(
        large.orderBy(desc("members"), "group").withColumn(
            "hub", monotonically_increasing_id()
        )
    )
    members = lookup_join(members, hubs.drop("members"), "group", "left")
    own_hubs = sort_array(collect_list("hub")).alias("hubs")
    profiles = (
        members.groupBy("item")
        .agg(count("*").alias("size"), own_hubs)
        .where(col("size") >= min_shared)
    )
    # Pairs are the bulk of the work, so they travel as numbers, which are given out in the order of the items.
    named = materialize(
        profiles.orderBy("item").withColumn("number", monotonically_increasing_id())
    )
    profiles = named.select(col("number").alias("item"), "size", "hubs")
    if excluded is None:
        excluded = named.select("item", col("item").alias("other")).limit(0)
    excluded = translate(excluded, _PAIR_COLUMNS, named.select("item", "number"))

    def best_of(pairs: DataFrame, *within: str) -> DataFrame:
        similarity = _overlap_score("similarity", col("shared"), col("sizes"))
        allowed = pairs.where(col("shared") >= min_shared).withColumn(
            "similarity", similarity
        )
        return top_k_per_group(allowed, ["item", *within], [desc(rank_by), "other"], k)

    ordinary = lookup_join(members.where(isnull("hub")), named, "item").select(
        "group", "number", "size"
    )
    pairs = _build_non_hub_pairs(
        materialize(ordinary.withColumnRenamed("number", "item"))
    )
    pairs = pairs.join(excluded, list(_PAIR_COLUMNS), "left_anti")
    has_hubs = not hubs.isEmpty()
    best = best_of(
        (_with_shared_hubs(pairs, profiles) if has_hubs else pairs).select(
            _explode_both_directions(), "shared", "sizes"
        )
    )
    if has_hubs:
        best = materialize(best)
        barred = excluded.select(_explode_both_directions())
        to_beat = best.where(col("rank") == k).select(
            "item", col(rank_by).alias("to_beat")
        )
        found = best_of(
            _build_hub_pairs(profiles, to_beat, barred, k, rank_by, min_shared), "hub"
        ).drop("hub")
        # A pair met in a larger hub than its smallest is underrated there, so its best count is the true one.
        counts = [F.max(name).alias(name) for name in ("shared", "sizes")]
        best = best_of(best.unionByName(found).groupBy(*_PAIR_COLUMNS).agg(*counts))
    return translate(best.drop("sizes"), _PAIR_COLUMNS, named.select("number", "item"))


def _build_non_hub_pairs(members: DataFrame) -> DataFrame:
    """Each pair once, with the ordinary groups that it has ``shared``, the item's ``size`` and the summed ``sizes``."""
    meetings = tiled_join(
        members, members.withColumnsRenamed(_OTHER_SIDE_RENAMES), ["group"]
    )
    sizes = [
        F.max("size").alias("size"),
        F.max(col("size") + col("other_size")).alias("sizes"),
    ]
    return (
        meetings.where(col("item") < col("other"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared"), *sizes)
    )


def _with_shared_hubs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The list that is joined first crosses a shuffle with every pair, so that is the smaller item's."""
    is_smaller = 2 * col("size") <= col("sizes")
    ends = {
        end: when(is_smaller, col(end)).otherwise(col(opposite))
        for end, opposite in zip(_PAIR_COLUMNS, _PAIR_COLUMNS[::-1])
    }
    lists = profiles.where(size("hubs") > 0).drop("size")
    listed = lookup_join(pairs.withColumns(ends), lists, "item", "left")
    listed = lookup_join(
        listed, lists.withColumnsRenamed(_OTHER_SIDE_RENAMES), "other", "left"
    )
    shared_hubs = count_or_zero(array_size(array_intersect("hubs", "other_hubs")))
    return listed.withColumn("shared", col("shared") + shared_hubs)


def _build_hub_pairs(
    profiles: DataFrame,
    to_beat: DataFrame,
    barred: DataFrame,
    k: int,
    rank_by: OverlapMetric,
    min_shared: int,
) -> DataFrame:
    """The pairs of each ``hub`` that may be among an item's best. Only that hub and larger ones count as shared."""
    places = profiles.select("*", posexplode("hubs").alias("index", "hub"))
    places = places.withColumn("hubs", F.slice("hubs", 1, col("index"))).drop("index")
    tie_order = ["size", "item"] if rank_by == "similarity" else ["item"]
    leaders = (
        OrderedGroups.of(places, ["hub", "hubs"], tie_order)
        .with_position("position")
        .materialized()
        .rows
    )

    def is_promising(shared: Column, sizes: Column) -> Column:
        return (shared >= min_shared) & coalesce(
            _overlap_score(rank_by, shared, sizes) >= col("to_beat"), lit(True)
        )

    at_most = size("hubs") + 1
    hopeful = lookup_join(places, to_beat, "item", "left").where(
        is_promising(at_most, col("size") + at_most)
    )
    bars = barred.groupBy("item").agg(collect_list("other").alias("bars"))
    requests = lookup_join(hopeful, bars, "item", "left").withColumn(
        "bars", coalesce("bars", array())
    )
    requests = materialize(requests.withColumn("wanted", size("bars") + k + 1))

    met = join_top_ranked(
        requests,
        leaders.withColumnsRenamed(_OTHER_SIDE_RENAMES),
        ["hub"],
        "wanted",
        "position",
    )
    shared = size(array_intersect("hubs", "other_hubs")) + 1
    sizes = col("size") + col("other_size")
    is_allowed = (col("item") != col("other")) & ~array_contains("bars", col("other"))
    counted = met.where(is_allowed & is_promising(shared, sizes))
    return counted.select(
        "hub",
        *_PAIR_COLUMNS,
        shared.cast("bigint").alias("shared"),
        sizes.alias("sizes"),
    )


def _overlap_score(measure: OverlapMetric, shared: Column, sizes: Column) -> Column:
    return shared / (sizes - shared) if measure == "similarity" else shared


def _explode_both_directions() -> Column:
    return inline(
        array(
            struct(*_PAIR_COLUMNS),
            struct(col("other").alias("item"), col("item").alias("other")),
        )
    )
