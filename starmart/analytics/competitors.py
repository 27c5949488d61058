"""Exact counts of competitors within a radius, without enumerating all business pairs.

Two businesses are matched only under their most frequent shared category, so no deduplication is needed. Within
a category, matching depends only on a business's position and its more frequent categories (``commoner``).
Businesses with the same values for both collapse into one weighted site, no matter how many were geocoded to
the same point.

Sites are indexed in a 3D grid of cubes. Dense cube pairs are not compared site by site. If two cubes lie entirely
within the search radius of each other, each one's total is added to the sites of the other. The cubes are
subdivided while they cross the radius boundary or may contain a nearest neighbour (a dual-tree search; Gray and
Moore, 2000).
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
    zip_with,
)

from starmart.functions.geo import AXES, chord_to_arc, to_cartesian, arc_to_chord
from starmart.functions.numbers import count_or_zero
from starmart.functions.text import distinct_items
from starmart.operators.joins import count_by, semi_join, lookup_join
from starmart.operators.pairs import tiled_join
from starmart.operators.reshape import union_all
from starmart.scratch import materialize

_SITE_COLUMNS = (*AXES, "category", "commoner")
_PAIR_COLUMNS = ("category", "cube", "other_cube", "is_counted")


def find_nearby_competitors(
    businesses: DataFrame, metres: float = 500.0, sites_per_cube: int = 1024
) -> DataFrame:
    """Return each open business's competitor count and the distance to its nearest competitor.

    A competitor is another open business within ``metres`` that shares a category. A cube pair is dense when the
    product of its site counts exceeds ``sites_per_cube`` squared. This threshold only affects performance.
    """
    open_businesses = businesses.where(
        (col("is_open") == 1)
        & col("latitude").between(-90, 90)
        & col("longitude").between(-180, 180)
    )
    business_categories = materialize(_explode_categories(open_businesses))
    weighted_sites = business_categories.groupBy(*_SITE_COLUMNS).agg(
        count("*").alias("businesses")
    )
    sites = materialize(
        weighted_sites.withColumn("site", monotonically_increasing_id())
    )
    business_sites = lookup_join(business_categories, sites, _SITE_COLUMNS).select(
        "business_id", "site"
    )
    totals = (
        lookup_join(
            business_sites,
            _search_within_radius(sites, arc_to_chord(metres), sites_per_cube),
            "site",
        )
        .groupBy("business_id")
        .agg(
            F.sum("businesses").alias("including_itself"),
            F.min("nearest").alias("nearest"),
        )
    )
    return open_businesses.join(totals, "business_id", "left").select(
        "business_id",
        count_or_zero(col("including_itself") - 1).alias("competitor_count"),
        chord_to_arc(col("nearest")).alias("nearest_metres"),
    )


def _explode_categories(businesses: DataFrame) -> DataFrame:
    """Return one row per business and category, with its position and more frequent categories (``commoner``)."""
    exploded = businesses.select(
        "business_id",
        "latitude",
        "longitude",
        explode(distinct_items("categories")).alias("category"),
    )
    by_frequency = sort_array(collect_list(struct("frequency", "category")), asc=False)[
        "category"
    ]
    return (
        lookup_join(exploded, count_by(exploded, "category", "frequency"), "category")
        .groupBy("business_id", "latitude", "longitude")
        .agg(by_frequency.alias("categories"))
        .withColumns(to_cartesian("latitude", "longitude"))
        .select("*", posexplode("categories").alias("index", "category"))
        .withColumn("commoner", F.slice("categories", 1, col("index")))
        .select("business_id", *_SITE_COLUMNS)
    )


def _search_within_radius(
    sites: DataFrame, radius: float, sites_per_cube: int
) -> DataFrame:
    """Return partial aggregates per site: ``businesses`` within ``radius`` and the ``nearest`` distance found."""
    cube_size = radius
    indexed_sites = sites.withColumn("cube", _cube_index(cube_size))
    boxes = _compute_bounding_boxes(indexed_sites, "cube")
    pairs = (
        _pair_adjacent_cubes(boxes)
        .join(_add_other_prefix(boxes), ["category", "other_cube"])
        .withColumn("is_counted", lit(False))
    )
    is_within_radius = col("far") <= radius
    # Subdividing cannot separate sites that differ only by category, so a pair of single points is never dense.
    is_dense = (col("sites") * col("other_sites") > sites_per_cube**2) & (
        col("near") < col("far")
    )
    partial_results = []
    while True:
        candidate_pairs = materialize(
            _with_box_distances(pairs).where(col("near") <= radius)
        )
        partial_results.append(
            _compare_site_pairs(candidate_pairs.where(~is_dense), indexed_sites, radius)
        )
        dense_pairs = candidate_pairs.where(is_dense)
        if dense_pairs.isEmpty():
            return union_all(partial_results, fill_missing=True)
        partial_results.append(
            _assign_cube_totals(
                dense_pairs.where(is_within_radius & ~col("is_counted")), indexed_sites
            )
        )

        cube_size /= 2
        cubes = dense_pairs.select(
            "category", explode(array("cube", "other_cube")).alias("cube")
        ).distinct()
        subdivided = semi_join(indexed_sites, cubes, "category", "cube").withColumns(
            {"parent": col("cube"), "cube": _cube_index(cube_size)}
        )
        indexed_sites = materialize(subdivided)
        pairs = _expand_to_child_pairs(
            dense_pairs.withColumn("is_counted", is_within_radius),
            _compute_bounding_boxes(indexed_sites, "parent", "cube"),
        )


def _cube_index(cube_size: float) -> Column:
    return array(*(floor(col(axis) / cube_size) for axis in AXES))


def _compute_bounding_boxes(indexed_sites: DataFrame, *group_cols: str) -> DataFrame:
    """Return the site count and bounding box of the sites in each cube."""
    return indexed_sites.groupBy("category", *group_cols).agg(
        count("*").alias("sites"),
        *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in AXES),
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name != "category"}
    )


def _pair_adjacent_cubes(boxes: DataFrame) -> DataFrame:
    """Pair each cube with itself and its 26 neighbours, stored in ``other_cube``."""
    for axis in AXES:
        boxes = boxes.withColumn(f"step_{axis}", explode(lit([-1, 0, 1])))
    offsets = array(*(f"step_{axis}" for axis in AXES))
    return boxes.withColumn(
        "other_cube", zip_with("cube", offsets, lambda index, offset: index + offset)
    )


def _expand_to_child_pairs(pairs: DataFrame, boxes: DataFrame) -> DataFrame:
    parents = pairs.select(*_PAIR_COLUMNS).withColumnsRenamed(
        {"cube": "parent", "other_cube": "other_parent"}
    )
    return lookup_join(
        lookup_join(parents, boxes, ["category", "parent"]),
        _add_other_prefix(boxes),
        ["category", "other_parent"],
    )


def _with_box_distances(pairs: DataFrame) -> DataFrame:
    """Add the minimum (``near``) and maximum (``far``) distance between bounding boxes, then prune the pairs.

    A pair is pruned if it is already counted and another cube is guaranteed to contain a closer site.
    """
    gaps = [
        (
            col(f"other_min_{axis}") - col(f"max_{axis}"),
            col(f"min_{axis}") - col(f"other_max_{axis}"),
        )
        for axis in AXES
    ]
    min_distance = _euclidean_norm(
        greatest(above, below, lit(0.0)) for above, below in gaps
    )
    max_distance = _euclidean_norm(least(above, below) for above, below in gaps)
    pair_distances = pairs.select(
        *_PAIR_COLUMNS,
        "sites",
        "other_sites",
        min_distance.alias("near"),
        max_distance.alias("far"),
    )
    nearest_upper_bound = F.min(when(col("other_sites") > 1, col("far"))).over(
        Window.partitionBy("category", "cube")
    )
    can_prune = col("is_counted") & coalesce(
        col("near") > nearest_upper_bound, lit(False)
    )
    return pair_distances.withColumn("is_settled", can_prune).where(~col("is_settled"))


def _compare_site_pairs(
    pairs: DataFrame, indexed_sites: DataFrame, radius: float
) -> DataFrame:
    """Compare sites pairwise across each cube pair and aggregate the matches within ``radius`` per site."""
    sites = indexed_sites.select("cube", "site", "businesses", *_SITE_COLUMNS)
    distance = _euclidean_norm(col(axis) - col(f"other_{axis}") for axis in AXES)
    has_other_business = (col("site") != col("other_site")) | (col("businesses") > 1)
    query_sites = lookup_join(sites, pairs.select(*_PAIR_COLUMNS), ["category", "cube"])
    return (
        tiled_join(query_sites, _add_other_prefix(sites), ["category", "other_cube"])
        .where((distance <= radius) & _is_canonical_category())
        .groupBy("site")
        .agg(
            F.sum(when(~col("is_counted"), col("other_businesses"))).alias(
                "businesses"
            ),
            F.min(when(has_other_business, distance)).alias("nearest"),
        )
    )


def _assign_cube_totals(pairs: DataFrame, indexed_sites: DataFrame) -> DataFrame:
    """Assign each site in a pair's first cube the total count of matching businesses in the second cube."""
    group_cols = ["category", "cube", "commoner"]
    group_counts = indexed_sites.groupBy(*group_cols).agg(
        F.sum("businesses").alias("businesses")
    )
    group_pairs = tiled_join(
        lookup_join(pairs, group_counts, ["category", "cube"]),
        _add_other_prefix(group_counts),
        ["category", "other_cube"],
    )
    totals = (
        group_pairs.where(_is_canonical_category())
        .groupBy(*group_cols)
        .agg(F.sum("other_businesses").alias("businesses"))
    )
    return lookup_join(
        indexed_sites.select("site", *group_cols), totals, group_cols
    ).select("site", "businesses")


def _is_canonical_category() -> Column:
    return ~arrays_overlap("commoner", "other_commoner")


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return sqrt(
        reduce(operator.add, (component * component for component in components))
    )
