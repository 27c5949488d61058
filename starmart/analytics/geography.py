"""Business and visitor metrics by location. ``level`` lists the columns that identify a location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    grouping_id,
    isnan,
    lit,
    size,
    when,
)

from starmart.analytics import CITY_COLUMNS, LOCATION_HIERARCHY
from starmart.analytics.reviews import aggregate_business_ratings
from starmart.analytics.visits import count_visits_per_business
from starmart.functions.attributes import true_keys
from starmart.functions.numbers import count_or_zero
from starmart.functions.text import list_items
from starmart.operators.joins import semi_join, lookup_join
from starmart.operators.ranking import top_k_per_group
from starmart.operators.reshape import union_all


def count_businesses(
    businesses: DataFrame, hierarchy: Sequence[str] = LOCATION_HIERARCHY
) -> DataFrame:
    """Count businesses at each ``level`` of the hierarchy in a single pass."""
    grouping_sets = [hierarchy[:depth] for depth in range(1, len(hierarchy) + 1)]
    level = lit(list(hierarchy))[len(hierarchy) - 1 - bit_count(grouping_id())]
    counts = businesses.groupingSets(grouping_sets, *hierarchy).agg(
        level.alias("level"), count("*").alias("business_count")
    )
    return counts.select("level", *hierarchy, "business_count")


def get_top_businesses(
    businesses: DataFrame,
    reviews: DataFrame,
    users: DataFrame,
    level: Sequence[str] = CITY_COLUMNS,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` businesses per location, ranked by business ``stars``, then review count, then id."""
    with_review_counts = (
        businesses.select(*level, "business_id", "name", "stars")
        .join(aggregate_business_ratings(reviews, users), "business_id", "left")
        .withColumn("review_count", count_or_zero("review_count"))
    )
    return top_k_per_location(with_review_counts, level, k).select(
        *level, "rank", "business_id", "name", "stars", "review_count"
    )


def top_k_per_location(
    businesses: DataFrame, level: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` businesses per location. Requires ``review_count``; null or NaN stars sort last."""
    order_by = [
        when(~isnan("stars"), col("stars")).desc_nulls_last(),
        desc("review_count"),
        "business_id",
    ]
    return top_k_per_group(businesses, level, order_by, k)


def count_businesses_with_parking(
    businesses: DataFrame, level: Sequence[str] = CITY_COLUMNS
) -> DataFrame:
    """Count all businesses and those with any type of parking per location, and add a grand total row."""
    has_parking = size(true_keys(col("attributes.BusinessParking"))) > 0
    location_counts = businesses.groupBy(*level).agg(
        count("*").alias("business_count"), count_if(has_parking).alias("parking_count")
    )
    total = location_counts.agg(
        *(
            count_or_zero(F.sum(name)).alias(name)
            for name in ("business_count", "parking_count")
        )
    )
    parts = [
        location_counts.select(lit(False).alias("is_total"), "*"),
        total.withColumn("is_total", lit(True)),
    ]
    return union_all(parts, fill_missing=True)


def count_categories(
    businesses: DataFrame, level: Sequence[str] = CITY_COLUMNS
) -> DataFrame:
    """Count distinct categories per location, returning 0 where no business has a category."""
    exploded = businesses.select(
        *level, explode_outer(list_items("categories")).alias("category")
    )
    return exploded.groupBy(*level).agg(
        count_distinct("category").alias("category_count")
    )


def count_visits_and_reviewers(
    businesses: DataFrame,
    checkins: DataFrame,
    reviews: DataFrame,
    users: DataFrame,
    level: Sequence[str] = CITY_COLUMNS,
) -> DataFrame:
    """Count visits and distinct reviewers per location. Check-ins have no user id, so the counts are separate."""
    locations = businesses.select("business_id", *level)
    visits = (
        count_visits_per_business(checkins)
        .join(locations, "business_id")
        .select(*level, "visit_count")
    )
    reviewers = (
        lookup_join(reviews, locations, "business_id")
        .select(*level, "user_id")
        .distinct()
    )
    combined = union_all(
        [visits, semi_join(reviewers, users, "user_id")], fill_missing=True
    )
    return combined.groupBy(*level).agg(
        count_or_zero(F.sum("visit_count")).alias("visit_count"),
        count("user_id").alias("reviewer_count"),
    )
