"""Plausibility checks for values that satisfy all constraints but are probably incorrect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    exists,
    floor,
    hour,
    isnotnull,
    isnull,
    lit,
    lower,
    minute,
    pmod,
    size,
    struct,
    try_divide,
    weekday,
    when,
)

from starmart.functions.text import normalized
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_k_per_group
from starmart.plans.dimensions import MINUTES_PER_DAY, parse_opening_hours
from starmart.plans.staging import dated_users, visit_times
from starmart.quality.constraints import find_missing_parents


def find_reviews_before_signup(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Return staged reviews dated before their author signed up, with the difference in ``days_early``."""
    joined = lookup_join(
        reviews, dated_users(users).select("user_id", "member_since"), "user_id"
    )
    days_early = datediff("member_since", "date").alias("days_early")
    return joined.select(
        "review_id", "user_id", "date", "member_since", days_early
    ).where(col("days_early") > 0)


def suggest_id_case_fixes(
    child_df: DataFrame, key: str, parent_df: DataFrame
) -> DataFrame:
    """Suggest a ``likely_id`` for each orphaned ID that matches exactly one parent case-insensitively."""
    candidates = (
        parent_df.groupBy(lower(key).alias("folded"))
        .agg(F.min(key).alias("likely_id"), count("*").alias("matches"))
        .where(col("matches") == 1)
    )
    orphaned_ids = find_missing_parents(child_df, key, parent_df).withColumn(
        "folded", lower("missing_id")
    )
    return orphaned_ids.join(candidates, "folded").select(
        "missing_id", "likely_id", "row_count"
    )


def find_location_outliers(
    businesses: DataFrame, max_degrees: float = 2.0, min_businesses: int = 3
) -> DataFrame:
    """Find businesses more than ``max_degrees`` from their city centre and flag swapped coordinates.

    The centre is the midpoint of the city's densest one-degree grid cell, which must contain at least
    ``min_businesses`` businesses. Unlike a mean, this estimate is robust to the outliers being detected.
    Coordinates outside [-180, 180] are excluded from the estimate and always count as outliers.
    """
    city_keys = ("state", "normal_city")
    is_in_range = (F.abs("latitude") <= 180) & (F.abs("longitude") <= 180)
    geocoded = businesses.where(
        isnotnull("latitude") & isnotnull("longitude") & isnotnull("city")
    )
    geocoded = geocoded.withColumn("normal_city", normalized("city"))
    cell_counts = (
        geocoded.where(is_in_range)
        .groupBy(
            *city_keys,
            (floor("latitude") + 0.5).alias("north"),
            (floor("longitude") + 0.5).alias("east"),
        )
        .count()
    )
    centres = top_k_per_group(
        cell_counts, city_keys, [desc("count"), "north", "east"], 1
    )

    def is_near_centre(latitude: str, longitude: str) -> Column:
        lon_delta = pmod(col(longitude) - col("east") + 180, lit(360)) - 180
        return (
            is_in_range
            & (F.abs(col(latitude) - col("north")) <= max_degrees)
            & (F.abs(lon_delta) <= max_degrees)
        )

    joined = lookup_join(
        geocoded, centres.where(col("count") >= min_businesses), city_keys
    )
    return joined.where(~is_near_centre("latitude", "longitude")).select(
        "business_id",
        "state",
        "city",
        "latitude",
        "longitude",
        is_near_centre("longitude", "latitude").alias("is_swapped"),
    )


def count_visits_outside_hours(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Count timestamped visits, in total and outside opening hours, for each business with parseable hours.

    A high ``closed_share`` suggests stale hours. Unlisted days count as closed. Visits on days with unparseable
    hours count as unknown and are excluded from the share, unless the previous day's overnight hours cover them.
    """
    start_minute = (col("weekday") - 1) * MINUTES_PER_DAY + coalesce(
        "opens_minute", lit(0)
    )
    interval = struct(
        start_minute.alias("opens"),
        coalesce("open_minutes", lit(MINUTES_PER_DAY)).alias("minutes"),
    )
    weekly_hours = (
        parse_opening_hours(businesses)
        .groupBy("business_id")
        .agg(
            collect_list(when(isnotnull("open_minutes"), interval)).alias("open"),
            collect_list(when(isnull("open_minutes"), interval)).alias("unreadable"),
        )
        .where(size("open") > 0)
    )
    visits = visit_times(lookup_join(checkins, weekly_hours, "business_id")).where(
        isnotnull("visited_at")
    )
    minute_of_week = (
        weekday("visited_at") * MINUTES_PER_DAY
        + hour("visited_at") * 60
        + minute("visited_at")
    )

    def contains_visit(interval: Column) -> Column:
        return (
            pmod(col("minute") - interval["opens"], lit(7 * MINUTES_PER_DAY))
            < interval["minutes"]
        )

    is_open = exists("open", contains_visit)
    has_unknown_hours = exists("unreadable", contains_visit)
    visit_counts = (
        visits.withColumn("minute", minute_of_week)
        .groupBy("business_id")
        .agg(
            count("*").alias("visit_count"),
            count_if(~is_open & has_unknown_hours).alias("unknown_count"),
            count_if(~is_open & ~has_unknown_hours).alias("closed_count"),
        )
    )
    classified_count = col("visit_count") - col("unknown_count")
    return visit_counts.withColumn(
        "closed_share", try_divide("closed_count", classified_count)
    )
