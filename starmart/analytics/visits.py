"""Visit metrics by time period, location and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    grouping_id,
    hour,
    lag,
    lead,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
    year,
)

from starmart.analytics import CITY_COLUMNS, LOCATION_HIERARCHY
from starmart.functions.dates import iso_weekday
from starmart.functions.text import distinct_items, item_count
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_k_per_group
from starmart.plans.staging import explode_visit_dates, visit_times


def count_visits_per_business(checkins: DataFrame) -> DataFrame:
    """Count visits per visited business id, including unparseable timestamps, without exploding the lists."""
    totals = checkins.groupBy("business_id").agg(
        F.sum(item_count("date")).alias("visit_count")
    )
    return totals.where(col("visit_count") > 0)


def count_visits_per_period(checkins: DataFrame, period: str) -> DataFrame:
    """Count visits with a valid date by business id and ``<period>_start`` ("week", "month" or "year")."""
    period_start = trunc("date", period).alias(f"{period}_start")
    totals = (
        explode_visit_dates(checkins)
        .groupBy("business_id", period_start)
        .agg(count("date").alias("visit_count"))
    )
    return totals.where(col("visit_count") > 0)


def build_yearly_rollup(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Roll up yearly counts of visits and visited businesses from postal code (``depth`` 3) to the total (0)."""
    business_visits = count_visits_per_period(checkins, "year").join(
        businesses, "business_id"
    )
    grouping_sets = [
        ("year", *LOCATION_HIERARCHY[:depth])
        for depth in range(len(LOCATION_HIERARCHY) + 1)
    ]
    totals = (
        business_visits.withColumn("year", year("year_start"))
        .groupingSets(grouping_sets, "year", *LOCATION_HIERARCHY)
        .agg(
            (len(LOCATION_HIERARCHY) - bit_count(grouping_id())).alias("depth"),
            F.sum("visit_count").alias("visit_count"),
            count("*").alias("business_count"),
        )
    )
    return totals.select(
        "year", "depth", *LOCATION_HIERARCHY, "visit_count", "business_count"
    )


def get_top_categories(
    businesses: DataFrame, checkins: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` most visited categories per location, with their share of the location's total visits."""
    business_visits = count_visits_per_business(checkins).join(
        businesses, "business_id"
    )
    totals = business_visits.groupBy(*CITY_COLUMNS).agg(
        F.sum("visit_count").alias("place_visits")
    )
    category_visits = (
        business_visits.withColumn("category", explode(distinct_items("categories")))
        .groupBy(*CITY_COLUMNS, "category")
        .agg(F.sum("visit_count").alias("visit_count"))
    )
    top_categories = top_k_per_group(
        category_visits, CITY_COLUMNS, [desc("visit_count"), "category"], k
    )
    share = (col("visit_count") / col("place_visits")).alias("visit_share")
    return lookup_join(top_categories, totals, CITY_COLUMNS).select(
        *CITY_COLUMNS, "rank", "category", "visit_count", share
    )


def compute_weekly_growth(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Compute weekly visits and week-over-week growth per location, zero-filling gaps between visited weeks."""
    window = Window.partitionBy(*CITY_COLUMNS).orderBy("week_start")
    weekly = (
        lookup_join(
            count_visits_per_period(checkins, "week"), businesses, "business_id"
        )
        .groupBy(*CITY_COLUMNS, "week_start")
        .agg(F.sum("visit_count").alias("visit_count"))
        .withColumn(
            "gap_days",
            coalesce(datediff(lead("week_start").over(window), "week_start"), lit(7)),
        )
    )
    gap_filled = weekly.withColumn(
        "offset", explode(sequence(lit(0), col("gap_days") - 7, lit(7)))
    ).select(
        *CITY_COLUMNS,
        date_add("week_start", "offset").alias("week_start"),
        when(col("offset") == 0, col("visit_count")).otherwise(0).alias("visit_count"),
    )
    growth = try_divide(col("visit_count") - col("previous_count"), "previous_count")
    return gap_filled.withColumn(
        "previous_count", lag("visit_count").over(window)
    ).withColumn("growth", growth)


def compute_hourly_profile(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Count visits by category, weekday and hour, with their ``share`` of the category's timestamped visits."""
    hourly = (
        visit_times(checkins)
        .groupBy(
            "business_id",
            iso_weekday("visited_at").alias("weekday"),
            hour("visited_at").alias("hour"),
        )
        .agg(count("visited_at").alias("visit_count"))
        .where(col("visit_count") > 0)
    )
    categories = businesses.select(
        "business_id", explode(distinct_items("categories")).alias("category")
    )
    profile = (
        hourly.join(categories, "business_id")
        .groupBy("category", "weekday", "hour")
        .agg(F.sum("visit_count").alias("visit_count"))
    )
    category_visits = F.sum("visit_count").over(Window.partitionBy("category"))
    return profile.withColumn("share", col("visit_count") / category_visits)
