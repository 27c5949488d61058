"""User activity analytics by signup cohort and elite status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    isnotnull,
    try_divide,
    year,
)

from starmart.functions.dates import day_of
from starmart.functions.numbers import listed_years, whole_number
from starmart.functions.ratings import mean_stars, rating_totals, summed_totals
from starmart.operators.joins import count_by, semi_join
from starmart.operators.reshape import union_all


def compute_cohort_retention(
    users: DataFrame, businesses: DataFrame, reviews: DataFrame, tips: DataFrame
) -> DataFrame:
    """Compute the share of each signup-year cohort that posts a review or tip ``years_since`` years later."""
    cohorts = users.select("user_id", year(day_of("member_since")).alias("cohort_year"))
    activity = union_all(
        df.select("user_id", "business_id", year("date").alias("year"))
        for df in (reviews, tips)
    )
    active_counts = (
        semi_join(activity, businesses, "business_id")
        .select("user_id", "year")
        .distinct()
        .join(cohorts, "user_id")
        .groupBy("cohort_year", (col("year") - col("cohort_year")).alias("years_since"))
        .agg(count("*").alias("active_users"))
        .where(col("years_since") >= 0)
    )
    with_cohort_size = active_counts.join(
        count_by(cohorts, "cohort_year", "cohort_size"), "cohort_year"
    )
    return with_cohort_size.withColumn(
        "retention", col("active_users") / col("cohort_size")
    )


def compare_elite_reviews(
    users: DataFrame, businesses: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate review metrics by year and by whether the reviewer was elite in that year."""
    useful_votes = whole_number("useful").cast("double")
    yearly = (
        semi_join(reviews, businesses, "business_id")
        .groupBy("user_id", year("date").alias("year"))
        .agg(
            *rating_totals(),
            F.sum(useful_votes).alias("useful_sum"),
            count(useful_votes).alias("useful_count"),
        )
        .where(isnotnull("year"))
    )
    totals = (
        yearly.join(
            users.select("user_id", listed_years("elite").alias("elite_years")),
            "user_id",
        )
        .groupBy("year", array_contains("elite_years", col("year")).alias("was_elite"))
        .agg(
            *summed_totals(),
            count("*").alias("reviewer_count"),
            try_divide(F.sum("useful_sum"), F.sum("useful_count")).alias("avg_useful"),
        )
    )
    return totals.select(
        "year",
        "was_elite",
        "review_count",
        "reviewer_count",
        mean_stars().alias("avg_stars"),
        "avg_useful",
    )
