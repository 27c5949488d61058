"""Business rating and review analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    isnotnull,
    month,
    trunc,
    when,
    year,
)

from starmart.functions import attributes
from starmart.functions.numbers import count_or_zero
from starmart.functions.ratings import mean_stars, rating_totals, summed_totals
from starmart.operators.joins import semi_join
from starmart.operators.overlap import find_top_overlaps
from starmart.operators.reshape import explode_columns
from starmart.plans.facts import filter_linked_activity
from starmart.schemas.attributes import ATTRIBUTES, Attribute, AttributeKind


def aggregate_business_ratings(
    reviews: DataFrame, users: DataFrame, *group_cols: Column
) -> DataFrame:
    """Aggregate rating totals by business id and any ``group_cols``, excluding reviews from unknown users."""
    return (
        semi_join(reviews, users, "user_id")
        .groupBy("business_id", *group_cols)
        .agg(*rating_totals())
    )


def build_review_cube(
    businesses: DataFrame,
    reviews: DataFrame,
    users: DataFrame,
    level: Sequence[str] = ("state",),
) -> DataFrame:
    """Build a cube of review counts and average stars over the year and the business columns in ``level``."""
    yearly = aggregate_business_ratings(reviews, users, year("date").alias("year"))
    cube = (
        yearly.join(businesses.select("business_id", *level), "business_id")
        .cube(*level, "year")
        .agg(grouping_id().cast("int").alias("grouping_id"), *summed_totals())
    )
    return cube.select(
        *level, "year", "grouping_id", "review_count", mean_stars().alias("avg_stars")
    )


def compute_rating_trend(
    businesses: DataFrame, reviews: DataFrame, users: DataFrame, months: int = 12
) -> DataFrame:
    """Compute each business's average stars per month, over the trailing ``months``, and cumulatively."""
    valid_reviews = reviews.where(isnotnull("stars") & isnotnull("date"))
    monthly = aggregate_business_ratings(
        valid_reviews, users, trunc("date", "month").alias("month_start")
    )
    window = Window.partitionBy("business_id").orderBy(
        year("month_start") * 12 + month("month_start")
    )
    trailing = window.rangeBetween(1 - months, 0)
    running = window.rangeBetween(Window.unboundedPreceding, 0)
    star_sum = F.sum("star_sum")
    review_count = F.sum("review_count")
    return monthly.join(businesses, "business_id", "left_semi").select(
        "business_id",
        "month_start",
        "review_count",
        mean_stars().alias("avg_stars"),
        (star_sum.over(trailing) / review_count.over(trailing)).alias(
            "trailing_avg_stars"
        ),
        review_count.over(running).alias("running_count"),
        (star_sum.over(running) / review_count.over(running)).alias(
            "running_avg_stars"
        ),
    )


def ratings_by_attribute(
    businesses: DataFrame, reviews: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute business count, review count and average stars per cleaned value of each single-valued attribute."""
    business_ratings = businesses.select("business_id", "attributes").join(
        aggregate_business_ratings(reviews, users), "business_id", "left"
    )
    attribute_values = {
        a.field: _value_label(a)
        for a in ATTRIBUTES
        if a.kind is not AttributeKind.DICTIONARY
    }
    totals = (
        business_ratings.select(
            "*", explode_columns(attribute_values, "attribute", "value")
        )
        .where(isnotnull("value"))
        .groupBy("attribute", "value")
        .agg(count("*").alias("business_count"), *summed_totals())
        .withColumns(
            {"review_count": count_or_zero("review_count"), "avg_stars": mean_stars()}
        )
    )
    return totals.select(
        "attribute", "value", "business_count", "review_count", "avg_stars"
    )


def _value_label(attribute: Attribute) -> Column:
    cleaned = attributes.cleaned(attribute)
    return (
        cleaned
        if attribute.kind is AttributeKind.CHOICE
        else when(cleaned.isNotNull(), attributes.raw_text(attribute))
    )


def find_similar_businesses(
    businesses: DataFrame,
    reviews: DataFrame,
    users: DataFrame,
    k: int = 5,
    min_shared: int = 2,
) -> DataFrame:
    """For each business, return the top ``k`` others by Jaccard similarity of their reviewer sets."""
    business_reviewers = filter_linked_activity(
        reviews.select("business_id", "user_id").distinct(), businesses, users
    )
    memberships = business_reviewers.select(
        col("business_id").alias("item"), col("user_id").alias("group")
    )
    top_matches = find_top_overlaps(memberships, k, "similarity", min_shared).select(
        "item", "rank", "other", "shared", "similarity"
    )
    return top_matches.toDF(
        "business_id", "rank", "other_id", "shared_reviewers", "similarity"
    )
