"""Report queries that run against the export in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import (
    competitors,
    geography,
    marts,
    reviews,
    sketches,
    users,
    visits,
    word_of_mouth,
)
from starmart.jobs.tables import (
    load_attributes,
    load_categories,
    load_dimensions,
    load_reviews,
)
from starmart.plans.staging import staged_reviews, stage_tips
from starmart.sources.export import Export
from starmart.sources.parquet_store import ParquetStore


def geo_business_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses at the state, city and postal code levels."""
    return geography.count_businesses(Export(spark, data_dir).businesses)


def geo_top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three businesses in each city."""
    export = Export(spark, data_dir)
    return geography.get_top_businesses(
        export.businesses, staged_reviews(export.reviews), export.users
    )


def geo_parking_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses that offer parking, per city and overall."""
    return geography.count_businesses_with_parking(Export(spark, data_dir).businesses)


def geo_category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct business categories in each city."""
    return geography.count_categories(Export(spark, data_dir).businesses)


def geo_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and distinct reviewers for the businesses in each city."""
    export = Export(spark, data_dir)
    return geography.count_visits_and_reviewers(
        export.businesses, export.checkins, staged_reviews(export.reviews), export.users
    )


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open competitors within 500 metres of each open business."""
    return competitors.find_nearby_competitors(Export(spark, data_dir).businesses)


def rollup_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly visits by postal code, city and state, with a total for each year."""
    export = Export(spark, data_dir)
    return visits.build_yearly_rollup(export.businesses, export.checkins)


def city_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most visited categories in each city."""
    export = Export(spark, data_dir)
    return visits.get_top_categories(export.businesses, export.checkins)


def city_weekly_visit_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled weekly visit counts and week-over-week growth for each city."""
    export = Export(spark, data_dir)
    return visits.compute_weekly_growth(export.businesses, export.checkins)


def checkin_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of visits by weekday and hour for each category."""
    export = Export(spark, data_dir)
    return visits.compute_hourly_profile(export.businesses, export.checkins)


def cube_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review counts and average stars by state and year, with all subtotals."""
    export = Export(spark, data_dir)
    return reviews.build_review_cube(
        export.businesses, staged_reviews(export.reviews), export.users
    )


def business_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, trailing 12-month and cumulative average ratings for each business."""
    export = Export(spark, data_dir)
    return reviews.compute_rating_trend(
        export.businesses, staged_reviews(export.reviews), export.users
    )


def attribute_rating_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings across the values of each attribute, such as price range or noise level."""
    export = Export(spark, data_dir)
    return reviews.ratings_by_attribute(
        export.businesses, staged_reviews(export.reviews), export.users
    )


def co_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business, return the five others with the highest reviewer overlap."""
    export = Export(spark, data_dir)
    return reviews.find_similar_businesses(
        export.businesses, staged_reviews(export.reviews), export.users
    )


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for each signup cohort, based on review and tip activity."""
    export = Export(spark, data_dir)
    return users.compute_cohort_retention(
        export.users,
        export.businesses,
        staged_reviews(export.reviews),
        stage_tips(export.tips),
    )


def elite_review_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's reviews from elite and non-elite users, using their status in that year."""
    export = Export(spark, data_dir)
    return users.compare_elite_reviews(
        export.users, export.businesses, staged_reviews(export.reviews)
    )


def friend_preceded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each review, count the reviewer's friends who reviewed the business earlier and average their stars."""
    export = Export(spark, data_dir)
    return word_of_mouth.aggregate_prior_friend_reviews(
        export.users, export.businesses, staged_reviews(export.reviews)
    )


def mart_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review star schema, register its SQL views, and return the denormalized view."""
    export = Export(spark, data_dir)
    store = ParquetStore.temporary(spark)
    load_dimensions(export.businesses, export.users, store)
    load_reviews(staged_reviews(export.reviews), store)
    marts.publish_views(store)
    return spark.table("mart_reviews")


def mart_business_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the mart of monthly visits, reviews and tips per business."""
    export = Export(spark, data_dir)
    store = ParquetStore.temporary(spark)
    mart_df = marts.build_business_month_mart(
        export.businesses,
        export.users,
        export.checkins,
        staged_reviews(export.reviews),
        stage_tips(export.tips),
    )
    store.replace(marts.MART_BUSINESS_MONTH, mart_df)
    return store.read(marts.MART_BUSINESS_MONTH)


def approx_reviewers_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an HLL sketch of reviewers per city and year, then merge the sketches to estimate each rollup level."""
    export = Export(spark, data_dir)
    store = ParquetStore.temporary(spark)
    sketch_df = sketches.audience_sketches(
        export.businesses, staged_reviews(export.reviews), export.users
    )
    store.replace(sketches.AUDIENCE_SKETCHES, sketch_df)
    return sketches.estimate_distinct_reviewers(store.read(sketches.AUDIENCE_SKETCHES))


def approx_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of friend, follower and review counts per user, by signup year."""
    return sketches.estimate_user_quantiles(Export(spark, data_dir).users)
