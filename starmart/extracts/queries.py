"""Extract queries over the export in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, trim
from starmart.functions.dates import calendar_parts, day_of
from starmart.functions.text import is_item, item_count
from starmart.operators.joins import count_by, lookup_join, with_child_counts
from starmart.operators.keys import assign_keys
from starmart.operators.reshape import (
    explode_columns,
    explode_items,
    flatten_struct,
    union_all,
)
from starmart.plans import dimensions, facts, staging
from starmart.schemas.attributes import ATTRIBUTES, AttributeKind
from starmart.schemas.raw import COMPLIMENTS, REACTIONS, WEEKDAYS
from starmart.sources.export import Export


def business_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's address, reading only the required columns."""
    businesses = Export(spark, data_dir).businesses
    return businesses.select(
        "business_id", col("address").alias("street"), "postal_code", "city", "state"
    )


def users_under_warehouse_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged users with columns renamed to match the warehouse schema."""
    return staging.staged_users(Export(spark, data_dir).users).withColumnsRenamed(
        dimensions.USER_RENAMES
    )


def reviews_without_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed reviews without their text, as input to the dimension key lookups."""
    return facts.select_review_measures(
        staging.staged_reviews(Export(spark, data_dir).reviews)
    )


def filled_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend lists that are not null, blank or a placeholder."""
    return (
        Export(spark, data_dir)
        .users.where(is_item(trim("friends")))
        .select("user_id", "friends")
    )


def zero_filled_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's reaction and compliment counters, with nulls filled with 0."""
    return (
        Export(spark, data_dir)
        .users.select("user_id", *REACTIONS, *COMPLIMENTS)
        .fillna(0)
    )


def flat_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each business's raw opening hours into one column per weekday."""
    nested_hours = Export(spark, data_dir).businesses.select("business_id", "hours")
    return flatten_struct(
        nested_hours, "hours", {weekday: weekday.lower() for weekday in WEEKDAYS}
    )


def user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key assigned to each user in an initial load."""
    return assign_keys(
        Export(spark, data_dir).users.select("user_id"), "user_id", "user_key"
    )


def business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from business id to surrogate key used by the fact tables in an initial load."""
    return dimensions.assign_business_keys(Export(spark, data_dir).businesses).select(
        "business_key", "business_id"
    )


def list_sizes_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged friend edges and elite years of every user."""
    users = Export(spark, data_dir).users
    children = {
        "friend_count": staging.explode_friend_edges(users),
        "elite_year_count": staging.elite_years(users),
    }
    return with_child_counts(users.select("user_id"), "user_id", **children)


def keyed_visit_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each visit list with its business key, which is null if unmatched."""
    visit_counts = Export(spark, data_dir).checkins.select(
        "business_id", item_count("date").alias("visit_count")
    )
    return lookup_join(
        visit_counts, business_keys(spark, data_dir), "business_id", "left"
    )


def linked_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that match both a business and a user, with both surrogate keys."""
    reviews = Export(spark, data_dir).reviews.select(
        "review_id", "business_id", "user_id"
    )
    return facts.with_dimension_keys(
        reviews, business_keys(spark, data_dir), user_keys(spark, data_dir)
    )


def edges_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count friend edges per user, omitting users with none."""
    return count_by(
        staging.explode_friend_edges(Export(spark, data_dir).users),
        "user_id",
        "friend_count",
    )


def visits_per_listed_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per business id and date, before unknown businesses are grouped together."""
    visits = staging.explode_visit_dates(Export(spark, data_dir).checkins)
    return visits.groupBy("business_id", "date").agg(count("*").alias("visit_count"))


def visited_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct visit dates, with null for unparseable values."""
    return (
        staging.explode_visit_dates(Export(spark, data_dir).checkins)
        .select("date")
        .distinct()
    )


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates across visits, reviews and tips, with null for unparseable values."""
    export = Export(spark, data_dir)
    event_dfs = (
        staging.explode_visit_dates(export.checkins),
        staging.staged_reviews(export.reviews),
        staging.stage_tips(export.tips),
    )
    return union_all(df.select("date") for df in event_dfs).distinct()


def listed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each category list into one row per item, keeping duplicates."""
    category_lists = Export(spark, data_dir).businesses.select(
        "business_id", "categories"
    )
    return explode_items(category_lists, "categories", "category")


def parsed_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's raw timestamp string and the date parsed from it."""
    reviews = Export(spark, data_dir).reviews
    return reviews.select(
        "review_id", col("date").alias("time_text"), day_of("date").alias("date")
    )


def typed_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tips with the date and compliment count parsed; unparseable values become null."""
    return staging.stage_tips(Export(spark, data_dir).tips)


def joining_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar parts of each user's signup date."""
    signup_dates = staging.dated_users(Export(spark, data_dir).users).select(
        "user_id", "member_since"
    )
    return signup_dates.withColumns(calendar_parts("member_since"))


def user_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's compliment and reaction totals; a total is null if any of its counters is null."""
    profiles = dimensions.build_user_profiles(Export(spark, data_dir).users)
    return profiles.select("user_id", "compliment_count", "reaction_count")
