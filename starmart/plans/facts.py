"""Fact table builders for daily check-ins, reviews and tips, with foreign keys to the dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, isnotnull, lit

from starmart.functions.dates import date_key, day_of
from starmart.functions.numbers import count_or_zero, whole_number
from starmart.operators.joins import semi_join, lookup_join
from starmart.operators.keys import (
    assign_keys,
    expand_duplicates_with_keys,
    collapse_duplicates,
)
from starmart.operators.reshape import split_long_lists, explode_items

# Exceeds the number of days in years 1 to 9999, so check-in keys cannot collide across businesses.
_DAYS_PER_BUSINESS = 1 << 22


def filter_linked_activity(
    activity: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the reviews or tips eligible for a fact table: those whose business and user both exist."""
    return semi_join(semi_join(activity, businesses, "business_id"), users, "user_id")


def with_dimension_keys(
    df: DataFrame, businesses: DataFrame, users: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``business_key`` and ``user_key``. Rows missing either are dropped unless ``how`` is "left"."""
    joined = lookup_join(
        df, businesses.select("business_id", "business_key"), "business_id", how
    )
    return lookup_join(joined, users.select("user_id", "user_key"), "user_id", how)


def is_linked() -> Column:
    """Return a predicate for rows from ``with_dimension_keys`` that matched both a business and a user."""
    return isnotnull("business_key") & isnotnull("user_key")


def build_fact_checkin(checkins: DataFrame, businesses: DataFrame) -> DataFrame:
    """Build ``fact_checkin`` as visit counts per business and day, retaining the ``date`` column.

    No visits are dropped: unknown businesses are grouped under a null key, unparseable timestamps under a null date.
    Visit lists are joined before the explode and partially aggregated in the task that explodes them.
    """
    business_keys = businesses.select("business_id", "business_key")
    joined = lookup_join(
        split_long_lists(checkins, "date"), business_keys, "business_id", "left"
    ).select("business_key", "date")
    visits = explode_items(joined, "date", "date").withColumn("date", day_of("date"))
    return aggregate_daily_visits(visits.withColumn("visit_count", lit(1)))


def aggregate_daily_visits(visit_counts: DataFrame) -> DataFrame:
    """Sum ``visit_count`` by ``business_key`` and ``date`` to produce ``fact_checkin`` rows."""
    daily_counts = visit_counts.groupBy("business_key", "date").agg(
        F.sum("visit_count").alias("visit_count")
    )
    return daily_counts.withColumns(
        {"date_key": date_key("date"), "checkin_key": _checkin_key()}
    )


def _checkin_key() -> Column:
    """Encode the business key and date as a single surrogate key that is deterministic across loads."""
    day_number = datediff("date", lit("0001-01-01")) + 1
    return count_or_zero("business_key") * _DAYS_PER_BUSINESS + count_or_zero(
        day_number
    )


def select_review_measures(reviews: DataFrame) -> DataFrame:
    """Drop ``text`` from staged reviews and parse ``useful`` as an integer."""
    return reviews.drop("text").withColumn("useful", whole_number("useful"))


def build_fact_review(
    reviews: DataFrame,
    businesses: DataFrame,
    users: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Build ``fact_review`` from staged reviews whose business and user exist, retaining the ``date`` column."""
    joined = with_dimension_keys(
        select_review_measures(reviews), businesses, users
    ).drop("business_id", "user_id")
    return assign_keys(joined, "review_id", "review_key", existing).withColumn(
        "date_key", date_key("date")
    )


def build_fact_tip(
    tips: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Build ``fact_tip`` from staged tips whose business and user exist, retaining the ``date`` column."""
    joined = with_dimension_keys(collapse_duplicates(tips), businesses, users).drop(
        "business_id", "user_id"
    )
    return expand_duplicates_with_keys(joined, "tip_key").withColumn(
        "date_key", date_key("date")
    )
