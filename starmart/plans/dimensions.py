"""Dimension tables for businesses and their details, users, and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    split,
    try_divide,
    when,
)

from starmart.functions import attributes
from starmart.functions.dates import calendar_parts, date_from_key
from starmart.functions.numbers import row_total
from starmart.functions.text import distinct_items, item_count
from starmart.operators.joins import lookup_join, with_child_counts
from starmart.operators.keys import assign_keys
from starmart.operators.reshape import explode_columns, union_all
from starmart.plans.staging import staged_users
from starmart.schemas.attributes import ATTRIBUTES, AttributeKind
from starmart.schemas.raw import COMPLIMENTS, REACTIONS, WEEKDAYS

BUSINESS_VALUE_COLUMNS = (
    "name",
    "categories",
    "stars",
    "address",
    "postal_code",
    "city",
    "state",
)
USER_RENAMES = {
    "name": "first_name",
    "member_since": "created_date",
    "fans": "follower_count",
}

MINUTES_PER_DAY = 24 * 60
_CLOCK_TIME_PATTERN = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]"


def assign_business_keys(
    businesses: DataFrame, locations: DataFrame | None = None
) -> DataFrame:
    """Assign surrogate keys to build the combined rows of ``dim_business`` and ``dim_location``.

    Each business has its own location row with the same key, even when several businesses share an address.
    Locations are written first, so the existing ``locations`` table holds every key assigned so far.
    """
    existing = (
        None
        if locations is None
        else locations.withColumnRenamed("location_key", "business_key")
    )
    keyed = assign_keys(
        businesses.select("business_id", *BUSINESS_VALUE_COLUMNS),
        "business_id",
        "business_key",
        existing,
    )
    return keyed.withColumn("location_key", col("business_key"))


def build_user_profiles(users: DataFrame) -> DataFrame:
    """Build the ``dim_user`` attributes from raw users. List items are counted per row, without a shuffle."""
    users_with_counts = users.withColumns(
        {"friend_count": item_count("friends"), "elite_year_count": item_count("elite")}
    )
    return _finalize_profiles(staged_users(users_with_counts))


def build_user_profiles_from_staging(
    users: DataFrame, friends: DataFrame, elite: DataFrame
) -> DataFrame:
    """Build the ``dim_user`` attributes from the three staging tables."""
    return _finalize_profiles(
        with_child_counts(
            users, "user_id", friend_count=friends, elite_year_count=elite
        )
    )


def _finalize_profiles(users: DataFrame) -> DataFrame:
    totals = {
        "compliment_count": row_total(COMPLIMENTS),
        "reaction_count": row_total(REACTIONS),
    }
    return (
        users.withColumns(totals)
        .drop(*COMPLIMENTS, *REACTIONS)
        .withColumnsRenamed(USER_RENAMES)
    )


def assign_user_keys(
    profiles: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Assign surrogate keys to build ``dim_user``. Users in ``existing`` keep their key."""
    return assign_keys(profiles, "user_id", "user_key", existing)


def build_dim_date(*dfs: DataFrame) -> DataFrame:
    """Build ``dim_date`` with one row per distinct non-null ``date`` across the inputs."""
    dates = union_all(df.select("date") for df in dfs).distinct()
    return dates.where(isnotnull("date")).withColumns(calendar_parts("date"))


def get_fact_dates(fact: DataFrame) -> DataFrame:
    """Convert a fact table's distinct date keys to a ``date`` column."""
    return (
        fact.select("date_key")
        .distinct()
        .select(date_from_key("date_key").alias("date"))
    )


def build_dim_elite_year(elite: DataFrame, users: DataFrame) -> DataFrame:
    """Build ``dim_elite_year`` by joining each user's distinct non-null elite years to ``dim_user``."""
    return lookup_join(elite.where(isnotnull("year")).distinct(), users, "user_id")


def build_dim_attributes(businesses: DataFrame, business_keys: DataFrame) -> DataFrame:
    """Build ``dim_attributes`` with each business's key and its 39 cleaned attributes."""
    cleaned = (
        attributes.cleaned(attribute).alias(attribute.column)
        for attribute in ATTRIBUTES
    )
    keys = business_keys.select("business_id", "business_key")
    return businesses.select("business_id", *cleaned).join(keys, "business_id")


def explode_dictionary_flags(businesses: DataFrame) -> DataFrame:
    """Return one row per business, dictionary attribute and key. ``None`` values become a null ``flag_value``."""
    raw_values = {
        a.field: attributes.raw_text(a)
        for a in ATTRIBUTES
        if a.kind is AttributeKind.DICTIONARY
    }
    entries = explode(attributes.dictionary(col("text"))).alias("flag", "flag_value")
    unpivoted = businesses.select(
        "business_id", explode_columns(raw_values, "attribute", "text")
    )
    return unpivoted.select("business_id", "attribute", entries)


def explode_business_categories(businesses: DataFrame) -> DataFrame:
    """Return one row per business and distinct category. Weights sum to 1 for each business."""
    parsed = businesses.select(
        "business_id", distinct_items("categories").alias("categories")
    )
    weighted = parsed.withColumn("weight", try_divide(lit(1.0), size("categories")))
    return weighted.select(
        "business_id", explode("categories").alias("category"), "weight"
    )


def build_category_bridge(
    business_categories: DataFrame, business_keys: DataFrame, category_keys: DataFrame
) -> DataFrame:
    """Build ``bridge_business_category`` from the output of ``explode_business_categories``."""
    return lookup_join(
        lookup_join(business_categories, business_keys, "business_id"),
        category_keys,
        "category",
    )


def parse_opening_hours(businesses: DataFrame) -> DataFrame:
    """Parse hours into minutes after midnight, one row per business and listed weekday. Malformed hours become null.

    A closing time at or before the opening time falls on the next day, so ``0:0-0:0`` is open for 1440 minutes.
    """
    weekly_hours = array(*(f"hours.{weekday}" for weekday in WEEKDAYS))
    daily_hours = businesses.select(
        "business_id", posexplode(weekly_hours).alias("index", "text")
    ).dropna(subset="text")
    time_parts = when(
        col("text").rlike(rf"^{_CLOCK_TIME_PATTERN}-{_CLOCK_TIME_PATTERN}\z"),
        split("text", "[:-]"),
    )

    def minute_of_day(index: int) -> Column:
        return col("numbers")[index] * 60 + col("numbers")[index + 1]

    opens_minute = minute_of_day(0)
    closes_minute = minute_of_day(2)
    return daily_hours.withColumn("numbers", time_parts.cast("array<int>")).select(
        "business_id",
        (col("index") + 1).alias("weekday"),
        opens_minute.alias("opens_minute"),
        closes_minute.alias("closes_minute"),
        (pmod(closes_minute - opens_minute - 1, lit(MINUTES_PER_DAY)) + 1).alias(
            "open_minutes"
        ),
    )
