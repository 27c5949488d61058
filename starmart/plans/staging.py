"""Raw-to-staging transformations. All are row-level, and only very large visit lists are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart.functions.dates import day_of, time_of
from starmart.functions.numbers import whole_number
from starmart.operators.reshape import split_long_lists, explode_items, flatten_struct
from starmart.schemas.attributes import ATTRIBUTES


def dated_users(users: DataFrame) -> DataFrame:
    """Parse ``member_since`` as a date in raw user records."""
    return users.withColumn("member_since", day_of("member_since"))


def staged_users(users: DataFrame) -> DataFrame:
    """Parse ``member_since`` and drop the ``friends`` and ``elite`` lists, which are staged in separate tables."""
    return dated_users(users).drop("friends", "elite")


def explode_friend_edges(users: DataFrame) -> DataFrame:
    """Explode ``friends`` into directed edges, keeping duplicates, self-loops and unknown IDs."""
    return explode_items(users.select("user_id", "friends"), "friends", "friend_id")


def elite_years(users: DataFrame) -> DataFrame:
    """Explode ``elite`` into one row per listed year. Unparseable years are kept as null."""
    exploded = explode_items(users.select("user_id", "elite"), "elite", "year")
    return exploded.withColumn("year", whole_number("year", "int"))


def staged_reviews(reviews: DataFrame) -> DataFrame:
    """Parse the ``date`` column of raw reviews as a date."""
    return reviews.withColumn("date", day_of("date"))


def stage_tips(tips: DataFrame) -> DataFrame:
    """Parse ``date`` as a date and ``compliment_count`` as an integer in raw tips."""
    return tips.withColumns(
        {"date": day_of("date"), "compliment_count": whole_number("compliment_count")}
    )


def explode_visit_dates(checkins: DataFrame) -> DataFrame:
    """Explode check-ins into one row per visit, with the parsed date in ``date``."""
    return _explode_visits(checkins, "date").withColumn("date", day_of("date"))


def visit_times(checkins: DataFrame) -> DataFrame:
    """Explode check-ins into one row per visit, with the parsed timestamp in ``visited_at``."""
    return _explode_visits(checkins, "visited_at").withColumn(
        "visited_at", time_of("visited_at")
    )


def _explode_visits(checkins: DataFrame, output_column: str) -> DataFrame:
    """Explode visit lists, splitting long ones first because a business's full history can overload one task."""
    return explode_items(split_long_lists(checkins, "date"), "date", output_column)


def flatten_attributes(businesses: DataFrame, origin: str) -> DataFrame:
    """Flatten the raw ``attributes`` struct into columns. Raise if an expected attribute field is missing."""
    nested = businesses.select(lit(origin).alias("origin"), "business_id", "attributes")
    return flatten_struct(
        nested,
        "attributes",
        {attribute.field: attribute.column for attribute in ATTRIBUTES},
    )
