"""Data marts: denormalized warehouse tables and views for SQL users and dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    isnotnull,
    size,
    trunc,
)

from starmart.analytics import CITY_COLUMNS
from starmart.analytics.geography import top_k_per_location
from starmart.analytics.reviews import aggregate_business_ratings
from starmart.analytics.visits import count_visits_per_period
from starmart.functions.numbers import count_or_zero
from starmart.functions.ratings import mean_stars, summed_totals
from starmart.operators.joins import semi_join, lookup_join, with_child_counts
from starmart.operators.reshape import union_all
from starmart.plans.views import read_businesses_with_location, register_views
from starmart.schemas.table import BIGINT, DATE, DOUBLE, STRING, Table, record
from starmart.schemas.warehouse import (
    BRIDGE_BUSINESS_CATEGORY,
    DIM_ATTRIBUTES,
    FACT_CHECKIN,
    FACT_REVIEW,
)
from starmart.sources.store import TableStore

MART_BUSINESS_MONTH = Table(
    "mart_business_month",
    record(
        business_id=STRING,
        month_start=DATE,
        visit_count=BIGINT,
        review_count=BIGINT,
        tip_count=BIGINT,
        avg_stars=DOUBLE,
    ),
    key=("business_id", "month_start"),
    sort_by=("month_start",),
)

# The fact table is shuffled at most twice: businesses are pre-joined to locations, and date is derived from date_key.
REVIEW_MART_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW mart_reviews AS
SELECT review.review_id, business.business_id, writer.user_id,
       review.stars, review.cool, review.funny, review.useful,
       business.name AS business_name, business.stars AS business_stars, business.categories,
       business.state, business.city, business.postal_code,
       writer.first_name, writer.follower_count, writer.friend_count,
       make_date(date_key DIV 10000, date_key DIV 100 % 100, date_key % 100) AS date,
       year(date) AS year, month(date) AS month, weekofyear(date) AS week
FROM fact_review AS review
JOIN dim_user AS writer USING (user_key)
JOIN (
    SELECT dim_business.*, state, city, postal_code FROM dim_business JOIN dim_location USING (location_key)
) AS business USING (business_key)
"""


def publish_views(store: TableStore) -> None:
    """Register the stored tables and the denormalized ``mart_reviews`` view for use with ``spark.sql``."""
    if FACT_REVIEW.name in register_views(store):
        store.spark.sql(REVIEW_MART_VIEW)


def build_business_month_mart(
    businesses: DataFrame,
    users: DataFrame,
    checkins: DataFrame,
    reviews: DataFrame,
    tips: DataFrame,
) -> DataFrame:
    """Aggregate visits, reviews and tips by business and month.

    The three sources are aggregated separately and then unioned to avoid join fan-out.
    """
    month = trunc("date", "month").alias("month_start")
    parts = [
        count_visits_per_period(checkins, "month"),
        aggregate_business_ratings(reviews, users, month),
        semi_join(tips, users, "user_id")
        .groupBy("business_id", month)
        .agg(count("*").alias("tip_count")),
    ]
    monthly = (
        union_all(parts, fill_missing=True)
        .join(businesses.select("business_id"), "business_id")
        .groupBy("business_id", "month_start")
        .agg(
            *summed_totals(),
            *(F.sum(name).alias(name) for name in ("visit_count", "tip_count")),
        )
        .where(isnotnull("month_start"))
    )
    count_cols = [
        count_or_zero(name).alias(name)
        for name in ("visit_count", "review_count", "tip_count")
    ]
    return monthly.select(
        "business_id", "month_start", *count_cols, mean_stars().alias("avg_stars")
    )


def summarize_locations(
    store: TableStore, level: Sequence[str] = CITY_COLUMNS
) -> DataFrame:
    """Return one summary row per location. Requires an extended warehouse with its incremental batches merged.

    Each row has the top-ranked business and counts of businesses, businesses with parking, distinct categories,
    visits and distinct reviewers.
    """
    businesses = read_businesses_with_location(store)
    reviews = store.read(FACT_REVIEW)

    def aggregate_by_location(df: DataFrame, **aggregations: Column) -> DataFrame:
        with_location = lookup_join(
            df, businesses.select("business_key", *level), "business_key"
        )
        return with_location.groupBy(*level).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )

    top_businesses = top_k_per_location(
        with_child_counts(businesses, "business_key", review_count=reviews), level, 1
    )
    metric_dfs = [
        businesses.groupBy(*level).agg(count("*").alias("business_count")),
        aggregate_by_location(
            store.read(DIM_ATTRIBUTES),
            parking_count=count_if(size("business_parking") > 0),
        ),
        aggregate_by_location(
            store.read(BRIDGE_BUSINESS_CATEGORY),
            category_count=count_distinct("category_key"),
        ),
        aggregate_by_location(
            store.read(FACT_CHECKIN), visit_count=F.sum("visit_count")
        ),
        aggregate_by_location(reviews, reviewer_count=count_distinct("user_key")),
    ]
    count_cols = [
        count_or_zero(F.max(df.columns[-1])).alias(df.columns[-1]) for df in metric_dfs
    ]
    return (
        union_all(
            [*metric_dfs, top_businesses.select(*level, "business_id", "name")],
            fill_missing=True,
        )
        .groupBy(*level)
        .agg(
            *count_cols,
            F.max("business_id").alias("best_business_id"),
            F.max("name").alias("best_business_name"),
        )
    )
