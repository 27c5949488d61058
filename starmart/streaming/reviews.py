"""Streaming queries that maintain current reviews, review volume per city and business ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, trunc, when
from pyspark.sql.streaming import StreamingQuery

from starmart.analytics import CITY_COLUMNS
from starmart.analytics.reviews import aggregate_business_ratings
from starmart.functions.numbers import count_or_zero
from starmart.functions.ratings import mean_stars, summed_totals
from starmart.operators.joins import semi_join, lookup_join
from starmart.plans.history import get_unapplied_updates
from starmart.plans.staging import staged_reviews
from starmart.schemas.table import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    Partitioning,
    Table,
    record,
)
from starmart.scratch import materialize
from starmart.sources.parquet_store import ParquetStore
from starmart.streaming.batches import add_to_totals, start_foreach_batch

CURRENT_REVIEWS = Table(
    "current_reviews",
    record(
        review_id=STRING,
        delivered_at=TIMESTAMP,
        update_id=BIGINT,
        user_id=STRING,
        business_id=STRING,
        stars=DOUBLE,
        date=DATE,
        business_known=BOOLEAN,
        state=STRING,
        city=STRING,
    ),
    key=("review_id",),
    partitioning=Partitioning.by_hash("review_id"),
)

CITY_REVIEW_WINDOWS = Table(
    "city_review_windows",
    record(
        state=STRING,
        city=STRING,
        window_start=DATE,
        review_count=BIGINT,
        rated_count=BIGINT,
        star_sum=DOUBLE,
    ),
    key=("state", "city", "window_start"),
    partitioning=Partitioning(
        "window_start", "year(window_start) * 100 + month(window_start)"
    ),
)

# The version of each review that currently contributes to its business's rating.
COUNTED_REVIEWS = Table(
    "counted_reviews",
    record(
        review_id=STRING,
        delivered_at=TIMESTAMP,
        update_id=BIGINT,
        business_id=STRING,
        stars=DOUBLE,
    ),
    key=("review_id",),
    partitioning=Partitioning.by_hash("review_id"),
)

# Unlike a floating-point sum, integer counts per star value can be retracted exactly when a review is edited.
STAR_COUNTS = Table(
    "business_star_counts",
    record(business_id=STRING, stars=DOUBLE, review_count=BIGINT),
    key=("business_id", "stars"),
    partitioning=Partitioning.by_hash("business_id"),
)

# Spark aligns windows with 1 January 1970, a Thursday.
_MONDAY_WINDOW_OFFSET = "4 days"


def start_current_reviews_stream(
    updates: DataFrame,
    businesses: DataFrame,
    store: ParquetStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each review's latest update, enriched with the business location, into ``current_reviews``."""
    locations = businesses.select(
        "business_id", lit(True).alias("business_known"), *CITY_COLUMNS
    )

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        new_updates = get_unapplied_updates(
            batch_df, store.read_touched(CURRENT_REVIEWS, batch_df), "review_id"
        )
        enriched_updates = lookup_join(
            new_updates, locations, "business_id", "left"
        ).fillna({"business_known": False})
        store.upsert(CURRENT_REVIEWS, enriched_updates, label=label)

    return start_foreach_batch(
        "current_reviews",
        staged_reviews(updates).drop("text"),
        apply_batch,
        store,
        interval,
    )


def start_city_windows_stream(
    reviews: DataFrame,
    businesses: DataFrame,
    users: DataFrame,
    store: ParquetStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate a stream of raw reviews per city over four-week sliding windows that start every Monday."""
    window = F.window(
        col("week").cast("timestamp_ntz"), "28 days", "7 days", _MONDAY_WINDOW_OFFSET
    )

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        weekly_ratings = aggregate_business_ratings(
            batch_df, users, trunc("date", "week").alias("week")
        )
        totals = (
            weekly_ratings.join(
                businesses.select("business_id", *CITY_COLUMNS), "business_id"
            )
            .groupBy(*CITY_COLUMNS, window)
            .agg(*summed_totals())
            .withColumn("window_start", col("window.start").cast("date"))
        )
        add_to_totals(CITY_REVIEW_WINDOWS, totals.drop("window"), store, label)

    projected_reviews = staged_reviews(reviews).select(
        "business_id", "user_id", "date", "stars"
    )
    return start_foreach_batch(
        "city_windows", projected_reviews, apply_batch, store, interval
    )


def city_windows(store: ParquetStore) -> DataFrame:
    """Return the current ``review_count`` and ``avg_stars`` for each city and window."""
    windows = store.read_or_empty(CITY_REVIEW_WINDOWS)
    return windows.select(
        *CITY_REVIEW_WINDOWS.key, "review_count", mean_stars().alias("avg_stars")
    )


def seed_business_ratings(reviews: DataFrame, store: ParquetStore) -> None:
    """Initialize the state tables for ``follow_business_ratings`` from the exported reviews. Applied only once."""
    initial_reviews = reviews.withColumns(
        {"delivered_at": lit(None), "update_id": lit(None)}
    )
    store.replace(COUNTED_REVIEWS, initial_reviews, label="export")
    store.replace(
        STAR_COUNTS,
        _aggregate_star_counts(reviews.withColumn("change", lit(1))),
        label="export",
    )


def follow_business_ratings(
    updates: DataFrame, store: ParquetStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain star counts by adding each newer review version and retracting the version it supersedes."""

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        review_ids = batch_df.select("review_id").distinct()
        counted_reviews = materialize(
            semi_join(
                store.read_touched(COUNTED_REVIEWS, review_ids), review_ids, "review_id"
            )
        )
        new_updates = get_unapplied_updates(batch_df, counted_reviews, "review_id")
        superseded_reviews = semi_join(counted_reviews, new_updates, "review_id")
        changes = new_updates.withColumn("change", lit(1)).unionByName(
            superseded_reviews.withColumn("change", lit(-1))
        )
        # Write the counts first: until the reviews are committed too, a replayed batch computes the same changes.
        add_to_totals(STAR_COUNTS, _aggregate_star_counts(changes), store, label)
        store.upsert(COUNTED_REVIEWS, new_updates, label=label)

    return start_foreach_batch(
        "business_ratings",
        updates.select(*COUNTED_REVIEWS.columns),
        apply_batch,
        store,
        interval,
    )


def business_ratings(store: ParquetStore) -> DataFrame:
    """Return ``review_count``, ``rated_count`` and ``avg_stars`` for each business that currently has reviews."""
    review_count = col("review_count")
    totals = (
        store.read_or_empty(STAR_COUNTS)
        .where(review_count > 0)
        .groupBy("business_id")
        .agg(
            F.sum(review_count).alias("review_count"),
            count_or_zero(F.sum(when(isnotnull("stars"), review_count))).alias(
                "rated_count"
            ),
            F.sum(col("stars") * review_count).alias("star_sum"),
        )
    )
    return totals.select(
        "business_id", "review_count", "rated_count", mean_stars().alias("avg_stars")
    )


def _aggregate_star_counts(changes: DataFrame) -> DataFrame:
    changes_with_business = changes.where(isnotnull("business_id"))
    return changes_with_business.groupBy("business_id", "stars").agg(
        F.sum("change").alias("review_count")
    )
