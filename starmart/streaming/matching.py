"""Match tips to subsequent reviews by the same user for the same business."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    floor,
    isnotnull,
    isnull,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import time_of
from starmart.operators.joins import semi_join, lookup_join, anti_join
from starmart.operators.reshape import union_all
from starmart.schemas.table import DATE, STRING, TIMESTAMP, Partitioning, Table, record
from starmart.scratch import materialize
from starmart.sources.parquet_store import ParquetStore
from starmart.streaming.batches import start_foreach_batch

MATCH_WINDOW = timedelta(days=7)

TIP_REVIEW_MATCHES = Table(
    "tip_review_matches",
    record(
        review_id=STRING,
        tip_at=TIMESTAMP,
        user_id=STRING,
        business_id=STRING,
        review_at=TIMESTAMP,
    ),
)

# State table of all tips and reviews processed so far. Tips have a null ``review_id``.
SEEN_POSTS = Table(
    "seen_posts",
    record(
        user_id=STRING,
        business_id=STRING,
        posted_at=TIMESTAMP,
        day=DATE,
        review_id=STRING,
    ),
    partitioning=Partitioning("day", "year(day) * 100 + month(day)"),
)

_MATCH_KEYS = ("user_id", "business_id")


def follow_tip_matches(
    tips: DataFrame,
    reviews: DataFrame,
    store: ParquetStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append reviews posted within a week after a tip to ``tip_review_matches``.

    Each match is written exactly once, regardless of arrival order.
    """

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        incoming_posts = materialize(batch_df.distinct())
        window_bounds = array(
            date_sub("day", MATCH_WINDOW.days), date_add("day", MATCH_WINDOW.days)
        )
        candidate_posts = store.read_touched(
            SEEN_POSTS, incoming_posts.select(explode(window_bounds).alias("day"))
        )
        batch_keys = incoming_posts.select(*_MATCH_KEYS).distinct()
        seen_posts = materialize(semi_join(candidate_posts, batch_keys, *_MATCH_KEYS))
        new_posts = anti_join(incoming_posts, seen_posts, *SEEN_POSTS.columns)
        matches = _join_tips_to_reviews(
            new_posts, new_posts.unionByName(seen_posts)
        ).unionByName(_join_tips_to_reviews(seen_posts, new_posts))
        # Write the matches first: until the posts are committed too, a replayed batch still treats them as new.
        store.append(TIP_REVIEW_MATCHES, matches, label)
        store.append(SEEN_POSTS, new_posts, label)

    posts = (
        union_all([tips.select(*_MATCH_KEYS, "date"), reviews], fill_missing=True)
        .withColumn("posted_at", time_of("date"))
        .withColumn("day", to_date("posted_at"))
        .dropna(subset=[*_MATCH_KEYS, "posted_at"])
    )
    return start_foreach_batch(
        "tip_matches", posts.select(*SEEN_POSTS.columns), apply_batch, store, interval
    )


def _join_tips_to_reviews(tip_posts: DataFrame, review_posts: DataFrame) -> DataFrame:
    """Range join tips to reviews using weekly bins, comparing each tip only with reviews in the same or next week."""
    week = floor(unix_date("day") / MATCH_WINDOW.days)
    tips = tip_posts.where(isnull("review_id")).select(
        *_MATCH_KEYS,
        col("posted_at").alias("tip_at"),
        explode(array(week, week + 1)).alias("week"),
    )
    reviews = review_posts.where(isnotnull("review_id")).select(
        *_MATCH_KEYS,
        "review_id",
        col("posted_at").alias("review_at"),
        week.alias("week"),
    )
    in_match_window = col("review_at").between(
        col("tip_at"), col("tip_at") + MATCH_WINDOW
    )
    return lookup_join(tips, reviews, [*_MATCH_KEYS, "week"]).where(in_match_window)
