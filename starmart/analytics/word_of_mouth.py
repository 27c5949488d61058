"""Aggregate the earlier reviews of each business by a reviewer's friends.

Joining reviews to friends and then to their reviews causes a large fan-out when a prolific user has many followers.
To limit it, two steps work from the smaller side: in each pair of friends, the shorter business list is shuffled to
the longer one, and each shared business is expanded from the user with fewer review dates for it.

User and business ids are replaced with numeric surrogate keys to reduce shuffle size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    greatest,
    isnotnull,
    lit,
    log2,
    map_filter,
    map_from_entries,
    map_keys,
    pmod,
    row_number,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)

from starmart.functions.numbers import count_or_zero
from starmart.functions.ratings import mean_stars, rating_totals
from starmart.operators.joins import count_by, lookup_join, translate
from starmart.operators.keys import assign_keys
from starmart.operators.ordered import as_of_join
from starmart.operators.reshape import union_all
from starmart.plans.facts import with_dimension_keys
from starmart.plans.staging import explode_friend_edges
from starmart.scratch import materialize, release

BUSINESSES_PER_ROW = 256

_REVIEWER_KEYS = ("user_key", "business_key")
_FRIEND_KEYS = ("friend_key", "business_key")

# ``writers`` is 1 on a user's first review date for a business, so its sum is the distinct user count.
_TOTAL_COLUMNS = ("writers", "rated_count", "star_sum")


def aggregate_prior_friend_reviews(
    users: DataFrame, businesses: DataFrame, reviews: DataFrame
) -> DataFrame:
    """For each review, count the author's friends who reviewed the business on an earlier day and average their stars."""
    user_keys = _build_key_map(users, "user")
    business_keys = _build_key_map(businesses, "business")
    dated_reviews = reviews.select(
        "review_id", "user_id", "business_id", "date", "stars"
    ).where(isnotnull("date"))
    keyed_reviews = materialize(
        with_dimension_keys(dated_reviews, business_keys, user_keys).drop(
            "user_id", "business_id"
        )
    )
    reviewer_window = Window.partitionBy(*_REVIEWER_KEYS)
    daily_totals = materialize(
        keyed_reviews.groupBy(*_REVIEWER_KEYS, "date")
        .agg(*rating_totals())
        .withColumn(
            "writers",
            (row_number().over(reviewer_window.orderBy("date")) == 1).cast("bigint"),
        )
        .withColumn("days", count("*").over(reviewer_window))
    )
    shared = _find_shared_businesses(
        _build_friend_edges(users, user_keys), daily_totals.where(col("writers") == 1)
    )
    release(user_keys, business_keys)

    use_merge = col("friend_days") <= col("user_days")
    partial_totals = [
        _prior_totals_by_merge(shared.where(use_merge), daily_totals),
        _prior_totals_by_lookup(shared.where(~use_merge), daily_totals),
    ]
    prior_totals = _aggregate_daily_totals(
        union_all(partial_totals).where(col("writers") > 0)
    )
    return lookup_join(
        keyed_reviews, prior_totals, [*_REVIEWER_KEYS, "date"], "left"
    ).select(
        "review_id",
        count_or_zero("writers").alias("earlier_friends"),
        mean_stars().alias("friend_avg_stars"),
    )


def _build_key_map(rows: DataFrame, entity: str) -> DataFrame:
    """Map each distinct ``<entity>_id`` to a surrogate ``<entity>_key``."""
    return materialize(
        assign_keys(
            rows.select(f"{entity}_id").distinct(), f"{entity}_id", f"{entity}_key"
        )
    )


def _build_friend_edges(users: DataFrame, user_keys: DataFrame) -> DataFrame:
    """Return ``user_key``, ``friend_key`` edges between known users, excluding self-loops.

    The list owner's key is looked up before the friend list is exploded.
    """
    friend_lists = translate(
        users.select("user_id", "friends").where(isnotnull("user_id")),
        ["user_id"],
        user_keys,
    )
    edges = translate(
        explode_friend_edges(friend_lists), ["friend_id"], user_keys
    ).select("user_id", "friend_id")
    return edges.where(col("user_id") != col("friend_id")).toDF(
        "user_key", "friend_key"
    )


def _find_shared_businesses(edges: DataFrame, user_businesses: DataFrame) -> DataFrame:
    """Return a row per distinct friend edge and business that both users reviewed, with their review date counts.

    The two business lists are intersected before exploding, so a business that only one user reviewed produces no
    row. Long lists are hash-bucketed, and each bucket is joined only with the businesses that hash to it.
    """
    list_sizes = materialize(count_by(user_businesses, "user_key", "size"))
    bucketed_lists = materialize(
        lookup_join(user_businesses, list_sizes, "user_key")
        .groupBy("user_key", _bucket_id(col("business_key")).alias("piece"))
        .agg(
            map_from_entries(collect_list(struct("business_key", "days"))).alias(
                "user_days"
            )
        )
    )
    probe_lists = (
        lookup_join(
            _canonicalize_pairs(edges, list_sizes),
            bucketed_lists.drop("piece"),
            "user_key",
        )
        .withColumn(
            "piece",
            explode(array_distinct(transform(map_keys("user_days"), _bucket_id))),
        )
        .withColumn(
            "user_days",
            map_filter(
                "user_days", lambda business, _: _bucket_id(business) == col("piece")
            ),
        )
    )
    shared = (
        lookup_join(
            probe_lists,
            bucketed_lists.toDF("friend_key", "piece", "friend_days"),
            ["friend_key", "piece"],
        )
        .withColumn(
            "business_key",
            explode(array_intersect(map_keys("friend_days"), map_keys("user_days"))),
        )
        .withColumns(
            {
                name: col(name)[col("business_key")]
                for name in ("user_days", "friend_days")
            }
        )
        .select(
            "user_key",
            *_FRIEND_KEYS,
            "user_days",
            "friend_days",
            explode("swaps").alias("swap"),
        )
    )
    result = materialize(_swap_endpoints(shared, "key", "days").drop("swap"))
    release(list_sizes, bucketed_lists)
    return result


def _canonicalize_pairs(edges: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Deduplicate friend pairs, with the longer list's owner as ``friend_key`` and its length as ``size``.

    ``swaps`` holds one flag per original edge direction, indicating whether its endpoints were swapped.
    """
    for side in ("user", "friend"):
        edges = lookup_join(
            edges, list_sizes.toDF(f"{side}_key", f"{side}_size"), f"{side}_key"
        )
    should_swap = array("user_size", "user_key") > array("friend_size", "friend_key")
    return (
        _swap_endpoints(edges.withColumn("swap", should_swap), "key")
        .groupBy(
            "user_key", "friend_key", greatest("user_size", "friend_size").alias("size")
        )
        .agg(array_distinct(array(F.min("swap"), F.max("swap"))).alias("swaps"))
    )


def _bucket_id(business: Column) -> Column:
    """Return the hash bucket of a business in a list of length ``size``.

    Bucket counts are powers of two, so the buckets of similarly sized lists align.
    """
    bucket_bits = ceil(log2(ceil(col("size") / BUSINESSES_PER_ROW)))
    return pmod(xxhash64(business), F.pow(lit(2), bucket_bits).cast("bigint"))


def _swap_endpoints(edges: DataFrame, *fields: str) -> DataFrame:
    """Swap ``user_<field>`` and ``friend_<field>`` in rows where ``swap`` is true."""
    return edges.withColumns(
        {
            f"{side}_{field}": when(col("swap"), col(f"{other}_{field}")).otherwise(
                col(f"{side}_{field}")
            )
            for field in fields
            for side, other in (("user", "friend"), ("friend", "user"))
        }
    )


def _prior_totals_by_merge(shared: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Union friends' daily totals with the reviewer's own dates, and sum the totals before each of those dates."""
    friend_totals = lookup_join(
        shared, daily_totals.withColumnRenamed("user_key", "friend_key"), _FRIEND_KEYS
    )
    reviewer_dates = daily_totals.select(
        *_REVIEWER_KEYS, "date", lit(True).alias("is_own")
    )
    timeline = union_all(
        [_aggregate_daily_totals(friend_totals), reviewer_dates], fill_missing=True
    )
    prior_window = (
        Window.partitionBy(*_REVIEWER_KEYS)
        .orderBy(unix_date("date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    totals = (F.sum(name).over(prior_window).alias(name) for name in _TOTAL_COLUMNS)
    return (
        timeline.select(*reviewer_dates.columns, *totals).where("is_own").drop("is_own")
    )


def _prior_totals_by_lookup(shared: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Look up each friend's running totals as of the day before each of the reviewer's dates."""
    running_window = Window.partitionBy(*_REVIEWER_KEYS).orderBy("date")
    running_totals = daily_totals.where(col("days") > 1).select(
        *_REVIEWER_KEYS,
        "date",
        *(F.sum(name).over(running_window).alias(name) for name in _TOTAL_COLUMNS),
    )
    lookup_keys = lookup_join(shared, daily_totals, _REVIEWER_KEYS).select(
        "user_key", *_FRIEND_KEYS, "date", date_sub("date", 1).alias("eve")
    )
    joined = as_of_join(
        lookup_keys,
        running_totals.withColumnRenamed("user_key", "friend_key"),
        _FRIEND_KEYS,
        "eve",
        "date",
        "known",
    )
    return joined.select(
        *_REVIEWER_KEYS, "date", *(f"known.{name}" for name in _TOTAL_COLUMNS)
    )


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_REVIEWER_KEYS, "date").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
