"""Approximate distinct counts and quantiles using bounded-size sketches (HyperLogLog and KLL)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    year,
)

from starmart.analytics import CITY_COLUMNS
from starmart.functions.dates import day_of
from starmart.functions.text import item_count
from starmart.operators.joins import semi_join, lookup_join
from starmart.operators.reshape import explode_columns
from starmart.schemas.table import BIGINT, BINARY, INT, STRING, Table, record

AUDIENCE_SKETCHES = Table(
    "audience_sketches",
    record(state=STRING, city=STRING, year=INT, review_count=BIGINT, audience=BINARY),
    key=("state", "city", "year"),
)

# 2^14 HyperLogLog registers take at most 16 KiB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size stores 64-bit values without precision loss and has a rank error of about 0.02%.
_QUANTILE_SKETCH_SIZE = 1 << 14

_LEVEL_NAMES = ["city_year", "city", "state", "total"]


def audience_sketches(
    businesses: DataFrame, reviews: DataFrame, users: DataFrame
) -> DataFrame:
    """Build ``audience_sketches``: a review count and an HLL sketch of reviewers per location and year."""
    valid_reviews = semi_join(reviews.where(isnotnull("date")), users, "user_id")
    return (
        lookup_join(
            valid_reviews,
            businesses.select("business_id", *CITY_COLUMNS),
            "business_id",
        )
        .groupBy(*CITY_COLUMNS, year("date").alias("year"))
        .agg(
            count("*").alias("review_count"),
            hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("audience"),
        )
    )


def estimate_distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per city and year, per city, per state and overall, using only the sketches."""
    totals = sketches.rollup(*CITY_COLUMNS, "year").agg(
        lit(_LEVEL_NAMES)[bit_count(grouping_id())].alias("level"),
        F.sum("review_count").alias("review_count"),
        hll_sketch_estimate(hll_union_agg("audience")).alias("reviewer_estimate"),
    )
    return totals.select(
        "level", *CITY_COLUMNS, "year", "review_count", "reviewer_estimate"
    )


def estimate_user_quantiles(
    users: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of friend, follower and review counts per user, by signup year."""
    metrics = {
        "friend_count": item_count("friends"),
        "follower_count": col("fans"),
        "review_count": col("review_count"),
    }
    sketch = kll_sketch_agg_bigint("value", _QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_bigint(
        sketch, lit([percentile / 100 for percentile in percentiles])
    )
    summaries = (
        users.withColumn("cohort_year", year(day_of("member_since")))
        .select("cohort_year", explode_columns(metrics, "metric", "value"))
        .where(isnotnull("value"))
        .groupBy("cohort_year", "metric")
        .agg(count("*").alias("user_count"), estimates.alias("estimates"))
    )
    exploded_estimates = explode(
        map_from_arrays(lit(list(percentiles)), "estimates")
    ).alias("percentile", "estimate")
    return summaries.select("*", exploded_estimates).select(
        "cohort_year", "metric", "percentile", "user_count", "estimate"
    )
