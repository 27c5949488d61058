"""Tests for behavior the reference SQL cannot verify: error bounds and values that differ between engines."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from starmart.analytics import competitors, geography, queries, sketches, word_of_mouth
from starmart.expected import load_expected_sql, with_common_ctes
from tests.comparison import assert_matches_sql, assert_rows, run_sql
from tests.traffic import traffic


def test_businesses_with_null_or_nan_stars_tie_for_last(spark, make_export):
    stars = {"a": None, "b": math.nan, "c": 1.0, "d": None}
    export = make_export(
        raw_business=[
            {"business_id": business_id, "stars": value}
            for business_id, value in stars.items()
        ],
        raw_user=[{"user_id": "u"}],
        raw_review=[{"review_id": "r", "business_id": "d", "user_id": "u"}],
    )
    ranked_df = queries.geo_top_businesses(spark, export.folder).select(
        "rank", "business_id"
    )
    assert_rows(ranked_df, [(1, "c"), (2, "d"), (3, "a")])


def test_geographic_aggregation_level_is_configurable(make_export):
    parking = {"BusinessParking": "{'lot': True}"}
    rows = [
        {"business_id": "a", "state": "AA", "city": "x", "attributes": parking},
        {"business_id": "b", "state": "AA"},
    ]
    counts_df = geography.count_businesses_with_parking(
        make_export(raw_business=rows).businesses, level=["state"]
    )
    assert_rows(counts_df, [(False, "AA", 2, 1), (True, None, 2, 1)])


@pytest.mark.parametrize(
    ("latitude", "longitude"), [(48.0, 2.0), (0.0, 180.0), (89.995, 0.0)]
)
@pytest.mark.parametrize("sites_per_cube", [40, 2048])
def test_competitors_in_dense_area_match_brute_force(
    make_export, latitude, longitude, sites_per_cube
):
    rng = random.Random(2)
    businesses = []
    for i in range(900):
        stddev = rng.choice([0, 0.0002, 0.005])
        businesses.append(
            {
                "business_id": str(i),
                "is_open": 1,
                "latitude": latitude + rng.gauss(0, stddev),
                "longitude": (
                    longitude
                    + rng.gauss(0, stddev) / math.cos(math.radians(latitude))
                    + 180
                )
                % 360
                - 180,
                "categories": ",".join(
                    rng.choices(
                        "abcdefg", weights=[20, 9, 5, 3, 2, 1, 1], k=rng.randrange(4)
                    )
                ),
            }
        )
    export = make_export(raw_business=businesses)
    result_df = competitors.find_nearby_competitors(
        export.businesses, sites_per_cube=sites_per_cube
    )
    assert_matches_sql(
        result_df, load_expected_sql(queries.nearby_competitors), export.folder
    )


def test_counts_all_colocated_competitors_across_category_sets(make_export):
    category_sets = itertools.combinations("abcdefg", 3)
    base_row = {"is_open": 1, "latitude": 48.0, "longitude": 2.0}
    export = make_export(
        raw_business=[
            {**base_row, "business_id": "".join(c), "categories": ",".join(c)}
            for c in category_sets
        ]
    )
    result_df = competitors.find_nearby_competitors(export.businesses, sites_per_cube=2)
    assert_rows(result_df.drop("business_id"), [(30, 0.0)] * 35)


def test_unshared_businesses_are_not_shuffled_per_friendship(
    spark, make_export, tmp_path
):
    users = [f"u{i}" for i in range(80)]
    review_pairs = [
        (user, business)
        for user in users
        for business in ("shared", *(f"{user}-{n}" for n in range(80)))
    ]
    export = make_export(
        raw_user=[{"user_id": user, "friends": ",".join(users)} for user in users],
        raw_business=[
            {"business_id": business}
            for business in {business for _, business in review_pairs}
        ],
        raw_review=[
            {
                "review_id": str(i),
                "user_id": user,
                "business_id": business,
                "date": f"2020-01-{i % 28 + 1:02}",
            }
            for i, (user, business) in enumerate(review_pairs)
        ],
    )
    session = spark.newSession()
    query = queries.friend_preceded_reviews
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with traffic(session, tmp_path) as metrics:
        assert_matches_sql(
            query(session, export.folder), load_expected_sql(query), export.folder
        )
    assert (
        len(review_pairs)
        < metrics["shuffled_rows"]
        < 15 * (len(review_pairs) + len(users) ** 2)
    )


def test_finds_friend_reviews_across_business_list_chunks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(word_of_mouth, "BUSINESSES_PER_ROW", 2)
    query = queries.friend_preceded_reviews
    assert_matches_sql(query(spark, odd_dir), load_expected_sql(query), odd_dir)


def test_distinct_reviewer_estimates_are_within_five_percent(spark, sample_dir):
    sql = "SELECT state, city, year(date), user_id FROM known_reviews JOIN raw_business USING (business_id)"
    reviewers_by_group = defaultdict(set)
    for state, city, year, user in run_sql(
        with_common_ctes(f"{sql} WHERE date IS NOT NULL"), sample_dir
    )[1]:
        reviewers_by_group["city_year", state, city, year].add(user)
        reviewers_by_group["city", state, city, None].add(user)
        reviewers_by_group["state", state, None, None].add(user)
        reviewers_by_group["total", None, None, None].add(user)
    for row in queries.approx_reviewers_by_place(spark, sample_dir).collect():
        assert row.reviewer_estimate == pytest.approx(
            len(reviewers_by_group[row[:4]]), rel=0.05, abs=2
        )


def test_quantile_rank_error_is_bounded_for_large_group(spark):
    size = 100_000
    users_df = spark.range(1, size + 1).select(
        lit("2020-01-01").alias("member_since"),
        lit("a, b").alias("friends"),
        col("id").alias("fans"),
        lit(None).cast("bigint").alias("review_count"),
    )
    estimates = {
        (row.metric, row.percentile): row.estimate
        for row in sketches.estimate_user_quantiles(users_df).collect()
    }
    for percentile in (50, 90, 99):
        assert estimates.pop(("friend_count", percentile)) == 2
        assert estimates.pop(("follower_count", percentile)) == pytest.approx(
            size * percentile / 100, abs=size / 1000
        )
    assert not estimates


def test_quantile_estimates_preserve_integers_beyond_double_precision(make_export):
    estimates_df = sketches.estimate_user_quantiles(
        make_export(raw_user=[{"user_id": "u", "fans": 2**53 + 1}]).users
    )
    assert_rows(
        estimates_df.where("metric = 'follower_count'").select("estimate"),
        [(2**53 + 1,)] * 3,
    )
