from __future__ import annotations

from datetime import date

import pytest

from starmart.jobs import merge, tables
from starmart.plans.staging import elite_years, explode_friend_edges, staged_reviews
from starmart.plans.views import (
    read_businesses_with_location,
    read_fact_with_natural_keys,
)
from starmart.schemas import raw
from starmart.schemas.staging import FRIEND
from starmart.schemas.warehouse import (
    BRIDGE_BUSINESS_CATEGORY,
    DIM_ATTRIBUTES,
    DIM_BUSINESS,
    DIM_ELITE_YEAR,
    DIM_USER,
    FACT_CHECKIN,
    FACT_REVIEW,
    REVIEW_KEYS,
    UNLINKED_REVIEWS,
)
from starmart.sources.export import Export
from starmart.sources.parquet_store import ParquetStore
from tests.comparison import assert_rows, assert_same_rows
from tests.exports import update
from tests.failures import Killed, make_failing_store


@pytest.fixture(scope="module")
def export(spark, odd_dir):
    return Export(spark, odd_dir)


@pytest.fixture(scope="module")
def updates(export):
    return export.business_updates, export.user_updates, export.review_updates


@pytest.fixture(scope="module")
def merged_at_once(spark, export, updates):
    store = ParquetStore.temporary(spark)
    _load_export(export, store)
    merge.merge_updates(*updates, store)
    return _read_merged_tables(store)


def _load_export(export, store):
    tables.load_dimensions(export.businesses, export.users, store)
    tables.load_reviews(staged_reviews(export.reviews), store)
    tables.hold_unlinked_reviews(staged_reviews(export.reviews), store)


def _read_merged_tables(store):
    """Return the rows of each merged table, excluding surrogate key columns."""
    dfs = [
        read_businesses_with_location(store),
        read_fact_with_natural_keys(store, FACT_REVIEW),
    ]
    dfs += [store.read(DIM_USER), store.read(UNLINKED_REVIEWS)]
    return [
        df.drop(*(name for name in df.columns if name.endswith("_key"))).collect()
        for df in dfs
    ]


def _read_surrogate_keys(store):
    keyed_tables = (DIM_BUSINESS, DIM_USER, FACT_REVIEW)
    return {
        (table, row[1]): row[0]
        for table in keyed_tables
        for row in store.read(table).collect()
    }


def test_merge_retried_after_failures_matches_uninterrupted_merge(
    export, updates, merged_at_once, store
):
    _load_export(export, store)
    for table_name in (
        "dim_business",
        "unlinked_reviews",
        "fact_review_applied_updates",
    ):
        with pytest.raises(Killed):
            merge.merge_updates(*updates, make_failing_store(store, table_name))
    merge.merge_updates(*updates, store)
    for actual, expected in zip(_read_merged_tables(store), merged_at_once):
        assert_same_rows(actual, expected)


def test_updates_are_reapplied_after_full_reload(make_export, store):
    export = make_export(
        raw_user=[{"user_id": "u", "name": "old"}],
        user_updates=[update(1, user_id="u", name="new")],
    )
    for _ in range(2):
        tables.load_users(export.users, store)
        assert_rows(merge.merge_users(export.user_updates, store), [("u", "replaced")])
        assert store.read(DIM_USER).first().first_name == "new"


def test_merge_updates_attributes_categories_and_elite_years(make_export, store):
    export = make_export(
        raw_business=[
            {"business_id": business_id, "categories": "Old, Kept"}
            for business_id in "ab"
        ],
        raw_user=[{"user_id": user_id, "elite": "2019, 2020"} for user_id in "uv"],
        business_updates=[
            update(
                1,
                business_id="a",
                categories="Kept, New",
                attributes={"WiFi": "u'free'"},
            )
        ],
        user_updates=[update(1, user_id="u", elite="2020, 2021")],
    )
    _load_export(export, store)
    tables.load_attributes(export.businesses, store)
    tables.load_categories(export.businesses, store)
    tables.load_elite_years(elite_years(export.users), store)
    merge.merge_businesses(export.business_updates, store)
    merge.merge_users(export.user_updates, store)

    assert_rows(
        store.read(DIM_ATTRIBUTES).select("business_id", "wifi"),
        [("a", "free"), ("b", None)],
    )
    categories = read_fact_with_natural_keys(store, BRIDGE_BUSINESS_CATEGORY).select(
        "business_id", "category"
    )
    assert_rows(categories, [("a", "Kept"), ("a", "New"), ("b", "Kept"), ("b", "Old")])
    years = store.read(DIM_ELITE_YEAR).select("user_id", "year")
    assert_rows(years, [("u", 2020), ("u", 2021), ("v", 2019), ("v", 2020)])


def test_review_is_deferred_until_late_arriving_business_is_merged(make_export, store):
    export = make_export(
        raw_user=[{"user_id": "u"}],
        review_updates=[
            update(
                1, review_id="early", business_id="b", user_id="u", date="2022-01-01"
            )
        ],
        business_updates=[update(1, business_id="b")],
    )
    _load_export(export, store)
    merge.merge_reviews(export.review_updates, store)
    assert (store.read(FACT_REVIEW).count(), store.read(UNLINKED_REVIEWS).count()) == (
        0,
        1,
    )

    merge.merge_businesses(export.business_updates, store)
    merge.merge_reviews(export.review_updates.limit(0), store)
    assert_rows(
        read_fact_with_natural_keys(store, FACT_REVIEW).select("business_id", "date"),
        [("b", date(2022, 1, 1))],
    )
    assert store.read(UNLINKED_REVIEWS).count() == 0


def test_merge_visits_is_idempotent(spark, make_export, store):
    business = {"business_id": "b"}
    export = make_export(
        raw_business=[business], raw_checkin=[{**business, "date": "2021-12-31, ?"}]
    )
    tables.load_businesses(export.businesses, store)
    tables.load_checkins(export.checkins, store)
    batch = spark.createDataFrame(
        [("b", "2021-12-31, 2022-01-01, ?"), ("unknown", "2022-01-01")], raw.CHECKIN
    )
    assert merge.merge_visits(batch, store, "week-1").count() == 4
    assert merge.merge_visits(batch, store, "week-1").count() == 0

    existing_date = date(2021, 12, 31)
    new_date = date(2022, 1, 1)
    daily_visits = read_fact_with_natural_keys(store, FACT_CHECKIN).select(
        "business_id", "date", "visit_count"
    )
    assert_rows(
        daily_visits,
        [
            ("b", existing_date, 2),
            ("b", new_date, 1),
            ("b", None, 2),
            (None, new_date, 1),
        ],
    )


def test_merge_replaces_edges_only_for_updated_users(make_export, store):
    export = make_export(
        raw_user=[{"user_id": user_id, "friends": "x, x, y"} for user_id in "abc"],
        user_updates=[
            update(1, user_id="a", friends="y, z, z"),
            update(2, user_id="b", friends="None"),
        ],
    )
    store.replace(FRIEND, explode_friend_edges(export.users))
    changes = merge.merge_friend_edges(export.user_updates, store)
    assert_rows(
        changes,
        [
            ("a", "z", "added"),
            ("a", "x", "removed"),
            ("b", "x", "removed"),
            ("b", "y", "removed"),
        ],
    )
    assert merge.merge_friend_edges(export.user_updates, store).count() == 0
    assert_rows(store.read(FRIEND), ["ay", "az", "az", "cx", "cx", "cy"])


def test_extend_key_map_is_idempotent(export, store):
    key_maps = []
    for ids in (export.reviews, export.review_updates, export.review_updates):
        merge.extend_key_map(ids, REVIEW_KEYS, store)
        key_maps.append(
            sorted(store.read(REVIEW_KEYS).collect(), key=lambda row: row.review_key)
        )
    initial, extended, replayed = key_maps
    assert extended == replayed and extended[: len(initial)] == initial
    assert len({row.review_key for row in extended}) == len(extended) > len(initial)
