"""Test streaming queries over several micro-batches, with a failure between two writes of one batch and a restart."""

from __future__ import annotations

import re
import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.jobs.merge import merge_visits
from starmart.jobs.tables import load_businesses, load_checkins
from starmart.plans.views import read_fact_with_natural_keys
from starmart.schemas import raw
from starmart.schemas.warehouse import FACT_CHECKIN
from starmart.sources.parquet_store import ParquetStore
from starmart.streaming import matching, reviews, visits
from starmart.streaming.batches import read_file_stream
from tests.comparison import assert_rows
from tests.exports import update
from tests.failures import make_failing_store


@pytest.fixture(params=[ParquetStore.max_loose_bytes, 0], ids=["small", "partitioned"])
def store(request, spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "store"), max_loose_bytes=request.param)


@pytest.fixture
def site(make_export):
    return make_export(
        raw_business=[{"business_id": "b", "state": "AA"}], raw_user=[{"user_id": "u"}]
    )


@pytest.fixture
def feed(spark, store, tmp_path):
    """Run batches in order, each with one list of rows per stream. The second batch fails once and is retried."""

    def run_batches(start_query, schemas, batches, failing_table):
        input_dirs = [
            tmp_path / f"inbox-{stream_index}" for stream_index in range(len(schemas))
        ]
        for input_dir in input_dirs:
            input_dir.mkdir()
        streams = [
            read_file_stream(spark, str(input_dir), schema)
            for input_dir, schema in zip(input_dirs, schemas)
        ]
        for batch_index, batch in enumerate(batches):
            for input_dir, schema, rows in zip(input_dirs, schemas, batch):
                pq.write_table(
                    pa.Table.from_pylist(rows, to_arrow_schema(schema)),
                    input_dir / f"{uuid.uuid4()}.parquet",
                )
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="Killed"):
                    start_query(
                        *streams, make_failing_store(store, failing_table.name)
                    ).awaitTermination()
            start_query(*streams, store).awaitTermination()

    return run_batches


def test_visit_counts_accumulate_across_batches(site, store, feed):
    load_businesses(site.businesses, store)
    checkins = [
        ("b", "2021-05-01, ?"),
        ("b", "2021-05-01, 2012-01-01, ?"),
        ("unknown", "2021-05-01"),
    ]
    batches = [
        [[{"business_id": business_id, "date": timestamps}]]
        for business_id, timestamps in checkins
    ]
    feed(visits.follow_visits, [raw.CHECKIN], batches, failing_table=FACT_CHECKIN)

    may_first = date(2021, 5, 1)
    daily_df = read_fact_with_natural_keys(store, FACT_CHECKIN).select(
        "business_id", "date", "visit_count"
    )
    assert_rows(
        daily_df,
        [
            ("b", may_first, 2),
            ("b", None, 2),
            ("b", date(2012, 1, 1), 1),
            (None, may_first, 1),
        ],
    )


def test_stale_update_does_not_overwrite_newer_update(site, store, feed):
    batches = [
        [
            [
                update(5, day=2, review_id="r", business_id="b", stars=5.0),
                update(1, review_id="s", stars=1.0),
            ]
        ],
        [
            [
                update(9, day=1, review_id="r", stars=2.0),
                update(2, review_id="s", business_id="unknown"),
            ]
        ],
    ]

    def start_query(stream_df, target_store):
        return reviews.start_current_reviews_stream(
            stream_df, site.businesses, target_store
        )

    feed(
        start_query, [raw.REVIEW_UPDATE], batches, failing_table=reviews.CURRENT_REVIEWS
    )
    current_df = store.read(reviews.CURRENT_REVIEWS).select(
        "review_id", "update_id", "stars", "business_known", "state"
    )
    assert_rows(current_df, [("r", 5, 5.0, True, "AA"), ("s", 2, None, False, None)])


def test_late_review_is_counted_in_all_four_sliding_windows(site, store, feed):
    def make_review(review_date, stars, user_id="u"):
        return {
            "business_id": "b",
            "user_id": user_id,
            "date": review_date,
            "stars": stars,
        }

    def start_query(stream_df, target_store):
        return reviews.start_city_windows_stream(
            stream_df, site.businesses, site.users, target_store
        )

    batches = [
        [
            [
                make_review("2021-03-29", None),
                make_review("2021-03-29", 1.0, "unknown"),
                make_review("soon", 1.0),
            ]
        ],
        [[make_review("2021-03-28", 4.0), make_review("2021-03-22", 5.0)]],
    ]
    feed(start_query, [raw.REVIEW], batches, failing_table=reviews.CITY_REVIEW_WINDOWS)
    windows = [(1, 2, 4.5), (8, 3, 4.5), (15, 3, 4.5), (22, 3, 4.5), (29, 1, None)]
    assert_rows(
        reviews.city_windows(store),
        [("AA", None, date(2021, 3, day), *metrics) for day, *metrics in windows],
    )


def test_business_ratings_exclude_superseded_reviews(make_export, store, feed):
    seed_rows = [("r", "a", 1.0), ("s", "b", float("nan")), ("t", "b", None)]
    export = make_export(
        raw_review=[
            dict(zip(("review_id", "business_id", "stars"), row)) for row in seed_rows
        ]
    )
    reviews.seed_business_ratings(export.reviews, store)
    business_update = update(1, review_id="r", business_id="b", stars=2.0)
    rating_update = update(2, review_id="s", business_id="b", stars=5.0)
    batches = [
        [[business_update]],
        [[rating_update, update(3, review_id="new")]],
        [[business_update]],
    ]
    feed(
        reviews.follow_business_ratings,
        [raw.REVIEW_UPDATE],
        batches,
        failing_table=reviews.COUNTED_REVIEWS,
    )

    reviews.seed_business_ratings(export.reviews, store)
    assert_rows(reviews.business_ratings(store), [("b", 3, 2, 3.5)])


def test_tips_and_reviews_match_once_regardless_of_arrival_order(store, feed):
    def post(day_time, **fields):
        return {
            "user_id": "u",
            "business_id": "b",
            "date": f"2021-01-{day_time}",
            **fields,
        }

    batches = [
        [
            [post("01 12:00:00")],
            [
                post("08 12:00:00", review_id="last"),
                post("08 12:00:01", review_id="late"),
            ],
        ],
        [
            [post("01 12:00:00", text="again"), post("08 12:00:01")],
            [post("01 12:00:00", review_id="at once")],
        ],
        [
            [post("01")],
            [
                post("01 11:59:59", review_id="before"),
                post("02 00:00:00", review_id="other", user_id="v"),
            ],
        ],
    ]
    feed(
        matching.follow_tip_matches,
        [raw.TIP, raw.REVIEW],
        batches,
        failing_table=matching.SEEN_POSTS,
    )
    first_tip_at = datetime(2021, 1, 1, 12)
    second_tip_at = datetime(2021, 1, 8, 12, 0, 1)
    matches_df = store.read(matching.TIP_REVIEW_MATCHES).select("review_id", "tip_at")
    assert_rows(
        matches_df,
        [("last", first_tip_at), ("at once", first_tip_at), ("late", second_tip_at)],
    )


@pytest.mark.parametrize("store", [0], indirect=True)
def test_batch_with_late_data_reads_and_compacts_only_affected_partitions(
    spark, site, store
):
    def make_checkins_df(*dates):
        return spark.createDataFrame([("b", ",".join(dates))], raw.CHECKIN)

    load_businesses(site.businesses, store)
    load_checkins(
        make_checkins_df(*(f"{year}-06-01" for year in range(2012, 2022))), store
    )
    store.compact(FACT_CHECKIN)
    files = Path(store.root, FACT_CHECKIN.name).rglob("*.parquet")
    unaffected_files = {
        path: path.read_bytes()
        for path in files
        if not re.search("part=20(12|21)06", str(path))
    }
    # Corrupt the other monthly partitions so that any attempt to read them fails.
    for path in unaffected_files:
        path.write_bytes(b"spoiled on purpose for the test")

    for batch_label in ("first", "second"):
        merge_visits(make_checkins_df("2012-06-01", "2021-06-02"), store, batch_label)
    store.compact(FACT_CHECKIN)
    latest_version_dir = max(Path(store.root, FACT_CHECKIN.name).iterdir())
    assert {path.name for path in latest_version_dir.glob("part=*")} == {
        "part=201206",
        "part=202106",
    }

    for path, content in unaffected_files.items():
        path.write_bytes(content)
    expected_counts = {year * 10_000 + 601: 1 for year in range(2012, 2022)} | {
        20120601: 3,
        20210602: 2,
    }
    assert_rows(
        store.read(FACT_CHECKIN).select("date_key", "visit_count"),
        expected_counts.items(),
    )
