from __future__ import annotations

import json

import pytest

from starmart.cli import main
from starmart.schemas.staging import DELIVERED_VISIT, USER, get_quarantine_table
from starmart.sources.csv_files import CsvDialect
from starmart.sources.parquet_store import ParquetStore
from starmart.streaming.matching import TIP_REVIEW_MATCHES
from starmart.streaming.reviews import CITY_REVIEW_WINDOWS, CURRENT_REVIEWS, STAR_COUNTS
from tests.comparison import assert_rows
from tests.exports import update


@pytest.fixture
def export(make_export, tmp_path):
    """Build a minimal export and also write it to ``tmp_path`` as JSON and CSV files."""
    review = {
        "review_id": "r",
        "business_id": "b",
        "user_id": "u",
        "stars": 4.0,
        "date": "2020-01-01 10:00:00",
    }
    export = make_export(
        raw_business=[
            {"business_id": "b", "city": "Old Town", "categories": "Food, Bars"}
        ],
        raw_user=[{"user_id": "u", "elite": "2020", "friends": "v"}],
        raw_review=[
            review,
            {**review, "review_id": "waits", "user_id": "v", "stars": 2.0},
        ],
        raw_checkin=[{"business_id": "b", "date": "2020-01-02 10:00:00"}],
        raw_tip=[
            {
                "business_id": "b",
                "user_id": "u",
                "text": "two\nlines",
                "date": "2020-01-01 09:00:00",
            }
        ],
        business_updates=[update(1, business_id="b", city="New Town")],
        user_updates=[update(1, user_id="v")],
        review_updates=[update(1, **review)],
    )
    for name in ("businesses", "users", "reviews", "checkins"):
        getattr(export, name).write.json(str(tmp_path / name))
    export.tips.write.options(**CsvDialect().options()).csv(str(tmp_path / "tips"))
    return export


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner whose keyword options are URLs or paths relative to ``tmp_path``."""

    def run_command(*args: str, **locations: str) -> None:
        resolved_locations = {
            name: value if ":" in value else tmp_path / value
            for name, value in locations.items()
        }
        main(
            [
                *args,
                *(
                    f"--{name}={location}"
                    for name, location in resolved_locations.items()
                ),
            ]
        )

    return run_command


def test_end_to_end_initial_load_incremental_updates_and_sql(
    spark, export, run, tmp_path
):
    (tmp_path / "inbox/checkin").mkdir(parents=True)
    (tmp_path / "inbox/checkin/lines").write_text(
        json.dumps({"business_id": "b", "date": "2020-01-02"}) + "\n{\n"
    )

    run("stage", users="users", reviews="reviews", target="staging")
    run(
        "load",
        businesses="businesses",
        checkins="checkins",
        staging="staging",
        target="warehouse",
    )
    run(
        "extend",
        businesses="businesses",
        tips="tips",
        staging="staging",
        target="warehouse",
    )
    run(
        "merge",
        "--history",
        "--deletions",
        data=export.folder,
        staging="staging",
        target="warehouse",
    )
    run("merge-duplicates", target="warehouse")
    run("erase", data=export.folder, staging="staging", target="warehouse")
    run("ingest", "checkin", files="inbox/checkin", target="staging")
    run("merge-visits", "--label=monday", files="inbox/checkin", target="warehouse")
    run("follow", "visits", inbox="inbox", data=export.folder, target="warehouse")
    run("verify", warehouse="warehouse")
    quarantined_df = ParquetStore(spark, str(tmp_path / "warehouse")).read(
        get_quarantine_table(DELIVERED_VISIT)
    )
    assert_rows(quarantined_df, [("malformed", "{")] * 2)
    statement = """
        SELECT city, avg(stars) AS stars, (SELECT sum(visit_count) FROM fact_checkin) AS visits,
               (SELECT max(text) FROM fact_tip) AS tip, (SELECT count(*) FROM dim_category) AS categories
        FROM mart_reviews GROUP BY city
    """
    run("sql", statement, warehouse="warehouse", output="result")
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")),
        [("New Town", 3.0, 3, "two\nlines", 2)],
    )
    run("places", warehouse="warehouse", output="places")
    assert_rows(
        spark.read.parquet(str(tmp_path / "places")),
        [(None, "New Town", 1, 0, 0, 3, 2, "b", None)],
    )


@pytest.mark.parametrize(
    ("stream", "table", "rows"),
    [
        ("reviews", CURRENT_REVIEWS, 1),
        ("city-windows", CITY_REVIEW_WINDOWS, 4),
        ("ratings", STAR_COUNTS, 2),
        ("tip-matches", TIP_REVIEW_MATCHES, 1),
    ],
)
def test_each_stream_ingests_its_source_files(
    export, run, store, tmp_path, stream, table, rows
):
    export.reviews.write.json(str(tmp_path / "inbox/review"))
    export.review_updates.write.parquet(str(tmp_path / "inbox/review_updates"))
    export.tips.write.options(**CsvDialect().options()).csv(str(tmp_path / "inbox/tip"))
    run("follow", stream, inbox="inbox", data=export.folder, target=store.root)
    assert store.read(table).count() == rows


def test_staging_and_warehouse_support_jdbc_targets(export, run, database_url, capsys):
    run("stage", users="users", reviews="reviews", target=database_url)
    warehouse_url = f"{database_url}#mart"
    run(
        "load",
        "--mode=append",
        businesses="businesses",
        checkins="checkins",
        staging=database_url,
        target=warehouse_url,
    )
    run("sql", "SELECT city, friend_count FROM mart_reviews", warehouse=warehouse_url)
    assert "|Old Town|1 " in capsys.readouterr().out


def test_layout_file_maps_source_field_names(export, run, store, tmp_path):
    (tmp_path / "members").write_text('{"user_id": "u", "joined": "2019-05-06"}')
    (tmp_path / "layout").write_text(
        json.dumps({"fields": {"user": {"member_since": "joined"}}})
    )
    run("stage", users="members", reviews="reviews", target=store.root, layout="layout")
    assert str(store.read(USER).first().member_since) == "2019-05-06"


def test_query_command_prints_result(export, run, capsys):
    run("query", "geo_visits", data=export.folder)
    assert "Old Town" in capsys.readouterr().out
