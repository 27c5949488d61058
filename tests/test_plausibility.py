from __future__ import annotations

from starmart.quality.plausibility import (
    find_location_outliers,
    count_visits_outside_hours,
)
from tests.comparison import assert_rows


def test_visit_counts_as_unknown_when_opening_hours_are_unparseable(make_export):
    noon_timestamps = ", ".join(f"2021-03-0{day} 12:00:00" for day in (1, 2, 3))
    export = make_export(
        raw_business=[
            {"business_id": "b", "hours": {"Monday": "9am-5pm", "Tuesday": "9:0-17:0"}}
        ],
        raw_checkin=[{"business_id": "b", "date": noon_timestamps}],
    )
    assert_rows(
        count_visits_outside_hours(export.businesses, export.checkins),
        [("b", 3, 1, 1, 0.5)],
    )


def test_out_of_range_coordinates_are_reported_and_excluded_from_city_centre(
    make_export,
):
    longitudes = [20.2] * 3 + [202.0] * 4 + [380.2]
    location = {"state": "AA", "city": "Town", "latitude": 50.0}
    businesses = [
        {"business_id": str(n), "longitude": longitude, **location}
        for n, longitude in enumerate(longitudes)
    ]
    export = make_export(raw_business=businesses)
    outliers = find_location_outliers(export.businesses).select(
        "longitude", "is_swapped"
    )
    assert_rows(outliers, [(longitude, False) for longitude in longitudes[3:]])
