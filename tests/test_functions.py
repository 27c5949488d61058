from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, explode, lit

from starmart.functions import dates, numbers, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Return a helper that asserts a column expression's output for each input string."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_outputs(expression, cases: dict) -> None:
        input_df = session.range(1).select(explode(lit(list(cases))).alias("text"))
        assert dict(input_df.select("text", expression(col("text"))).collect()) == cases

    return assert_outputs


def test_list_items_drops_placeholders_and_trims_only_spaces(check):
    check(
        text.list_items,
        {
            "a, b ,a": ["a", "b", "a"],
            " None,,none": ["none"],
            "\ta ": ["\ta"],
            "": [],
            None: [],
        },
    )


def test_name_normalization_preserves_accents(check):
    check(text.normalized, {"  Le   CAFÉ ": "le café", "a\tb": "a\tb", None: None})


def test_word_tokenization_supports_unicode_scripts(check):
    check(
        text.words,
        {"Not bad: 5\\5, très また!": ["not", "bad", "très", "また"], "": []},
    )


def test_whole_number_parses_only_integers_in_bigint_range(check):
    cases = {
        " +12 ": 12,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
        "5\n": None,
        "": None,
    }
    check(numbers.whole_number, cases)


def test_listed_years_drops_duplicates_and_invalid_values(check):
    check(
        numbers.listed_years, {"2020, n/a,+2020,19, 3000000000": [2020, 19], None: []}
    )


def test_row_total_is_null_on_null_input_or_overflow(spark):
    df = spark.createDataFrame(
        [(1, 2), (1, None), (2**63 - 1, 1)], "a bigint, b bigint"
    )
    assert [row[0] for row in df.select(numbers.row_total("ab")).collect()] == [
        3,
        None,
        None,
    ]


def test_day_of_parses_valid_date_prefix(check):
    invalid_inputs = [
        "2021-02-29 10:00:00",
        "2020",
        "2020-3-04 10:00",
        "0000-01-01",
        "\t2020-03-04",
        "",
        None,
    ]
    valid_inputs = [" 2020-03-04 10:00:00", "2020-03-04", "2020-03-04 and more"]
    check(
        dates.day_of,
        dict.fromkeys(invalid_inputs) | dict.fromkeys(valid_inputs, date(2020, 3, 4)),
    )


def test_time_of_requires_exact_timestamp_format(check):
    invalid_inputs = [
        "2020-03-04",
        "2020-03-04 24:00:00",
        "2020-03-04T10:00:00",
        "2020-03-04 10:00:00.5",
    ]
    check(
        dates.time_of,
        dict.fromkeys(invalid_inputs)
        | {" 2021-03-28 02:30:00 ": datetime(2021, 3, 28, 2, 30)},
    )


def test_calendar_parts_uses_iso_weeks_at_year_boundaries(check):
    def extract_parts(column):
        return array(*dates.calendar_parts(dates.day_of(column)).values())

    check(
        extract_parts,
        {
            "2021-01-01": [20210101, 2021, 1, 1, 53, 2020],
            "2018-12-31": [20181231, 2018, 12, 31, 1, 2019],
        },
    )
