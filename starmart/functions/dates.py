"""Timestamp string parsing (``yyyy-MM-dd HH:mm:ss``, no time zone) and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    extract,
    lit,
    ltrim,
    make_date,
    month,
    rlike,
    substring,
    trim,
    weekday,
    weekofyear,
    when,
    year,
)

# A plain Spark cast would also accept "2020", "2020-1-5" and the year 0000.
_DATE_PATTERN = r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2} *\z"


def day_of(text: Column | str) -> Column:
    """Parse the leading date of a timestamp string, returning null if it is invalid."""
    return when(
        rlike(text, lit(_DATE_PATTERN)), substring(ltrim(text), 1, 10)
    ).try_cast("date")


def time_of(text: Column | str) -> Column:
    """Parse a timestamp string as ``timestamp_ntz``, returning null if it is incomplete or invalid."""
    return when(rlike(text, lit(_TIMESTAMP_PATTERN)), trim(text)).try_cast(
        "timestamp_ntz"
    )


def date_key(date_col: Column | str) -> Column:
    """Encode a date as a yyyyMMdd integer. Fact tables compute it directly to avoid a date dimension join."""
    return (
        year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
    ).cast("bigint")


def date_from_key(key: Column | str) -> Column:
    """Convert a ``date_key`` back to a date."""
    key_col = col(key) if isinstance(key, str) else key
    return make_date(
        *(
            part.cast("int")
            for part in (key_col / 10_000, key_col / 100 % 100, key_col % 100)
        )
    )


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension columns. ``week`` is the ISO week and ``week_year`` the ISO week-numbering year."""
    return {
        "date_key": date_key(date_col),
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
        "week": weekofyear(date_col),
        "week_year": extract(lit("YEAROFWEEK"), date_col),
    }


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1
