"""Numeric string parsing and safe arithmetic that never fails a job."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    lit,
    rlike,
    transform,
    trim,
    try_add,
    when,
)

from starmart.functions.text import list_items

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def whole_number(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an integer with optional sign and padding as ``data_type``; null if malformed or out of range."""
    return when(rlike(text, lit(_INTEGER_PATTERN)), trim(text)).try_cast(data_type)


def listed_years(packed: Column | str) -> Column:
    """Parse a comma-separated list into distinct 32-bit integers, dropping invalid items."""
    years = transform(list_items(packed), lambda item: whole_number(item, "int"))
    return array_distinct(array_compact(years))


def row_total(columns: Iterable[str]) -> Column:
    """Sum columns row-wise, returning null if any value is null or the sum overflows."""
    return reduce(try_add, map(col, columns))


def count_or_zero(count: Column | str) -> Column:
    """Return a count as ``bigint``, replacing null (from an outer join or an empty sum) with 0."""
    return coalesce(count, lit(0)).cast("bigint")
