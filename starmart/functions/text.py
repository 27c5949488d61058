"""Comma-separated list parsing and text normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
)

LIST_SEPARATOR = ","

# Values that the export uses for an empty list or a missing item.
PLACEHOLDERS = ("", "None")


def is_item(text: Column) -> Column:
    """Return whether already trimmed text is a list item rather than a placeholder; null for null input."""
    return ~text.isin(*PLACEHOLDERS)


def list_items(packed: Column | str) -> Column:
    """Split a comma-separated list into space-trimmed items, dropping placeholders.

    Order and duplicates are preserved. Null input returns an empty array.
    """
    return F.filter(transform(_split_list(packed), lambda item: trim(item)), is_item)


def distinct_items(packed: Column | str) -> Column:
    """Return the items of a comma-separated list, deduplicated by exact match."""
    return array_distinct(list_items(packed))


def item_count(packed: Column | str) -> Column:
    """Count the items in a comma-separated list, including duplicates; 0 for null input."""
    return size(F.filter(_split_list(packed), lambda item: is_item(trim(item)))).cast(
        "bigint"
    )


def normalized(text: Column | str) -> Column:
    """Trim and lowercase text and collapse repeated spaces. Accents are preserved."""
    return lower(regexp_replace(trim(text), " {2,}", " "))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of letters, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)


def _split_list(packed: Column | str) -> Column:
    return split(coalesce(packed, lit("")), LIST_SEPARATOR)
