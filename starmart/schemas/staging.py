"""Staging tables: source records with exploded lists and parsed dates, but no surrogate keys."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import DataType, StructType

from starmart.schemas import raw
from starmart.schemas.attributes import ATTRIBUTES
from starmart.schemas.table import BIGINT, DATE, INT, STRING, TIMESTAMP, Table, record


def _derive_staging_schema(
    source: StructType, without: Collection[str] = (), **type_overrides: DataType
) -> StructType:
    return record(
        **{
            f.name: type_overrides.get(f.name, f.dataType)
            for f in source
            if f.name not in without
        }
    )


USER = Table(
    "user",
    _derive_staging_schema(raw.USER, without=("friends", "elite"), member_since=DATE),
)
FRIEND = Table(
    "friend",
    record(user_id=STRING, friend_id=STRING),
    key=("user_id",),
    key_repeats=True,
)
ELITE = Table("elite", record(user_id=STRING, year=INT))
REVIEW = Table("review", _derive_staging_schema(raw.REVIEW, date=DATE))
STAGING_TABLES = (USER, FRIEND, ELITE, REVIEW)

RAW_ATTRIBUTES = Table(
    "raw_attributes",
    record(
        origin=STRING,
        business_id=STRING,
        **{attribute.column: STRING for attribute in ATTRIBUTES},
    ),
)

# Valid records ingested from delivered files, including duplicates.
DELIVERED_BUSINESS = Table("delivered_business", raw.BUSINESS)
DELIVERED_USER = Table(
    "delivered_user", _derive_staging_schema(raw.USER, member_since=DATE)
)
DELIVERED_REVIEW = Table("delivered_review", REVIEW.schema)
DELIVERED_VISIT = Table(
    "delivered_visit", record(business_id=STRING, visited_at=TIMESTAMP)
)
DELIVERED_TIP = Table(
    "delivered_tip", _derive_staging_schema(raw.TIP, compliment_count=BIGINT, date=DATE)
)

REJECTED_LINES = Table(
    "rejected_lines", record(line_id=BIGINT, source=STRING, outcome=STRING, line=STRING)
)


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table that stores raw lines rejected from ``table``, with the rejection reason."""
    return Table(f"{table.name}_quarantine", record(outcome=STRING, line=STRING))
