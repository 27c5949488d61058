"""Raw schemas for the review site's exports and incremental deliveries."""

from __future__ import annotations

from pyspark.sql.types import StructType

from starmart.schemas.attributes import ATTRIBUTES
from starmart.schemas.table import BIGINT, DOUBLE, STRING, TIMESTAMP, record

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# User counter columns: reactions given and compliments received.
REACTIONS = ("useful", "funny", "cool")
COMPLIMENTS = (
    "compliment_cool",
    "compliment_cute",
    "compliment_funny",
    "compliment_hot",
    "compliment_list",
    "compliment_more",
    "compliment_note",
    "compliment_photos",
    "compliment_plain",
    "compliment_profile",
    "compliment_writer",
)

BUSINESS = record(
    business_id=STRING,
    name=STRING,
    address=STRING,
    city=STRING,
    state=STRING,
    postal_code=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    stars=DOUBLE,
    review_count=BIGINT,
    is_open=BIGINT,
    attributes=record(**{attribute.field: STRING for attribute in ATTRIBUTES}),
    categories=STRING,
    hours=record(**dict.fromkeys(WEEKDAYS, STRING)),
)

USER = record(
    user_id=STRING,
    name=STRING,
    member_since=STRING,
    review_count=BIGINT,
    fans=BIGINT,
    average_stars=DOUBLE,
    **dict.fromkeys(REACTIONS, BIGINT),
    friends=STRING,
    elite=STRING,
    **dict.fromkeys(COMPLIMENTS, BIGINT),
)

REVIEW = record(
    review_id=STRING,
    user_id=STRING,
    business_id=STRING,
    stars=DOUBLE,
    useful=STRING,
    funny=BIGINT,
    cool=BIGINT,
    text=STRING,
    date=STRING,
)

CHECKIN = record(business_id=STRING, date=STRING)

# The five positional columns of a tip file.
TIP = record(
    business_id=STRING,
    compliment_count=STRING,
    date=STRING,
    text=STRING,
    user_id=STRING,
)

TEXT_LINE = record(line=STRING)
JSON_LINE = record(line_id=BIGINT, source=STRING, line=STRING)
CSV_RECORD = record(record_id=BIGINT, record=STRING)

# Ordering columns for updates to the same record.
DELIVERY_STAMP = record(delivered_at=TIMESTAMP, update_id=BIGINT)

BUSINESS_UPDATE = StructType([*DELIVERY_STAMP, *BUSINESS])
USER_UPDATE = StructType([*DELIVERY_STAMP, *USER])
REVIEW_UPDATE = StructType([*DELIVERY_STAMP, *REVIEW])

# A delete event for the "business", "user" or "review" with the given ID.
DELETION = StructType([*DELIVERY_STAMP, *record(entity=STRING, entity_id=STRING)])
