"""Warehouse star schema: fact tables with conformed business, user and date dimensions."""

from __future__ import annotations

from starmart.schemas.attributes import ATTRIBUTES
from starmart.schemas.table import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    Partitioning,
    Table,
    record,
)

DIM_DATE = Table(
    "dim_date",
    record(
        date_key=BIGINT,
        date=DATE,
        year=INT,
        month=INT,
        day=INT,
        week=INT,
        week_year=INT,
    ),
    key=("date_key",),
)

DIM_LOCATION = Table(
    "dim_location",
    record(
        location_key=BIGINT,
        business_id=STRING,
        address=STRING,
        postal_code=STRING,
        state=STRING,
        city=STRING,
    ),
    key=("location_key",),
    required=("address", "postal_code", "city", "state"),
    max_lengths={"address": 200, "postal_code": 20, "city": 50, "state": 70},
)

DIM_BUSINESS = Table(
    "dim_business",
    record(
        business_key=BIGINT,
        business_id=STRING,
        location_key=BIGINT,
        name=STRING,
        categories=STRING,
        stars=DOUBLE,
    ),
    key=("business_key",),
    parents={"location_key": DIM_LOCATION},
    required=("stars",),
    max_lengths={"categories": 128},
)

DIM_USER = Table(
    "dim_user",
    record(
        user_key=BIGINT,
        user_id=STRING,
        first_name=STRING,
        created_date=DATE,
        average_stars=DOUBLE,
        follower_count=BIGINT,
        review_count=BIGINT,
        friend_count=BIGINT,
        elite_year_count=BIGINT,
        compliment_count=BIGINT,
        reaction_count=BIGINT,
    ),
    key=("user_key",),
    required=(
        "first_name",
        "created_date",
        "average_stars",
        "follower_count",
        "compliment_count",
        "reaction_count",
    ),
    max_lengths={"first_name": 70},
    narrow_integers=("follower_count", "compliment_count", "reaction_count"),
)

FACT_CHECKIN = Table(
    "fact_checkin",
    record(
        checkin_key=BIGINT, business_key=BIGINT, date_key=BIGINT, visit_count=BIGINT
    ),
    key=("checkin_key",),
    parents={"business_key": DIM_BUSINESS, "date_key": DIM_DATE},
    required=("business_key", "date_key"),
    sort_by=("date_key",),
    partitioning=Partitioning("date_key", "date_key DIV 100"),
)

_REVIEW_MEASURES = {"stars": DOUBLE, "cool": BIGINT, "funny": BIGINT, "useful": BIGINT}

FACT_REVIEW = Table(
    "fact_review",
    record(
        review_key=BIGINT,
        review_id=STRING,
        user_key=BIGINT,
        business_key=BIGINT,
        date_key=BIGINT,
        **_REVIEW_MEASURES,
    ),
    key=("review_key",),
    parents={"business_key": DIM_BUSINESS, "user_key": DIM_USER, "date_key": DIM_DATE},
    required=("stars", "date_key"),
    sort_by=("date_key",),
)

# Dependency order: each table is loaded after the parent tables it references.
LOAD_ORDER = (DIM_DATE, DIM_LOCATION, DIM_BUSINESS, FACT_CHECKIN, DIM_USER, FACT_REVIEW)

DIM_ATTRIBUTES = Table(
    "dim_attributes",
    record(
        business_key=BIGINT,
        business_id=STRING,
        **{attribute.column: attribute.kind.value for attribute in ATTRIBUTES},
    ),
    key=("business_key",),
    parents={"business_key": DIM_BUSINESS},
)

DIM_ELITE_YEAR = Table(
    "dim_elite_year",
    record(
        user_key=BIGINT,
        user_id=STRING,
        year=INT,
        review_count=BIGINT,
        follower_count=BIGINT,
        average_stars=DOUBLE,
    ),
    key=("user_key", "year"),
    parents={"user_key": DIM_USER},
)

FACT_TIP = Table(
    "fact_tip",
    record(
        tip_key=BIGINT,
        business_key=BIGINT,
        user_key=BIGINT,
        date_key=BIGINT,
        text=STRING,
        compliment_count=BIGINT,
    ),
    key=("tip_key",),
    parents={"business_key": DIM_BUSINESS, "user_key": DIM_USER, "date_key": DIM_DATE},
    sort_by=("date_key",),
)

EXTENSION_TABLES = (DIM_ATTRIBUTES, DIM_ELITE_YEAR, FACT_TIP)

DIM_CATEGORY = Table(
    "dim_category", record(category_key=BIGINT, category=STRING), key=("category_key",)
)

BRIDGE_BUSINESS_CATEGORY = Table(
    "bridge_business_category",
    record(business_key=BIGINT, category_key=BIGINT, weight=DOUBLE),
    key=("business_key", "category_key"),
    parents={"business_key": DIM_BUSINESS, "category_key": DIM_CATEGORY},
)

DIM_BUSINESS_HISTORY = Table(
    "dim_business_history",
    record(
        business_id=STRING,
        version=INT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
        name=STRING,
        address=STRING,
        city=STRING,
        state=STRING,
        categories=STRING,
        stars=DOUBLE,
        is_open=BIGINT,
    ),
    key=("business_id", "version"),
)

WAREHOUSE_TABLES = (
    *LOAD_ORDER,
    *EXTENSION_TABLES,
    DIM_CATEGORY,
    BRIDGE_BUSINESS_CATEGORY,
    DIM_BUSINESS_HISTORY,
)

# Rows that would violate target constraints, with the ``load`` that first saw them and the full ``record`` as JSON.
REJECTED_ROWS = Table(
    "refused_rows",
    record(
        table_name=STRING,
        source_id=STRING,
        date=DATE,
        reason=STRING,
        load=STRING,
        record=STRING,
    ),
    key=("table_name", "source_id", "date"),
    key_repeats=True,
)

# Reviews pending a late-arriving business or user.
UNLINKED_REVIEWS = Table(
    "unlinked_reviews",
    record(
        review_id=STRING,
        user_id=STRING,
        business_id=STRING,
        date=DATE,
        **_REVIEW_MEASURES,
    ),
)

# Visits pending a late-arriving business.
UNLINKED_VISITS = Table(
    "unlinked_visits",
    record(business_id=STRING, date=DATE, visit_count=BIGINT),
    key=("business_id", "date"),
    key_repeats=True,
)

# Maps each listing to its surviving business after deduplication. Unmerged listings map to themselves.
BUSINESS_SURVIVORS = Table(
    "business_survivors", record(business_id=STRING, survivor_id=STRING)
)

REVIEW_KEYS = Table(
    "review_keys", record(review_id=STRING, review_key=BIGINT), key=("review_key",)
)
