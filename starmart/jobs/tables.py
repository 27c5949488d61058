"""Single-table loaders. Each resolves its foreign keys against the dimensions already in the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from starmart.operators.joins import anti_join
from starmart.operators.keys import assign_keys
from starmart.operators.reshape import union_with_labels
from starmart.plans import dimensions, facts, history
from starmart.schemas.table import Table
from starmart.schemas.warehouse import (
    BRIDGE_BUSINESS_CATEGORY,
    DIM_ATTRIBUTES,
    DIM_BUSINESS,
    DIM_BUSINESS_HISTORY,
    DIM_CATEGORY,
    DIM_DATE,
    DIM_ELITE_YEAR,
    DIM_LOCATION,
    DIM_USER,
    EXTENSION_TABLES,
    FACT_CHECKIN,
    FACT_REVIEW,
    FACT_TIP,
    UNLINKED_REVIEWS,
)
from starmart.session import run_concurrently
from starmart.sources.parquet_store import ParquetStore
from starmart.sources.store import TableStore


def load_businesses(businesses: DataFrame, store: TableStore) -> None:
    """Overwrite ``dim_location`` and ``dim_business``. The latter is also the surrogate key lookup for facts."""
    keyed_businesses = dimensions.assign_business_keys(
        businesses, store.read_if_exists(DIM_LOCATION)
    )
    store.replace(DIM_LOCATION, keyed_businesses)
    store.replace(DIM_BUSINESS, keyed_businesses)


def load_users(users: DataFrame, store: TableStore) -> None:
    """Overwrite ``dim_user`` from raw users."""
    profiles = dimensions.build_user_profiles(users)
    store.replace(
        DIM_USER, dimensions.assign_user_keys(profiles, store.read_if_exists(DIM_USER))
    )


def load_dimensions(businesses: DataFrame, users: DataFrame, store: TableStore) -> None:
    """Overwrite the dimensions referenced by reviews and tips."""
    run_concurrently(
        store.spark,
        lambda: load_businesses(businesses, store),
        lambda: load_users(users, store),
    )


def load_checkins(checkins: DataFrame, store: TableStore) -> None:
    """Overwrite ``fact_checkin`` from raw visit lists."""
    _load_fact(
        FACT_CHECKIN,
        facts.build_fact_checkin(checkins, store.read(DIM_BUSINESS)),
        store,
    )


def load_reviews(reviews: DataFrame, store: TableStore) -> None:
    """Overwrite ``fact_review`` from staged reviews."""
    businesses = store.read(DIM_BUSINESS)
    users = store.read(DIM_USER)
    fact_df = facts.build_fact_review(
        reviews, businesses, users, store.read_if_exists(FACT_REVIEW)
    )
    _load_fact(FACT_REVIEW, fact_df, store)


def hold_unlinked_reviews(
    reviews: DataFrame, store: ParquetStore, keep_waiting: bool = False
) -> None:
    """Save staged reviews with no matching business or user so that a later merge can load them.

    Overwrites the previously pending reviews unless ``keep_waiting`` is set.
    """
    candidates = facts.select_review_measures(reviews)
    if keep_waiting:
        candidates = candidates.unionByName(
            anti_join(store.read_or_empty(UNLINKED_REVIEWS), reviews, "review_id")
        )
    keyed_reviews = facts.with_dimension_keys(
        candidates, store.read(DIM_BUSINESS), store.read(DIM_USER), "left"
    )
    store.replace(UNLINKED_REVIEWS, keyed_reviews.where(~facts.is_linked()))


def load_tips(tips: DataFrame, store: TableStore) -> None:
    """Overwrite ``fact_tip`` from staged tips."""
    _load_fact(
        FACT_TIP,
        facts.build_fact_tip(tips, store.read(DIM_BUSINESS), store.read(DIM_USER)),
        store,
    )


def load_attributes(businesses: DataFrame, store: TableStore) -> None:
    """Overwrite ``dim_attributes``."""
    store.replace(
        DIM_ATTRIBUTES,
        dimensions.build_dim_attributes(businesses, store.read(DIM_BUSINESS)),
    )


def load_elite_years(elite_years: DataFrame, store: TableStore) -> None:
    """Overwrite ``dim_elite_year`` from the staged elite years."""
    store.replace(
        DIM_ELITE_YEAR,
        dimensions.build_dim_elite_year(elite_years, store.read(DIM_USER)),
    )


def load_categories(businesses: DataFrame, store: TableStore) -> None:
    """Overwrite ``dim_category`` and the weighted business-to-category bridge table."""
    exploded = dimensions.explode_business_categories(businesses)
    categories = exploded.select("category").distinct()
    store.replace(
        DIM_CATEGORY,
        assign_keys(
            categories, "category", "category_key", store.read_if_exists(DIM_CATEGORY)
        ),
    )
    bridge = dimensions.build_category_bridge(
        exploded, store.read(DIM_BUSINESS), store.read(DIM_CATEGORY)
    )
    store.replace(BRIDGE_BUSINESS_CATEGORY, bridge)


def load_business_history(
    businesses: DataFrame, updates: DataFrame, store: TableStore
) -> None:
    """Overwrite ``dim_business_history`` from the business snapshot and all subsequent updates."""
    store.replace(
        DIM_BUSINESS_HISTORY, history.build_dim_business_history(businesses, updates)
    )


def extend_warehouse(
    businesses: DataFrame, elite_years: DataFrame, tips: DataFrame, store: TableStore
) -> DataFrame:
    """Add attributes, elite years and tips to an existing warehouse and return before and after row counts.

    The three tables are rebuilt from their sources, so run this again after each full load.
    """
    report_tables = (DIM_DATE, *EXTENSION_TABLES)
    counts_before = {
        table: store.read(table).count() if store.exists(table) else 0
        for table in report_tables
    }
    run_concurrently(
        store.spark,
        lambda: load_attributes(businesses, store),
        lambda: load_elite_years(elite_years, store),
        lambda: load_tips(tips, store),
        at_once=None if store.writes_children_at_once else 1,
    )
    row_counts = {
        table.name: store.read(table).agg(
            lit(rows_before).cast("bigint").alias("rows_before"),
            count("*").alias("rows_after"),
        )
        for table, rows_before in counts_before.items()
    }
    return union_with_labels(row_counts, "table_name")


def extend_calendar(dates: DataFrame, store: TableStore) -> None:
    """Append the missing rows to ``dim_date`` so that it covers ``dates``."""
    store.append_missing(DIM_DATE, dimensions.build_dim_date(dates))


def _load_fact(fact_table: Table, df: DataFrame, store: TableStore) -> None:
    pending_write = store.prepare(fact_table, df)
    extend_calendar(dimensions.get_fact_dates(pending_write.rows), store)
    pending_write.commit()
