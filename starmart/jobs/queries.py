"""Queries that run a job on the export in ``data_dir``, write to a temporary store and read back the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, isnull, sort_array

from starmart.jobs import ingest, merge, tables
from starmart.jobs.changes import apply_changes
from starmart.jobs.duplicates import merge_duplicate_businesses
from starmart.jobs.erasure import erase_users
from starmart.jobs.visits import hold_unlinked_visits
from starmart.plans import dimensions
from starmart.plans.facts import filter_linked_activity
from starmart.plans.staging import (
    elite_years,
    explode_friend_edges,
    staged_reviews,
    stage_tips,
    staged_users,
    explode_visit_dates,
)
from starmart.plans.views import (
    read_businesses_with_location,
    read_fact_with_natural_keys,
)
from starmart.schemas import staging, warehouse
from starmart.schemas.table import Table
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.export import Export
from starmart.sources.parquet_store import ParquetStore

_REVIEW_COLUMNS = (
    "review_id",
    "user_id",
    "business_id",
    "date",
    "stars",
    "cool",
    "funny",
    "useful",
)


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage users with their signup date, dropping the friend and elite lists."""
    return _round_trip(staging.USER, staged_users(Export(spark, data_dir).users))


def stage_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the friend lists as directed edges."""
    return _round_trip(
        staging.FRIEND, explode_friend_edges(Export(spark, data_dir).users)
    )


def stage_elite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the elite lists as one row per listed year."""
    return _round_trip(staging.ELITE, elite_years(Export(spark, data_dir).users))


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage reviews with their full text and date."""
    return _round_trip(staging.REVIEW, staged_reviews(Export(spark, data_dir).reviews))


def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of the JSON delivery by source and outcome (accepted, or the rejection reason)."""
    return ingest.audit_lines(
        Export(spark, data_dir).json_lines, ParquetStore.temporary(spark)
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one address row per business."""
    return _round_trip(
        warehouse.DIM_LOCATION,
        dimensions.assign_business_keys(Export(spark, data_dir).businesses),
    )


def dim_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the business dimension and return it with the city from ``dim_location``."""
    store = ParquetStore.temporary(spark)
    tables.load_businesses(Export(spark, data_dir).businesses, store)
    return read_businesses_with_location(store).select(
        *warehouse.DIM_BUSINESS.columns, "city"
    )


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users with their friend, elite-year, compliment and reaction totals."""
    store = ParquetStore.temporary(spark)
    tables.load_users(Export(spark, data_dir).users, store)
    return store.read(warehouse.DIM_USER)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension from check-in and review dates."""
    export = Export(spark, data_dir)
    reviews = filter_linked_activity(
        staged_reviews(export.reviews), export.businesses, export.users
    )
    return _round_trip(
        warehouse.DIM_DATE,
        dimensions.build_dim_date(explode_visit_dates(export.checkins), reviews),
    )


def dim_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each business's 39 attributes, cleaned and typed."""
    businesses = Export(spark, data_dir).businesses
    df = dimensions.build_dim_attributes(
        businesses, dimensions.assign_business_keys(businesses)
    )
    return _round_trip(warehouse.DIM_ATTRIBUTES, df).drop("business_key")


def dim_elite_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each year in which a user was elite, with the account's statistics."""
    users = Export(spark, data_dir).users
    df = dimensions.build_dim_elite_year(
        elite_years(users),
        dimensions.assign_user_keys(dimensions.build_user_profiles(users)),
    )
    return _round_trip(warehouse.DIM_ELITE_YEAR, df).drop("user_key")


def dim_business_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every version of each business with its validity period (SCD Type 2)."""
    export = Export(spark, data_dir)
    store = ParquetStore.temporary(spark)
    tables.load_business_history(export.businesses, export.business_updates, store)
    return store.read(warehouse.DIM_BUSINESS_HISTORY)


def bridge_business_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the category dimension and the weighted business-category bridge table."""
    businesses = Export(spark, data_dir).businesses
    store = ParquetStore.temporary(spark)
    tables.load_businesses(businesses, store)
    tables.load_categories(businesses, store)
    bridge = read_fact_with_natural_keys(store, warehouse.BRIDGE_BUSINESS_CATEGORY)
    return bridge.select("business_id", "category", "category_key", "weight")


def fact_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily visit counts per business."""
    export = Export(spark, data_dir)
    store = ParquetStore.temporary(spark)
    tables.load_businesses(export.businesses, store)
    tables.load_checkins(export.checkins, store)
    return read_fact_with_natural_keys(store, warehouse.FACT_CHECKIN).select(
        "checkin_key", "business_id", "date", "visit_count"
    )


def fact_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews whose business and user exist, without their text."""
    export = Export(spark, data_dir)
    store = ParquetStore.temporary(spark)
    tables.load_dimensions(export.businesses, export.users, store)
    tables.load_reviews(staged_reviews(export.reviews), store)
    return read_fact_with_natural_keys(store, warehouse.FACT_REVIEW).select(
        "review_key", *_REVIEW_COLUMNS
    )


def fact_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tips whose business and user exist, including duplicates."""
    export = Export(spark, data_dir)
    store = ParquetStore.temporary(spark)
    tables.load_dimensions(export.businesses, export.users, store)
    tables.load_tips(stage_tips(export.tips), store)
    tips = read_fact_with_natural_keys(store, warehouse.FACT_TIP)
    return tips.select(
        "tip_key", "business_id", "user_id", "date", "text", "compliment_count"
    )


def surrogate_key_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to exported reviews, then to their updates, and return the current and previous keys."""
    export = Export(spark, data_dir)
    store = ParquetStore.temporary(spark)
    merge.extend_key_map(export.reviews, warehouse.REVIEW_KEYS, store)
    previous_keys = store.read(warehouse.REVIEW_KEYS).withColumnRenamed(
        "review_key", "previous_key"
    )
    merge.extend_key_map(export.review_updates, warehouse.REVIEW_KEYS, store)
    keys = store.read(warehouse.REVIEW_KEYS).join(previous_keys, "review_id", "left")
    return keys.withColumn("is_new", isnull("previous_key"))


def dim_business_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported businesses, upsert their updates, and return each business with its merge status."""
    export = Export(spark, data_dir)
    store = ParquetStore.temporary(spark)
    tables.load_businesses(export.businesses, store)
    changes = merge.merge_businesses(export.business_updates, store)
    merged = (
        read_businesses_with_location(store)
        .join(changes, "business_id", "left")
        .fillna({"status": "unchanged"})
    )
    return merged.select(
        "business_key", "business_id", *dimensions.BUSINESS_VALUE_COLUMNS, "status"
    )


def dim_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported users, upsert their updates, and return each user with their merge status."""
    export = Export(spark, data_dir)
    store = ParquetStore.temporary(spark)
    tables.load_users(export.users, store)
    changes = merge.merge_users(export.user_updates, store)
    merged = (
        store.read(warehouse.DIM_USER)
        .join(changes, "user_id", "left")
        .fillna({"status": "kept"})
    )
    return merged.select(*warehouse.DIM_USER.columns, "status")


def fact_review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported reviews, upsert new, late-arriving and edited ones, and return each with its merge status."""
    export = Export(spark, data_dir)
    store = ParquetStore.temporary(spark)
    reviews = staged_reviews(export.reviews)
    tables.load_dimensions(export.businesses, export.users, store)
    run_concurrently(
        spark,
        lambda: tables.load_reviews(reviews, store),
        lambda: tables.hold_unlinked_reviews(reviews, store),
    )
    changes = merge.merge_updates(
        export.business_updates, export.user_updates, export.review_updates, store
    )
    statuses = changes.where(col("table_name") == warehouse.FACT_REVIEW.name)
    merged = read_fact_with_natural_keys(store, warehouse.FACT_REVIEW).join(
        statuses.withColumnRenamed("record_id", "review_id"), "review_id", "left"
    )
    return merged.select(*_REVIEW_COLUMNS, "status").fillna({"status": "kept"})


def fact_checkin_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported visits, merge those from the JSON delivery, and return the total and added counts."""
    export = Export(spark, data_dir)
    store = ParquetStore.temporary(spark)
    tables.load_businesses(export.businesses, store)
    tables.load_checkins(export.checkins, store)
    delivery = ingest.accepted_records(
        export.json_lines.where(col("source") == "checkin"), "checkin"
    )
    added_counts = merge.merge_visits(delivery, store, label="json_lines")
    merged = read_fact_with_natural_keys(store, warehouse.FACT_CHECKIN).join(
        added_counts, "checkin_key", "left"
    )
    return merged.select("business_id", "date", "visit_count", "added_count").fillna(
        {"added_count": 0}
    )


def friend_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the friend edges, apply the user updates, and return the added and removed edges."""
    export = Export(spark, data_dir)
    store = ParquetStore.temporary(spark)
    store.replace(staging.FRIEND, explode_friend_edges(export.users))
    return merge.merge_friend_edges(export.user_updates, store)


def dim_attributes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load business attributes and categories, upsert the updates, and return both for each business."""
    export = Export(spark, data_dir)
    store = ParquetStore.temporary(spark)
    tables.load_businesses(export.businesses, store)
    run_concurrently(
        spark,
        lambda: tables.load_attributes(export.businesses, store),
        lambda: tables.load_categories(export.businesses, store),
    )
    merge.merge_businesses(export.business_updates, store)
    categories = (
        read_fact_with_natural_keys(store, warehouse.BRIDGE_BUSINESS_CATEGORY)
        .groupBy("business_key")
        .agg(
            sort_array(collect_list("category")).alias("categories"),
            F.max("weight").alias("category_weight"),
        )
    )
    joined = store.read(warehouse.DIM_ATTRIBUTES).join(
        categories, "business_key", "left"
    )
    return joined.withColumn("categories", coalesce("categories", array())).drop(
        "business_key"
    )


def _load_activity(export: Export, store: ParquetStore) -> None:
    tables.load_dimensions(export.businesses, export.users, store)
    tables.load_reviews(staged_reviews(export.reviews), store)
    tables.load_tips(stage_tips(export.tips), store)


def _round_trip(table: Table, df: DataFrame) -> DataFrame:
    store = ParquetStore.temporary(df.sparkSession)
    store.replace(table, df)
    return store.read(table)
