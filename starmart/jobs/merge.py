"""Merge incremental deliveries into stored tables.

A merge writes only changed data. Its last step logs the update applied to each record, so duplicate or stale
deliveries are no-ops and rerunning completes an interrupted merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType

from starmart.functions.dates import date_key
from starmart.jobs.tables import extend_calendar
from starmart.jobs.visits import (
    apply_visit_deltas,
    relink_held_visits,
    hold_unlinked_visits,
)
from starmart.operators.joins import semi_join, anti_join
from starmart.operators.keys import assign_keys_to_changes, assign_keys_to_new_rows
from starmart.operators.reshape import create_empty_df, union_with_labels, union_all
from starmart.plans import dimensions, facts
from starmart.plans.history import get_unapplied_updates
from starmart.plans.staging import elite_years, explode_friend_edges, staged_reviews
from starmart.plans.views import read_businesses_with_location
from starmart.schemas.raw import DELIVERY_STAMP
from starmart.schemas.staging import FRIEND
from starmart.schemas.table import STRING, Table, record
from starmart.schemas.warehouse import (
    BRIDGE_BUSINESS_CATEGORY,
    DIM_ATTRIBUTES,
    DIM_BUSINESS,
    DIM_CATEGORY,
    DIM_ELITE_YEAR,
    DIM_LOCATION,
    DIM_USER,
    FACT_CHECKIN,
    FACT_REVIEW,
    UNLINKED_REVIEWS,
    UNLINKED_VISITS,
)
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.parquet_store import ParquetStore
from starmart.sources.store import TableStore


def extend_key_map(ids: DataFrame, key_map: Table, store: TableStore) -> None:
    """Append new ids to a stored two-column key map, assigning surrogate keys above the current maximum."""
    (surrogate_key,) = key_map.key
    (natural_key,) = set(key_map.columns) - {surrogate_key}
    existing = store.read_if_exists(key_map)
    store.append(
        key_map,
        assign_keys_to_new_rows(
            ids.select(natural_key).distinct(), natural_key, surrogate_key, existing
        ),
    )


def merge_updates(
    businesses: DataFrame, users: DataFrame, reviews: DataFrame, store: ParquetStore
) -> DataFrame:
    """Merge business and user updates, then review updates. Returns ``table_name``, ``record_id`` and ``status``."""
    business_changes, user_changes = run_concurrently(
        store.spark,
        lambda: merge_businesses(businesses, store),
        lambda: merge_users(users, store),
    )
    changes = {
        DIM_BUSINESS: business_changes,
        DIM_USER: user_changes,
        FACT_REVIEW: merge_reviews(reviews, store),
    }
    return union_with_labels(
        {table.name: df.toDF("record_id", "status") for table, df in changes.items()},
        "table_name",
    )


def merge_businesses(updates: DataFrame, store: ParquetStore) -> DataFrame:
    """Upsert locations and businesses, plus their attributes and categories if those tables exist.

    Unlinked visits are relinked to newly inserted businesses. Returns the ids whose business or location row was
    ``inserted`` or ``updated``.
    """
    pending = get_pending_updates(updates, "business_id", DIM_BUSINESS, store)
    values = struct(*dimensions.BUSINESS_VALUE_COLUMNS)
    status = when(isnull("stored"), "inserted").when(values != col("stored"), "updated")
    changes = materialize(
        dimensions.assign_business_keys(pending, store.read(DIM_LOCATION))
        .join(
            read_businesses_with_location(store).select(
                "business_id", values.alias("stored")
            ),
            "business_id",
            "left",
        )
        .withColumn("status", status)
        .drop("stored")
        .where(isnotnull("status"))
    )
    store.upsert(DIM_LOCATION, changes)
    store.upsert(DIM_BUSINESS, changes)
    if store.exists(DIM_ATTRIBUTES):
        store.upsert(
            DIM_ATTRIBUTES,
            dimensions.build_dim_attributes(pending, store.read(DIM_BUSINESS)),
        )
    if store.exists(BRIDGE_BUSINESS_CATEGORY):
        _merge_categories(pending, store)
    relink_held_visits(store)
    mark_updates_applied(pending, "business_id", DIM_BUSINESS, store)
    return changes.select("business_id", "status")


def _merge_categories(businesses: DataFrame, store: ParquetStore) -> None:
    keys = semi_join(store.read(DIM_BUSINESS), businesses, "business_id")
    categories = dimensions.explode_business_categories(businesses)
    extend_key_map(categories, DIM_CATEGORY, store)
    outdated = semi_join(store.read(BRIDGE_BUSINESS_CATEGORY), keys, "business_key")
    store.upsert(
        BRIDGE_BUSINESS_CATEGORY,
        dimensions.build_category_bridge(categories, keys, store.read(DIM_CATEGORY)),
        outdated,
    )


def merge_users(updates: DataFrame, store: ParquetStore) -> DataFrame:
    """Upsert users with recomputed totals, plus their elite years if that table exists.

    Returns the ids that were ``inserted`` or ``replaced``.
    """
    pending = get_pending_updates(updates, "user_id", DIM_USER, store)
    profiles = dimensions.build_user_profiles(pending)
    changes = materialize(
        assign_keys_to_changes(profiles, "user_id", "user_key", store.read(DIM_USER))
    )
    store.upsert(DIM_USER, changes)
    if store.exists(DIM_ELITE_YEAR):
        outdated = semi_join(store.read(DIM_ELITE_YEAR), changes, "user_key")
        store.upsert(
            DIM_ELITE_YEAR,
            dimensions.build_dim_elite_year(elite_years(pending), changes),
            outdated,
        )
    mark_updates_applied(changes, "user_id", DIM_USER, store)
    return changes.select(
        "user_id", when(col("is_new"), "inserted").otherwise("replaced").alias("status")
    )


def merge_reviews(updates: DataFrame, store: ParquetStore) -> DataFrame:
    """Upsert ``fact_review``. Returns the delivered ids, as ``inserted`` or ``replaced``.

    Businesses and users must be merged first. A review whose latest version references a missing business or user
    is moved to ``unlinked_reviews``. Each merge loads the unlinked reviews whose foreign keys now resolve.
    """
    pending = get_pending_updates(
        facts.select_review_measures(staged_reviews(updates)),
        "review_id",
        FACT_REVIEW,
        store,
    )
    previously_unlinked = store.read_or_empty(UNLINKED_REVIEWS)
    candidates = union_all(
        [pending, anti_join(previously_unlinked, pending, "review_id")],
        fill_missing=True,
    )
    keyed = assign_keys_to_changes(
        candidates, "review_id", "review_key", store.read(FACT_REVIEW)
    )
    joined = facts.with_dimension_keys(
        keyed, store.read(DIM_BUSINESS), store.read(DIM_USER), "left"
    )
    changes = materialize(joined.withColumn("date_key", date_key("date")))
    linked = changes.where(facts.is_linked())
    unlinked = changes.where(~facts.is_linked())
    delivered = changes.where(isnotnull("update_id"))

    extend_calendar(linked, store)
    store.upsert(FACT_REVIEW, linked, removed=unlinked.where(~col("is_new")))
    store.replace(UNLINKED_REVIEWS, unlinked)
    mark_updates_applied(delivered, "review_id", FACT_REVIEW, store)

    flagged = delivered.join(
        previously_unlinked.select("review_id", lit(True).alias("was_waiting")),
        "review_id",
        "left",
    )
    status = when(col("is_new") & isnull("was_waiting"), "inserted").otherwise(
        "replaced"
    )
    return flagged.select("review_id", status.alias("status"))


def merge_visits(checkins: DataFrame, store: ParquetStore, label: str) -> DataFrame:
    """Add a delivery of visit lists to ``fact_checkin``. Returns the ``added_count`` per ``checkin_key``.

    Visits have no id, so ``label`` is the idempotency key and is committed in the same write as the new counts.
    """
    if store.has_label(FACT_CHECKIN, label):
        deltas = create_empty_df(store.spark, FACT_CHECKIN.schema)
    else:
        deltas = materialize(
            facts.build_fact_checkin(checkins, store.read(DIM_BUSINESS))
        )
        extend_calendar(deltas, store)
        if store.exists(UNLINKED_VISITS):
            relink_held_visits(store)
            hold_unlinked_visits(checkins, store, label)
        apply_visit_deltas(deltas, store, label)
    return deltas.select("checkin_key", col("visit_count").alias("added_count"))


def merge_friend_edges(updates: DataFrame, store: ParquetStore) -> DataFrame:
    """Replace the updated users' rows in the staged ``friend`` table. Returns the added and removed edges."""
    pending = materialize(
        get_pending_updates(
            updates.select(*DELIVERY_STAMP.names, "user_id", "friends"),
            "user_id",
            FRIEND,
            store,
        )
    )
    edges_by_side = {
        "removed": semi_join(store.read(FRIEND), pending, "user_id"),
        "added": explode_friend_edges(pending),
    }
    store.upsert(FRIEND, edges_by_side["added"], removed=pending)
    mark_updates_applied(pending, "user_id", FRIEND, store)

    is_added = col("side") == "added"
    edge_diff = (
        union_with_labels(edges_by_side, "side")
        .groupBy("user_id", "friend_id")
        .agg(
            when(bool_and(is_added), "added")
            .when(bool_and(~is_added), "removed")
            .alias("change")
        )
    )
    return edge_diff.where(isnotnull("change"))


def get_pending_updates(
    updates: DataFrame, id_column: str, table: Table, store: ParquetStore
) -> DataFrame:
    """Return the latest update per record, unless it or a newer one has already been applied to the table."""
    return get_unapplied_updates(
        updates,
        store.read_or_empty(_applied_updates(table, id_column, store)),
        id_column,
    )


def mark_updates_applied(
    updates: DataFrame, id_column: str, table: Table, store: ParquetStore
) -> None:
    """Append the updates to the table's applied-updates log."""
    store.append(_applied_updates(table, id_column, store), updates)


def _applied_updates(table: Table, id_column: str, store: ParquetStore) -> Table:
    """Define a table's applied-updates log. It resets on a full reload, as the export contains none of the updates."""
    schema = StructType([*record(**{id_column: STRING}), *DELIVERY_STAMP])
    return Table(f"{table.name}_applied_updates/{store.generation(table)}", schema)
