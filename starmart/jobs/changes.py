"""Apply incoming inserts, updates and deletes to a stored warehouse.

A delete is logged as a tombstone that sorts after every update with the same timestamp. Late-arriving older updates
are therefore ignored, and only a strictly newer update restores the record. Reviews and visits orphaned by a deleted
business or user are retained by natural key and relinked if the parent is restored.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.jobs import merge
from starmart.jobs.visits import reassign_visits_to_unknown
from starmart.operators.joins import semi_join, anti_join
from starmart.operators.reshape import union_with_labels
from starmart.plans.views import read_fact_with_natural_keys
from starmart.schemas.table import Table
from starmart.schemas.warehouse import (
    DIM_BUSINESS,
    DIM_LOCATION,
    DIM_USER,
    FACT_CHECKIN,
    FACT_REVIEW,
    UNLINKED_REVIEWS,
    WAREHOUSE_TABLES,
)
from starmart.scratch import materialize
from starmart.sources.parquet_store import ParquetStore

_MAX_UPDATE_SEQUENCE = 2**63 - 1


def apply_changes(
    businesses: DataFrame,
    users: DataFrame,
    reviews: DataFrame,
    deletions: DataFrame,
    store: ParquetStore,
) -> DataFrame:
    """Merge the updates, then apply the deletions. Returns ``table_name``, ``record_id`` and ``status``."""
    return merge.merge_updates(businesses, users, reviews, store).unionByName(
        apply_deletions(deletions, store)
    )


def apply_deletions(deletions: DataFrame, store: ParquetStore) -> DataFrame:
    """Delete the given records and remove the rows that reference them, unless a newer update has been applied.

    Child rows are removed before their parents and tombstones are written last, so rerunning completes an
    interrupted run.
    """
    delete_handlers: dict[
        str, tuple[Table, Callable[[DataFrame, ParquetStore], None]]
    ] = {
        "review": (FACT_REVIEW, _remove_reviews),
        "user": (DIM_USER, _remove_users),
        "business": (DIM_BUSINESS, _remove_businesses),
    }
    deleted_by_table = {}
    for entity, (table, delete_records) in delete_handlers.items():
        id_column = f"{entity}_id"
        tombstones = deletions.where(col("entity") == entity).select(
            col("entity_id").alias(id_column),
            "delivered_at",
            lit(_MAX_UPDATE_SEQUENCE).alias("update_id"),
        )
        pending = materialize(
            merge.get_pending_updates(tombstones, id_column, table, store)
        )
        existing = semi_join(store.read(table), pending, id_column)
        deleted_by_table[table.name] = existing.select(
            col(id_column).alias("record_id"), lit("deleted").alias("status")
        )
        if not pending.isEmpty():
            delete_records(pending, store)
            merge.mark_updates_applied(pending, id_column, table, store)
    return union_with_labels(deleted_by_table, "table_name")


def cascade_delete(
    parent: Table, keys: DataFrame, store: ParquetStore, settled: Collection[Table]
) -> None:
    """Delete dimension rows after deleting the child rows that reference them, skipping tables in ``settled``."""
    (key_column,) = parent.key
    for child in WAREHOUSE_TABLES:
        if (
            child.parents.get(key_column) is parent
            and child not in settled
            and store.exists(child)
        ):
            store.remove(child, semi_join(store.read(child), keys, key_column))
    store.remove(parent, keys)


def _remove_reviews(ids: DataFrame, store: ParquetStore) -> None:
    store.remove(FACT_REVIEW, semi_join(store.read(FACT_REVIEW), ids, "review_id"))
    store.replace(
        UNLINKED_REVIEWS,
        anti_join(store.read_or_empty(UNLINKED_REVIEWS), ids, "review_id"),
    )


def _remove_users(ids: DataFrame, store: ParquetStore) -> None:
    keys = materialize(
        semi_join(store.read(DIM_USER), ids, "user_id").select("user_key")
    )
    _unlink_reviews(keys, "user_key", store)
    cascade_delete(DIM_USER, keys, store, settled=[FACT_REVIEW])


def _remove_businesses(ids: DataFrame, store: ParquetStore) -> None:
    locations = semi_join(store.read(DIM_LOCATION), ids, "business_id")
    keys = materialize(
        locations.select(
            "business_id", "location_key", col("location_key").alias("business_key")
        )
    )
    _unlink_reviews(keys, "business_key", store)
    if store.exists(FACT_CHECKIN):
        reassign_visits_to_unknown(keys, store)
    cascade_delete(DIM_BUSINESS, keys, store, settled=[FACT_REVIEW, FACT_CHECKIN])
    store.remove(DIM_LOCATION, keys)


def _unlink_reviews(keys: DataFrame, key_column: str, store: ParquetStore) -> None:
    orphaned = materialize(
        semi_join(read_fact_with_natural_keys(store, FACT_REVIEW), keys, key_column)
    )
    store.append(
        UNLINKED_REVIEWS,
        anti_join(orphaned, store.read_or_empty(UNLINKED_REVIEWS), "review_id"),
    )
    store.remove(FACT_REVIEW, orphaned)
