"""Incremental updates to the check-in fact table that never drop or double-count a visit.

The fact table aggregates visits to unknown businesses under a null key. ``unlinked_visits`` tracks the same visits
by business id so that they can be reassigned when the late-arriving business is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart.functions.dates import date_from_key
from starmart.operators.joins import semi_join, lookup_join, anti_join
from starmart.operators.reshape import union_all
from starmart.plans.facts import aggregate_daily_visits
from starmart.plans.staging import explode_visit_dates
from starmart.schemas.warehouse import DIM_BUSINESS, FACT_CHECKIN, UNLINKED_VISITS
from starmart.scratch import materialize
from starmart.sources.parquet_store import ParquetStore


def hold_unlinked_visits(
    checkins: DataFrame, store: ParquetStore, label: str | None = None
) -> None:
    """Save daily visit counts for unknown business ids. Appends if ``label`` is given, otherwise overwrites."""
    unmatched = anti_join(
        checkins.dropna(subset="business_id"), store.read(DIM_BUSINESS), "business_id"
    )
    counts = (
        explode_visit_dates(materialize(unmatched))
        .groupBy("business_id", "date")
        .agg(count("*").alias("visit_count"))
    )
    (store.replace if label is None else store.append)(UNLINKED_VISITS, counts, label)


def apply_visit_deltas(
    deltas: DataFrame, store: ParquetStore, label: str | None = None
) -> None:
    """Apply signed visit count deltas to the fact table in one write, reading only the affected months."""
    existing = semi_join(
        store.read_touched(FACT_CHECKIN, deltas), deltas, "checkin_key"
    )
    totals = (
        union_all([existing, deltas.select(*FACT_CHECKIN.columns)])
        .groupBy("checkin_key", "business_key", "date_key")
        .agg(F.sum("visit_count").alias("visit_count"))
    )
    store.upsert(
        FACT_CHECKIN,
        totals.where(col("visit_count") > 0),
        deltas.where(col("visit_count") < 0),
        label,
    )


def reassign_visits(
    reassignments: DataFrame, store: ParquetStore, label: str | None = None
) -> None:
    """Move each row's ``visit_count`` on its ``date`` from ``business_key`` to ``new_key``. Null means unknown."""
    decrements = reassignments.select(
        "business_key", "date", (-col("visit_count")).alias("visit_count")
    )
    increments = reassignments.select(
        col("new_key").alias("business_key"), "date", "visit_count"
    )
    apply_visit_deltas(
        materialize(aggregate_daily_visits(union_all([decrements, increments]))),
        store,
        label,
    )


def read_stored_visits(businesses: DataFrame, store: ParquetStore) -> DataFrame:
    """Return the check-in fact rows joined to ``businesses``, with an added ``date`` column."""
    return lookup_join(store.read(FACT_CHECKIN), businesses, "business_key").withColumn(
        "date", date_from_key("date_key")
    )


def reassign_visits_to_unknown(businesses: DataFrame, store: ParquetStore) -> None:
    """Reassign visits to the null key for businesses that are about to be deleted."""
    visits_to_unlink = materialize(read_stored_visits(businesses, store))
    store.upsert(UNLINKED_VISITS, visits_to_unlink)
    reassign_visits(visits_to_unlink.withColumn("new_key", lit(None)), store)


def relink_held_visits(store: ParquetStore) -> None:
    """Reassign unlinked visits from the null key to businesses that now exist in ``dim_business``."""
    if not store.exists(UNLINKED_VISITS):
        return
    unlinked = store.read(UNLINKED_VISITS)
    key_lookup = store.read(DIM_BUSINESS).select(
        "business_id", col("business_key").alias("new_key")
    )
    matched = materialize(lookup_join(unlinked, key_lookup, "business_id"))
    if not matched.isEmpty():
        # A business with fact rows already includes these visits: an earlier run was interrupted mid-reassignment.
        existing_keys = (
            store.read(FACT_CHECKIN)
            .select(col("business_key").alias("new_key"))
            .distinct()
        )
        reassign_visits(
            anti_join(matched, existing_keys, "new_key").withColumn(
                "business_key", lit(None)
            ),
            store,
        )
        store.remove(UNLINKED_VISITS, matched)
