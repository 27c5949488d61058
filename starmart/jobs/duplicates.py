"""Deduplicate business listings in a stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.graph.connectivity import min_reachable_labels
from starmart.graph.network import compose_labels
from starmart.jobs.changes import cascade_delete
from starmart.jobs.visits import reassign_visits, read_stored_visits
from starmart.operators.joins import lookup_join, anti_join
from starmart.plans.views import read_businesses_with_location
from starmart.quality.consistency import build_duplicate_listing_edges
from starmart.schemas.warehouse import (
    BUSINESS_SURVIVORS,
    DIM_BUSINESS,
    DIM_LOCATION,
    FACT_CHECKIN,
    FACT_REVIEW,
    FACT_TIP,
)
from starmart.scratch import materialize
from starmart.sources.parquet_store import ParquetStore


def merge_duplicate_businesses(store: ParquetStore) -> DataFrame:
    """Merge each cluster of duplicates into the listing with the lowest id, reassigning reviews, tips and visits.

    A cluster is a connected component of listings matched by identical address and a name edit distance of at most
    two. Survivors, reviews and tips keep their surrogate keys. Returns ``business_survivors``, the stored mapping from
    every listing ever seen to its survivor. It is written first and drives the other steps, so rerunning completes an
    interrupted run.
    """
    businesses = read_businesses_with_location(store)
    identity_map = businesses.select(
        "business_id", col("business_id").alias("survivor_id")
    )
    initial_map = identity_map.unionByName(
        anti_join(store.read_or_empty(BUSINESS_SURVIVORS), identity_map, "business_id")
    )
    survivors = compose_labels(
        initial_map.toDF("node", "label"),
        min_reachable_labels(build_duplicate_listing_edges(businesses)),
    )
    store.replace(BUSINESS_SURVIVORS, survivors.toDF(*BUSINESS_SURVIVORS.columns))

    survivors = store.read(BUSINESS_SURVIVORS)
    keys = store.read(DIM_LOCATION).select("business_id", "location_key")
    duplicates = survivors.where(col("business_id") != col("survivor_id")).join(
        keys, "business_id"
    )
    key_map = lookup_join(
        duplicates, keys.toDF("survivor_id", "new_key"), "survivor_id"
    )
    key_map = materialize(
        key_map.select(
            "location_key", col("location_key").alias("business_key"), "new_key"
        )
    )
    if key_map.isEmpty():
        return survivors
    for fact in filter(store.exists, (FACT_REVIEW, FACT_TIP)):
        store.upsert(
            fact,
            lookup_join(store.read(fact), key_map, "business_key").withColumn(
                "business_key", col("new_key")
            ),
        )
    if store.exists(FACT_CHECKIN):
        reassign_visits(read_stored_visits(key_map, store), store)
    cascade_delete(
        DIM_BUSINESS, key_map, store, settled=[FACT_REVIEW, FACT_TIP, FACT_CHECKIN]
    )
    store.remove(DIM_LOCATION, key_map)
    return survivors
