"""Record history: latest updates, SCD Type 2 versions and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnotnull, isnull, struct, when

from starmart.functions.dates import time_of
from starmart.operators.joins import semi_join, lookup_join
from starmart.operators.ordered import OrderedGroups, as_of_join
from starmart.operators.ranking import top_k_per_group

TRACKED_BUSINESS_COLUMNS = (
    "name",
    "address",
    "city",
    "state",
    "categories",
    "stars",
    "is_open",
)


def get_latest_updates(updates: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest update per group by ``delivered_at``, breaking ties by the highest ``update_id``."""
    return top_k_per_group(
        updates, group_columns, [desc("delivered_at"), desc("update_id")], 1
    ).drop("rank")


def get_unapplied_updates(
    updates: DataFrame, applied: DataFrame, id_column: str
) -> DataFrame:
    """Return each record's latest update, unless ``applied`` already contains that update or a later one."""
    version = struct("delivered_at", "update_id")
    matching_applied = semi_join(
        applied, updates.select(id_column).distinct(), id_column
    )
    applied_versions = matching_applied.select(
        col(id_column).alias("applied_id"), version.alias("applied_stamp")
    )
    is_stale = (col(id_column) == col("applied_id")) & (version <= col("applied_stamp"))
    return get_latest_updates(updates, id_column).join(
        applied_versions, is_stale, "left_anti"
    )


def build_dim_business_history(businesses: DataFrame, updates: DataFrame) -> DataFrame:
    """Build ``dim_business_history`` (SCD Type 2), with one version per change to a business's tracked columns.

    The exported record is the first version and has a null ``valid_from``. A no-op update does not create a
    version, but reverting to earlier values does.
    """
    tracked_values = struct(*TRACKED_BUSINESS_COLUMNS).alias("values")
    deduplicated = get_latest_updates(updates, "business_id", "delivered_at")
    records = deduplicated.select(
        "business_id", col("delivered_at").alias("valid_from"), tracked_values
    ).unionByName(
        businesses.select("business_id", tracked_values), allowMissingColumns=True
    )
    versions = (
        OrderedGroups.of(records, ["business_id"], ["valid_from"])
        .with_previous("values", "previous")
        .where(~col("values").eqNullSafe(col("previous")))
        .materialized()
        .with_next("valid_from", "valid_to")
        .with_position("version")
    )
    return versions.rows.select(
        "business_id",
        col("version").cast("int"),
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "values.*",
    )


def join_business_as_of(
    review_updates: DataFrame, businesses: DataFrame, business_updates: DataFrame
) -> DataFrame:
    """Join each delivered review to the business version in effect when the review was written.

    ``origin`` identifies the source of that version: ``update``, ``export`` or ``none``.
    """
    values = struct(
        col("name").alias("business_name"), "city", col("stars").alias("business_stars")
    )
    reviews = get_latest_updates(review_updates, "review_id").select(
        "review_id", "business_id", time_of("date").alias("written_at")
    )
    versions = get_latest_updates(
        business_updates, "business_id", "delivered_at"
    ).select("business_id", "delivered_at", values.alias("values"))
    with_updates = as_of_join(
        reviews, versions, ["business_id"], "written_at", "delivered_at", "update"
    )
    joined = lookup_join(
        with_updates,
        businesses.select("business_id", values.alias("export")),
        "business_id",
        "left",
    )
    export_values = when(isnotnull("written_at"), col("export"))
    origin = (
        when(isnotnull("update"), "update")
        .when(export_values.isNotNull(), "export")
        .otherwise("none")
    )
    resolved = joined.withColumn("in_force", coalesce("update.values", export_values))
    return resolved.select(*reviews.columns, origin.alias("origin"), "in_force.*")
