"""Process user erasure requests by physically deleting the users' rows from all data files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from starmart.functions.numbers import count_or_zero
from starmart.operators.joins import semi_join, lookup_join, anti_join
from starmart.schemas.staging import FRIEND, STAGING_TABLES
from starmart.schemas.table import Table
from starmart.schemas.warehouse import (
    DIM_ELITE_YEAR,
    DIM_USER,
    FACT_REVIEW,
    FACT_TIP,
    UNLINKED_REVIEWS,
)
from starmart.scratch import materialize, temporary_scratch
from starmart.session import run_concurrently
from starmart.sources.parquet_store import ParquetStore

_USER_COLUMNS = {
    FACT_REVIEW: "user_key",
    FACT_TIP: "user_key",
    DIM_ELITE_YEAR: "user_key",
    UNLINKED_REVIEWS: "user_id",
}


def erase_users(
    requests: DataFrame, staging_store: ParquetStore, store: ParquetStore
) -> list[str]:
    """Erase the requested users from the staging tables and the warehouse. Other rows keep their keys.

    Deletes the users' own rows and their incoming friend edges, which lowers other users' friend counts. Affected
    tables are rewritten and their superseded files are purged. Returns the superseded folders from earlier runs,
    which the library is not allowed to delete. Erasure is complete only once their data files are also removed.
    """
    user_ids = (
        requests.where(col("entity") == "user")
        .select(col("entity_id").alias("user_id"))
        .distinct()
    )
    with temporary_scratch(store.spark):
        erased_users = materialize(
            user_ids.join(
                store.read(DIM_USER).select("user_id", "user_key"), "user_id", "left"
            )
        )
        erased_users = erased_users.withColumn("friend_id", col("user_id"))

        def erase_rows(target: ParquetStore, table: Table, *columns: str) -> None:
            retained = df = target.read_or_empty(table)
            for column in columns:
                retained = anti_join(
                    retained, erased_users.dropna(subset=column), column
                )
            if not all(
                semi_join(df, erased_users.dropna(subset=column), column).isEmpty()
                for column in columns
            ):
                target.rewrite(table, retained)

        # Lookup tables are modified only after the steps that read them, so an interrupted run is safe to retry.
        run_concurrently(
            store.spark,
            *(partial(erase_rows, store, *entry) for entry in _USER_COLUMNS.items()),
        )
        _erase_from_dimension(erased_users, staging_store.read(FRIEND), store)
        staging_columns = {table: ["user_id"] for table in STAGING_TABLES} | {
            FRIEND: ["user_id", "friend_id"]
        }
        run_concurrently(
            store.spark,
            *(
                partial(erase_rows, staging_store, table, *columns)
                for table, columns in staging_columns.items()
            ),
        )

    purge_targets = [
        *((store, table) for table in (DIM_USER, *_USER_COLUMNS)),
        *((staging_store, table) for table in staging_columns),
    ]
    return [folder for target, table in purge_targets for folder in target.purge(table)]


def _erase_from_dimension(
    erased_users: DataFrame, edges: DataFrame, store: ParquetStore
) -> None:
    """Delete the erased users from ``dim_user`` and recompute ``friend_count`` for users who list them as friends."""
    flagged_edges = lookup_join(
        edges,
        erased_users.select("friend_id", lit(True).alias("is_erased")),
        "friend_id",
        "left",
    )
    friend_counts = (
        flagged_edges.groupBy("user_id")
        .agg(
            count_if(isnull("is_erased")).alias("remaining"),
            count("is_erased").alias("lost"),
        )
        .where(col("lost") > 0)
    )
    users = store.read(DIM_USER).join(friend_counts, "user_id", "left")
    if not (
        erased_users.dropna(subset="user_key").isEmpty()
        and users.where(count_or_zero("lost") > 0).isEmpty()
    ):
        retained = anti_join(users, erased_users, "user_id")
        store.rewrite(
            DIM_USER,
            retained.withColumn("friend_count", coalesce("remaining", "friend_count")),
        )
