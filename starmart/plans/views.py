"""Warehouse read helpers that resolve surrogate keys to natural keys and register SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.joins import lookup_join
from starmart.schemas.table import Table
from starmart.schemas.warehouse import (
    DIM_BUSINESS,
    DIM_CATEGORY,
    DIM_DATE,
    DIM_LOCATION,
    DIM_USER,
    WAREHOUSE_TABLES,
)
from starmart.sources.store import TableStore

_NATURAL_KEYS = {
    DIM_BUSINESS: "business_id",
    DIM_USER: "user_id",
    DIM_DATE: "date",
    DIM_CATEGORY: "category",
}


def read_businesses_with_location(store: TableStore) -> DataFrame:
    """Read ``dim_business`` joined to ``dim_location``."""
    return store.read(DIM_BUSINESS).join(
        store.read(DIM_LOCATION).drop("business_id"), "location_key"
    )


def read_fact_with_natural_keys(store: TableStore, fact: Table) -> DataFrame:
    """Read a fact or bridge table and add the natural key of each referenced dimension."""
    df = store.read(fact)
    for foreign_key, parent in fact.parents.items():
        df = lookup_join(
            df,
            store.read(parent).select(foreign_key, _NATURAL_KEYS[parent]),
            foreign_key,
            "left",
        )
    return df


def register_views(store: TableStore) -> list[str]:
    """Register each existing warehouse table as a temporary view of the same name and return the names."""
    tables = [table for table in WAREHOUSE_TABLES if store.exists(table)]
    for table in tables:
        store.read(table).createOrReplaceTempView(table.name)
    return [table.name for table in tables]
