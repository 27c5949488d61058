"""Database-style constraint checks, implemented as Spark jobs that return the violations."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from starmart.operators.joins import count_by, lookup_join
from starmart.operators.reshape import explode_columns, union_with_labels
from starmart.schemas.table import Table

INT32_RANGE = (-(2**31), 2**31 - 1)


class MissingParentError(RuntimeError):
    """Raised when foreign keys reference parent rows that do not exist."""


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate or null ``key_value``, with its row count in ``copies``."""
    key_counts = count_by(df.select(col(key).alias("key_value")), "key_value", "copies")
    return key_counts.where((col("copies") > 1) | isnull("key_value"))


def find_missing_parents(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str | None = None,
) -> DataFrame:
    """Return each non-null ``foreign_key`` value with no matching parent as ``missing_id``, with its ``row_count``."""
    key_counts = count_by(
        child_df.select(col(foreign_key).alias("missing_id")).dropna(),
        "missing_id",
        "row_count",
    )
    return key_counts.join(
        parent_df.select(col(parent_key or foreign_key).alias("missing_id")),
        "missing_id",
        "left_anti",
    )


def require_parents(violations: Mapping[str, DataFrame]) -> None:
    """Raise ``MissingParentError`` if any of the named ``find_missing_parents`` results is non-empty."""
    if not violations:
        return
    totals = (
        union_with_labels(violations, "relation")
        .groupBy("relation")
        .agg(F.sum("row_count"))
        .collect()
    )
    if totals:
        details = ", ".join(
            f"{relation} ({row_count} rows)" for relation, row_count in sorted(totals)
        )
        raise MissingParentError(f"Foreign keys without a parent: {details}")


def count_nulls(df: DataFrame, table: Table) -> DataFrame:
    """Compute the ``null_count`` of each required column in a single pass."""
    null_counts = df.agg(
        count("*").alias("row_count"),
        *(count_if(isnull(c)).alias(c) for c in table.required),
    )
    unpivoted = explode_columns(
        {c: col(c) for c in table.required}, "column_name", "null_count"
    )
    return null_counts.select("row_count", unpivoted).select(
        "column_name", "row_count", "null_count"
    )


def count_bound_violations(df: DataFrame, table: Table) -> DataFrame:
    """Compute each bounded column's ``violation_count`` and ``largest`` length or value in a single pass."""
    limits = {
        name: (length(name), (0, limit)) for name, limit in table.max_lengths.items()
    }
    limits |= {name: (col(name), INT32_RANGE) for name in table.narrow_integers}
    stats = df.agg(
        *(
            struct(
                count_if(~value.between(*bounds)).alias("violation_count"),
                F.max(value).cast("bigint").alias("largest"),
            ).alias(name)
            for name, (value, bounds) in limits.items()
        )
    )
    unpivoted = explode_columns(
        {name: col(name) for name in limits}, "column_name", "finding"
    )
    return stats.select(unpivoted).select("column_name", "finding.*")


def with_rejection_reason(
    df: DataFrame, table: Table, validated_parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add the ``reason`` a target that enforces constraints would reject each row, or null for valid rows.

    The reason is the first of ``missing``, ``too_long`` and ``parent_refused`` that applies. ``validated_parents``
    maps each parent table to this function's result for that table.
    """
    flag_columns = {column: f"_refused_{column}" for column in table.parents}
    for column, parent in table.parents.items():
        rejected = (
            validated_parents[parent]
            .where(isnotnull("reason"))
            .select(column, lit(True).alias(flag_columns[column]))
        )
        df = lookup_join(df, rejected, column, "left")
    reason = (
        when(_any_of(isnull(name) for name in table.required), "missing")
        .when(
            _any_of(length(name) > limit for name, limit in table.max_lengths.items()),
            "too_long",
        )
        .when(_any_of(map(col, flag_columns.values())), "parent_refused")
    )
    return df.withColumn("reason", reason).drop(*flag_columns.values())


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
