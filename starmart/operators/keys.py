"""Deterministic surrogate keys, independent of row order and partitioning.

Natural keys are hashed into buckets and numbered within each bucket. The n-th row of bucket b gets
``n * KEY_BUCKETS + b + 1``. This needs one shuffle and no global sort, avoids the collisions of a plain hash,
and is stable across task retries. Large tables get nearly consecutive keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

KEY_BUCKETS = 1 << 16


def assign_keys(
    df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Add a unique, positive 64-bit ``surrogate_key`` to ``df``, which must be unique on ``natural_key``.

    Rows found in the ``existing`` key mapping keep their key. New rows get keys above its maximum.
    """
    if existing is None:
        return df.withColumn(surrogate_key, _generate_bucketed_key(natural_key))
    return _reuse_or_generate_keys(
        df, natural_key, surrogate_key, existing, _get_max_key(existing, surrogate_key)
    ).drop("is_new")


def assign_keys_to_changes(
    changes: DataFrame, natural_key: str, surrogate_key: str, existing: DataFrame
) -> DataFrame:
    """Assign keys as ``assign_keys`` does to a small batch of changes to a large table, adding an ``is_new`` flag.

    The table is first filtered to the batch's natural keys, which avoids shuffling it if they can be broadcast.
    """
    matched = existing.join(changes.select(natural_key), natural_key, "left_semi")
    return _reuse_or_generate_keys(
        changes,
        natural_key,
        surrogate_key,
        matched,
        _get_max_key(existing, surrogate_key),
    )


def assign_keys_to_new_rows(
    df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return only the rows missing from ``existing``, with the keys that ``assign_keys`` would give them."""
    if existing is None:
        return assign_keys(df, natural_key, surrogate_key)
    new_rows = df.join(existing, natural_key, "left_anti")
    return new_rows.withColumn(
        surrogate_key,
        _generate_bucketed_key(natural_key) + _get_max_key(existing, surrogate_key),
    )


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's count in ``copies``, reducing downstream shuffle volume."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_duplicates_with_keys(
    collapsed: DataFrame, surrogate_key: str, copies_per_task: int = 100_000
) -> DataFrame:
    """Reverse ``collapse_duplicates`` and give each copy a unique key, for tables with no natural key.

    Heavily duplicated rows are expanded in chunks of ``copies_per_task``, distributed across the cluster.
    """
    columns = [column for column in collapsed.columns if column != "copies"]
    running_window = (
        Window.partitionBy("_bucket")
        .orderBy(*columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranges = (
        collapsed.withColumn("_bucket", _bucket(columns))
        .withColumn("_last", F.sum("copies").over(running_window) - 1)
        .withColumn("_first", col("_last") - col("copies") + 1)
    )
    needs_split = col("copies") > copies_per_task
    chunks = (
        ranges.where(needs_split)
        .withColumn(
            "_first", explode(sequence("_first", "_last", lit(copies_per_task)))
        )
        .withColumn("_last", least("_last", col("_first") + (copies_per_task - 1)))
        .repartition(
            collapsed.sparkSession.sparkContext.defaultParallelism, "_bucket", "_first"
        )
    )
    expanded = (
        ranges.where(~needs_split)
        .unionByName(chunks)
        .withColumn("_position", explode(sequence("_first", "_last")))
    )
    return expanded.select(
        *columns, _key(col("_position"), col("_bucket")).alias(surrogate_key)
    )


def _reuse_or_generate_keys(
    df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    existing: DataFrame,
    max_key: int,
) -> DataFrame:
    is_new = isnull(surrogate_key)
    joined = df.join(existing.select(natural_key, surrogate_key), natural_key, "left")
    return joined.withColumns(
        {
            surrogate_key: coalesce(
                surrogate_key, _generate_bucketed_key(natural_key, is_new) + max_key
            ),
            "is_new": is_new,
        }
    )


def _get_max_key(existing: DataFrame, surrogate_key: str) -> int:
    return existing.agg(F.max(surrogate_key)).first()[0] or 0


def _generate_bucketed_key(natural_key: str, *partition_cols: Column) -> Column:
    bucket = _bucket([natural_key])
    return _key(
        row_number().over(
            Window.partitionBy(bucket, *partition_cols).orderBy(natural_key)
        )
        - 1,
        bucket,
    )


def _bucket(columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*columns), lit(KEY_BUCKETS))


def _key(position: Column, bucket: Column) -> Column:
    return position.cast("bigint") * KEY_BUCKETS + bucket + 1
