"""Join helpers that tolerate skewed join keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed key only if the join has its own shuffles. A plain join shares
    them with any aggregation on the same key before or after it, whereas a null-safe join always has its own.
    Spark still broadcasts ``lookup_df`` when it is below the session's broadcast threshold.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast.

    Broadcasts pass through the driver, and Spark chooses them by on-disk size, which can be small even for a
    million numeric rows. An iterative job would pay that cost in every iteration.
    """
    return df.hint("merge")


def semi_join(df: DataFrame, lookup_df: DataFrame, *on: str) -> DataFrame:
    """Return the rows whose join key exists in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(*on), on, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, *on: str) -> DataFrame:
    """Return the rows whose join key does not exist in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(*on), on, "left_anti")


def translate(df: DataFrame, columns: Sequence[str], mapping: DataFrame) -> DataFrame:
    """Replace the values of ``columns`` using a two-column ``mapping``, dropping unmatched rows."""
    for column in columns:
        joined = lookup_join(df, mapping.toDF(column, "_translated"), column)
        df = joined.withColumn(column, col("_translated")).drop("_translated")
    return df


def count_by(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return the row count per ``key``, including duplicates, as ``output_col``."""
    return df.groupBy(key).agg(count("*").alias(output_col))


def with_child_counts(parents: DataFrame, key: str, **children: DataFrame) -> DataFrame:
    """Add a column per named child table with each parent's child row count, or 0 if it has none.

    Child tables are pre-aggregated, so each join matches at most one row per parent.
    """
    for count_col, child in children.items():
        parents = parents.join(count_by(child, key, count_col), key, "left")
    return parents.fillna(0, subset=list(children))
