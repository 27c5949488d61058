"""Top-N row selection, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``. ``order_cols`` must break all ties.

    Spark also applies the rank filter before the shuffle, so each task shuffles at most ``k`` rows per group,
    regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def first_n_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order of the unique ``key``, with a 1-based ``position``.

    A scan of only the key column finds the largest key to include. Pushing that bound down as a predicate
    lets Spark skip nearly every row group of the wide columns.
    """
    max_key = df.select(key).orderBy(key).limit(n).agg(F.max(key)).first()[0]
    first_rows = df.where(col(key) <= lit(max_key)).orderBy(key).limit(n)
    return first_rows.select(
        row_number().over(Window.orderBy(key)).alias("position"), *df.columns
    )
