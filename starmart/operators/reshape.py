"""Helpers to explode, flatten and union DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    trim,
)
from pyspark.sql.types import StructType

from starmart.functions.text import LIST_SEPARATOR, is_item


def explode_items(df: DataFrame, list_col: str, item_col: str) -> DataFrame:
    """Explode the comma-separated ``list_col`` into one row per item, replacing it with ``item_col``.

    Trimming and filtering after the explode keeps the step within whole-stage codegen.
    """
    other_cols = [name for name in df.columns if name != list_col]
    exploded = df.select(
        *other_cols, explode(split(list_col, LIST_SEPARATOR)).alias(item_col)
    )
    return exploded.withColumn(item_col, trim(item_col)).where(is_item(col(item_col)))


def split_long_lists(
    df: DataFrame, list_col: str, piece_length: int = 1 << 20
) -> DataFrame:
    """Split long comma-separated lists into rows of about ``piece_length`` characters and repartition them.

    Items are never split. Shorter lists are not shuffled, and null lists are dropped since they have no items.
    """
    needs_split = octet_length(list_col) > piece_length
    chunks = explode(
        regexp_extract_all(
            list_col, lit(f"(?s).{{1,{piece_length}}}+[^{LIST_SEPARATOR}]*+"), 0
        )
    )
    chunked = (
        df.where(needs_split)
        .withColumn(list_col, chunks)
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    return df.where(~needs_split).unionByName(chunked)


def explode_columns(
    columns: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Unpivot ``columns`` into one ``label_col``, ``value_col`` row per entry, keeping null values."""
    entries = (
        struct(lit(label).alias(label_col), column.alias(value_col))
        for label, column in columns.items()
    )
    return inline(array(*entries))


def flatten_struct(
    df: DataFrame, struct_col: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Replace ``struct_col`` with the fields in ``aliases``, which maps field names to output column names."""
    _require_fields(aliases, df.schema[struct_col].dataType.fieldNames())
    other_cols = [name for name in df.columns if name != struct_col]
    return df.select(
        *other_cols,
        *(col(struct_col)[field].alias(name) for field, name in aliases.items()),
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``. Missing columns raise instead of becoming null."""
    _require_fields(schema.fieldNames(), df.columns)
    return df.to(schema)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending each row's source label as ``label_col``."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.range(1).select().to(schema).limit(0)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has fewer partitions. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _require_fields(required: Iterable[str], available: list[str]) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"The input lacks declared fields: {', '.join(missing)}")
