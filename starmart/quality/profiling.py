"""Table profiling to inform column cleaning rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    lit,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from starmart.operators.reshape import explode_columns, union_all

_DIGEST_LENGTH = 64


def value_counts(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Compute the ``row_count`` per ``value``, including null, for each named string column in a single pass."""
    unpivoted = df.select(explode_columns(columns, "column_name", "value"))
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type``, ``row_count``, ``null_count`` and exact ``distinct_count``.

    The distinct count is null for structs. An empty table still produces one row per column.
    """
    frequencies = value_counts(
        df, {field.name: _comparison_key(field) for field in df.schema}
    )
    types = {
        field.name: lit(field.dataType.simpleString().partition("<")[0])
        for field in df.schema
    }
    schema_df = df.sparkSession.range(1, numPartitions=1).select(
        explode_columns(types, "column_name", "data_type"), lit(0).alias("row_count")
    )
    profile = (
        union_all([frequencies, schema_df], fill_missing=True)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(when(isnull("value"), col("row_count"))).alias("null_count"),
            count("value").alias("distinct_count"),
        )
        .join(broadcast(schema_df.drop("row_count")), "column_name")
    )
    distinct_count = when(col("data_type") != "struct", col("distinct_count")).alias(
        "distinct_count"
    )
    return profile.select(
        "column_name", "data_type", "row_count", "null_count", distinct_count
    )


def _comparison_key(field: StructField) -> Column:
    """Build a short string key for equality checks, hashing long values with SHA-256 to reduce shuffle size."""
    value = col(field.name)
    if isinstance(field.dataType, StructType):
        return when(value.isNotNull(), "")
    # Add zero to normalize -0.0 to 0.0.
    text = (value + 0.0 if isinstance(field.dataType, DoubleType) else value).cast(
        "string"
    )
    return when(octet_length(text) >= _DIGEST_LENGTH, sha2(text, 256)).otherwise(text)
