"""Derived tables computed on demand from the export in ``data_dir`` rather than persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import dimensions, history
from starmart.sources.export import Export


def attribute_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the seven dictionary attributes into one row per business and flag (true, false or unknown)."""
    return dimensions.explode_dictionary_flags(Export(spark, data_dir).businesses)


def business_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening hours in minutes for each business and weekday."""
    return dimensions.parse_opening_hours(Export(spark, data_dir).businesses)


def review_business_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered review with the business version in effect when the review was written."""
    export = Export(spark, data_dir)
    return history.join_business_as_of(
        export.review_updates, export.businesses, export.business_updates
    )
