"""Duplicate detection and cross-record consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    struct,
    try_subtract,
    when,
)

from starmart.functions.numbers import count_or_zero
from starmart.functions.text import normalized
from starmart.operators.fuzzy import find_similar_texts
from starmart.operators.joins import semi_join, lookup_join
from starmart.operators.pairs import tiled_join
from starmart.scratch import materialize

_ADDRESS_COLUMNS = ("address", "city", "state")


def standardize_city_names(businesses: DataFrame) -> DataFrame:
    """Map case and whitespace variants of each city name to the most frequent spelling in that state."""
    spellings = (
        businesses.where(isnotnull("city"))
        .groupBy("state", "city")
        .agg(count("*").alias("business_count"))
        .withColumn("normal_city", normalized("city"))
    )
    cities = spellings.groupBy("state", "normal_city").agg(
        min_by("city", struct(-col("business_count"), "city")).alias("standard_city"),
        F.sum("business_count").alias("city_business_count"),
    )
    return lookup_join(spellings, cities, ["state", "normal_city"]).drop("normal_city")


def find_duplicate_listings(businesses: DataFrame) -> DataFrame:
    """Find same-address business pairs whose names are within edit distance 2, ignoring case and whitespace.

    Fuzzy matching runs on the distinct names at each address; only matches are expanded into listing pairs.
    """
    listings = _filter_shared_addresses(businesses)
    names = listings.select(*_ADDRESS_COLUMNS, "name").distinct()
    exact_matches = names.withColumns({"other_text": col("name"), "distance": lit(0)})
    name_matches = find_similar_texts(names, _ADDRESS_COLUMNS, "name").unionByName(
        exact_matches
    )
    left = materialize(
        lookup_join(listings, name_matches, [*_ADDRESS_COLUMNS, "name"]).drop("name")
    )
    right = listings.withColumnsRenamed(
        {"business_id": "other_id", "name": "other_text"}
    )
    pairs = tiled_join(left, right, [*_ADDRESS_COLUMNS, "other_text"])
    return pairs.where(
        (col("distance") > 0) | (col("business_id") < col("other_id"))
    ).select(
        least("business_id", "other_id").alias("business_a"),
        greatest("business_id", "other_id").alias("business_b"),
        col("distance").alias("name_distance"),
    )


def build_duplicate_listing_edges(businesses: DataFrame) -> DataFrame:
    """Build (``node``, ``neighbour``) edges with the same connected components as ``find_duplicate_listings``.

    Listings with the same address and name link only to their minimum ID, so edges grow linearly with duplicates.
    """
    listings = _filter_shared_addresses(businesses)
    key_columns = [*_ADDRESS_COLUMNS, "name"]
    canonical = materialize(
        listings.groupBy(*key_columns).agg(F.min("business_id").alias("node"))
    )
    neighbours = canonical.withColumnsRenamed(
        {"name": "other_text", "node": "neighbour"}
    )
    fuzzy_matches = lookup_join(
        find_similar_texts(canonical, _ADDRESS_COLUMNS, "name"),
        neighbours,
        [*_ADDRESS_COLUMNS, "other_text"],
    )
    edge_targets = fuzzy_matches.select(*key_columns, "neighbour").unionByName(
        listings.withColumnRenamed("business_id", "neighbour")
    )
    return (
        lookup_join(edge_targets, canonical, key_columns)
        .select("node", "neighbour")
        .where(col("node") != col("neighbour"))
    )


def _filter_shared_addresses(businesses: DataFrame) -> DataFrame:
    normalized_columns = (
        nullif(normalized(name), lit("")).alias(name)
        for name in (*_ADDRESS_COLUMNS, "name")
    )
    listings = businesses.select("business_id", *normalized_columns).dropna()
    shared_addresses = (
        listings.groupBy(*_ADDRESS_COLUMNS).count().where(col("count") > 1)
    )
    return materialize(semi_join(listings, shared_addresses, *_ADDRESS_COLUMNS))


def find_duplicate_edges(edges: DataFrame) -> DataFrame:
    """Return duplicate directed friend edges, with their occurrence count in ``copies``."""
    return (
        edges.groupBy("user_id", "friend_id")
        .agg(count("*").alias("copies"))
        .where(col("copies") > 1)
    )


def classify_edge_reciprocity(edges: DataFrame) -> DataFrame:
    """Classify each user pair as ``self``, ``mutual`` or ``one_way``, using one aggregation to avoid a self-join."""
    endpoints = ("user_id", "friend_id")
    is_forward = col("user_id") < col("friend_id")
    pairs = edges.groupBy(
        least(*endpoints).alias("user_a"), greatest(*endpoints).alias("user_b")
    ).agg((bool_or(is_forward) & bool_or(~is_forward)).alias("is_mutual"))
    kind = when(col("user_a") == col("user_b"), "self").when(col("is_mutual"), "mutual")
    return pairs.select("user_a", "user_b", kind.otherwise("one_way").alias("kind"))


def reconcile_ratings(
    businesses: DataFrame, reviews: DataFrame, users: DataFrame
) -> DataFrame:
    """Compare each business's declared review count and stars with the reviews loaded into the fact table."""
    flagged = lookup_join(
        reviews,
        users.select("user_id", lit(True).alias("is_loaded")),
        "user_id",
        "left",
    )
    review_stats = flagged.groupBy("business_id").agg(
        count("is_loaded").alias("loaded_count"),
        count_if(isnull("is_loaded")).alias("dropped_count"),
        avg(when(col("is_loaded"), col("stars"))).alias("loaded_stars"),
    )
    return businesses.join(review_stats, "business_id", "left").select(
        "business_id",
        col("review_count").alias("declared_count"),
        col("stars").alias("declared_stars"),
        count_or_zero("loaded_count").alias("loaded_count"),
        count_or_zero("dropped_count").alias("dropped_count"),
        "loaded_stars",
        try_subtract("review_count", count_or_zero("loaded_count")).alias("count_gap"),
    )


def count_load_outcomes(
    activity: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Count staged reviews or tips by load outcome, including the number with a null date."""
    flagged = activity.select("business_id", "user_id", "date")
    for key, parent_df in (("business_id", businesses), ("user_id", users)):
        flagged = lookup_join(
            flagged, parent_df.select(key, lit(True).alias(f"has_{key}")), key, "left"
        )
    outcome = (
        when(col("has_business_id") & col("has_user_id"), "loaded")
        .when(col("has_business_id"), "unknown_user")
        .when(col("has_user_id"), "unknown_business")
        .otherwise("unknown_both")
    )
    return flagged.groupBy(outcome.alias("outcome")).agg(
        count("*").alias("row_count"), count_if(isnull("date")).alias("undated_count")
    )
