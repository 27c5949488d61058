"""Recommend businesses based on their popularity in the cities where a user is active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
)

from starmart.functions.text import normalized
from starmart.operators.joins import lookup_join, with_child_counts
from starmart.operators.ordered import OrderedGroups
from starmart.operators.pairs import join_top_ranked
from starmart.operators.ranking import top_k_per_group
from starmart.scratch import materialize, materialize_with_metrics

# City ranking keys are lowercase, so this key cannot collide with them.
_GLOBAL_RANKING = "ALL"


def recommend(
    history: DataFrame, businesses: DataFrame, k: int = 10, global_weight: float = 2.0
) -> DataFrame:
    """Return the top ``k`` open businesses that each user in ``history`` has not yet reviewed.

    The model weights each city by the number of businesses the user has reviewed there, and adds a pseudo-count
    of ``global_weight`` businesses for reviewing in any location. Within a city, each business is weighted by
    its number of distinct reviewers. The best candidates are therefore always near the top of a few popularity
    rankings (one per city and one global), which avoids scoring every user against every business.
    """
    business_cities = businesses.select(
        "business_id",
        "is_open",
        concat_ws("/", normalized("state"), normalized("city")).alias("city"),
    )
    reviewed = lookup_join(
        history.select("user_id", "business_id").distinct(),
        business_cities.drop("is_open"),
        "business_id",
    )
    reviewed, metrics = materialize_with_metrics(reviewed, total=count("*"))

    popularity = with_child_counts(
        business_cities.where(col("is_open") == 1), "business_id", audience=reviewed
    )
    entries = popularity.select(
        "business_id",
        "audience",
        (-col("audience")).alias("order"),
        _explode_ranking_scopes(),
    )
    rankings = (
        OrderedGroups.of(entries, ["chart"], ["order", "business_id"])
        .with_position("position")
        .rows
    )

    user_counts = (
        reviewed.select("user_id", _explode_ranking_scopes())
        .groupBy("user_id", "chart")
        .agg(count("*").alias("seen"))
    )
    city_totals = reviewed.groupBy(col("city").alias("chart")).agg(
        count("*").alias("city_total")
    )
    affinity = coalesce(
        col("seen") / col("city_total"), lit(0.0)
    ) + global_weight / max(metrics["total"], 1)
    user_affinities = lookup_join(user_counts, city_totals, "chart", "left").select(
        "user_id", "chart", affinity.alias("pull"), (col("seen") + k).alias("wanted")
    )

    candidates = (
        join_top_ranked(
            materialize(user_affinities),
            materialize(rankings),
            ["chart"],
            "wanted",
            "position",
        )
        .groupBy("user_id", "business_id")
        .agg(F.max(col("pull") * col("audience")).alias("score"))
        .join(reviewed, ["user_id", "business_id"], "left_anti")
    )
    top_k = top_k_per_group(candidates, ["user_id"], [desc("score"), "business_id"], k)
    return top_k.select("user_id", "rank", "business_id")


def _explode_ranking_scopes() -> Column:
    """Explode each row into one for its city ranking and one for the global ranking."""
    return explode(array("city", lit(_GLOBAL_RANKING))).alias("chart")
