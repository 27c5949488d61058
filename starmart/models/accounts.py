"""User account models: elite status classification and user segmentation."""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    greatest,
    lit,
    log1p,
    sqrt,
    when,
)

from starmart.functions.text import item_count
from starmart.models.scores import get_constant_score, sigmoid
from starmart.models.ratings import MAX_STARS, MIN_STARS
from starmart.schemas.raw import COMPLIMENTS, REACTIONS
from starmart.scratch import materialize_with_metrics
from starmart.session import run_concurrently

ACTIVITY_COUNTERS = ("review_count", "fans", *REACTIONS)


def score_elite(train_df: DataFrame, users: DataFrame) -> DataFrame:
    """Train an ``is_elite`` classifier on raw user counters and add an ``elite_score`` in [0, 1] to ``users``."""
    constant_score = get_constant_score(train_df, "is_elite")
    if constant_score is not None:
        return users.withColumn("elite_score", lit(constant_score))

    stars = col("average_stars")
    features = [
        *(_log_scale(name) for name in (*ACTIVITY_COUNTERS, *COMPLIMENTS)),
        _log_scale(item_count("friends")),
        when(stars.between(MIN_STARS, MAX_STARS), stars).otherwise(
            (MIN_STARS + MAX_STARS) / 2
        ),
    ]
    examples = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("is_elite").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return users.withColumn("elite_score", sigmoid(sum(terms, lit(model.intercept))))


def segment_users(
    users: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster users by log-scaled activity, returning each user's ``segment`` and ``distance`` to its centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` initializations is used.
    """
    log_counts = users.select(
        "user_id", *(_log_scale(name).alias(name) for name in ACTIVITY_COUNTERS)
    )
    points, metrics = materialize_with_metrics(log_counts, users=count("*"))
    points = points.withColumn("features", array_to_vector(array(*ACTIVITY_COUNTERS)))
    if metrics["users"]:
        fit_jobs = (
            partial(
                KMeans(k=num_segments, seed=seed, predictionCol="segment").fit, points
            )
            for seed in range(num_runs)
        )
        models = run_concurrently(users.sparkSession, *fit_jobs)
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )
    else:
        clustered = points.withColumn("segment", lit(0))

    centroids = clustered.groupBy("segment").agg(
        *(avg(name).alias(f"mean_{name}") for name in ACTIVITY_COUNTERS)
    )
    squared_distance = reduce(
        operator.add,
        ((col(name) - col(f"mean_{name}")) ** 2 for name in ACTIVITY_COUNTERS),
    )
    with_centroids = clustered.join(broadcast(centroids), "segment")
    return with_centroids.select(
        "user_id", "segment", sqrt(squared_distance).alias("distance")
    )


def _log_scale(counter: Column | str) -> Column:
    """Return ln(1 + x), treating null and negative counters as 0."""
    return log1p(greatest(counter, lit(0)))
