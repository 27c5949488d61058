"""Predict the star rating that a user will give a business."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit

from starmart.operators.joins import lookup_join
from starmart.scratch import materialize, materialize_with_metrics, release

MIN_STARS, MAX_STARS = 1.0, 5.0


@dataclass(frozen=True)
class RatingModel:
    """Baseline predictor (Koren, 2008): global mean + business bias (``quality``) + user bias (``leniency``)."""

    mean: float
    qualities: DataFrame
    leniencies: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, shrinkage: float = 4.0, tolerance: float = 0.01
    ) -> RatingModel:
        """Fit both biases by alternating least squares on rows of ``user_id``, ``business_id`` and ``stars``.

        ``shrinkage`` regularizes the biases, acting as a pseudo-count of average ratings per user and business.
        Training stops once an iteration changes the business biases by less than ``tolerance`` stars on average.
        """
        train_df = ratings.select("user_id", "business_id", "stars")
        ratings, metrics = materialize_with_metrics(train_df, mean=avg("stars"))
        mean = (
            (MIN_STARS + MAX_STARS) / 2 if metrics["mean"] is None else metrics["mean"]
        )

        def fit_biases(
            df: DataFrame, key: str, bias_col: str, fixed_bias_col: str
        ) -> DataFrame:
            bias = F.sum(col("stars") - mean - col(fixed_bias_col)) / (
                count("*") + shrinkage
            )
            return materialize(df.groupBy(key).agg(bias.alias(bias_col)))

        business_biases = fit_biases(
            ratings.withColumn("leniency", lit(0.0)),
            "business_id",
            "quality",
            "leniency",
        )
        while True:
            user_biases = fit_biases(
                lookup_join(ratings, business_biases, "business_id"),
                "user_id",
                "leniency",
                "quality",
            )
            new_business_biases = fit_biases(
                lookup_join(ratings, user_biases, "user_id"),
                "business_id",
                "quality",
                "leniency",
            )
            comparison = new_business_biases.join(
                business_biases.withColumnRenamed("quality", "before"), "business_id"
            )
            mean_change = (
                comparison.agg(avg(F.abs(col("quality") - col("before")))).first()[0]
                or 0.0
            )
            release(business_biases)
            if math.isnan(mean_change) or mean_change < tolerance:
                return cls(mean, new_business_biases, user_biases)
            release(user_biases)
            business_biases = new_business_biases

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_stars``. Users and businesses not seen in training get a bias of zero."""
        with_biases = lookup_join(
            lookup_join(pairs, self.qualities, "business_id", "left"),
            self.leniencies,
            "user_id",
            "left",
        )
        prediction = (
            self.mean + coalesce("quality", lit(0.0)) + coalesce("leniency", lit(0.0))
        )
        return with_biases.select(
            *pairs.columns, _clip_stars(prediction).alias("predicted_stars")
        )


def _clip_stars(stars: Column) -> Column:
    return least(greatest(stars, lit(MIN_STARS)), lit(MAX_STARS))
