"""Queries that train models on the earlier part of the export in ``data_dir`` and apply them to the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, size

from starmart.functions.numbers import listed_years
from starmart.models.accounts import score_elite, segment_users
from starmart.models.forecast import forecast_visits
from starmart.models.ratings import MAX_STARS, MIN_STARS, RatingModel
from starmart.models.recommendations import recommend
from starmart.models.sentiment import score_sentiment
from starmart.models.topics import extract_business_topics
from starmart.operators.joins import semi_join
from starmart.plans.staging import dated_users, staged_reviews
from starmart.sources.export import Export

HOLDOUT_START_DATE = date(2021, 1, 1)
NEW_ACCOUNTS_START_DATE = date(2017, 1, 1)


def predict_review_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the star rating of each review from 2021 onward, training on earlier ratings."""
    reviews = staged_reviews(Export(spark, data_dir).reviews).dropna(
        subset=["user_id", "business_id"]
    )
    train_df, test_df = _train_test_split(
        reviews.where(col("stars").between(MIN_STARS, MAX_STARS))
    )
    return (
        RatingModel.fit(train_df)
        .predict(test_df)
        .select("review_id", "stars", "predicted_stars")
    )


def recommend_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten open businesses that each user had not reviewed before 2021."""
    export = Export(spark, data_dir)
    train_df, _ = _train_test_split(staged_reviews(export.reviews))
    return recommend(semi_join(train_df, export.users, "user_id"), export.businesses)


def review_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each non-neutral review from 2021 onward, training on earlier review texts."""
    reviews = staged_reviews(Export(spark, data_dir).reviews)
    non_neutral = reviews.where(isnotnull("text") & col("stars").isin(1, 2, 4, 5))
    train_df, test_df = _train_test_split(
        non_neutral.withColumn("is_positive", col("stars") > 3)
    )
    return score_sentiment(train_df, test_df).select(
        "review_id", "is_positive", "positive_score"
    )


def predict_elite_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts created from 2017 onward for elite status, training on older accounts."""
    users = dated_users(Export(spark, data_dir).users).withColumn(
        "is_elite", size(listed_years("elite")) > 0
    )
    is_train = coalesce(col("member_since") < NEW_ACCOUNTS_START_DATE, lit(False))
    return score_elite(users.where(is_train), users.where(~is_train)).select(
        "user_id", "is_elite", "elite_score"
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all users into five segments by activity."""
    return segment_users(Export(spark, data_dir).users)


def forecast_state_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's monthly visits for 2021 from earlier years and return them alongside the actuals."""
    export = Export(spark, data_dir)
    return forecast_visits(export.businesses, export.checkins, HOLDOUT_START_DATE.year)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three review topics for each business, with their ratings."""
    export = Export(spark, data_dir)
    return extract_business_topics(export.businesses, staged_reviews(export.reviews))


def _train_test_split(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews into training and test sets at ``HOLDOUT_START_DATE``, dropping those with a null date."""
    return reviews.where(col("date") < HOLDOUT_START_DATE), reviews.where(
        col("date") >= HOLDOUT_START_DATE
    )
