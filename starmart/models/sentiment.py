"""Binary sentiment classification of review text."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, size, sqrt

from starmart.functions.text import words
from starmart.models.scores import get_constant_score, sigmoid
from starmart.operators.reshape import ensure_parallelism


def score_sentiment(
    train_df: DataFrame, texts: DataFrame, num_features: int = 1 << 18
) -> DataFrame:
    """Train a classifier on ``text`` and ``is_positive`` and add a ``positive_score`` in [0, 1] to ``texts``.

    Uses naive Bayes on binary unigram and bigram features (Wang and Manning, 2012); bigrams capture negation.
    Training takes one pass, and feature hashing keeps the model size independent of the vocabulary.
    """
    constant_score = get_constant_score(train_df, "is_positive")
    if constant_score is not None:
        return texts.withColumn("positive_score", lit(constant_score))

    labelled = train_df.select("text", col("is_positive").cast("double").alias("label"))
    scored = (
        NaiveBayes()
        .fit(_with_features(labelled, num_features))
        .transform(_with_features(texts, num_features))
    )
    raw_scores = vector_to_array(col("rawPrediction"))
    # Terms are highly correlated, so unscaled log-odds would saturate the score at exactly 0 or 1 for long texts.
    log_odds = (raw_scores[1] - raw_scores[0]) / sqrt(size("terms") + 1)
    return scored.select(*texts.columns, sigmoid(log_odds).alias("positive_score"))


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        ensure_parallelism(df).withColumn("words", words("text"))
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", concat("words", "pairs"))
    )
