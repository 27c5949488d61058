"""Topic modeling of review text, with per-topic ratings for each business.

An unfiltered topic model is dominated by generic phrases and sentiment words, so the vocabulary is restricted
to words whose usage varies by business more than expected by chance and does not depend on the star rating.
Individual reviews are too short to capture word co-occurrence, so the model is trained on one bag of words
per business, pooled from its reviews. Each review is then assigned its own dominant topic.

The vocabulary size is not capped. It stays in a DataFrame and is hashed into a fixed number of feature buckets.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    isnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from starmart.functions.ratings import mean_stars, rating_totals, summed_totals
from starmart.functions.text import words
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_k_per_group
from starmart.operators.reshape import create_empty_df, ensure_parallelism
from starmart.schemas.table import BIGINT, DOUBLE, INT, STRING, record
from starmart.scratch import materialize, materialize_with_metrics

BUSINESS_TOPICS_SCHEMA = record(
    business_id=STRING,
    name=STRING,
    rank=INT,
    topic=INT,
    topic_words=STRING,
    review_count=BIGINT,
    review_share=DOUBLE,
    avg_stars=DOUBLE,
)

# Vocabulary thresholds: the minimum number of businesses using a word, the minimum dispersion of its counts
# relative to chance, and the maximum rating shift from the business means after allowing for sampling error.
_MIN_BUSINESSES = 3
_MIN_DISPERSION = 1.5
_MAX_STAR_SHIFT = 0.15

# Upper bound on the standard deviation of ratings from 1 to 5.
_STAR_DEVIATION = 2.0

# Training stops once doubling the iterations reduces the log perplexity by no more than this tolerance.
_CONVERGENCE_TOLERANCE = 0.02
_INITIAL_ITERATIONS = 8

_WORDS_PER_TOPIC_NAME = 6
NO_TOPIC = "no topic"


def extract_business_topics(
    businesses: DataFrame,
    reviews: DataFrame,
    num_topics: int = 10,
    k: int = 3,
    num_buckets: int = 1 << 17,
) -> DataFrame:
    """Return each business's ``k`` most frequent topics with their review count, review share and average stars.

    Reviews with no vocabulary words are aggregated into an extra row with a null ``topic``, ranked last.
    """
    review_words = ensure_parallelism(
        reviews.select("review_id", "business_id", "stars", "text")
    ).select(
        "review_id",
        "business_id",
        "stars",
        explode(array_distinct(words("text"))).alias("word"),
    )
    word_stats, metrics = materialize_with_metrics(
        review_words.groupBy("business_id", "word")
        .agg(*rating_totals())
        .join(businesses, "business_id", "left_semi"),
        mentions=F.sum("review_count"),
    )
    bucket = pmod(xxhash64("word"), lit(num_buckets)).cast("string")
    vocabulary = materialize(
        _build_vocabulary(word_stats, metrics["mentions"] or 1).withColumn(
            "bucket", bucket
        )
    )
    word_topics = materialize(
        vocabulary.join(
            broadcast(_fit_bucket_topic_weights(word_stats, vocabulary, num_topics)),
            "bucket",
        )
    )

    labeled_reviews = reviews.join(
        _assign_dominant_topics(review_words, word_topics, num_topics),
        "review_id",
        "left",
    )
    by_business = Window.partitionBy("business_id")
    ranked = (
        labeled_reviews.groupBy("business_id", "topic")
        .agg(*rating_totals())
        .withColumns(
            {
                "rank": row_number().over(
                    by_business.orderBy(isnull("topic"), desc("review_count"), "topic")
                ),
                "review_share": col("review_count")
                / F.sum("review_count").over(by_business),
                "avg_stars": mean_stars(),
            }
        )
    )
    return (
        ranked.where((col("rank") <= k) | isnull("topic"))
        .withColumn("rank", least("rank", lit(k + 1)))
        .join(broadcast(_build_topic_names(word_topics)), "topic", "left")
        .fillna({"topic_words": NO_TOPIC})
        .join(businesses.select("business_id", "name"), "business_id")
        .select(*BUSINESS_TOPICS_SCHEMA.names)
    )


def _build_vocabulary(word_stats: DataFrame, total_mentions: int) -> DataFrame:
    """Return each vocabulary ``word`` and its corpus ``weight``, given rating totals per business and word."""
    business_stats = word_stats.groupBy("business_id").agg(*summed_totals())
    business_stats, metrics = materialize_with_metrics(
        business_stats.select(
            "business_id",
            (col("review_count") / total_mentions).alias("share"),
            mean_stars().alias("mean"),
        ),
        businesses=F.count("*"),
    )
    count = col("review_count").cast("double")
    chi_squared = F.sum(count * count / col("share")) / F.sum(count) - F.sum(count)
    star_shift = try_divide(
        F.sum(col("star_sum") - col("rated_count") * col("mean")), F.sum("rated_count")
    )
    sampling_error = try_divide(lit(2 * _STAR_DEVIATION), sqrt(F.sum("rated_count")))
    is_subject = (
        (F.count("*") >= _MIN_BUSINESSES)
        & (chi_squared > _MIN_DISPERSION * (metrics["businesses"] - 1))
        & coalesce(F.abs(star_shift) - sampling_error < _MAX_STAR_SHIFT, lit(True))
    )
    by_word = lookup_join(word_stats, business_stats, "business_id").groupBy("word")
    return by_word.agg(
        F.sum(_log_term_frequency()).alias("weight"), is_subject.alias("is_subject")
    ).where("is_subject")


def _log_term_frequency() -> Column:
    """Log-scale the term frequency so that one heavily reviewed business cannot dominate a topic."""
    return ceil(log2(col("review_count") + 1)).cast("int")


def _fit_bucket_topic_weights(
    word_stats: DataFrame, vocabulary: DataFrame, num_topics: int
) -> DataFrame:
    """Fit LDA on one document per business and return each used ``bucket``'s topic weights as ``votes``."""
    used_buckets = sorted(
        row.bucket for row in vocabulary.select("bucket").distinct().collect()
    )
    if not used_buckets:
        return create_empty_df(
            word_stats.sparkSession, record(bucket=STRING, votes=ArrayType(DOUBLE))
        )
    bag_of_words = flatten(
        collect_list(array_repeat("bucket", _log_term_frequency()))
    ).alias("buckets")
    documents = materialize(
        lookup_join(word_stats, vocabulary, "word")
        .groupBy("business_id")
        .agg(bag_of_words)
    )
    vectors = CountVectorizerModel.from_vocabulary(
        used_buckets, "buckets", "features"
    ).transform(documents)
    weights = _fit_lda_until_converged(vectors, num_topics).topicsMatrix().toArray()
    normalized_weights = list(weights / weights.sum(axis=1, keepdims=True))
    return word_stats.sparkSession.createDataFrame(
        pa.table({"bucket": used_buckets, "votes": normalized_weights})
    )


def _fit_lda_until_converged(vectors: DataFrame, num_topics: int) -> LDAModel:
    """Refit with doubled iterations until convergence, since MLlib's LDA has no early stopping or warm start."""
    iterations = _INITIAL_ITERATIONS
    log_perplexity = math.inf
    while True:
        model = LDA(
            k=num_topics,
            seed=1,
            subsamplingRate=1.0,
            learningOffset=1.0,
            maxIter=iterations,
        ).fit(vectors)
        previous_log_perplexity = log_perplexity
        log_perplexity = model.logPerplexity(vectors)
        if not previous_log_perplexity - log_perplexity > _CONVERGENCE_TOLERANCE:
            return model
        iterations *= 2


def _build_topic_names(word_topics: DataFrame) -> DataFrame:
    """Name each ``topic`` by its top-weighted words, excluding any below 10% of its highest weight."""
    exploded = word_topics.select(
        "word", "weight", posexplode("votes").alias("topic", "vote")
    )
    weighted = exploded.withColumn("weight", col("weight") * col("vote"))
    top_words = top_k_per_group(
        weighted, ["topic"], [desc("weight"), "word"], _WORDS_PER_TOPIC_NAME
    )
    meets_threshold = (
        col("weight") >= F.max("weight").over(Window.partitionBy("topic")) / 10
    )
    name = array_join(sort_array(collect_list(struct("rank", "word")))["word"], ", ")
    return (
        top_words.withColumn("is_heavy", meets_threshold)
        .where("is_heavy")
        .groupBy("topic")
        .agg(name.alias("topic_words"))
    )


def _assign_dominant_topics(
    review_words: DataFrame, word_topics: DataFrame, num_topics: int
) -> DataFrame:
    """Return the highest-scoring ``topic`` for each review that contains vocabulary words."""
    topic_scores = array(*(F.sum(col("votes")[topic]) for topic in range(num_topics)))
    dominant_topic = (array_position(topic_scores, array_max(topic_scores)) - 1).cast(
        "int"
    )
    return (
        lookup_join(review_words, word_topics, "word")
        .groupBy("review_id")
        .agg(dominant_topic.alias("topic"))
    )
