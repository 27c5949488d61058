"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from starmart.llm.corpus import (
    repartition_by_shard,
    deduplicate_by_id,
    stored,
    total_text_bytes,
)
from starmart.llm.parcels import to_binary_cells, unpack_cells
from starmart.llm.subwords import TrainingExample, SubwordModel, vectorize_texts
from starmart.llm.words import split_text_batches
from starmart.scratch import release

_BATCH_BYTES = 1 << 18
_MODEL_BLOCKS = 16


@dataclass(frozen=True)
class Training:
    """Training configuration for the quality classifier.

    Attributes:
        max_examples: Maximum number of labelled rows to use, sampled by id hash. Texts are not truncated.
        shard_bytes: Approximate bytes of text per training task.
        rounds: Number of rounds of model averaging across shards (Zinkevich, Weimer, Smola and Li, 2010).
        epochs_per_round: Number of passes over each shard per round.
        learning_rate: Initial learning rate, which decays linearly to 0.
    """

    max_examples: int = 20_000
    shard_bytes: int = 8 << 20
    rounds: int = 2
    epochs_per_round: int = 3
    learning_rate: float = 0.5
    bucket_bits: int = 18
    dimensions: int = 8
    seed: int = 0


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: Training = Training()
) -> SubwordModel:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from text alone.

    Null or invalid labels, and labels with no matching document, are ignored. Label rows are deduplicated, and a
    document with both labels is an example of both classes. Null and duplicate document ids are handled by
    ``deduplicate_by_id``. Null text is treated as empty. With no training examples, the model scores every text 0.5.
    """
    documents = deduplicate_by_id(documents)
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int"))
        .distinct()
    )
    sampled_labels = (
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(config.seed)), "quality")
        .limit(config.max_examples)
    )
    examples = stored(documents.join(broadcast(sampled_labels), "doc_id"))
    model = SubwordModel.untrained(
        config.bucket_bits, config.dimensions, 2, config.seed
    )
    if not examples.isEmpty():
        sharded = repartition_by_shard(
            examples, max(math.ceil(total_text_bytes(examples) / config.shard_bytes), 1)
        )
        for round_number in range(config.rounds):
            model = _run_training_round(model, sharded, config, round_number)
    release(examples)
    return model


def score_quality(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    Rows are scored independently on their full text with no shuffle. Duplicate rows and null ids are preserved, and
    empty input yields empty output. Null text is treated as empty. Existing columns with the output names are
    overwritten.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_text_batches([pa.record_batch({"text": texts})], _BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [[], *(model.probabilities(batch["text"])[:, 1] for batch in batches)]
            )
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter, which would score
    # the retained rows twice.
    scored = documents.withColumn("score", score.asNondeterministic()("text"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _run_training_round(
    model: SubwordModel, examples: DataFrame, config: Training, round_number: int
) -> SubwordModel:
    """Train a model replica on each shard, then average the replicas block by block, weighted by example count."""
    start_rate, end_rate = (
        config.learning_rate * (1 - (round_number + offset) / config.rounds)
        for offset in (0, 1)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
        shard_examples = [
            TrainingExample(*features, label)
            for batch in split_text_batches(shard.to_batches(), _BATCH_BYTES)
            for features, label in zip(
                vectorize_texts(batch["text"], len(model.embeddings)),
                batch["quality"].to_pylist(),
            )
        ]
        learning_rates = np.linspace(
            start_rate,
            end_rate,
            config.epochs_per_round * len(shard_examples),
            endpoint=False,
        )
        weights = np.concatenate(
            model.trained(shard_examples, learning_rates, config.seed + round_number),
            axis=None,
        )
        blocks = to_binary_cells(
            weights, [len(block) for block in np.array_split(weights, _MODEL_BLOCKS)]
        )
        return pa.table(
            {
                "block": range(_MODEL_BLOCKS),
                "examples": [len(shard_examples)] * _MODEL_BLOCKS,
                "weights": blocks,
            }
        )

    def average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_examples = 0.0, 0
        for batch in batches:
            counts = batch["examples"].to_numpy()
            weighted_sum += counts @ unpack_cells(batch["weights"], np.float32).reshape(
                len(batch), -1
            )
            n_examples += counts.sum()
        mean = np.float32(weighted_sum / n_examples)
        yield pa.record_batch(
            {"block": batch["block"][:1], "weights": to_binary_cells(mean, [len(mean)])}
        )

    shard_weights = examples.groupBy("shard").applyInArrow(
        train_shard, "block long, examples long, weights binary"
    )
    # Collect via Arrow. Collecting rows would pickle the weights, which copies them many times in the JVM.
    blocks = (
        shard_weights.groupBy("block")
        .applyInArrow(average_weights, "block long, weights binary")
        .toArrow()
    )
    weights = np.frombuffer(
        b"".join(blocks.sort_by("block")["weights"].to_pylist()), np.float32
    )
    embeddings, output = np.split(weights, [model.embeddings.size])
    return SubwordModel(
        embeddings.reshape(model.embeddings.shape), output.reshape(model.output.shape)
    )
