"""A fastText-style text classifier on averaged embeddings of hashed words and subwords (Joulin et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmart.llm.words import (
    RaggedArray,
    hash_words,
    mix64,
    hash_ngrams,
    lengths_to_offsets,
)

CHAR_NGRAM_SIZES = (3, 4, 5)
_MAX_WHITESPACE_BYTE = ord(" ")
_END_OF_TEXT = np.uint64(1)
_REPEATED_WORD = np.uint64(2)


class TrainingExample(NamedTuple):
    """A text's distinct hash ``buckets``, their relative frequencies (``shares``), and its class index."""

    buckets: np.ndarray
    shares: np.ndarray
    label: int


class SubwordModel(NamedTuple):
    """An embedding for each hash bucket, and the output matrix that maps a text's mean embedding to class logits."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(
        cls, bucket_bits: int, embedding_dim: int, n_classes: int, seed: int
    ) -> SubwordModel:
        """Initialize a model with uniform class probabilities. Buckets unseen in training keep a zero embedding."""
        output_weights = np.random.default_rng(seed).normal(
            0, embedding_dim**-0.5, (embedding_dim, n_classes)
        )
        return cls(
            np.zeros((1 << bucket_bits, embedding_dim), np.float32),
            output_weights.astype(np.float32),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities for each text. The output layer is linear, so it is applied before averaging."""
        bucket_logits = self.output.T @ self.embeddings.T
        sums = np.zeros((len(bucket_logits), len(texts)))
        counts = np.zeros(len(texts))
        for features in _extract_features(texts, len(self.embeddings)):
            nonempty = np.flatnonzero(features.lengths)
            for total, logits in zip(sums, bucket_logits):
                total[nonempty] += np.add.reduceat(
                    logits[features.values],
                    features.offsets[nonempty],
                    dtype=np.float64,
                )
            counts += features.lengths
        return _softmax((sums / counts).T)

    def trained(
        self, examples: Sequence[TrainingExample], learning_rates: np.ndarray, seed: int
    ) -> SubwordModel:
        """Return a copy trained with one SGD step on the log loss per learning rate, shuffling every epoch.

        Averaging gives each bucket of a long text only a small fraction of the gradient, so the embedding
        update is scaled up to move the mean embedding equally for texts of any length.
        """
        embeddings = self.embeddings.copy()
        output = self.output.copy()
        rng = np.random.default_rng(seed)
        order = np.concatenate(
            [
                rng.permutation(len(examples))
                for _ in range(0, len(learning_rates), len(examples))
            ]
        )
        for i, lr in zip(order.tolist(), learning_rates.tolist()):
            buckets, weights, label = examples[i]
            vectors = embeddings.take(buckets, axis=0)
            mean = weights @ vectors
            error = _softmax(mean @ output)
            error[label] -= 1
            embeddings[buckets] = vectors - np.outer(
                weights * (lr / (weights @ weights)), output @ error
            )
            output -= np.outer(mean * (lr / (1 + mean @ mean) / len(output)), error)
        return self._replace(embeddings=embeddings, output=output)


def vectorize_texts(
    texts: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their relative frequencies."""
    feature_groups = list(_extract_features(texts, n_buckets))
    for i in range(len(texts)):
        features = np.concatenate(
            [values[offsets[i] : offsets[i + 1]] for values, offsets in feature_groups]
        )
        buckets, counts = np.unique(features.astype(np.int32), return_counts=True)
        yield buckets, (counts / len(features)).astype(np.float32)


def _extract_features(texts: pa.Array, n_buckets: int) -> Iterator[RaggedArray]:
    """Yield the hash buckets of all texts, one feature type at a time. Every text has an end-of-text feature."""
    for hashes, offsets in (
        *_extract_word_features(texts),
        *_extract_char_features(texts),
    ):
        yield RaggedArray(
            (mix64(hashes) & np.uint64(n_buckets - 1)).view(np.int64), offsets
        )


def _extract_word_features(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield end-of-text markers, word unigrams and bigrams. All bigrams of a repeated word map to one feature."""
    yield RaggedArray(np.full(len(texts), _END_OF_TEXT), np.arange(len(texts) + 1))
    words = hash_words(texts)
    yield words
    bigrams = np.where(
        words.values[1:] == words.values[:-1],
        _REPEATED_WORD,
        hash_ngrams(words.values, 2),
    )
    text_indices = np.repeat(np.arange(len(texts)), words.lengths)
    yield _filter_ragged(bigrams, text_indices[1:] == text_indices[:-1], words.offsets)


def _extract_char_features(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield each word's case-sensitive character n-grams, with the surrounding whitespace as boundary markers."""
    padded = [f" {text} " for text in texts.fill_null("").to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    offsets = lengths_to_offsets([len(text) for text in padded])
    is_word_char = code_points > _MAX_WHITESPACE_BYTE
    for ngram_size in CHAR_NGRAM_SIZES:
        ngrams = hash_ngrams(code_points, ngram_size)
        is_within_word = np.logical_and.reduce(
            [is_word_char[i : i + len(ngrams)] for i in range(1, ngram_size - 1)]
        )
        yield _filter_ragged(ngrams, is_within_word, offsets)


def _filter_ragged(
    values: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> RaggedArray:
    indices = np.flatnonzero(mask)
    return RaggedArray(values[indices], np.searchsorted(indices, offsets))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
