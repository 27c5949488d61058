"""Texts as arrays of 64-bit word hashes, for the work inside a task.

Words and word sequences count as equal if their hashes are. Two different ones collide with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")
# Hashing needs some twenty times the text's size, which at this size stays in the processor's cache.
_MAX_BATCH_BYTES = 1 << 18
# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GAMMA, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# How to read words, as tables for ``bytes.translate``: A-Z become a-z, and separators become spaces.
_ALL_BYTES = [bytes([code]) for code in range(256)]
WHITESPACE_SPLIT_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _ALL_BYTES
)
PUNCTUATION_SPLIT_TABLE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower()
    for byte in _ALL_BYTES
)


class RaggedArray(NamedTuple):
    """Many lists in one array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where lists of these lengths start when laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of lists with these lengths, the number of its list and its place in that list."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(len(owners)) - lengths_to_offsets(lengths)[owners]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def iter_bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``, or else hold a single item."""
    totals, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` has at most ``max_bytes``. A longer text is a batch of its own."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in iter_bounded_slices(sizes, max_bytes))


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which every bit of the result depends on every bit of the input."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def hash_words(
    texts: pa.Array | pa.ChunkedArray, reading: bytes = WHITESPACE_SPLIT_TABLE
) -> RaggedArray:
    """The hashes of each text's words, in order. A null text has none."""
    stretches = iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), _MAX_BATCH_BYTES
    )
    parts = [
        _hash_words_batch(texts[rows], reading)
        for rows in list(stretches) or [slice(0)]
    ]
    lengths = np.concatenate([part.lengths for part in parts])
    return RaggedArray(
        np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
    )


def _hash_words_batch(texts: pa.Array | pa.ChunkedArray, reading: bytes) -> RaggedArray:
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8]).translate(reading)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    # A word's hash is the sum of the hashes of its pieces of eight bytes, each salted with its place.
    eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        (eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GAMMA
    )
    words, ranks = lengths_to_indices((lengths - 1) // 8)
    skipped = 8 * (ranks + 1)
    pieces = (
        eight_bytes_at[starts[words] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[words] - skipped, 8)]
    )
    np.add.at(hashes, words, mix64(pieces - skipped.astype(np.uint64) * _GAMMA))
    return RaggedArray(
        hashes,
        np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        ),
    )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` consecutive items from each position that has as many."""
    count = max(len(hashes) - width + 1, 0)
    grams = hashes[:count]
    for offset in range(1, width):
        grams = grams * _GAMMA + hashes[offset : offset + count]
    return grams


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Each text's distinct shingles of ``width`` words, sorted. Fewer words make one shingle, and no words none."""
    words = hash_words(texts)
    grams = hash_ngrams(words.values, width)
    by_text = [
        (
            grams[start : end - width + 1]
            if end - start >= width
            else hash_ngrams(words.values[start:end], end - start)
        )
        for start, end in pairwise(words.offsets.tolist())
    ]
    for own in by_text:
        own.sort()
    shingles = np.concatenate([grams[:0], *by_text])
    offsets = lengths_to_offsets([len(own) for own in by_text])
    is_new = mark_run_starts(shingles)
    is_new[offsets[offsets < len(shingles)]] = True
    return RaggedArray(
        shingles[is_new], offsets - np.searchsorted(np.flatnonzero(~is_new), offsets)
    )
