"""Signature trees over a few hundred sets, and a dual-tree traversal that finds similar pairs between two trees.

A leaf stores one set as a bitmap and a size. A node stores the bitwise OR and the size range of its descendants.
The overlap of two nodes' bitmaps bounds that of any sets below them, so one comparison can prune all those pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
_WORDS_PER_STEP = 1 << 20


class Level(NamedTuple):
    """The nodes at one tree level. The children of node ``i`` are the ``FAN_OUT`` nodes starting at ``i * FAN_OUT``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> Level:
        child_starts = np.arange(0, len(self.smallest), FAN_OUT)
        return self._replace(
            bitmaps=np.bitwise_or.reduceat(self.bitmaps, child_starts),
            smallest=np.minimum.reduceat(self.smallest, child_starts),
            largest=np.maximum.reduceat(self.largest, child_starts),
        )


def build_leaf_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a row of 64-bit words for each set, with one bit per token that occurs in at least two sets.

    No tokens share a bit, so the overlap bound is exact for two leaves.
    """
    _, token_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    set_indices = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])[
        is_shared[token_ids]
    ]
    bits = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    bitmaps = np.zeros((len(sets), np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_indices, bits // 64),
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps


def may_be_similar(
    left: Level, right: Level, pairs: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the (left, right) node pairs whose descendant sets could reach the Jaccard ``threshold``."""
    left_idx, right_idx = pairs.T
    overlap = np.bitwise_count(left.bitmaps[left_idx] & right.bitmaps[right_idx]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(
        overlap, np.minimum(left.largest[left_idx], right.largest[right_idx])
    )
    union = (
        np.maximum(left.smallest[left_idx], overlap)
        + np.maximum(right.smallest[right_idx], overlap)
        - overlap
    )
    return overlap * threshold.denominator >= union * threshold.numerator


def find_similar_leaves(
    left: Level, right: Level, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Build a tree over each side's leaves, traverse both together, and yield the similar pairs in batches.

    For a self-join (``left is right``), each pair of distinct leaves is yielded once. The traversal is depth-first with
    a bounded batch size, so memory does not grow with the number of pairs.
    """
    levels = [(left, right)]
    while any(len(level.smallest) > 1 for level in levels[-1]):
        levels.append(tuple(level.parents() for level in levels[-1]))
    child_offsets = np.indices((FAN_OUT, FAN_OUT)).reshape(2, -1).T
    batch_size = max(_WORDS_PER_STEP // (left.bitmaps.shape[1] + child_offsets.size), 1)

    stack = [(len(levels) - 1, np.zeros((1, 2), np.int64))]
    while stack:
        height, pairs = stack.pop()
        pairs = pairs[may_be_similar(*levels[height], pairs, threshold)]
        if height == 0:
            yield pairs[pairs[:, 0] != pairs[:, 1]] if left is right else pairs
            continue
        children = (pairs[:, None] * FAN_OUT + child_offsets).reshape(-1, 2)
        children = children[
            (children < [len(level.smallest) for level in levels[height - 1]]).all(
                axis=1
            )
        ]
        if left is right:
            children = children[children[:, 0] <= children[:, 1]]
        stack += [
            (height - 1, children[start : start + batch_size])
            for start in range(0, len(children), batch_size)
        ]


def merge_labels(labels: np.ndarray, pairs: np.ndarray) -> None:
    """Merge the components connected by ``pairs`` in place (union-find).

    On entry and on return, ``labels`` maps each node to the smallest member of its component.
    """
    while len(pairs := labels[pairs[labels[pairs[:, 0]] != labels[pairs[:, 1]]]]):
        np.minimum.at(labels, pairs.max(axis=1), pairs.min(axis=1))
        while not np.array_equal(labels, labels[labels]):
            labels[:] = labels[labels]
