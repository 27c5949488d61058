"""Match a block of benchmark items against one index segment by intersecting positional posting lists."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.words import RaggedArray, iter_bounded_slices, lengths_to_indices

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class Passages(NamedTuple):
    """Matched spans in a segment. Each span covers either only exact or only proximity matches of a single item."""

    item: np.ndarray
    exact: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def merged(self) -> Passages:
        """Merge overlapping passages that have the same ``item`` and ``exact`` values."""
        group_key = (self.item * 2 + self.exact) << _POSITION_BITS
        order = np.argsort(group_key + self.start)
        starts = (group_key + self.start)[order]
        max_ends = np.maximum.accumulate((group_key + self.end)[order])
        run_starts = np.flatnonzero(starts >= np.append(0, max_ends)[:-1])
        item, exact, start = (values[order[run_starts]] for values in self[:3])
        return self._make(
            [
                item,
                exact,
                start,
                np.maximum.reduceat(max_ends, run_starts) & _POSITION_MASK,
            ]
        )


class Segment:
    """An index segment, with sorted ``terms``, the ``positions`` of each term, and the document ``boundaries``."""

    def __init__(
        self, terms: np.ndarray, positions: RaggedArray, boundaries: np.ndarray
    ):
        self.terms = terms
        self.positions = positions
        self.boundaries = boundaries
        term_prefixes = np.repeat(
            np.arange(len(terms)) << _POSITION_BITS, positions.lengths
        )
        self._entries = np.append(
            term_prefixes + positions.values, np.iinfo(np.int64).max
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.boundaries, positions, "right") - 1

    def search(
        self, items: RaggedArray, window: int, slop: int, batch_size: int = 1 << 20
    ) -> Passages:
        """Find passages matching the items' sliding windows, processing about ``batch_size`` candidates at a time."""
        term_ids = np.searchsorted(self.terms, items.values)
        is_indexed = np.append(self.terms, np.uint64(0))[term_ids] == items.values
        counts = np.append(self.positions.lengths, 0)[term_ids] * is_indexed

        passages = [Passages(*np.zeros((4, 0), np.int64))]
        for width, item_indices, window_starts in _windows(items, window):
            min_counts = sliding_window_view(counts, width).min(axis=1)[window_starts]
            candidates = np.flatnonzero(min_counts)
            for chunk in iter_bounded_slices(
                min_counts[candidates] * (slop + 1) + width, batch_size
            ):
                word_indices = window_starts[candidates[chunk], None] + np.arange(width)
                matched, start, end = self._intersect(
                    term_ids[word_indices], counts[word_indices], slop
                )
                passages.append(
                    Passages(
                        item_indices[candidates[chunk]][matched],
                        end - start == width,
                        start,
                        end,
                    ).merged()
                )
        return Passages(*map(np.concatenate, zip(*passages))).merged()

    def _intersect(
        self, term_ids: np.ndarray, counts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Return the window index, start and end of each match.

        Row ``i`` of ``term_ids`` and ``counts`` holds the posting list indices and lengths for window ``i``.
        """
        rarest_first = np.argsort(counts, axis=1)
        windows, ranks = lengths_to_indices(counts.min(axis=1) * (slop + 1))
        offsets = rarest_first[windows, 0]
        posting_indices = self.positions.offsets[
            term_ids[windows, offsets]
        ] + ranks // (slop + 1)
        starts = self.positions.values[posting_indices] - offsets - ranks % (slop + 1)
        windows = windows[starts >= 0]
        starts = starts[starts >= 0]

        for next_rarest in rarest_first.T[1:]:
            offsets = next_rarest[windows]
            within_slop = (
                self._next_position(term_ids[windows, offsets], starts + offsets)
                <= starts + offsets + slop
            )
            windows = windows[within_slop]
            starts = starts[within_slop]

        ends = starts + term_ids.shape[1]
        if slop:
            # Every word is now within slop of its expected position. Also require the words to appear in order,
            # with the first one exactly at the start.
            ends = starts
            for offset, column in enumerate(term_ids.T):
                positions = self._next_position(column[windows], ends)
                within_slop = positions <= starts + (offset + slop if offset else 0)
                windows = windows[within_slop]
                starts = starts[within_slop]
                ends = positions[within_slop] + 1
        in_same_document = self.document_at(starts) == self.document_at(ends - 1)
        return (
            windows[in_same_document],
            starts[in_same_document],
            ends[in_same_document],
        )

    def _next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value past all positions if none."""
        term_prefixes = term_ids << _POSITION_BITS
        return (
            self._entries[np.searchsorted(self._entries, term_prefixes + min_positions)]
            - term_prefixes
        )


def _windows(
    items: RaggedArray, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct window width, with the item index and start offset of every window of that width."""
    widths = np.minimum(items.lengths, window)
    for width in np.unique(widths[widths > 0]).tolist():
        item_indices = np.flatnonzero(widths == width)
        rows, window_offsets = lengths_to_indices(
            items.lengths[item_indices] - width + 1
        )
        yield width, item_indices[rows], items.offsets[
            item_indices[rows]
        ] + window_offsets
