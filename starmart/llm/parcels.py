"""Pack billions of small records into a few rows to reduce shuffle overhead.

A Spark row costs several times more space and time than the eight-byte hash it holds. Each task therefore packs all
of its records for a shard into a single row (a parcel), with one binary cell per column. Parcels shrink as the shard
count grows, down to one record per row, so all operations here are vectorized across parcels.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from starmart.llm.words import lengths_to_offsets, mark_run_starts


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width shards. Sorted hashes yield sorted shard ids."""
    return (((hashes >> 32) * np.uint64(n_shards)) >> 32).astype(
        np.min_scalar_type(n_shards)
    )


def pack_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per non-empty shard, preserving their order within each shard."""
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(mark_run_starts(shard_ids[order]))
    lengths = np.diff(starts, append=len(order))
    cells = {
        name: to_binary_cells(values[order], lengths)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": pa.array(shard_ids[order[starts]], pa.int64()), **cells}
    )


def to_binary_cells(values: np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Split ``values`` into binary cells, where cell ``i`` holds ``lengths[i]`` values."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )


def unpack_cells(cells: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column of binary cells into a single flat array of ``dtype``."""
    buffers = []
    for chunk in filter(len, pa.chunked_array(cells, pa.binary()).chunks):
        _, offsets, data = chunk.buffers()
        start, end = np.frombuffer(offsets, np.int32)[
            [chunk.offset, chunk.offset + len(chunk)]
        ]
        buffers.append(data[start:end])
    return np.frombuffer(b"".join(buffers), dtype)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys)
    starts = np.flatnonzero(mark_run_starts(keys[order]))
    return keys[order[starts]], np.add.reduceat(counts[order], starts, dtype=np.int64)


def group_positions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions sorted by key and then position, and a mask marking the first occurrence of each key.

    These two vectorized sorts are faster than a single NumPy stable sort.
    """
    order = np.argsort(keys)
    is_first = mark_run_starts(keys[order])
    return np.sort((np.cumsum(is_first) << 32) + order) & 0xFFFFFFFF, is_first
