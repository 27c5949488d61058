"""Exact self-join of documents on the Jaccard similarity of their word shingles, using signature trees.

No step introduces false negatives:

1. Prune documents with too many unshared shingles to reach the threshold. This removes most documents.
2. Deduplicate identical shingle sets, regardless of the number of copies.
3. Index the distinct sets in trees (``signature_forest``) and traverse the trees pairwise (``signature_tree``).
4. The traversals return link counts and spanning forests, whose connected components are the clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit

from starmart.graph.connectivity import min_reachable_labels
from starmart.llm.corpus import (
    deduplicate_by_id,
    compute_shard_count,
    stored,
    total_text_bytes,
)
from starmart.llm.parcels import pack_by_shard, assign_shards, sum_by_key, unpack_cells
from starmart.llm.signature_forest import build_similarity_links
from starmart.llm.words import (
    RaggedArray,
    mix64,
    mark_run_starts,
    build_shingle_sets,
    split_text_batches,
)
from starmart.operators.joins import lookup_join, hint_shuffle_join
from starmart.scratch import release

_BATCH_BYTES = 4 << 20
_TEXT_BYTES_PER_SHARD = 6 << 20
_ROW_BITS = 16
_BATCH_ROWS = 1 << _ROW_BITS


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    shingles_per_tree: int = 1 << 15,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text of fewer than ``shingle_words`` words is a
    single shingle. Null, empty or blank text has no shingles and never matches. Long texts are not truncated, and
    ``threshold`` is inclusive. Null and duplicate ids are handled by ``deduplicate_by_id``, other columns are
    ignored, and empty input returns no rows.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component, including its own) and ``n_links`` (the number of other documents it is linked to).

    ``shingles_per_tree`` sets the tree size, and therefore the size of a unit of work. It does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, unlike {threshold}"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    documents = deduplicate_by_id(documents)
    counts = stored(_count_shingles(documents, shingle_words))
    n_shingles = col("n_shingles")
    n_shared = col("n_shingles") - col("n_private")
    candidates = counts.where(
        (n_shingles > 0)
        & (n_shared * ratio.denominator >= n_shingles * ratio.numerator)
    )
    profiles = stored(
        _build_shingle_profiles(
            documents.join(hint_shuffle_join(candidates), "doc_id", "left_semi"),
            shingle_words,
        )
    )
    agg_exprs = [
        F.min("doc_id").alias("set_id"),
        count("*").alias("copies"),
        first("shingles").alias("shingles"),
    ]
    distinct_sets = stored(profiles.groupBy("digest").agg(*agg_exprs))
    links = build_similarity_links(distinct_sets, ratio, shingles_per_tree)

    forest = links.where(col("node") != col("neighbour")).select("node", "neighbour")
    components = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(min_reachable_labels(forest), "node")
    )
    set_results = distinct_sets.drop("shingles").join(
        components, col("set_id") == col("node"), "left"
    )
    return counts.join(
        lookup_join(profiles, set_results, "digest"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("label", "set_id", "doc_id").alias("component_id"),
        (coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
    )


def _build_shingle_profiles(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's set of ``shingles`` and the ``digest`` of that set."""

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
            digests = [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets.tolist())
            ]
            shingle_sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": digests, "shingles": shingle_sets}
            )

    return documents.mapInArrow(
        build_profiles, "doc_id long, digest binary, shingles array<long>"
    )


def _count_shingles(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's ``n_shingles`` and ``n_private``, a lower bound on the number of shingles unique to it.

    A 32-bit hash identifies a shingle within its shard, which is safe because a collision can only make it look
    shared. Set sizes are shuffled in separate packed rows flagged ``is_size``, so both counts take one pass over the
    texts.
    """
    n_shards = compute_shard_count(
        documents.sparkSession, total_text_bytes(documents), _TEXT_BYTES_PER_SHARD
    )

    def pack_by_hash(
        hashes: np.ndarray, doc_ids: np.ndarray, values: np.ndarray, is_size: bool
    ) -> pa.RecordBatch:
        packed = pack_by_shard(
            assign_shards(hashes, n_shards),
            owners=doc_ids,
            values=values.astype(np.uint32),
        )
        return packed.append_column("is_size", pa.repeat(is_size, len(packed)))

    def pack_by_doc(
        doc_ids: np.ndarray, counts: np.ndarray, is_size: bool
    ) -> pa.RecordBatch:
        return pack_by_hash(mix64(doc_ids.view(np.uint64)), doc_ids, counts, is_size)

    def unpack(packed: pa.Table, is_size: bool) -> tuple[np.ndarray, np.ndarray]:
        filtered = packed.filter(pc.equal(packed["is_size"], is_size))
        return unpack_cells(filtered["owners"], np.int64), unpack_cells(
            filtered["values"], np.uint32
        )

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, _BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        for batch in split_text_batches(slices, _BATCH_BYTES):
            doc_ids = batch["doc_id"].to_numpy()
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            entries = _encode_shingle_owners(shingle_sets)
            yield pack_by_hash(
                entries,
                doc_ids[entries.astype(np.uint16)],
                entries >> _ROW_BITS,
                is_size=False,
            )
            yield pack_by_doc(doc_ids, shingle_sets.lengths, is_size=True)

    def count_private(packed: pa.Table) -> pa.Table:
        doc_ids, shingles = unpack(packed, is_size=False)
        counts = pack_by_doc(
            *np.unique(doc_ids[_singleton_positions(shingles)], return_counts=True),
            is_size=False,
        )
        return pa.Table.from_batches(
            [counts, pack_by_doc(*unpack(packed, is_size=True), is_size=True)]
        )

    def sum_counts(packed: pa.Table) -> pa.Table:
        doc_ids, sizes = sum_by_key(*unpack(packed, is_size=True))
        ids_with_private, counts = sum_by_key(*unpack(packed, is_size=False))
        n_private = np.zeros_like(sizes)
        n_private[np.searchsorted(doc_ids, ids_with_private)] = counts
        return pa.table(
            {"doc_id": doc_ids, "n_shingles": sizes, "n_private": n_private}
        )

    schema = "shard long, owners binary, values binary, is_size boolean"
    by_doc_shard = (
        documents.mapInArrow(emit_shingles, schema)
        .groupBy("shard")
        .applyInArrow(count_private, schema)
        .groupBy("shard")
    )
    return by_doc_shard.applyInArrow(
        sum_counts, "doc_id long, n_shingles long, n_private long"
    )


def _encode_shingle_owners(shingle_sets: RaggedArray) -> np.ndarray:
    """Return shingle hashes ordered by set, with the low bits of each replaced by its set's row index.

    Two occurrences are enough to show that a shingle is shared, so at most two are kept per batch to avoid hot keys.
    """
    row_indices = np.repeat(
        np.arange(len(shingle_sets.lengths), dtype=np.uint16), shingle_sets.lengths
    )
    entries = (shingle_sets.values >> _ROW_BITS << _ROW_BITS) | row_indices
    entries.sort()
    keep_mask = np.ones(len(entries), bool)
    keep_mask[2:] = (entries[2:] ^ entries[:-2]) >= _BATCH_ROWS
    entries = entries[keep_mask]
    return entries[np.argsort(entries.astype(np.uint16), kind="stable")]


def _singleton_positions(values: np.ndarray) -> np.ndarray:
    """Return the positions of the 32-bit values that occur exactly once.

    Sorting each value and its position as a single 64-bit integer is faster than ``argsort``.
    """
    entries = (values.astype(np.uint64) << 32) | np.arange(len(values), dtype=np.uint32)
    entries.sort()
    is_run_start = mark_run_starts(entries >> 32)
    return entries[is_run_start & np.append(is_run_start[1:], True)].astype(np.uint32)
