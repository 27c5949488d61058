"""Pack documents into fixed-length training sequences using best-fit bin packing with conflicts.

A sequence never contains two documents from the same duplicate cluster or, by default, the same source, since a model
would learn to copy from neighbouring documents. Only documents longer than a sequence are split.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from starmart.llm.corpus import deduplicate_by_id, stored
from starmart.llm.jaccard_join import jaccard_join
from starmart.llm.tokens import Tokenizer
from starmart.llm.words import split_text_batches
from starmart.scratch import temporary_scratch

_BATCH_BYTES = 1 << 20
_COUNTED_BATCH_BYTES = 4 << 20


class _Bin(NamedTuple):
    """A partially filled sequence, with its remaining token capacity and bitmaps of its sources and clusters."""

    residual: int
    number: int
    sources: int
    clusters: int


def measure_documents(
    documents: DataFrame, tokenizer: Tokenizer, shingle_words: int = 5
) -> DataFrame:
    """Compute the input for ``pack_best_fit``: ``doc_id``, ``source``, ``cluster_id`` and ``n_tokens`` per document.

    ``cluster_id`` is the ``component_id`` from ``jaccard_join``: two texts share it if and only if they are connected
    by a chain of exact or near-duplicate pairs, each with a similarity of at least 0.8.

    Null or empty text contains only the end-of-text token and forms a singleton cluster. Null and duplicate ids are
    handled by ``deduplicate_by_id``. Other columns are ignored.
    """

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = tokenizer.counter()
        for batch in split_text_batches(batches, _COUNTED_BATCH_BYTES):
            token_counts = count_tokens(batch["text"].to_pylist())
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(token_counts, pa.int64())
            )

    deduplicated = deduplicate_by_id(documents, "source").withColumn(
        "source", col("source").cast("string")
    )
    with temporary_scratch(documents.sparkSession) as keep:
        components = jaccard_join(deduplicated, shingle_words=shingle_words)
        clusters = keep(
            stored(components.select("doc_id", col("component_id").alias("cluster_id")))
        )
    document_sizes = deduplicated.mapInArrow(
        add_token_counts, "doc_id long, source string, n_tokens long"
    )
    return document_sizes.join(clusters, "doc_id").select(
        "doc_id", "source", "cluster_id", "n_tokens"
    )


def pack_best_fit(
    document_sizes: DataFrame,
    capacity: int = 2048,
    per_source: int = 1,
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Assign documents (unique ``doc_id``, with ``source``, ``cluster_id`` and ``n_tokens``) to sequences.

    Long documents are split into pieces of ``capacity`` tokens plus a remainder. Pieces are hash-partitioned into
    shards of about ``pieces_per_shard``, so each shard reflects the corpus's source distribution, however skewed.
    Within a shard, each piece goes to the fullest sequence with enough space and no conflict. The most frequent source
    is packed first because it is the hardest to place; ties are broken by descending length, then ascending id. A null
    source or cluster never conflicts. Documents with no tokens are dropped, and empty input yields empty output.

    A sequence holds at most ``per_source`` pieces from the same source. Increase it if one source has so many short
    documents that the other sources cannot fill the remaining space.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster_id``, ``token_start`` (within the document),
    ``n_tokens``, ``sequence_id`` and ``offset`` (within the sequence).
    """
    documents = stored(
        document_sizes.select("doc_id", "source", "cluster_id", "n_tokens").where(
            col("n_tokens") > 0
        )
    )
    starts = explode(
        sequence(lit(0), col("n_tokens").cast("long") - 1, lit(capacity))
    ).alias("token_start")
    pieces = documents.select(
        "doc_id", "source", "cluster_id", starts, "n_tokens"
    ).withColumn("n_tokens", least(col("n_tokens") - col("token_start"), lit(capacity)))
    n_shards = max(math.ceil(pieces.count() / pieces_per_shard), 1)

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = _sort_frequent_sources_first(shard.drop_columns("shard"))
        source_masks = _build_bitmasks(shard["source"].to_pylist(), per_source)
        cluster_masks = _build_bitmasks(shard["cluster_id"].to_pylist(), 1)
        bin_numbers, offsets = zip(
            *_assign_bins(
                zip(shard["n_tokens"].to_pylist(), source_masks, cluster_masks),
                capacity,
            )
        )
        sequence_ids = [
            bin_number * n_shards + key[0].as_py() for bin_number in bin_numbers
        ]
        return shard.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    output_schema = pieces.withColumns(
        {name: lit(None).cast("long") for name in ("sequence_id", "offset")}
    ).schema
    sharded = pieces.withColumn(
        "shard", pmod(xxhash64("doc_id", "token_start"), n_shards)
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, output_schema)


def assemble_sequences(
    documents: DataFrame, placements: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build one row per ``sequence_id``, with its ``tokens`` and the ``doc_ids`` and ``offsets`` of its pieces."""

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in split_text_batches(batches, _BATCH_BYTES):
            pieces = [
                token_ids[
                    placement["token_start"] : placement["token_start"]
                    + placement["n_tokens"]
                ]
                for token_ids, doc_placements in zip(
                    map(encode, batch["text"].to_pylist()), batch["places"].to_pylist()
                )
                for placement in doc_placements
            ]
            placement_batch = pa.RecordBatch.from_struct_array(
                batch["places"].flatten()
            )
            yield placement_batch.select(
                ["sequence_id", "offset", "doc_id"]
            ).append_column("tokens", pa.array(pieces))

    placement_struct = struct(
        "sequence_id", "offset", "doc_id", "token_start", "n_tokens"
    )
    return (
        deduplicate_by_id(documents)
        .join(
            placements.groupBy("doc_id").agg(
                collect_list(placement_struct).alias("places")
            ),
            "doc_id",
        )
        .mapInArrow(
            tokenize_and_split,
            "sequence_id long, offset long, doc_id long, tokens array<int>",
        )
        .groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "tokens"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id", flatten("pieces.tokens"), "pieces.doc_id", "pieces.offset"
        )
        .toDF("sequence_id", "tokens", "doc_ids", "offsets")
    )


def _sort_frequent_sources_first(pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by(
        [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
    )
    sources = pieces["source"].to_pylist()
    most_frequent = dict(
        Counter(source for source in sources if source is not None).most_common(1)
    )
    return pieces.take(
        sorted(range(len(pieces)), key=lambda i: sources[i] not in most_frequent)
    )


def _assign_bins(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and offset for each ``(size, source_mask, cluster_mask)`` piece.

    During a run of pieces from the same source, bins that reach the limit for that source are excluded from the
    search. Otherwise, each piece from a frequent source would rescan the bins of all the preceding pieces.
    """
    open_bins: list[_Bin] = []
    n_bins = 0
    for source_mask, run in groupby(pieces, itemgetter(1)):
        excluded_bins: list[_Bin] = []
        for size, _, cluster_mask in run:
            for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
                if _admits(open_bins[i].sources, source_mask) and _admits(
                    open_bins[i].clusters, cluster_mask
                ):
                    best_bin = open_bins.pop(i)
                    break
            else:
                best_bin = _Bin(capacity, n_bins, 0, 0)
                n_bins = n_bins + 1
            yield best_bin.number, capacity - best_bin.residual
            if residual := best_bin.residual - size:
                sources = _set_lowest_free_bit(best_bin.sources, source_mask)
                clusters = _set_lowest_free_bit(best_bin.clusters, cluster_mask)
                updated_bin = _Bin(residual, best_bin.number, sources, clusters)
                insort(
                    open_bins if _admits(sources, source_mask) else excluded_bins,
                    updated_bin,
                )
        for updated_bin in excluded_bins:
            insort(open_bins, updated_bin)


def _build_bitmasks(values: list[Hashable], max_per_bin: int) -> list[int]:
    """Assign each distinct value a disjoint bitmask, with one bit per allowed occurrence in a bin. Nulls map to 0."""
    masks = {
        value: (2**max_per_bin - 1) << (i * max_per_bin)
        for i, value in enumerate(dict.fromkeys(values))
    }
    return [0 if value is None else masks[value] for value in values]


def _admits(bitmap: int, bits: int) -> bool:
    return bitmap & bits != bits or not bits


def _set_lowest_free_bit(bitmap: int, bits: int) -> int:
    free_bits = bits & ~bitmap
    return bitmap | (free_bits & -free_bits)
