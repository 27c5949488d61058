"""A positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document. Each segment covers a few megabytes of text, so posting lists stay short even
for the most frequent words, indexing needs no shuffle, and each segment is searched by its own task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from starmart.llm.corpus import deduplicate_by_id, stored
from starmart.llm.parcels import group_positions
from starmart.llm.postings import Segment
from starmart.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    RaggedArray,
    hash_words,
    lengths_to_offsets,
    split_text_batches,
)
from starmart.operators.reshape import union_all

_POSTINGS_SCHEMA = "segment long, term long, positions array<int>, doc_ids array<long>"
_PASSAGES_SCHEMA = "doc_id long, item_id string, start long, end long, exact boolean"
_BLOCKS_SCHEMA = (
    "block long, item_ids array<string>, words array<long>, offsets array<long>"
)
_BYTES_PER_ITEM = 64


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index stored as a regular table, so it can be written once and reused for each new benchmark.

    Attributes:
        postings: One row per ``segment`` and ``term`` (word hash), with the word's segment-relative ``positions``.
            Each segment also has a directory row with a null term, which lists the ``doc_ids`` and stores the
            document boundaries in ``positions``.
    """

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, segment_bytes: int = 4 << 20) -> PhraseIndex:
        """Index every word and write the index to shared storage.

        Tokenization lowercases A-Z and splits on non-alphanumeric ASCII characters. Null text has no words, and a very
        long text gets its own segment. Null and duplicate ids are handled by ``deduplicate_by_id``, other columns are
        ignored, and empty input yields an empty index.
        """

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches, segment_bytes):
                yield _build_segment_postings(batch)

        return cls(
            stored(
                deduplicate_by_id(documents).mapInArrow(
                    build_postings, _POSTINGS_SCHEMA
                )
            )
        )

    @property
    def documents(self) -> DataFrame:
        """The ``doc_id`` and ``n_words`` of every indexed document."""
        exploded = self._directories.select(
            "positions", posexplode("doc_ids").alias("at", "doc_id")
        )
        n_words = get("positions", col("at") + 1) - get("positions", "at")
        return exploded.select("doc_id", n_words.cast("long").alias("n_words"))

    def search(
        self,
        items: DataFrame,
        window: int = 13,
        slop: int = 0,
        block_bytes: int = 8 << 20,
    ) -> DataFrame:
        """Find passages that match ``window`` consecutive words of a query item (``item_id``, ``text``).

        A shorter item is treated as a single window, and an item with no words matches nothing. ``slop`` is the
        maximum total number of extra words allowed within a match. Overlapping matches of an item are merged into one
        passage: ``doc_id``, ``item_id`` (cast to string), ``start`` and ``end`` (word offsets), and ``exact`` (false
        for a proximity match). Items are deduplicated.

        Items are hashed on the executors in blocks of about ``block_bytes``. Each block requires one index scan.
        """
        distinct_items = (
            items.select(col("item_id").cast("string"), "text")
            .where(isnotnull("text"))
            .distinct()
        )
        results = [
            stored(self._search_block(block, window, slop))
            for block in _build_item_blocks(distinct_items, block_bytes)
        ]
        return (
            union_all(results)
            if results
            else items.sparkSession.createDataFrame([], _PASSAGES_SCHEMA)
        )

    @property
    def _directories(self) -> DataFrame:
        return self.postings.where(isnull("term"))

    def _search_block(self, block: DataFrame, window: int, slop: int) -> DataFrame:
        def search_segment(rows: pa.Table, items: pa.Table) -> pa.Table:
            item_ids, hashes, offsets = (
                items[name][0].values for name in ("item_ids", "words", "offsets")
            )
            words = RaggedArray(hashes.to_numpy().view(np.uint64), offsets.to_numpy())
            rows = rows.take(
                np.argsort(rows["term"].fill_null(0).to_numpy().view(np.uint64))
            )
            directory = rows.filter(rows["term"].is_null())
            posting_lists = rows.filter(rows["term"].is_valid())
            lengths = pc.list_value_length(posting_lists["positions"]).to_numpy()
            segment = Segment(
                posting_lists["term"].to_numpy().view(np.uint64),
                RaggedArray(
                    pc.list_flatten(posting_lists["positions"]).to_numpy(),
                    lengths_to_offsets(lengths),
                ),
                directory["positions"][0].values.to_numpy(),
            )
            passages = segment.search(words, window, slop)
            doc_indices = segment.document_at(passages.start)
            return pa.table(
                {
                    "doc_id": directory["doc_ids"][0].values.take(doc_indices),
                    "item_id": item_ids.take(passages.item),
                    "start": passages.start - segment.boundaries[doc_indices],
                    "end": passages.end - segment.boundaries[doc_indices],
                    "exact": passages.exact.astype(bool),
                }
            )

        terms = block.select(explode(array_distinct("words")).alias("term"))
        pruned_postings = self.postings.join(
            broadcast(terms), "term", "left_semi"
        ).unionByName(self._directories)
        replicated_block = self._directories.select(
            col("segment").alias("target")
        ).crossJoin(block)
        return (
            pruned_postings.groupBy("segment")
            .cogroup(replicated_block.groupBy("target"))
            .applyInArrow(search_segment, _PASSAGES_SCHEMA)
        )


def _build_segment_postings(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Build the postings for one segment, using its first ``doc_id`` as the segment id."""
    words = hash_words(documents["text"], PUNCTUATION_SPLIT_TABLE)
    positions, is_first = group_positions(words.values)
    terms = words.values[positions[is_first]].view(np.int64)

    offsets = np.append(
        np.flatnonzero(is_first), [len(positions), len(positions) + len(words.offsets)]
    )
    doc_ids = pa.ListArray.from_arrays([0, len(documents)], documents["doc_id"])
    return pa.record_batch(
        {
            "segment": pa.repeat(documents["doc_id"][0], len(terms) + 1),
            "term": pa.concat_arrays([pa.array(terms), pa.nulls(1, pa.int64())]),
            "positions": pa.ListArray.from_arrays(
                offsets, np.append(positions, words.offsets).astype(np.int32)
            ),
            "doc_ids": pa.concat_arrays([pa.nulls(len(terms), doc_ids.type), doc_ids]),
        }
    )


def _build_item_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition items into blocks, each a single row of ``item_ids``, hashed ``words`` and ``offsets``."""

    def hash_block(block: pa.Table) -> pa.Table:
        words = hash_words(block["text"], PUNCTUATION_SPLIT_TABLE)
        return pa.table(
            {
                "block": block["block"][:1],
                "item_ids": pa.array(
                    [block["item_id"].to_pylist()], pa.list_(pa.string())
                ),
                "words": pa.array([words.values.view(np.int64)], pa.list_(pa.int64())),
                "offsets": pa.array([words.offsets], pa.list_(pa.int64())),
            }
        )

    total_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    bucketed = items.withColumn(
        "block", pmod(xxhash64("item_id", "text"), math.ceil(total_bytes / block_bytes))
    )
    blocks = stored(bucketed.groupBy("block").applyInArrow(hash_block, _BLOCKS_SCHEMA))
    return [
        blocks.where(col("block") == block_id)
        for (block_id,) in blocks.select("block").collect()
    ]
