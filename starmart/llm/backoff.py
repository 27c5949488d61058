"""Text scoring with a Stupid Backoff n-gram model (Brants, Popat, Xu, Och and Dean, 2007).

The model consists of one count table per n-gram length, partitioned by n-gram hash, so it never has to fit on one
machine. Documents are hash-partitioned into chunks and exploded into n-grams, which are joined to the tables by
shard. The counts are then shuffled back to their chunk, where word scores are summed per document. N-grams are
deduplicated within each chunk before the lookup, so a frequent word or passage does not become a hot key. All
intermediate rows hold arrays packed into binary columns (see ``parcels``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, try_divide, xxhash64

from starmart.llm.corpus import deduplicate_by_id, compute_shard_count, stored
from starmart.llm.parcels import (
    to_binary_cells,
    group_positions,
    pack_by_shard,
    assign_shards,
    sum_by_key,
    unpack_cells,
)
from starmart.llm.words import (
    RaggedArray,
    hash_words,
    hash_ngrams,
    lengths_to_indices,
    mark_run_starts,
    split_text_batches,
)
from starmart.operators.reshape import union_all

_WORDS_PER_CHUNK = 1 << 20
_NGRAMS_PER_SHARD = 1 << 20
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class NgramCounts:
    """N-gram frequencies for a corpus. Text is tokenized on ASCII whitespace, with A-Z lowercased.

    Attributes:
        tables: One table per n-gram length, from 1, with a row per ``shard`` of sorted ``keys`` and their ``counts``.
            Materialize them before scoring multiple document tables.
        n_words: The number of words in the corpus.
        shards: The number of shards per table.
    """

    tables: tuple[DataFrame, ...]
    n_words: int
    shards: int

    @classmethod
    def of(cls, corpus: DataFrame, order: int = 3) -> NgramCounts:
        """Count all n-grams of up to ``order`` words. N-grams do not cross document boundaries."""
        return _count_chunk_ngrams(_ChunkedCorpus.of(corpus), order, least=1)


def score_documents(
    documents: DataFrame, counts: NgramCounts, discount: float = 0.4
) -> DataFrame:
    """Score each document using the n-gram counts of a reference corpus.

    A word's score is the count of the longest known n-gram ending at that word, divided by the count of that
    n-gram's context, or by the corpus size for a unigram. Each backoff step multiplies the score by ``discount``.
    An out-of-vocabulary word backs off once more, to a count of 1.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``log_score`` (the sum of the log10 word scores) and
    ``perplexity``. Null or empty text has a log score of 0 and a null perplexity. Long texts are not truncated. Null
    and duplicate ids are handled by ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    return _score_chunks(
        _ChunkedCorpus.of(documents), counts, discount, leave_out=False
    )


def score_within_corpus(
    documents: DataFrame, order: int = 3, discount: float = 0.4
) -> DataFrame:
    """Score each document as in ``score_documents``, using the counts of all other documents (leave-one-out).

    If a document's own counts were included, all of its n-grams would be known and it would never back off.
    """
    chunks = _ChunkedCorpus.of(documents)
    # Prune singleton n-grams: only their own document looks them up, and its counts are excluded anyway.
    return _score_chunks(
        chunks, _count_chunk_ngrams(chunks, order, least=2), discount, leave_out=True
    )


@dataclass(frozen=True)
class _ChunkedCorpus:
    """Documents with a ``chunk`` column derived only from ``doc_id``, so chunks are deterministic across reads."""

    documents: DataFrame
    n_words: int

    @classmethod
    def of(cls, documents: DataFrame) -> _ChunkedCorpus:
        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = (
                len(hash_words(batch["text"]).values)
                for batch in split_text_batches(batches, _BATCH_BYTES)
            )
            yield pa.record_batch({"n_words": [sum(counts)]})

        documents = deduplicate_by_id(documents)
        n_words = (
            documents.select("text")
            .mapInArrow(count_words, "n_words long")
            .agg(F.sum("n_words"))
            .first()[0]
            or 0
        )
        n_chunks = compute_shard_count(
            documents.sparkSession, n_words, _WORDS_PER_CHUNK
        )
        return cls(
            documents.withColumn("chunk", pmod(xxhash64("doc_id"), n_chunks)), n_words
        )

    def exploded(self, length: int, n_shards: int) -> DataFrame:
        """Return a row per ``shard`` and ``chunk`` with its distinct n-grams as sorted ``keys`` and their ``counts``."""

        def count_ngrams(chunk: pa.Table) -> pa.Table:
            ngrams = np.sort(_hash_ngrams(hash_words(chunk["text"]), length)[0])
            run_starts = np.flatnonzero(mark_run_starts(ngrams))
            keys = ngrams[run_starts]
            counts = np.diff(run_starts, append=len(ngrams)).astype(np.uint32)
            packed = pa.table(
                pack_by_shard(assign_shards(keys, n_shards), keys=keys, counts=counts)
            )
            return packed.append_column(
                "chunk", pa.repeat(chunk["chunk"][0], len(packed))
            )

        by_chunk = self.documents.groupBy("chunk")
        return by_chunk.applyInArrow(
            count_ngrams, "shard long, keys binary, counts binary, chunk long"
        )


def _count_chunk_ngrams(chunks: _ChunkedCorpus, order: int, least: int) -> NgramCounts:
    def sum_counts(packed: pa.Table) -> pa.Table:
        keys, counts = sum_by_key(
            unpack_cells(packed["keys"], np.uint64),
            unpack_cells(packed["counts"], np.uint32),
        )
        keys = keys[counts >= least]
        counts = counts[counts >= least]
        return pa.table(
            pack_by_shard(assign_shards(keys, n_shards), keys=keys, counts=counts)
        )

    n_shards = compute_shard_count(
        chunks.documents.sparkSession, chunks.n_words, _NGRAMS_PER_SHARD
    )
    by_length = (
        chunks.exploded(length, n_shards).groupBy("shard")
        for length in range(1, order + 1)
    )
    tables = tuple(
        grouped.applyInArrow(sum_counts, "shard long, keys binary, counts binary")
        for grouped in by_length
    )
    return NgramCounts(tables, chunks.n_words, n_shards)


def _lookup_counts(ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Look up the ``counts`` for each packed row. Key order is preserved, so the keys need not be shuffled back."""

    def lookup_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        # Append a sentinel entry with a count of 0 for keys that are missing from the table.
        keys = np.append(
            unpack_cells(shard["keys"], np.uint64), np.uint64(np.iinfo(np.uint64).max)
        )
        counts = np.append(unpack_cells(shard["counts"], np.int64), 0)
        query_keys = unpack_cells(queries["keys"], np.uint64)
        indices = np.searchsorted(keys, query_keys)
        indices[keys[indices] != query_keys] = -1
        results = to_binary_cells(
            counts[indices],
            pc.binary_length(queries["keys"]).to_numpy() // query_keys.itemsize,
        )
        return pa.table(
            {"chunk": queries["chunk"], "shard": queries["shard"], "counts": results}
        )

    cogrouped = ngrams.groupBy("shard").cogroup(count_table.groupBy("shard"))
    return cogrouped.applyInArrow(lookup_shard, "chunk long, shard long, counts binary")


def _score_chunks(
    chunks: _ChunkedCorpus, model: NgramCounts, discount: float, leave_out: bool
) -> DataFrame:
    order = len(model.tables)
    corpus_words = model.n_words

    def score_chunk(chunk: pa.Table, lookups: pa.Table) -> pa.Table:
        words = hash_words(chunk["text"])
        lookups = lookups.sort_by("shard")
        doc_indices, positions = lengths_to_indices(words.lengths)
        context_counts = np.maximum(corpus_words - leave_out * words.lengths, 1)[
            doc_indices
        ]
        ratios = 1 / context_counts
        match_lengths = np.zeros(len(doc_indices), np.int8)
        for length in range(1, order + 1):
            model_counts = unpack_cells(
                lookups.filter(pc.field("length") == length)["counts"], np.int64
            )
            counts = _counts_by_last_word(
                words, length, model_counts, doc_indices if leave_out else None
            )
            is_known = (counts > 0) & (context_counts > 0)
            ratios[is_known], match_lengths[is_known] = (
                counts[is_known] / context_counts[is_known],
                length,
            )
            context_counts = np.roll(counts, 1)

        log_scores = np.log10(ratios) + (
            np.minimum(positions + 1, order) - match_lengths
        ) * np.log10(discount)
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.lengths,
                "n_unknown": np.bincount(
                    doc_indices[match_lengths == 0], minlength=len(chunk)
                ),
                "log_score": np.bincount(doc_indices, log_scores, len(chunk)).astype(
                    np.float64
                ),
            }
        )

    # Materialize one length at a time so that only one n-gram shuffle is on disk.
    lookups = union_all(
        stored(_lookup_counts(chunks.exploded(length, model.shards), table)).withColumn(
            "length", lit(length)
        )
        for length, table in reversed(list(enumerate(model.tables, 1)))
    )
    cogrouped = chunks.documents.groupBy("chunk").cogroup(lookups.groupBy("chunk"))
    scores = cogrouped.applyInArrow(
        score_chunk, "doc_id long, n_words long, n_unknown long, log_score double"
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log_score", "n_words"))
    )


def _hash_ngrams(words: RaggedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and last-word position of each n-gram that lies within a single document."""
    has_context = np.ones(len(words.values) + length, bool)
    has_context[words.offsets[:, None] + np.arange(length - 1)] = False
    ends = np.flatnonzero(has_context[: len(words.values)])
    return hash_ngrams(words.values, length)[ends - (length - 1)], ends


def _counts_by_last_word(
    words: RaggedArray,
    length: int,
    model_counts: np.ndarray,
    doc_indices: np.ndarray | None,
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, excluding its own document if ``doc_indices`` is given."""
    ngrams, ends = _hash_ngrams(words, length)
    sort_order, is_first = group_positions(ngrams)
    if np.count_nonzero(is_first) != len(model_counts):
        raise RuntimeError(
            "The documents changed between two readings; store them before scoring them"
        )
    ngram_counts = model_counts[np.cumsum(is_first) - 1]
    ends = ends[sort_order]
    if doc_indices is not None:
        in_doc_counts = np.diff(
            np.flatnonzero(is_first | mark_run_starts(doc_indices[ends])),
            append=len(ends),
        )
        ngram_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.zeros(len(words.values), np.int64)
    counts[ends] = ngram_counts
    return counts
