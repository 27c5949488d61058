from __future__ import annotations

import re
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, transform

from starmart.llm.arrays import prefix_scan
from starmart.llm.corpus import repartition_by_shard, deduplicate_by_id
from starmart.llm.parcels import pack_by_shard, unpack_cells
from starmart.llm.spans import find_match_spans, replace_spans
from starmart.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    iter_bounded_slices,
    hash_words,
)
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    WHITESPACE_WORD_PATTERN,
    documents,
    words_of,
)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text("aAbÉé😀\x00\x1c\x85 \n\x0b,_9", max_size=40)
        | st.text("ab", min_size=7)
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    for split_table, pattern in (
        (WHITESPACE_SPLIT_TABLE, WHITESPACE_WORD_PATTERN),
        (PUNCTUATION_SPLIT_TABLE, WORD_PATTERN),
    ):
        hashed = hash_words(pa.array(texts, pa.string()), split_table)
        words_per_text = [words_of(text, pattern) for text in texts]
        assert hashed.lengths.tolist() == [len(words) for words in words_per_text]
        all_words = sum(words_per_text, [])
        assert (
            len(set(zip(all_words, hashed.values)))
            == len(set(all_words))
            == len(set(hashed.values))
        )


def test_bounded_slices_cover_all_rows():
    assert [
        (row_slice.start, row_slice.stop)
        for row_slice in iter_bounded_slices(np.array([2, 2, 9, 0, 4, 1]), 4)
    ] == list(pairwise([0, 2, 3, 5, 6]))


def test_pack_by_shard_preserves_order_within_shard():
    packed = pack_by_shard(np.array([3, 1, 3, 1]), values=np.array([10, 20, 30, 40]))
    assert packed["shard"].to_pylist() == [1, 3]
    assert unpack_cells(packed["values"], np.int64).tolist() == [20, 40, 10, 30]
    sliced = pa.chunked_array(
        [packed["values"][1:], packed["values"][:0], packed["values"][:1]]
    )
    assert unpack_cells(sliced.cast(pa.large_binary()), np.int64).tolist() == [
        10,
        30,
        20,
        40,
    ]


def test_prefix_scan_computes_running_sums_for_varying_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(35)]
    df = spark.createDataFrame([(values,) for values in arrays], "own array<int>")
    assert_rows(
        df.select(prefix_scan(col("own"))),
        [(list(accumulate(values)),) for values in arrays],
    )


def test_spans_are_found_and_replaced_by_code_point(spark):
    texts = [*EDGE_CASE_TEXTS, "1", "12😀﻿3﻿x4", "é7 " * 20_000]
    spans = find_match_spans(col("text"), lit("[0-9]+"))
    replacements = transform(spans, lambda span: span.withField("value", lit("#")))
    for text, matches, replaced in (
        documents(spark, texts)
        .select("text", spans, replace_spans(col("text"), replacements))
        .collect()
    ):
        assert [tuple(span) for span in matches] == [
            (*m.span(), m[0]) for m in re.finditer("[0-9]+", text or "")
        ]
        assert replaced == (text and re.sub("[0-9]+", "#", text))


def test_deduplicate_by_id_removes_null_and_duplicate_ids(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (2, None, "y"),
        (2, "b", None),
        (3, None, None),
        (None, "c", "z"),
    ]
    deduplicated_df = deduplicate_by_id(
        spark.createDataFrame(rows, "doc_id int, text string, count string"), "count"
    )
    assert_rows(deduplicated_df, [(1, "a", "x"), (2, "b", None), (3, None, None)])


def test_each_shard_is_grouped_in_its_own_partition(spark):
    def get_partition_id(shard_table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard_table["shard"][:1],
                "task": [TaskContext.get().partitionId()],
            }
        )

    sharded_df = repartition_by_shard(spark.range(500).toDF("doc_id"), 11)
    partitions_df = sharded_df.groupBy("shard").applyInArrow(
        get_partition_id, "shard int, task long"
    )
    assert sorted(partitions_df.collect()) == [(shard, shard) for shard in range(11)]
