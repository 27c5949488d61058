from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrameWriter

from corpus_pipeline import STAGES, run
from starmart.llm.corpus import stored
from starmart.llm.tokens import Tokenizer
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    generate_random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, "en", f"src{doc_id % 9}", len(text))
        for doc_id, text in texts.items()
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Synthetic corpus: IDs 0-59 are clean, 100-129 are low quality, 200+ each target one stage. The secret is fake."""
    rng = random.Random(13)
    question = generate_random_text(rng, 20)
    texts = {doc_id: generate_random_text(rng, 150) for doc_id in range(60)}
    texts |= {
        doc_id: generate_random_text(rng, 150).replace(" ", "$$$ ")
        for doc_id in range(100, 130)
    }
    texts |= {
        200: texts[1],
        201: apply_random_edits(rng, texts[2], 1),
        202: f"{generate_random_text(rng, 150)} {question}",
    }
    texts[203] = f"{generate_random_text(rng, 150)} password = madeup123"
    labels = [(doc_id, int(doc_id < 100)) for doc_id in [*range(40), *range(100, 120)]]
    return (
        write_tables(
            spark, tmp_path_factory.mktemp("corpus"), texts, labels, [(1, question)]
        ),
        texts,
    )


def test_each_stage_affects_only_targeted_documents(spark, planted):
    data_dir, texts = planted
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        STAGES, [range(100, 130), [200, 201], [202], []]
    ):
        docs_df, expected_ids = stored(
            stage(spark, docs_df, data_dir)
        ), expected_ids - set(dropped_ids)
        assert (
            docs_df.dtypes == source_df.dtypes
            and set(collect_by_id(docs_df)) == expected_ids
        )
    expected = {
        doc_id: texts[doc_id].replace("madeup123", "[REDACTED]")
        for doc_id in expected_ids
    }
    assert_rows(
        docs_df.drop("lang", "source"),
        [(doc_id, text, len(text)) for doc_id, text in expected.items()],
    )


def test_full_pipeline_packs_retained_documents(spark, planted):
    data_dir, texts = planted
    encode = Tokenizer.load().encoder()
    chunks = [
        (doc_id, sequence.tokens[start:end])
        for sequence in run(spark, data_dir).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], None]
        )
    ]
    redacted = {
        doc_id: texts[doc_id].replace("madeup123", "[REDACTED]")
        for doc_id in [*range(60), 203]
    }
    assert sorted(chunks) == [
        (doc_id, encode(text).tolist()) for doc_id, text in redacted.items()
    ]


def test_pipeline_on_viewfs_uses_small_broadcast_blocks_for_every_write(
    spark, planted, monkeypatch
):
    data_dir, _ = planted
    original_parquet = DataFrameWriter.parquet
    block_sizes = set()

    def parquet_spy(writer, *args, **kwargs):
        block_sizes.add(spark.sparkContext.getConf().get("spark.broadcast.blockSize"))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.corpus.link./tables", f"file://{data_dir}"
    )
    sequences = run(spark, "viewfs://corpus/tables").collect()
    assert sorted(doc_id for sequence in sequences for doc_id in sequence.doc_ids) == [
        *range(60),
        203,
    ]
    assert block_sizes == {"128k"}
    assert not spark.sparkContext.getConf().contains("spark.broadcast.blockSize")


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_all_stages_handle_edge_case_rows(spark, tmp_path, texts):
    data_dir = write_tables(spark, tmp_path, {}, [], [])
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    input_df = spark.createDataFrame(
        rows * 2 + [(None, text, None, None, None) for text in texts], DOCUMENTS_SCHEMA
    )
    input_df = with_conflicting_columns(
        input_df, "predicted", "component_id", "contaminated", "findings", "n_tokens"
    )
    for _, stage in STAGES[:-1]:
        assert_rows(stage(spark, input_df, data_dir), rows)
    sequences = STAGES[-1][1](spark, input_df, data_dir).collect()
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == set(
        range(len(texts))
    )
