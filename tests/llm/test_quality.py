from __future__ import annotations

import pickle
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit

from starmart.llm.quality import Training, fit_quality_model, score_quality
from starmart.llm.queries import quality_scores
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_table_rows,
    with_conflicting_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def generate_suffixed_texts(count):
    """Generate texts with no repeated words, so only word suffixes distinguish odd IDs from even IDs."""
    rng = random.Random(3)
    suffixes = ("zzq", "ment")
    return [
        " ".join(f"{rng.getrandbits(40):x}{suffixes[i % 2]}" for _ in range(20))
        for i in range(count)
    ]


@pytest.mark.parametrize(
    "training", [Training(), Training(shard_bytes=10_000), Training(max_examples=60)]
)
def test_subword_features_generalize_to_unseen_words(spark, training):
    docs_df = documents(spark, generate_suffixed_texts(300))
    model = fit_quality_model(
        docs_df, labels(spark, ((i, i % 2) for i in range(200))), training
    )
    held_out_df = score_quality(docs_df, model).where("doc_id >= 200")
    assert_rows(
        held_out_df.select("doc_id", "predicted"), [(i, i % 2) for i in range(200, 300)]
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    scores = collect_by_id(quality_scores(spark, sample_dir))
    assert len(scores) == len(read_table_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    held_out = [
        label
        for label in read_table_rows(sample_dir, "labels")
        if scores[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        correct = [
            scores[label["doc_id"]].predicted == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert np.mean(correct) >= 0.95


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    is_held_out = (crc32(col("doc_id").cast("string")) % 3 == 1).cast("int")
    docs_df = documents(spark, generate_suffixed_texts(60))
    results = []
    for name, flip in (("plain", lit(0)), ("flipped", is_held_out)):
        docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        docs_df.withColumn("quality", (col("doc_id") + flip) % 2).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        results.append(quality_scores(spark, f"{tmp_path}/{name}"))
    assert_rows(results[0], results[1].collect())


def test_scores_edge_case_rows(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "word " * 200_000])
    input_df = with_conflicting_columns(
        docs_df.union(docs_df), "quality", "score", "shard"
    )
    labels_df = labels(
        spark,
        [(0, 0), (0, 0), (3, 0), (3, 1), (4, None), (5, 7), (8, 1), (99, 1), (None, 1)],
    )
    scored_rows = score_quality(
        input_df,
        fit_quality_model(input_df, with_conflicting_columns(labels_df, "text")),
    ).collect()
    assert len(scored_rows) == 2 * docs_df.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1


def test_weights_are_not_collected_as_pickled_rows(spark, monkeypatch):
    docs_df = documents(spark, generate_suffixed_texts(20))
    original_collect = type(docs_df).collect
    pickled_sizes = []

    def collect_spy(df):
        rows = original_collect(df)
        pickled_sizes.append(len(pickle.dumps(rows)))
        return rows

    monkeypatch.setattr(type(docs_df), "collect", collect_spy)
    model = fit_quality_model(docs_df, labels(spark, ((i, i % 2) for i in range(20))))
    assert model.embeddings.any() and sum(pickled_sizes) < 10_000


def test_score_is_one_half_without_training_data(spark):
    model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert_rows(
        score_quality(documents(spark, ["a", None]), model).select(
            "score", "predicted"
        ),
        [(0.5, 1)] * 2,
    )
    assert_rows(score_quality(documents(spark, []), model), [])
