"""Prebuilt queries over a directory containing the ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from starmart.llm import license_rules, secret_rules
from starmart.llm.arrays import struct_of
from starmart.llm.backoff import score_within_corpus
from starmart.llm.corpus import read_documents, read_table
from starmart.llm.decontamination import contamination_report
from starmart.llm.jaccard_join import jaccard_join
from starmart.llm.licenses import scan_licenses
from starmart.llm.packing import measure_documents, pack_best_fit
from starmart.llm.phrase_index import PhraseIndex
from starmart.llm.quality import fit_quality_model, score_quality
from starmart.llm.secret_ledger import SecretLedger
from starmart.llm.surrogates import replace_personal_data
from starmart.llm.tokens import Tokenizer
from starmart.sources.parquet_store import ParquetStore

# Spark redacts settings with "secret" in their names from its logs.
SURROGATE_KEY_SETTING = "spark.starmart.surrogates.secret"
GIVEN_NAMES_SETTING = "spark.starmart.surrogates.givenNames"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, using five-word shingles and a Jaccard similarity of at least 0.8."""
    return jaccard_join(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document. A third of the ids are ``held_out`` from training for evaluation."""
    documents = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, with a digest of the matched item ids."""
    index = PhraseIndex.build(read_documents(spark, data_dir))
    report = contamination_report(index, read_table(spark, data_dir, "benchmark"))
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return report.select(
        "doc_id", "n_words", "n_hit", "n_items", digest, "contaminated"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with their personal data replaced by surrogate values.

    The key is read from ``spark.starmart.surrogates.secret``. If unset, it defaults to a digest of the original texts,
    which cannot be computed from the output. Set the key to get consistent surrogates across corpora.

    ``spark.starmart.surrogates.givenNames`` may hold ``given_names`` for ``replace_personal_data``, as a JSON object.
    """
    documents = read_documents(spark, data_dir)
    digests = (
        F.sum(xxhash64(lit(salt), "text").cast("decimal(20)")) for salt in range(4)
    )
    key = spark.conf.get(SURROGATE_KEY_SETTING, None) or str(
        tuple(documents.agg(*digests).first())
    )
    given_names = json.loads(spark.conf.get(GIVEN_NAMES_SETTING, "{}"))
    return replace_personal_data(documents, key.encode(), given_names=given_names)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license ``labels`` and base match positions, even if a better rule suppresses them."""
    base_matches = F.filter(
        "matches", lambda match: match["rule"] < len(license_rules.BASE_RULES)
    )
    scanned = scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        _format_labels(col("base.label")).alias("base_labels"),
        _format_labels(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret ``spans`` as ``kind:start:end``, with counts and a digest for the base kinds.

    Spans of base kinds cover the whole match, so an assignment's span starts at the variable name.
    """
    base_kinds = [rule.kind for rule in secret_rules.BASE_RULES]
    rules = [
        *(replace(rule, whole_match=True) for rule in secret_rules.BASE_RULES),
        *secret_rules.FORMAT_RULES,
    ]
    kind_order = lit([rule.kind for rule in rules])

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        formatted = concat_ws(":", finding["kind"], finding["start"], finding["end"])
        return struct_of(
            start=finding["start"],
            rank=array_position(kind_order, finding["kind"]),
            written=formatted,
        )

    def format_findings(findings: Column) -> Column:
        return array_join(
            sort_array(transform(findings, to_sortable_span))["written"], ","
        )

    scanned = SecretLedger(ParquetStore.temporary(spark), rules).scan(
        read_documents(spark, data_dir)
    )
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a trigram model of all the other documents."""
    return score_within_corpus(read_documents(spark, data_dir))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in 2,048-token sequences, keeping sources and duplicates separate."""
    return pack_best_fit(
        measure_documents(read_documents(spark, data_dir), Tokenizer.load())
    )


def _format_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
