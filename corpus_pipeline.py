"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last return the ``documents`` columns.

Every stage resolves null and duplicate ids with ``deduplicate_by_id``, treats null text as empty, processes long
texts without truncation, drops extra columns, and returns an empty result for empty input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from starmart.llm.corpus import deduplicate_by_id, read_documents, read_table, stored
from starmart.llm.decontamination import contamination_report
from starmart.llm.jaccard_join import jaccard_join
from starmart.llm.packing import assemble_sequences, measure_documents, pack_best_fit
from starmart.llm.phrase_index import PhraseIndex
from starmart.llm.quality import fit_quality_model, score_quality
from starmart.llm.secret_ledger import SecretLedger, redact
from starmart.llm.tokens import Tokenizer
from starmart.scratch import release, temporary_scratch
from starmart.session import small_broadcast_blocks
from starmart.sources.parquet_store import ParquetStore

METADATA_COLUMNS = ("lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_broadcast_blocks(stage: Stage) -> Stage:
    """Wrap a stage so that the dozens of Spark jobs it triggers all run with ``small_broadcast_blocks``."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with small_broadcast_blocks(spark):
            return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_broadcast_blocks
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labelled subset. Keep all if there are no labels."""
    docs = deduplicate_by_id(docs, *METADATA_COLUMNS)
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    rejected_ids = stored(
        score_quality(docs, model).where(col("predicted") == 0).select("doc_id")
    )
    return docs.join(rejected_ids, "doc_id", "left_anti")


@_with_small_broadcast_blocks
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of exact or near duplicates. Texts with no words never count as duplicates."""
    docs = deduplicate_by_id(docs, *METADATA_COLUMNS)
    with temporary_scratch(spark) as keep:
        duplicate_ids = keep(
            stored(
                jaccard_join(docs)
                .where(col("component_id") != col("doc_id"))
                .select("doc_id")
            )
        )
    return docs.join(duplicate_ids, "doc_id", "left_anti")


@_with_small_broadcast_blocks
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words fall within passages that match the benchmark."""
    docs = deduplicate_by_id(docs, *METADATA_COLUMNS)
    with temporary_scratch(spark) as keep:
        report = contamination_report(
            PhraseIndex.build(docs), read_table(spark, sf_dir, "benchmark")
        )
        contaminated_ids = keep(stored(report.where("contaminated").select("doc_id")))
    return docs.join(contaminated_ids, "doc_id", "left_anti")


@_with_small_broadcast_blocks
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for the redacted documents."""
    docs = deduplicate_by_id(docs, *METADATA_COLUMNS)
    return (
        SecretLedger(ParquetStore.temporary(spark))
        .scan(docs)
        .withColumn("text", redact(col("text"), col("findings")))
        .withColumn(
            "n_chars",
            when(size("findings") > 0, length("text")).otherwise(col("n_chars")),
        )
        .select(*docs.columns)
    )


@_with_small_broadcast_blocks
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens, one row per sequence (see ``assemble_sequences``)."""
    tokenizer = Tokenizer.load()
    with temporary_scratch(spark) as keep:
        placements = stored(pack_best_fit(measure_documents(docs, tokenizer)))
        return keep(stored(assemble_sequences(docs, placements, tokenizer)))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to shared storage and read back by the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = stored(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
