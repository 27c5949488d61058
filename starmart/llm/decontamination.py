"""Detect training documents that contain benchmark passages."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    size,
    sort_array,
)

from starmart.llm.phrase_index import PhraseIndex


def contamination_report(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_overlap_ratio: float = 0.05,
) -> DataFrame:
    """Report how much of each indexed document overlaps the benchmark passages found by ``PhraseIndex.search``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words in any matched passage), ``n_items`` and
    ``item_ids`` (the matched benchmark items, sorted lexicographically), and ``contaminated``, which is true if
    ``n_hit`` is positive and at least ``min_overlap_ratio`` of ``n_words``.

    Documents with no words are never flagged, and an empty benchmark flags nothing. Items with the same id count as
    one. An item with a null id contributes to ``n_hit`` but is not listed. Other columns are ignored.
    """
    passages = index.search(benchmark, window, slop)
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = col("end") - greatest("start", F.max("end").over(preceding_rows))
    hits = (
        passages.withColumn("fresh", greatest(newly_covered, lit(0)))
        .groupBy("doc_id")
        .agg(
            F.sum("fresh").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    item_ids = coalesce("item_ids", array())
    ratio = Fraction(min_overlap_ratio).limit_denominator(1_000_000)
    return index.documents.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"),
        (
            (n_hit > 0)
            & (n_hit * ratio.denominator >= col("n_words") * ratio.numerator)
        ).alias("contaminated"),
    )
