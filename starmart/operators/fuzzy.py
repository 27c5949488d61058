"""Fuzzy text matching within an edit distance of two, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.operators.pairs import tiled_join
from starmart.scratch import materialize

MAX_EDIT_DISTANCE = 2
_LENGTHS_PER_BAND = 8


def find_similar_texts(
    df: DataFrame, group_cols: Sequence[str], text_col: str, block_threshold: int = 256
) -> DataFrame:
    """Return all pairs ``text_col`` < ``other_text`` with matching ``group_cols`` and an edit ``distance`` up to 2.

    Distinct texts are blocked by group and length. Blocks of up to ``block_threshold`` texts are compared
    pairwise. Larger blocks use symmetric deletion: two texts are candidates only if deleting up to two characters
    from each makes them equal. Every true match satisfies this, so the threshold affects performance only.
    """
    block_keys = [*group_cols, "band"]
    bands = (
        floor((length(text_col) + offset) / _LENGTHS_PER_BAND)
        for offset in (0, MAX_EDIT_DISTANCE)
    )
    banded = (
        df.select(*group_cols, text_col)
        .distinct()
        .withColumn("band", explode(array_distinct(array(*bands))))
    )
    block_sizes = (
        banded.groupBy(*block_keys)
        .agg(count("*").alias("block_size"))
        .where(col("block_size") > 1)
    )

    is_large_block = col("block_size") > block_threshold
    variants = lookup_join(banded, block_sizes, block_keys).withColumns(
        {
            "variant": when(is_large_block, col(text_col)).otherwise(""),
            "cut": when(is_large_block, length(text_col) + 1),
        }
    )
    for _ in range(MAX_EDIT_DISTANCE):
        variants = _expand_deletion_variants(variants)
    signatures = materialize(
        variants.select(
            *group_cols, text_col, xxhash64("band", "variant").alias("signature")
        )
    )

    candidates = tiled_join(
        signatures,
        signatures.withColumnRenamed(text_col, "other_text"),
        [*group_cols, "signature"],
    )
    distances = candidates.where(col(text_col) < col("other_text")).select(
        *group_cols,
        text_col,
        "other_text",
        levenshtein(text_col, "other_text", MAX_EDIT_DISTANCE).alias("distance"),
    )
    return distances.where(col("distance") >= 0).distinct()


def _expand_deletion_variants(variants: DataFrame) -> DataFrame:
    """Emit each variant unchanged (``cut`` 0), plus every single-character deletion before its previous ``cut``."""
    position = col("cut")
    shortened = when(
        position > 0, overlay("variant", lit(""), position, lit(1))
    ).otherwise(col("variant"))
    next_positions = explode(sequence(lit(0), greatest(position - 1, lit(0))))
    return variants.withColumn("cut", next_positions).withColumn("variant", shortened)
