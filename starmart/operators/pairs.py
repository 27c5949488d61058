"""Many-to-many joins whose output can be much larger than their input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.operators.reshape import union_with_labels

_SIDES = ("left", "right")
_FIRST_TIER_ROWS = 16


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = 1024
) -> DataFrame:
    """Run a salted inner equi-join that distributes each key's output in tiles of about ``tile_rows`` squared rows.

    Adaptive query execution detects skew by input size, so it misses keys that are small on both sides but
    produce a large output. Each input is read twice; materialize any that is expensive to compute.
    """
    tile_counts = (
        union_with_labels(
            {"left": left.select(*on), "right": right.select(*on)}, "_side"
        )
        .groupBy(*on)
        .agg(
            *(
                ceil(count_if(col("_side") == side) / tile_rows).alias(f"_{side}_tiles")
                for side in _SIDES
            )
        )
        .where(col("_left_tiles") * col("_right_tiles") > 1)
    )
    join_keys = [*on, "_left_tile", "_right_tile"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame, own_side: str, other_side: str) -> DataFrame:
        own_tiles, other_tiles = (
            coalesce(f"_{side}_tiles", lit(1)) for side in (own_side, other_side)
        )
        return (
            lookup_join(df, tile_counts, on, "left")
            .withColumn(f"_{own_side}_tile", pmod(xxhash64(*df.columns), own_tiles))
            .withColumn(
                f"_{other_side}_tile", explode(sequence(lit(0), other_tiles - 1))
            )
            .drop("_left_tiles", "_right_tiles")
            .repartition(num_partitions, *join_keys)
        )

    return (
        assign_tiles(left, "left", "right")
        .join(assign_tiles(right, "right", "left"), join_keys)
        .drop("_left_tile", "_right_tile")
    )


def join_top_ranked(
    requests: DataFrame,
    ranked: DataFrame,
    on: Sequence[str],
    limit_col: str,
    rank_col: str,
) -> DataFrame:
    """Join each request to the rows of ``ranked`` whose ``rank_col`` is at most the request's ``limit_col``.

    Ranks are bucketed into tiers that double in size. A request joins only the tiers needed to cover its limit,
    so its cost scales with that limit regardless of the length of the ranking. Uses ``tiled_join``.
    """
    tiers = explode(sequence(lit(0), _tier(col(limit_col))))
    tiered = ranked.withColumn("_tier", _tier(col(rank_col)))
    joined = tiled_join(requests.withColumn("_tier", tiers), tiered, [*on, "_tier"])
    return joined.where(col(rank_col) <= col(limit_col)).drop("_tier")


def _tier(rank: Column) -> Column:
    return ceil(log2(ceil(rank / _FIRST_TIER_ROWS)))
