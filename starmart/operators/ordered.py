"""Window functions for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.scratch import materialize

_SLICE = "_slice"
_SUMMARY = "_summary"
_CARRY = "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within groups and range-partitioned into evenly sized slices.

    A standard window shuffles each group to a single task. Here a large group spans several slices. Each function
    runs per slice, and one summary row per slice carries state across slice boundaries.
    """

    sliced: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        num_slices: int | None = None,
    ) -> OrderedGroups:
        """Range-partition ``df`` by group and ``order_cols`` (ascending, nulls first). Spark sizes slices by default."""
        columns = [*group_cols, *order_cols]
        partitioned = (
            df.repartitionByRange(num_slices, *columns)
            if num_slices
            else df.repartitionByRange(*columns)
        )
        # Range boundaries are nondeterministic, so materialize the slices before they are read twice.
        return cls(
            materialize(partitioned.withColumn(_SLICE, spark_partition_id())),
            tuple(group_cols),
            tuple(order_cols),
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, sliced=self.sliced.where(condition))

    def materialized(self) -> OrderedGroups:
        """Materialize the current result. Each function reads its input twice, which compounds in a long chain."""
        return replace(self, sliced=materialize(self.sliced))

    def with_position(self, output_col: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        with_carry = self._with_carry(
            count("*"), F.sum(_SUMMARY).over(preceding_slices)
        )
        position = row_number().over(self._within_slice()) + coalesce(_CARRY, lit(0))
        return self._finish(with_carry, output_col, position)

    def with_previous(self, column: str, output_col: str) -> OrderedGroups:
        """Add the last non-null value of ``column`` among the group's preceding rows."""
        return self._with_nearest(column, output_col, backwards=False)

    def with_next(self, column: str, output_col: str) -> OrderedGroups:
        """Add the first non-null value of ``column`` among the group's following rows."""
        return self._with_nearest(column, output_col, backwards=True)

    def _with_nearest(
        self, column: str, output_col: str, backwards: bool
    ) -> OrderedGroups:
        def previous_non_null(value_col: str, window: WindowSpec) -> Column:
            return last(value_col, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        sort_key = when(isnotnull(column), struct(*self.order))
        boundary_value = (
            min_by(column, sort_key) if backwards else max_by(column, sort_key)
        )
        with_carry = self._with_carry(
            boundary_value, previous_non_null(_SUMMARY, self._across_slices(backwards))
        )
        nearest = coalesce(
            previous_non_null(column, self._within_slice(backwards)), _CARRY
        )
        return self._finish(with_carry, output_col, nearest)

    def _with_carry(self, summary: Column, carry: Column) -> DataFrame:
        slice_keys = [*self.group, _SLICE]
        carry_values = (
            self.sliced.groupBy(*slice_keys)
            .agg(summary.alias(_SUMMARY))
            .select(*slice_keys, carry.alias(_CARRY))
            .where(isnotnull(_CARRY))
        )
        # Only one group can span a given slice boundary, so there is at most one carry value per slice to broadcast.
        return lookup_join(self.sliced, broadcast(carry_values), slice_keys, "left")

    def _finish(
        self, with_carry: DataFrame, output_col: str, value: Column
    ) -> OrderedGroups:
        return replace(
            self, sliced=with_carry.withColumn(output_col, value).drop(_CARRY)
        )

    def _within_slice(self, backwards: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.group, _SLICE).orderBy(
            *map(desc if backwards else asc, self.order)
        )

    def _across_slices(self, backwards: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(
            desc(_SLICE) if backwards else asc(_SLICE)
        )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    on: str | Sequence[str],
    event_time: str,
    version_time: str,
    output_col: str,
) -> DataFrame:
    """Add the latest matching version at or before each event's time as the struct ``output_col``.

    ``versions`` must be unique on key and time, both non-null. The inputs are unioned into one timeline
    per key, so the cost scales with the sum of their sizes, whereas a range join scales with the product.
    """
    keys = [on] if isinstance(on, str) else list(on)
    values = struct(*(column for column in versions.columns if column not in keys))
    timeline = versions.select(
        *keys, col(version_time).alias("_time"), values.alias("_version")
    ).unionByName(
        events.withColumns(
            {"_time": col(event_time), "_event": xxhash64(*events.columns)}
        ),
        allowMissingColumns=True,
    )
    # Versions have a null ``_event``, so they sort before events with the same timestamp.
    ordered = OrderedGroups.of(timeline, keys, ["_time", "_event"]).with_previous(
        "_version", output_col
    )
    return ordered.rows.where(isnotnull("_event")).select(*events.columns, output_col)
