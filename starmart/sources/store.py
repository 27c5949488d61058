"""The table storage interface used by the jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.joins import anti_join
from starmart.operators.reshape import create_empty_df
from starmart.schemas.table import Table
from starmart.scratch import materialize


class StagedReplacement(NamedTuple):
    """Materialized replacement ``rows`` for a table, and the callback that commits them."""

    rows: DataFrame
    commit: Callable[[], None]


class TableStore(ABC):
    """A set of named tables backed by a Parquet directory or a relational database.

    A write may have a ``label`` that identifies its load or delivery. A store that records labels exposes them
    through ``has_label``, so that a restarted job can skip completed work.
    """

    spark: SparkSession
    writes_children_at_once: ClassVar[bool] = True

    @abstractmethod
    def exists(self, table: Table) -> bool:
        """Return whether the table has been written."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table, which must exist."""

    @abstractmethod
    def replace(self, table: Table, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``, dropping columns that are not in its schema."""

    @abstractmethod
    def append(self, table: Table, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows``, creating the table if needed."""

    def prepare(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> StagedReplacement:
        """Stage a ``replace``, so that parent rows can be derived from ``rows`` and written before the commit."""
        staged_rows = materialize(rows)
        return StagedReplacement(
            staged_rows, lambda: self.replace(table, staged_rows, label)
        )

    def constrained(self) -> TableStore:
        """Return this store with NOT NULL and length constraints enabled for future writes, if supported."""
        return self

    def relink(self, table: Table) -> None:
        """Restore foreign keys dropped when a parent table was replaced, if the store enforces them."""

    def append_missing(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> None:
        """Append only the rows whose key is not already in the table, making the call idempotent."""
        self.append(
            table, anti_join(rows, self.read_or_empty(table), *table.key), label
        )

    def has_label(self, table: Table, label: str | None) -> bool:
        """Return whether a write with this label is known to be committed."""
        return False

    def read_if_exists(self, table: Table) -> DataFrame | None:
        return self.read(table) if self.exists(table) else None

    def read_or_empty(self, table: Table) -> DataFrame:
        return (
            self.read(table)
            if self.exists(table)
            else create_empty_df(self.spark, table.schema)
        )
