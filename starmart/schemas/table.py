"""Table metadata: schema, constraints and partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: a SQL ``expression`` that maps a ``column``, determined by the row's key, to a partition ID."""

    column: str
    expression: str

    @classmethod
    def by_hash(cls, column: str, num_partitions: int = 256) -> Partitioning:
        return cls(column, f"pmod(xxhash64({column}), {num_partitions})")

    @property
    def part(self) -> Column:
        """The row's partition ID, or 0 if the expression is null."""
        return coalesce(expr(self.expression).cast("int"), lit(0))


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table's name, schema and constraints.

    Attributes:
        key: Upsert key columns; the primary key of a warehouse table.
        key_repeats: Whether the key allows duplicates or nulls, in which case it is not a primary key.
        parents: Mapping from each foreign key column to the table it references.
        required: NOT NULL columns in a target that enforces constraints.
        max_lengths: Maximum string lengths in such a target, in code points.
        narrow_integers: Columns that such a target stores as 32-bit integers.
        sort_by: Sort order within each file, which lets range filters skip row groups.
        partitioning: Partition spec for a table where a batch of changes affects only some partitions.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    narrow_integers: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    key_repeats: bool = False
    partitioning: Partitioning | None = None

    @property
    def primary_key(self) -> tuple[str, ...]:
        return () if self.key_repeats else self.key

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def __repr__(self) -> str:
        return f"Table({self.name})"
