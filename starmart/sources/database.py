"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import dataclasses
import logging
import string
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import ClassVar

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, pmod, to_json
from pyspark.sql.types import ArrayType, IntegralType, StringType, StructField

from starmart.operators.reshape import conform_to_schema
from starmart.schemas.table import Table
from starmart.sources.store import TableStore

log = logging.getLogger(__name__)

SLICE_COLUMN = "read_slice"
_NUM_READ_SLICES = 1024
_SQL_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE PRECISION",
    "int": "INTEGER",
}
_ID_CHARACTERS = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Derby measures strings in UTF-16 code units. Embedded in Spark, it can count code points by mapping each to one unit.
_REPLACE_ALL = "replace_all"
_REPLACE_ALL_DEFINITION = (
    "(text VARCHAR(32672), pattern VARCHAR(20), replacement VARCHAR(20)) RETURNS VARCHAR(32672) "
    "LANGUAGE JAVA PARAMETER STYLE JAVA DETERMINISTIC NO SQL RETURNS NULL ON NULL INPUT "
    "EXTERNAL NAME 'org.apache.commons.lang3.RegExUtils.replaceAll'"
)


@dataclass(frozen=True)
class DatabaseStore(TableStore):
    """Table store for databases with double-quoted identifiers, such as PostgreSQL or Derby.

    Tables with a primary key are created with primary and foreign key constraints and read in parallel by key range.
    Other tables get an indexed ``read_slice`` column to partition reads on. Arrays are stored as JSON strings.

    Attributes:
        properties: JDBC properties, such as ``user``, ``password`` and ``driver`` (the driver class name).
        schema_name: Existing schema that contains the tables. Defaults to the connection's schema.
        connections: Maximum number of connections per read or write.
        attempts: Maximum number of write attempts. If an executor is lost after a task commits, the task is
            rerun and writes duplicate rows; the next attempt repairs that.
        checks_values: Whether new tables also get NOT NULL constraints on required columns and length limits.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema_name: str | None = None
    connections: int = 8
    batch_rows: int = 10_000
    attempts: int = 3
    checks_values: bool = False

    # Adding a foreign key locks the parent table, so child tables are written sequentially.
    writes_children_at_once: ClassVar[bool] = False

    def constrained(self) -> DatabaseStore:
        return dataclasses.replace(self, checks_values=True)

    def exists(self, table: Table) -> bool:
        return (table.name,) in self._catalog(
            "getTables", (table.name, None), "TABLE_NAME"
        )

    def read(self, table: Table) -> DataFrame:
        partition_col = (
            SLICE_COLUMN
            if self._is_sliced(table)
            else next(iter(table.primary_key), None)
        )
        if partition_col is None:
            df = self.read_foreign(table.name, table.columns[0])
        else:
            name = self._qualified(table.name)
            quoted_col = _quote_identifier(partition_col)
            min_value, max_value = self._numbers(
                f"SELECT MIN({quoted_col}), MAX({quoted_col}) FROM {name}"
            )
            df = self.spark.read.jdbc(
                self.url,
                name,
                partition_col,
                min_value,
                max_value + 1,
                self.connections,
                properties=self._options(),
            )
        array_cols = {
            column.name: from_json(column.name, column.dataType)
            for column in _get_array_columns(table)
        }
        return conform_to_schema(df.withColumns(array_cols), table.schema)

    def read_foreign(self, name: str, partition_col: str) -> DataFrame:
        """Read any table as is, in parallel, partitioned by an integer or string column. Each row is read once.

        The column needs no index and may contain nulls. Integers are partitioned by modulo, so their range doesn't
        matter. Strings are partitioned by their first character, which suits random IDs.
        """
        types = {column.name: column.dataType for column in self._unsplit(name).schema}
        column = _quote_identifier(partition_col)
        num_partitions = self.connections
        if isinstance(types.get(partition_col), IntegralType):
            conditions = [
                f"ABS(MOD({column}, {num_partitions})) = {i}"
                for i in range(1, num_partitions)
            ]
        elif isinstance(types.get(partition_col), StringType):
            bounds = (
                _ID_CHARACTERS[i * len(_ID_CHARACTERS) // num_partitions]
                for i in range(1, num_partitions)
            )
            conditions = [
                f"CAST({column} AS VARCHAR(1)) < '{bound}'" for bound in bounds
            ]
        else:
            raise ValueError(
                f"{name} has no whole-number or text column {partition_col} to split by"
            )
        # The first matching condition assigns each row to exactly one partition, regardless of collation.
        when_clauses = " ".join(
            f"WHEN {condition} THEN {i}" for i, condition in enumerate(conditions, 1)
        )
        predicates = [
            f"CASE WHEN 1 = 0 THEN 0 {when_clauses} ELSE 0 END = {i}"
            for i in range(num_partitions)
        ]
        return self.spark.read.jdbc(
            self.url,
            self._qualified(name),
            predicates=predicates,
            properties=self._options(),
        )

    def replace(self, table: Table, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table. Foreign keys that reference it are dropped until ``relink`` restores them."""
        if table.primary_key:
            self._drop(table)
            return self.append_missing(table, df)
        name = self._qualified(table.name)
        sliced_df = _with_read_slice(conform_to_schema(df, table.schema))
        row_count = sliced_df.count()
        for _ in range(self.attempts):
            self._send(table, sliced_df, "overwrite")
            if self._numbers(f"SELECT COUNT(*) FROM {name}") == [row_count]:
                index_name = _quote_identifier(f"{table.name}_{SLICE_COLUMN}")
                self.execute(
                    f"CREATE INDEX {index_name} ON {name} ({_quote_identifier(SLICE_COLUMN)})"
                )
                return
            log.warning("%s received some rows twice and is written again", table.name)
        raise RuntimeError(f"{table.name} does not hold the rows that were sent to it")

    def append(self, table: Table, df: DataFrame, label: str | None = None) -> None:
        df = conform_to_schema(df, table.schema)
        if self.exists(table):
            self._send(
                table, _with_read_slice(df) if self._is_sliced(table) else df, "append"
            )
        elif table.primary_key:
            self._create(table)
            self._send(table, df, "append")
        else:
            self.replace(table, df)

    def append_missing(
        self, table: Table, df: DataFrame, label: str | None = None
    ) -> None:
        for attempt in range(1, self.attempts + 1):
            try:
                return super().append_missing(table, df, label)
            except Py4JJavaError:
                if attempt == self.attempts:
                    raise
                log.warning(
                    "Appending to %s failed; sending the rows that it still lacks",
                    table.name,
                )

    def relink(self, table: Table) -> None:
        existing_fk_cols = self._catalog(
            "getImportedKeys", (table.name,), "FKCOLUMN_NAME"
        )
        for column, parent in table.parents.items():
            if (column,) not in existing_fk_cols:
                self.execute(
                    f"ALTER TABLE {self._qualified(table.name)} ADD {self._foreign_key(column, parent)}"
                )

    def create_statement(self, table: Table) -> str:
        """Build the ``CREATE TABLE`` statement, including primary and foreign key constraints."""
        definitions = [
            self._column_definition(table, column) for column in table.schema
        ]
        definitions.append(
            f"PRIMARY KEY ({', '.join(map(_quote_identifier, table.key))})"
        )
        definitions += [
            self._foreign_key(column, parent)
            for column, parent in table.parents.items()
        ]
        return f"CREATE TABLE {self._qualified(table.name)} ({', '.join(definitions)})"

    def execute(self, sql: str) -> None:
        """Execute a SQL statement that returns no rows directly on the database."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _column_definition(self, table: Table, column: StructField) -> str:
        name = _quote_identifier(column.name)
        limit = table.max_lengths.get(column.name) if self.checks_values else None
        is_required = column.name in table.key or (
            self.checks_values and column.name in table.required
        )
        not_null = " NOT NULL" if is_required else ""
        if limit and self._is_derby:
            code_points_sql = f"{self._qualified(_REPLACE_ALL)}(CAST({name} AS VARCHAR({2 * limit})), '(?s).', 'x')"
            return f"{name} CLOB({2 * limit}){not_null} CHECK (LENGTH({code_points_sql}) <= {limit})"
        text_type = (
            f"VARCHAR({limit})" if limit else "CLOB" if self._is_derby else "TEXT"
        )
        return f"{name} {_SQL_TYPES.get(column.dataType.simpleString(), text_type)}{not_null}"

    def _foreign_key(self, column: str, parent: Table) -> str:
        return f"FOREIGN KEY ({_quote_identifier(column)}) REFERENCES {self._qualified(parent.name)}"

    def _create(self, table: Table) -> None:
        if (
            self._is_derby
            and self.checks_values
            and not self._catalog("getFunctions", (_REPLACE_ALL,))
        ):
            self.execute(
                f"CREATE FUNCTION {self._qualified(_REPLACE_ALL)}{_REPLACE_ALL_DEFINITION}"
            )
        self.execute(self.create_statement(table))

    def _drop(self, table: Table) -> None:
        if self.exists(table):
            referencing_fks = self._catalog(
                "getExportedKeys", (table.name,), "FKTABLE_NAME", "FK_NAME"
            )
            for child, constraint in referencing_fks:
                self.execute(
                    f"ALTER TABLE {self._qualified(child)} DROP CONSTRAINT {_quote_identifier(constraint)}"
                )
            self.execute(f"DROP TABLE {self._qualified(table.name)}")

    def _is_sliced(self, table: Table) -> bool:
        return SLICE_COLUMN in self._unsplit(table.name).columns

    def _unsplit(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, self._qualified(name), properties=self._options()
        )

    def _options(self) -> dict[str, str]:
        return {
            "fetchsize": str(self.batch_rows),
            "batchsize": str(self.batch_rows),
            # Derby stores strings as CLOBs, which it cannot compare, so disable predicate pushdown for it.
            "pushDownPredicate": str(not self._is_derby).lower(),
            **self.properties,
        }

    def _qualified(self, name: str) -> str:
        return ".".join(
            _quote_identifier(part) for part in (self.schema_name, name) if part
        )

    def _send(self, table: Table, df: DataFrame, mode: str) -> None:
        """Write one partition per connection, using a shuffle so upstream stages keep their parallelism."""
        flat_df = df.withColumns(
            {column.name: to_json(column.name) for column in _get_array_columns(table)}
        )
        flat_df.repartition(self.connections).write.jdbc(
            self.url, self._qualified(table.name), mode, self._options()
        )

    def _numbers(self, sql: str) -> list[int]:
        """Run an aggregate query on the database and return its single row as integers, with nulls as 0."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(sql)
            result_set.next()
            return [
                result_set.getLong(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    def _catalog(
        self, method_name: str, args: tuple, *columns: str
    ) -> set[tuple[str, ...]]:
        """Call a JDBC ``DatabaseMetaData`` method for this schema and return the given columns of each row."""
        rows = set()
        with self._connection() as connection:
            metadata_method = getattr(connection.getMetaData(), method_name)
            with closing(
                metadata_method(None, self.schema_name or connection.getSchema(), *args)
            ) as result_set:
                while result_set.next():
                    rows.add(tuple(map(result_set.getString, columns)))
        return rows

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        if "driver" in self.properties:
            # Unlike Java's driver lookup, Spark's DriverRegistry also finds classes added with ``--jars``.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = jvm.java.util.Properties()
        properties.putAll(
            {name: value for name, value in self.properties.items() if name != "driver"}
        )
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def _get_array_columns(table: Table) -> list[StructField]:
    return [column for column in table.schema if isinstance(column.dataType, ArrayType)]


def _with_read_slice(df: DataFrame) -> DataFrame:
    return df.withColumn(SLICE_COLUMN, pmod(F.hash(*df.columns), lit(_NUM_READ_SLICES)))


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
