"""Tables stored as Parquet directories on any file system that Spark supports.

Each write goes to a new directory, ``<root>/<table>/write=<number>.<mode>.<label>``, and is committed by a
``_SUCCESS`` marker. A table consists of its latest committed full write plus all later committed writes. Readers
therefore never see a partial write, and a job can read a table while modifying it. Each table supports only one
writer at a time.

Compacting a partitioned table merges its uncompacted writes into ``part=<number>`` subdirectories, rewriting only
the affected partitions. The current version of a partition is the one in the latest write that contains it.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, struct
from pyspark.sql.types import StructType

from starmart.operators.reshape import conform_to_schema, create_empty_df, union_all
from starmart.schemas.table import BOOLEAN, STRING, Table, record
from starmart.scratch import resolve_hadoop_path, create_scratch_dir
from starmart.sources.store import StagedReplacement, TableStore

_REPLACE = "replace"
_COMPACT = "compact"
_PARTS = "parts"
_APPEND = "append"
_UPSERT = "upsert"
_LABEL_PATTERN = r"[A-Za-z0-9_-]+"
_WRITE_DIR_PATTERN = re.compile(rf"write=([0-9]+)\.([a-z]+)(?:\.{_LABEL_PATTERN})?")
_PARTITION_COLUMN = "part"

_written_in_this_run: set[str] = set()


class _Write(NamedTuple):
    folder: str
    number: int
    mode: str


@dataclass(frozen=True)
class ParquetStore(TableStore):
    """A table store backed by Parquet files under ``root``.

    Labelled writes are idempotent: a write is skipped if its label was committed since the table was last replaced.
    A table is compacted once it exceeds ``max_upserts`` uncompacted upserts or ``max_appends`` uncompacted appends.
    """

    spark: SparkSession
    root: str
    max_upserts: int = 32
    max_appends: int = 512
    max_loose_bytes: int = 256 << 20

    @classmethod
    def temporary(cls, spark: SparkSession) -> ParquetStore:
        """Create an empty store on shared storage for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "store"))

    def exists(self, table: Table) -> bool:
        return any(self._newest_first(table))

    def generation(self, table: Table) -> int:
        """Return a version number that changes whenever the table is replaced."""
        return next((write.number for write in self._newest_first(table, _REPLACE)), 0)

    def has_label(self, table: Table, label: str | None) -> bool:
        if label is None:
            return False
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label consists of letters, digits, '_' and '-', unlike {label!r}"
            )
        labelled_write = next(self._newest_first(table, label=label), None)
        return labelled_write is not None and labelled_write.number >= self.generation(
            table
        )

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table. Later writes don't affect the returned DataFrame."""
        uncompacted, partition_dirs = self._current(table)
        if not uncompacted and not partition_dirs and not self.exists(table):
            raise FileNotFoundError(f"No complete table {table.name} under {self.root}")
        return self._rows(table, uncompacted, partition_dirs.values())

    def read_touched(self, table: Table, changes: DataFrame) -> DataFrame:
        """Read the partitions of a partitioned table affected by ``changes``, or the whole table if it is small.

        The table need not exist. It is compacted first if its uncompacted writes are larger than both
        ``max_loose_bytes`` and the affected partitions, so a batch never scans much more data than it needs.
        """
        uncompacted, partition_dirs = self._current(table)
        uncompacted_bytes = self._size(write.folder for write in uncompacted)
        if not partition_dirs and uncompacted_bytes <= self.max_loose_bytes:
            return self._rows(table, uncompacted, [])
        partition_ids = _collect_partition_ids(table, changes)
        if uncompacted_bytes > self.max_loose_bytes and uncompacted_bytes > self._size(
            _select_partition_dirs(partition_dirs, partition_ids)
        ):
            self.compact(table)
            uncompacted, partition_dirs = self._current(table)
        return self._rows(
            table, uncompacted, _select_partition_dirs(partition_dirs, partition_ids)
        ).where(table.partitioning.part.isin(partition_ids))

    def replace(self, table: Table, rows: DataFrame, label: str | None = None) -> None:
        self._write(table, conform_to_schema(rows, table.schema), _REPLACE, label)

    def prepare(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> StagedReplacement:
        """Stage the rows in their final directory, so that committing only writes the ``_SUCCESS`` marker."""
        write_dir = self._new_folder(table, _REPLACE, label)
        self.save_files(table, conform_to_schema(rows, table.schema), write_dir)
        return StagedReplacement(
            self.spark.read.schema(table.schema).parquet(write_dir),
            lambda: self.mark_complete(write_dir),
        )

    def append(self, table: Table, rows: DataFrame, label: str | None = None) -> None:
        self._write(table, conform_to_schema(rows, table.schema), _APPEND, label)
        self._compact_beyond(table, _APPEND, self.max_appends)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        removed: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Delete the stored rows whose key is in ``rows`` or ``removed``, then insert ``rows``.

        Only the changes are written; they are merged on read until the table is compacted. For a partitioned table,
        ``removed`` must also include the partitioning column.
        """
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert by")
        changes = conform_to_schema(rows, table.schema)
        if removed is not None:
            tombstone_columns = (
                {*table.key, table.partitioning.column}
                if table.partitioning
                else table.key
            )
            tombstones = removed.select(*tombstone_columns, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(table, changes, _UPSERT, label)
        self._compact_beyond(table, _UPSERT, self.max_upserts)

    def remove(self, table: Table, removed: DataFrame) -> None:
        """Delete the stored rows whose key is in ``removed``."""
        self.upsert(table, create_empty_df(self.spark, table.schema), removed)

    def compact(self, table: Table) -> None:
        """Merge uncompacted writes into the affected partitions, or into one directory if unpartitioned."""
        if table.partitioning is None:
            return self.rewrite(table, self.read(table))
        uncompacted, partition_dirs = self._current(table)
        partition_ids = _collect_partition_ids(table, self._files(table, uncompacted))
        rows = self._rows(
            table, uncompacted, _select_partition_dirs(partition_dirs, partition_ids)
        ).withColumn(_PARTITION_COLUMN, table.partitioning.part)
        # A tombstone ensures that an emptied partition still gets a directory, which supersedes its previous version.
        tombstones = self.spark.range(1).select(
            explode(lit(partition_ids)).alias(_PARTITION_COLUMN),
            lit(True).alias("_removed"),
        )
        self._write(
            table,
            union_all([rows, tombstones], fill_missing=True).hint(
                "rebalance", _PARTITION_COLUMN
            ),
            _PARTS,
            None,
        )

    def rewrite(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table like ``replace``, but preserve its generation and labels."""
        self._write(table, conform_to_schema(rows, table.schema), _COMPACT, None)

    def superseded_folders(self, table: Table) -> list[str]:
        """List directories whose data files can be expired. Their ``_SUCCESS`` markers record labels and must stay."""
        uncompacted, partition_dirs = self._current(table)
        all_dirs = []
        for write in self._newest_first(table, unfinished_too=True):
            all_dirs += (
                self._parts_of(write).values()
                if write.mode == _PARTS
                else [write.folder]
            )
        active_dirs = {
            *partition_dirs.values(),
            *(write.folder for write in uncompacted),
        }
        return [directory for directory in all_dirs if directory not in active_dirs]

    def purge(self, table: Table) -> list[str]:
        """Delete superseded data files written by this run, and return superseded directories that still hold data.

        Those directories belong to other runs, whose files the library never deletes.
        """
        remaining_dirs = []
        for directory in self.superseded_folders(table):
            file_system, pattern = resolve_hadoop_path(
                self.spark, f"{directory}/part-*"
            )
            files = file_system.globStatus(pattern)
            if (
                re.sub(f"/{_PARTITION_COLUMN}=[0-9]+$", "", directory)
                in _written_in_this_run
            ):
                for status in files:
                    file_system.delete(status.getPath(), False)
            elif len(files):
                remaining_dirs.append(directory)
        return remaining_dirs

    def save_files(self, table: Table, rows: DataFrame, write_dir: str) -> None:
        """Write data files to a new directory. Override this to set compression or file sizes."""
        partition_columns = (
            [_PARTITION_COLUMN]
            if table.partitioning and _PARTITION_COLUMN in rows.columns
            else []
        )
        writer = (
            rows.sortWithinPartitions(*partition_columns, *table.sort_by)
            if table.sort_by
            else rows
        ).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).partitionBy(partition_columns).parquet(write_dir)

    def mark_complete(self, write_dir: str) -> None:
        """Commit a write by creating its ``_SUCCESS`` marker."""
        file_system, marker = resolve_hadoop_path(self.spark, f"{write_dir}/_SUCCESS")
        file_system.create(marker).close()

    def _rows(
        self, table: Table, uncompacted: list[_Write], partition_dirs: Collection[str]
    ) -> DataFrame:
        """Read the given partitions and merge in the uncompacted writes."""
        upserts = [write for write in uncompacted if write.mode == _UPSERT]
        if uncompacted and not upserts and not partition_dirs:
            return self.spark.read.schema(table.schema).parquet(
                *(write.folder for write in uncompacted)
            )
        rows = self._files(table, uncompacted)
        if partition_dirs:
            rows = rows.unionByName(
                self.spark.read.schema(rows.schema).parquet(*partition_dirs)
            )
        if upserts:
            # A struct key is null-safe, and a downstream join on the key columns gets a shuffle that AQE can split.
            join_key = struct(*table.key).alias("_key")
            last_upserts = (
                self._files(table, upserts)
                .groupBy(join_key)
                .agg(F.max("write").alias("_last_upsert"))
            )
            is_current = isnull("_last_upsert") | (col("write") >= col("_last_upsert"))
            rows = (
                rows.select("*", join_key)
                .join(last_upserts, "_key", "left")
                .where(is_current)
            )
        return rows.where(isnull("_removed")).select(*table.columns)

    def _files(self, table: Table, writes: list[_Write]) -> DataFrame:
        """Read all rows and tombstones from uncompacted writes, with a ``write`` column identifying their source."""
        schema = StructType([*table.schema, *record(_removed=BOOLEAN, write=STRING)])
        if not writes:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.option("basePath", f"{self.root}/{table.name}").schema(
            schema
        )
        return reader.parquet(*(write.folder for write in writes))

    def _write(
        self, table: Table, rows: DataFrame, mode: str, label: str | None
    ) -> None:
        if not self.has_label(table, label):
            write_dir = self._new_folder(table, mode, label)
            self.save_files(table, rows, write_dir)
            self.mark_complete(write_dir)

    def _new_folder(self, table: Table, mode: str, label: str | None) -> str:
        sequence_number = (
            next(
                (
                    write.number
                    for write in self._newest_first(table, unfinished_too=True)
                ),
                0,
            )
            + 1
        )
        write_dir = f"{self.root}/{table.name}/write={sequence_number:010d}.{mode}" + (
            "" if label is None else f".{label}"
        )
        _written_in_this_run.add(write_dir)
        return write_dir

    def _compact_beyond(self, table: Table, mode: str, max_writes: int) -> None:
        if sum(write.mode == mode for write in self._loose_writes(table)) > max_writes:
            self.compact(table)

    def _current(self, table: Table) -> tuple[list[_Write], dict[int, str]]:
        """Return the uncompacted writes and the current directory of each partition."""
        uncompacted = list(self._loose_writes(table))
        partition_dirs = {}
        if table.partitioning and not (
            uncompacted and uncompacted[-1].mode in (_REPLACE, _COMPACT)
        ):
            last_rewrite = next(
                (write.number for write in self._newest_first(table, _COMPACT)), 0
            )
            last_full_write = max(self.generation(table), last_rewrite)
            for write in takewhile(
                lambda write: write.number > last_full_write,
                self._newest_first(table, _PARTS),
            ):
                partition_dirs = self._parts_of(write) | partition_dirs
        return uncompacted, partition_dirs

    def _loose_writes(self, table: Table) -> Iterator[_Write]:
        for write in takewhile(
            lambda write: write.mode != _PARTS, self._newest_first(table)
        ):
            yield write
            if write.mode in (_REPLACE, _COMPACT):
                return

    def _parts_of(self, write: _Write) -> dict[int, str]:
        file_system, pattern = resolve_hadoop_path(
            self.spark, f"{write.folder}/{_PARTITION_COLUMN}=*"
        )
        dir_names = [
            status.getPath().getName() for status in file_system.globStatus(pattern)
        ]
        return {
            int(name.partition("=")[2]): f"{write.folder}/{name}" for name in dir_names
        }

    def _size(self, directories: Iterable[str]) -> int:
        paths = (
            resolve_hadoop_path(self.spark, directory) for directory in directories
        )
        return sum(
            file_system.getContentSummary(path).getLength()
            for file_system, path in paths
        )

    def _newest_first(
        self,
        table: Table,
        mode: str = "",
        label: str | None = None,
        unfinished_too: bool = False,
    ) -> Iterator[_Write]:
        """Yield the table's writes, newest first, from one sorted listing. ``_SUCCESS`` markers are checked lazily."""
        write_glob = f"write={'?' * 10}.{mode}*" + (
            "" if label is None else f".{label}"
        )
        file_system, pattern = resolve_hadoop_path(
            self.spark, f"{self.root}/{table.name}/{write_glob}"
        )
        for status in reversed(file_system.globStatus(pattern) or []):
            path = status.getPath()
            dir_match = _WRITE_DIR_PATTERN.fullmatch(path.getName())
            if dir_match and (
                unfinished_too or file_system.exists(path.suffix("/_SUCCESS"))
            ):
                yield _Write(
                    f"{self.root}/{table.name}/{dir_match[0]}",
                    int(dir_match[1]),
                    dir_match[2],
                )


def _collect_partition_ids(table: Table, rows: DataFrame) -> list[int]:
    return [row[0] for row in rows.select(table.partitioning.part).distinct().collect()]


def _select_partition_dirs(
    partition_dirs: dict[int, str], partition_ids: list[int]
) -> list[str]:
    return [
        partition_dirs[partition_id]
        for partition_id in partition_ids
        if partition_id in partition_dirs
    ]
