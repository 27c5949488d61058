"""Helpers for reading file streams and applying micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.operators.joins import semi_join
from starmart.schemas.table import Table
from starmart.scratch import materialize, temporary_scratch
from starmart.sources.parquet_store import ParquetStore

FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    **options: str | bool,
) -> DataFrame:
    """Stream the files that arrive in ``source_dir``. ``options`` are passed to Spark's reader for the format."""
    return spark.readStream.load(
        source_dir, file_format, schema, maxFilesPerTrigger=files_per_batch, **options
    )


def start_foreach_batch(
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, str], object],
    store: ParquetStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``apply_batch`` with each micro-batch and its label, resuming from the checkpoint for ``name``.

    With a trigger ``interval`` such as "5 minutes" the query keeps running; otherwise it processes the available data
    and stops. The checkpoint is stored alongside the tables, because their write labels are meaningless without it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(store.spark):
            apply_batch(batch_df, f"{name}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def add_to_totals(
    table: Table, deltas: DataFrame, store: ParquetStore, label: str
) -> None:
    """Add ``deltas`` to a partitioned table whose non-key columns are running totals per key."""
    deltas = materialize(deltas)
    existing_totals = semi_join(store.read_touched(table, deltas), deltas, *table.key)
    sum_exprs = [
        F.sum(name).alias(name) for name in table.columns if name not in table.key
    ]
    store.upsert(
        table,
        existing_totals.unionByName(deltas).groupBy(*table.key).agg(*sum_exprs),
        label=label,
    )
