"""Streaming query that maintains the daily check-in fact table as visit lists arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.jobs.merge import merge_visits
from starmart.sources.parquet_store import ParquetStore
from starmart.streaming.batches import start_foreach_batch


def follow_visits(
    checkins: DataFrame, store: ParquetStore, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of raw check-ins into ``fact_checkin`` and ``dim_date``. ``dim_business`` must already exist."""
    return start_foreach_batch(
        "visits",
        checkins,
        lambda batch_df, label: merge_visits(batch_df, store, label),
        store,
        interval,
    )
