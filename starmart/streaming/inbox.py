"""Streaming sources for the landing directory that receives the site's files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from starmart.jobs.ingest import (
    JSON_SOURCES,
    accepted_records,
    rejected_lines,
    rejected_records,
)
from starmart.schemas import raw
from starmart.schemas.staging import DELIVERED_TIP, get_quarantine_table
from starmart.sources.csv_files import REJECTED_RECORD, read_csv_delivery
from starmart.sources.parquet_store import ParquetStore
from starmart.streaming.batches import (
    FILES_PER_BATCH,
    read_file_stream,
    start_foreach_batch,
)


@dataclass(frozen=True)
class Inbox:
    """Streams of valid raw records, one per subdirectory. ``follow_rejects`` quarantines invalid records."""

    spark: SparkSession
    folder: str

    @property
    def checkins(self) -> DataFrame:
        """Valid check-ins from the JSON Lines files in ``checkin``."""
        return accepted_records(self._lines("checkin"), "checkin")

    @property
    def reviews(self) -> DataFrame:
        """Valid reviews from the JSON Lines files in ``review``."""
        return accepted_records(self._lines("review"), "review")

    @property
    def tips(self) -> DataFrame:
        """Valid tips from the CSV files in ``tip``."""
        return self._tip_records().where(isnull(REJECTED_RECORD)).drop(REJECTED_RECORD)

    @property
    def review_updates(self) -> DataFrame:
        """Review updates from the Parquet files in ``review_updates``."""
        return read_file_stream(
            self.spark, f"{self.folder}/review_updates", raw.REVIEW_UPDATE
        )

    def follow_rejects(
        self, source: str, store: ParquetStore, interval: str | None = None
    ) -> StreamingQuery:
        """Append rejected ``checkin``, ``review`` or ``tip`` records to the source's quarantine table exactly once."""
        if source == "tip":
            table = get_quarantine_table(DELIVERED_TIP)
            rejected_df = rejected_records(self._tip_records())
        else:
            table = get_quarantine_table(JSON_SOURCES[source].table)
            rejected_df = rejected_lines(self._lines(source), source)
        return start_foreach_batch(
            f"{source}_rejects",
            rejected_df,
            partial(store.append, table),
            store,
            interval,
        )

    def _lines(self, source: str) -> DataFrame:
        return read_file_stream(
            self.spark, f"{self.folder}/{source}", raw.TEXT_LINE, "text"
        )

    def _tip_records(self) -> DataFrame:
        reader = self.spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
        return read_csv_delivery(reader, f"{self.folder}/tip", raw.TIP)
