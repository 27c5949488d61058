"""Ingest delivered files, staging valid records and quarantining invalid ones unchanged.

With a ``label``, a delivery is appended idempotently; without one, it overwrites the table.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when
from pyspark.sql.types import StructType

from starmart.plans.staging import dated_users, staged_reviews, stage_tips, visit_times
from starmart.schemas import raw, staging
from starmart.schemas.table import Table
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.csv_files import REJECTED_RECORD, CsvDialect, read_csv_delivery
from starmart.sources.json_lines import (
    ACCEPTED,
    BLANK,
    MALFORMED,
    classify_line,
    parse_lines,
    read_lines,
)
from starmart.sources.store import TableStore

UNKNOWN_SOURCE = "unknown_source"


class JsonSource(NamedTuple):
    """Configuration of a JSON Lines source: schema, required id field, staging table and staging transform."""

    schema: StructType
    id_field: str
    table: Table
    to_rows: Callable[[DataFrame], DataFrame]


JSON_SOURCES = {
    "business": JsonSource(
        raw.BUSINESS, "business_id", staging.DELIVERED_BUSINESS, lambda records: records
    ),
    "user": JsonSource(raw.USER, "user_id", staging.DELIVERED_USER, dated_users),
    "review": JsonSource(
        raw.REVIEW, "review_id", staging.DELIVERED_REVIEW, staged_reviews
    ),
    "checkin": JsonSource(
        raw.CHECKIN, "business_id", staging.DELIVERED_VISIT, visit_times
    ),
}


def accepted_records(lines: DataFrame, source: str) -> DataFrame:
    """Parse one source's lines and return the raw records that pass validation."""
    return (
        _parse_source_lines(lines, source)
        .where(col("outcome") == ACCEPTED)
        .select("record.*")
    )


def rejected_lines(lines: DataFrame, source: str) -> DataFrame:
    """Return the ``outcome`` and ``line`` of each non-blank line that fails validation."""
    return (
        _parse_source_lines(lines, source)
        .where(~col("outcome").isin(ACCEPTED, BLANK))
        .select("outcome", "line")
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the ``outcome`` and ``line`` of each malformed CSV record."""
    return records.select(
        lit(MALFORMED).alias("outcome"), col(REJECTED_RECORD).alias("line")
    ).dropna()


def ingest_json(
    path: str, source: str, store: TableStore, label: str | None = None
) -> Table:
    """Ingest the JSON Lines files of one source and return the staging table. Blank lines are skipped."""
    config = JSON_SOURCES[source]
    parsed = materialize(
        _nullify_accepted_lines(
            _parse_source_lines(read_lines(store.spark, path), source)
        )
    )
    accepted = parsed.where(col("outcome") == ACCEPTED).select("record.*")
    rejected = parsed.where(~col("outcome").isin(ACCEPTED, BLANK))
    _write(store, config.table, config.to_rows(accepted), rejected, label)
    return config.table


def ingest_tips(
    path: str,
    store: TableStore,
    dialect: CsvDialect = CsvDialect(),
    label: str | None = None,
) -> Table:
    """Ingest tip CSV files and return the staging table. A valid record has exactly five fields."""
    records = materialize(read_csv_delivery(store.spark.read, path, raw.TIP, dialect))
    accepted = stage_tips(records.where(isnull(REJECTED_RECORD)))
    _write(store, staging.DELIVERED_TIP, accepted, rejected_records(records), label)
    return staging.DELIVERED_TIP


def audit_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Quarantine the invalid lines of a multi-source delivery and count all lines by source and outcome."""
    outcome_exprs = (
        when(
            col("source") == name,
            classify_line(col("line"), config.schema, config.id_field),
        )
        for name, config in JSON_SOURCES.items()
    )
    classified = lines.withColumn(
        "outcome", coalesce(*outcome_exprs, lit(UNKNOWN_SOURCE))
    )
    outcomes = materialize(_nullify_accepted_lines(classified))
    store.replace(staging.REJECTED_LINES, outcomes.where(col("outcome") != ACCEPTED))
    return outcomes.groupBy("source", "outcome").agg(count("*").alias("line_count"))


def _parse_source_lines(lines: DataFrame, source: str) -> DataFrame:
    return parse_lines(
        lines, JSON_SOURCES[source].schema, JSON_SOURCES[source].id_field
    )


def _nullify_accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("line", when(col("outcome") != ACCEPTED, col("line")))


def _write(
    store: TableStore,
    table: Table,
    accepted: DataFrame,
    rejected: DataFrame,
    label: str | None,
) -> None:
    write = store.replace if label is None else store.append
    run_concurrently(
        store.spark,
        lambda: write(table, accepted, label),
        lambda: write(staging.get_quarantine_table(table), rejected, label),
    )
