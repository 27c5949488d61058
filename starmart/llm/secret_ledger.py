"""Incremental secret scanning across all historical versions of a corpus.

A blob is a text, addressed by its SHA-256. The ledger records the rule versions each blob has been scanned with and
where they matched, so no scan is repeated. It stores positions only, never secret values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType

from starmart.llm.arrays import struct_of
from starmart.llm.corpus import stored
from starmart.llm.secret_rules import DEFAULT_RULES, SecretRule
from starmart.llm.spans import group_overlapping_spans, replace_spans
from starmart.operators.joins import lookup_join
from starmart.schemas.table import BIGINT, BINARY, INT, STRING, Table, record
from starmart.scratch import release
from starmart.sources.parquet_store import ParquetStore

LEDGER = Table(
    "secret_ledger",
    record(
        blob=BINARY,
        rule_versions=ArrayType(BIGINT),
        findings=ArrayType(
            record(start=INT, end=INT, kind=STRING, rule_version=BIGINT)
        ),
    ),
)

MAX_BROADCAST_BLOBS = 100_000


@dataclass(frozen=True)
class SecretLedger:
    """Reads and appends to the scan ledger in ``store`` using the current ``rules``.

    ``documents`` is any DataFrame with a ``text`` column, such as one row per path and revision. Each input row yields
    one output row, so duplicates are preserved and empty input gives empty output. A null text is treated as the
    empty blob, and long texts are not truncated. Existing ``blob`` or ``findings`` columns are overwritten.
    """

    store: ParquetStore
    rules: Sequence[SecretRule] = DEFAULT_RULES

    def scan(self, documents: DataFrame) -> DataFrame:
        """Run and record any pending scans for ``documents``, then return the rows with their findings."""
        self.record(documents)
        return self.with_findings(documents)

    def record(self, documents: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count.

        Results are appended in one atomic write, so a failed call is safe to retry.
        """
        texts = documents.select(_content_hash().alias("blob"), "text")
        seen = (
            self.store.read_or_empty(LEDGER)
            .groupBy("blob")
            .agg(_collect_flattened("rule_versions").alias("seen"))
        )
        missing_versions = array_except(
            self._versions(), coalesce("seen", array())
        ).alias("rule_versions")
        blobs = texts.select("blob").distinct().join(seen, "blob", "left")
        pending = stored(
            blobs.select("blob", missing_versions).where(size("rule_versions") > 0)
        )
        n_blobs, n_pairs = pending.agg(count("*"), F.sum(size("rule_versions"))).first()
        if n_blobs:
            # Filter small increments before shuffling any text. Either way, each task shuffles a blob only once.
            if n_blobs <= MAX_BROADCAST_BLOBS:
                texts = texts.join(
                    broadcast(pending.select("blob")), "blob", "left_semi"
                )
            to_scan = texts.dropDuplicates(["blob"]).join(pending, "blob")
            self.store.append(
                LEDGER, to_scan.withColumn("findings", self._pending_findings())
            )
        release(pending)
        return n_pairs or 0

    def with_findings(self, documents: DataFrame) -> DataFrame:
        """Add each row's ``blob`` and its recorded ``findings``, sorted by ``start``, ``end`` and ``kind``."""
        active = F.filter(
            "findings",
            lambda finding: array_contains(self._versions(), finding["rule_version"]),
        )
        findings = (
            self.store.read_or_empty(LEDGER)
            .select(
                "blob",
                transform(
                    active, lambda finding: finding.dropFields("rule_version")
                ).alias("findings"),
            )
            .where(size("findings") > 0)
            .groupBy("blob")
            .agg(sort_array(_collect_flattened("findings")).alias("findings"))
        )
        joined = lookup_join(
            documents.drop("findings").withColumn("blob", _content_hash()),
            findings,
            "blob",
            "left",
        )
        return joined.withColumn("findings", coalesce("findings", array()))

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules]).cast("array<long>")

    def _pending_findings(self) -> Column:
        findings_by_rule = (
            when(
                array_contains("rule_versions", rule.version),
                rule.findings(col("text")),
            )
            for rule in dict.fromkeys(self.rules)
        )
        return flatten(array_compact(array(*findings_by_rule)))


def redact(text: Column, findings: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping findings with a single placeholder. A null text stays null."""

    def to_replacement(group: Column) -> Column:
        return struct_of(
            start=group[0]["start"], end=array_max(group["end"]), value=lit(placeholder)
        )

    return replace_spans(
        text, transform(group_overlapping_spans(findings), to_replacement)
    )


def _content_hash() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _collect_flattened(array_col: str) -> Column:
    """Collect and flatten an array column. Groups are small, as a blob has one row per rule change it was scanned for."""
    return flatten(collect_list(array_col))
