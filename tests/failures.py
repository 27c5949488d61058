"""A Parquet store with fault injection for simulating a crash during a write."""

from __future__ import annotations

from dataclasses import dataclass

from starmart.sources.parquet_store import ParquetStore


class Killed(Exception):
    """Raised to simulate an application crash."""


@dataclass(frozen=True)
class FailingStore(ParquetStore):
    """Leaves data files but no success marker in the first directory whose path contains every ``dies_at`` substring."""

    dies_at: tuple[str, ...] = ()

    def mark_complete(self, path: str) -> None:
        if all(substring in path for substring in self.dies_at):
            raise Killed(path)
        super().mark_complete(path)


def make_failing_store(
    store: ParquetStore, table_name: str, label: str = ""
) -> FailingStore:
    return FailingStore(**vars(store), dies_at=(f"/{table_name}/", label))
