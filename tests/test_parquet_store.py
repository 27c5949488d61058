from __future__ import annotations

import random
from dataclasses import replace
from pathlib import Path

import pytest

from starmart.schemas.table import INT, STRING, Partitioning, Table, record
from starmart.sources import parquet_store
from tests.comparison import assert_rows
from tests.failures import Killed, make_failing_store

SCORES = Table("scores", record(name=STRING, score=INT), key=("name",))


@pytest.fixture
def scores(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCORES.schema)


def test_missing_table_raises_unless_using_read_or_empty(store):
    with pytest.raises(FileNotFoundError):
        store.read(SCORES)
    assert store.read_or_empty(SCORES).count() == 0


def test_append_duplicates_rows_and_replace_does_not(store, scores):
    for write, expected_count in [
        (store.replace, 1),
        (store.append, 2),
        (store.append_missing, 2),
        (store.replace, 1),
    ]:
        write(SCORES, scores(("a", 1)))
        assert store.read(SCORES).count() == expected_count


def test_upserts_and_appends_apply_in_order(store, scores):
    store.replace(SCORES, scores(("a", 1), ("a", 2), ("b", 1), (None, 1)))
    snapshot_df = store.read(SCORES)
    store.upsert(
        SCORES, scores(("a", 3), (None, 3), ("c", 3)), removed=scores(("b", 0))
    )
    store.append(SCORES, scores(("b", 4)))
    store.upsert(SCORES, scores(("a", 5)), removed=scores(("a", 0), ("c", 0)))

    assert_rows(store.read(SCORES), [("a", 5), ("b", 4), (None, 3)])
    assert snapshot_df.count() == 4


def test_labelled_write_is_idempotent_after_compaction(store, scores):
    store = replace(store, max_upserts=1)
    for label, score in [("first", 1), ("second", 2), ("first", 1)]:
        store.upsert(SCORES, scores(("a", score)), label=label)
    assert_rows(store.read(SCORES), [("a", 2)])
    assert len(store.superseded_folders(SCORES)) == 2


def test_replace_resets_write_labels(store, scores):
    for _ in range(2):
        store.replace(SCORES, scores(("a", 1)))
        store.append(SCORES, scores(("b", 2)), label="replace")
        assert store.read(SCORES).count() == 2


def test_partial_write_is_not_visible_to_readers(store, scores):
    store.replace(SCORES, scores(("a", 1)))
    with pytest.raises(Killed):
        make_failing_store(store, SCORES.name).replace(
            SCORES, scores(("b", 2)), "second"
        )
    assert_rows(store.read(SCORES), [("a", 1)])

    store.replace(SCORES, scores(("b", 2)), "second")
    assert_rows(store.read(SCORES), [("b", 2)])


def test_rejects_path_traversal_in_label(store, scores):
    with pytest.raises(ValueError, match="label"):
        store.append(SCORES, scores(), "../elsewhere")


def test_partitioned_table_matches_dict_reference_model(store, scores):
    table, rng, expected = (
        replace(SCORES, partitioning=Partitioning.by_hash("name", 4)),
        random.Random(1),
        {},
    )
    store = replace(store, max_upserts=1)
    for step in range(14):
        upsert_keys, delete_keys = (
            rng.sample([None, *"abcde"], rng.randrange(4)) for _ in range(2)
        )
        updates = scores(*((name, step) for name in upsert_keys))
        if step == 9:
            store.replace(table, updates)
            expected.clear()
        store.upsert(table, updates, scores(*((name, 0) for name in delete_keys)))
        expected = {
            name: expected[name] for name in expected.keys() - delete_keys
        } | dict.fromkeys(upsert_keys, step)
        assert_rows(store.read(table), expected.items())
    store.remove(table, store.read(table))
    for _ in range(2):
        store.compact(table)
        assert_rows(store.read(table), [])


def test_purge_preserves_files_from_other_runs(store, scores, monkeypatch):
    store.replace(SCORES, scores(("earlier run", 1)))
    monkeypatch.setattr(parquet_store, "_written_in_this_run", set())
    for name in ("superseded", "current"):
        store.replace(SCORES, scores((name, 1)))
    current_run_dir, previous_run_dir = store.superseded_folders(SCORES)
    assert store.purge(SCORES) == [previous_run_dir]
    assert any(Path(previous_run_dir).glob("*.parquet")) and not any(
        Path(current_run_dir).glob("*.parquet")
    )
    assert_rows(store.read(SCORES), [("current", 1)])
