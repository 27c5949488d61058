from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from starmart.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    release,
    create_scratch_dir,
    get_scratch_root,
    temporary_scratch,
)


def _mock_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_root_uses_configured_checkpoint_dir_on_cluster():
    assert (
        get_scratch_root(
            _mock_cluster_session({CHECKPOINT_DIR_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_scratch_root_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_scratch_root(_mock_cluster_session({}))


def test_materialized_dataframe_reads_from_scratch_root(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_scratch_deletes_only_dirs_created_in_context(spark):
    outer_dir = Path(create_scratch_dir(spark, "test").removeprefix("file:"))
    with temporary_scratch(spark):
        inner_dir = Path(create_scratch_dir(spark, "test").removeprefix("file:"))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_release_deletes_only_materialized_files(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "input"))
    source_df = spark.read.parquet(str(tmp_path / "input"))
    materialized_df = materialize(source_df)
    materialized_files = [
        Path(path.removeprefix("file:")) for path in materialized_df.inputFiles()
    ]
    release(source_df, materialized_df)
    assert source_df.count() == 5 and not any(
        path.exists() for path in materialized_files
    )


def test_retained_dataframe_is_deleted_only_when_outer_context_exits(spark):
    with temporary_scratch(spark):
        with temporary_scratch(spark) as retain:
            retained_df = retain(materialize(materialize(spark.range(5))))
        assert retained_df.count() == 5
    assert not any(
        Path(path.removeprefix("file:")).exists() for path in retained_df.inputFiles()
    )
