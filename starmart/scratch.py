"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_dirs: ContextVar[list[str] | None] = ContextVar("made_in_block", default=None)
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the scratch root. It is deleted when the application exits."""
    scratch_dir = f"{get_scratch_root(spark)}/starmart-{purpose}-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if (created_dirs := _scoped_dirs.get()) is not None:
        created_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def temporary_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch directories that this thread created inside the block.

    Yields a function that excludes a DataFrame materialized in the block from this cleanup and returns it.
    """
    outer_dirs, created_dirs = _scoped_dirs.get(), []

    def retain(df: DataFrame) -> DataFrame:
        created_dirs.remove(_materialized_dirs[df])
        if outer_dirs is not None:
            outer_dirs.append(_materialized_dirs[df])
        return df

    token = _scoped_dirs.set(created_dirs)
    try:
        yield retain
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in created_dirs:
            _delete_dir(spark, scratch_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and return a DataFrame that reads it back.

    This truncates the lineage like ``checkpoint()``, but downstream plans get accurate size statistics
    and column pruning.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    df.write.parquet(f"{scratch_dir}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _materialized_dirs[materialized_df] = scratch_dir
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the named aggregates over the materialized copy."""
    materialized_df = materialize(df)
    return materialized_df, dict(
        zip(metrics, materialized_df.agg(*metrics.values()).first())
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _materialized_dirs.pop(df, None):
            _delete_dir(df.sparkSession, scratch_dir)


def _delete_dir(spark: SparkSession, directory: str) -> None:
    file_system, path = resolve_hadoop_path(spark, directory)
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)
