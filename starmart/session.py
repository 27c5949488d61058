"""SparkSession setup for the CLI, tuning for long-running jobs, and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

BLOCK_SIZE_SETTING = "spark.broadcast.blockSize"
_SMALL_BLOCK_SIZE = "128k"


def build_session(
    app_name: str = "starmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def small_broadcast_blocks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the broadcast block size, unless the application has set it explicitly.

    Spark allocates a full block, 4 MB by default, for the few kilobytes of metadata of each stage and file scan.
    In jobs with many short stages, these accumulate faster than they are garbage collected and the JVM heap grows.
    This is a SparkContext setting, so it cannot be changed through ``spark.conf``.
    """
    conf = spark._jsc.sc().conf()
    if conf.contains(BLOCK_SIZE_SETTING):
        yield
        return
    conf.set(BLOCK_SIZE_SETTING, _SMALL_BLOCK_SIZE)
    try:
        yield
    finally:
        conf.remove(BLOCK_SIZE_SETTING)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], at_once: int | None = None
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
