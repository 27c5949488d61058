"""Helpers for reading a corpus, deduplicating it by id and materializing intermediate results."""

from __future__ import annotations

import math
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, octet_length, pmod, struct

from starmart.operators.joins import semi_join, anti_join
from starmart.scratch import resolve_hadoop_path, materialize
from starmart.session import small_broadcast_blocks

_SMALL_TABLE_BYTES = 64 << 20

# By default Spark keeps shuffle files until garbage collection, so disk usage would accumulate across a job's steps.
# It also sends Arrow batches of 64 MB to Python, and both the JVM and the worker hold several copies of each.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it has only a few small files (one task each)."""
    documents = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    fs, path = resolve_hadoop_path(spark, f"{data_dir}/documents.parquet")
    if (
        len(documents.inputFiles()) < parallelism
        and fs.getContentSummary(path).getLength() < _SMALL_TABLE_BYTES
    ):
        return documents.repartition(parallelism)
    return documents


def deduplicate_by_id(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``extra_cols``, with exactly one row per id.

    Rows with a null id are dropped because results cannot reference them. For duplicate ids, the greatest row by
    text, then by ``extra_cols``, is kept. If there are no duplicates, only the ids are shuffled.
    """
    valid_docs = documents.select(
        col("doc_id").cast("long"), "text", *extra_cols
    ).where(isnotnull("doc_id"))
    duplicate_ids = valid_docs.groupBy("doc_id").count().where(col("count") > 1)
    if duplicate_ids.count() == 0:
        return valid_docs
    max_row = F.max(struct("text", *extra_cols)).alias("row")
    deduped = (
        semi_join(valid_docs, duplicate_ids, "doc_id")
        .groupBy("doc_id")
        .agg(max_row)
        .select("doc_id", "row.*")
    )
    return anti_join(valid_docs, duplicate_ids, "doc_id").unionByName(deduped)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage using small Arrow batches, and clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    with small_broadcast_blocks(df.sparkSession), ExitStack() as stack:
        for name, value in _STEP_SETTINGS.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return materialize(df)


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def repartition_by_shard(documents: DataFrame, n_shards: int) -> DataFrame:
    """Hash the id into a ``shard`` column with one partition per shard, so grouping by it needs no further shuffle.

    A plain ``groupBy`` would rehash the shard numbers, which can put several of a few expensive shards in one task.
    """
    return documents.withColumn(
        "shard", pmod(F.hash("doc_id"), n_shards)
    ).repartitionById(n_shards, "shard")


def compute_shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return enough shards for each to fit in a task, and at least one per shuffle partition so that none is idle."""
    return max(
        math.ceil(total_size / shard_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
