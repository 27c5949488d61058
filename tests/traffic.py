"""Collect shuffle and broadcast metrics from a Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of ``shuffled_rows`` and ``broadcasts`` for the enclosed jobs, populated on context exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    totals = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            totals["shuffled_rows"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
        if event["Event"] == "SparkListenerJobStart":
            totals["broadcasts"] += "broadcast exchange" in event["Properties"].get(
                "spark.job.tags", ""
            )
