"""Spark session setup with the recommended configuration. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    # Clean up unreferenced checkpoints, which is required for long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Row counts are reported over the listener bus, which drops events when its queue is full.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    # Jobs run many short plans; caching their generated code avoids recompiling it on each rerun.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site of every expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a month of daily partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    "spark.ui.enabled": "false",
}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("daybook").config(
        map={**RECOMMENDED_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
