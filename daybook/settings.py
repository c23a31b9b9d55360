"""Tuning settings read from the Spark session config. They affect execution plans but never results."""

from __future__ import annotations

from pyspark.sql import SparkSession

BROADCAST_ROWS = "spark.daybook.broadcastRows"
HOT_KEY_ROWS = "spark.daybook.hotKeyRows"
TASK_ROWS = "spark.daybook.taskRows"


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS, "2000000"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count for splitting a hot key across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "50000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target row count per task for large sorts, joins and aggregations."""
    return int(spark.conf.get(TASK_ROWS, "1000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
