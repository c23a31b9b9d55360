"""Partition sizing based on row counts, so per-task memory does not grow with the ledger.

Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count. Ledger rows
take many times that space when sorted, and more again when exploded into daily rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from daybook import settings

# A write-only task sorts its rows just once, so it can handle a multiple of the usual row count.
_WRITER_LOAD_FACTOR = 3
_MIN_WRITER_ROWS = 100_000


def shuffle_tasks(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for ``row_count`` rows, with the session's shuffle partitions as the minimum."""
    return max(
        settings.shuffle_partitions(spark),
        math.ceil(row_count / settings.task_rows(spark)),
    )


def spread(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` for an operation on about ``row_count`` rows; a no-op for small counts.

    A window or aggregation on these keys needs no further shuffle, and Spark partitions the other side
    of a join to match.
    """
    spark = df.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, settings.shuffle_partitions(spark)
    )
    if row_count <= parallelism * settings.task_rows(spark):
        return df
    return df.repartition(shuffle_tasks(spark, row_count), *keys)


def coalesce_for_write(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce evenly distributed rows into as few write tasks as needed, without a shuffle.

    Each task writes one file per partition folder.
    """
    spark = df.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_WRITER_ROWS
    )
    return df.coalesce(
        max(
            1,
            parallelism,
            math.ceil(row_count / (_WRITER_LOAD_FACTOR * settings.task_rows(spark))),
        )
    )
