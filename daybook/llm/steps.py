"""Materialise the intermediate results of long jobs, and release disk and memory that are no longer needed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import settings
from daybook.operators.skew import SkewedFacts, find_hot_keys
from daybook.sources.scratch import StagedTable, stage_as_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Text uses most of an executor's memory, so lookups get a tenth of the library's broadcast limit.
_BROADCAST_SHARE = 10
_HEAP_RESERVE = 400 << 20
_ROWS_PER_TASK = 20_000


class CorpusFacts(SkewedFacts):
    """A fact table whose joins use the lower broadcast limit for text-processing jobs."""

    def join(
        self,
        lookup: DataFrame,
        max_rows: float,
        how: str = "left",
        where: Column | None = None,
    ) -> DataFrame:
        return super().join(lookup, max_rows * _BROADCAST_SHARE, how, where)


def store(
    frame: DataFrame, estimated_rows: int | None = None, /, **metrics: Column
) -> StagedTable:
    """Materialise ``frame`` in the shared folder, and let Spark clean up its upstream shuffle files and broadcasts.

    ``estimated_rows`` is the approximate input row count of the final stage. It is used to coalesce the
    output, so that a small step does not write one file per shuffle partition.
    """
    if estimated_rows is not None:
        frame = frame.coalesce(1 + estimated_rows // _ROWS_PER_TASK)
    with _shuffle_cleanup(frame.sparkSession):
        staged = stage_as_table(frame, **metrics)
    _release_memory(frame.sparkSession)
    return staged


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the broadcast row limit for text-processing jobs."""
    return settings.broadcast_rows(spark) // _BROADCAST_SHARE


def lookup(frame: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a lookup table of at most ``max_rows`` rows if within the limit; otherwise leave it to be shuffled."""
    return (
        F.broadcast(frame)
        if max_rows <= max_broadcast_rows(frame.sparkSession)
        else frame
    )


def join_summary(
    frame: DataFrame,
    estimated_rows: int,
    join_key: str,
    summary: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join ``frame`` (about ``estimated_rows`` rows) to its ``summary``, whose ``count`` column identifies hot keys."""
    staged = store(summary, estimated_rows)
    facts = CorpusFacts(
        frame, [join_key], hot=lambda: find_hot_keys(staged.frame, [join_key], "count")
    )
    return facts.join(staged.frame, staged.rows, how)


def create_integer_table(
    spark: SparkSession, rows: Sequence[Sequence[int]], column_names: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame of longs via Arrow, so that reading it starts no Python workers on the executors."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), names=list(column_names)))


def _release_memory(spark: SparkSession) -> None:
    """Request JVM garbage collection when the driver heap nears its limit, since Spark frees broadcasts only on GC."""
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    if runtime.maxMemory() - runtime.totalMemory() < _HEAP_RESERVE:
        runtime.gc()


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
