"""Helpers for running this package's NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path
from typing import Iterator
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.arrays import run_starts
from daybook.sources.folders import write_file
from daybook.sources.scratch import new_folder

BLOCK_BYTES = 2 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_folder(spark, package_dir.name)}.zip"
        write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    sized_by: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of rows, each holding about ``block_bytes`` in the ``sized_by`` column."""
    ship_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(func, split_into_blocks(batches, sized_by, block_bytes)),
        schema,
    )


def block_column(
    spark: SparkSession,
    func: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    inputs: Column,
) -> Column:
    """Compute a ``return_type`` column by applying ``func`` to blocks of ``inputs``, a struct with a ``text`` field."""
    ship_library(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            func, split_into_blocks(map(pa.RecordBatch.from_struct_array, batches))
        )

    # Marked nondeterministic only to stop Spark from inlining the UDF into a filter and evaluating it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(inputs)


def split_into_blocks(
    batches: Iterator[pa.RecordBatch],
    sized_by: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty blocks that exceed ``block_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
        block_starts = run_starts(
            (np.cumsum(sizes, dtype=np.int64) - sizes) // block_bytes
        )
        for start, num_rows in zip(
            block_starts, np.diff(block_starts, append=len(batch))
        ):
            yield batch.slice(start, num_rows)
