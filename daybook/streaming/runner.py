"""Helpers for reading a folder as a stream and running a job on each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.sources.schema import Table
from daybook.sources.scratch import new_folder, stage
from daybook.sources.warehouse import Warehouse


def watch_folder(
    spark: SparkSession, folder: str, feed: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream, using the feed's declared schema."""
    reader = spark.readStream.schema(feed.schema())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Process micro-batches at ``trigger_interval`` (e.g. ``"1 minute"``), or if unset, until no input remains.

    The checkpoint is stored under ``name`` inside the warehouse, so it stays in sync with the tables.
    """
    checkpoint_path = f"{warehouse.root}/streams/{name}"
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def replay(
    df: DataFrame,
    feed: Table,
    job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay a stored table through a streaming job in arbitrary order.

    Each row is assigned to exactly one batch. The job stops after each batch and
    resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    input_dir = new_folder(spark, "inbox")
    batched_df = stage(
        df.withColumn("delivery", F.floor(F.rand(seed=0) * num_batches))
    ).frame
    for batch_id in range(num_batches):
        batched_df.filter(F.col("delivery") == batch_id).drop("delivery").write.mode(
            "append"
        ).parquet(input_dir)
        job(watch_folder(spark, input_dir, feed)).awaitTermination()
