"""Batch small per-word records for shuffling, to avoid the overhead of one Spark row per record.

Each task serialises its records for a bucket into one compressed payload (``parcel``). Spark shuffles the
payloads by bucket, and the receiving task deserialises them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import SparkSession

from daybook import settings
from daybook.llm.arrays import run_offsets

SCHEMA = "bucket int, size int, parcel binary"
RECORDS_PER_BUCKET = 750_000


def choose_bucket_count(spark: SparkSession, num_records: int) -> int:
    """Choose enough buckets to use every shuffle partition and to fit each bucket in a task's memory."""
    return max(
        settings.shuffle_partitions(spark), math.ceil(num_records / RECORDS_PER_BUCKET)
    )


def serialise_by_bucket(
    partition_keys: np.ndarray,
    buckets: int,
    columns: Sequence[np.ndarray],
    sort_keys: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Bucket records of 64-bit ``columns`` by partition key and serialise each bucket, preserving record order.

    If ``sort_keys`` (one byte per record) is given, each bucket's records are stably sorted by it first.
    """
    bucket_ids = (partition_keys % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = (
        np.argsort(bucket_ids, kind="stable")
        if sort_keys is None
        else np.lexsort([sort_keys, bucket_ids])
    )
    bucket_ids = bucket_ids[order]
    offsets = run_offsets(bucket_ids)
    # Split values into byte planes by significance, so that small and repeated numbers compress well.
    planes = np.zeros((len(columns), 8, len(order)), np.uint8)
    for column_planes, column in zip(planes, columns):
        if width := math.ceil(
            int(column.view(np.uint64).max(initial=0)).bit_length() / 8
        ):
            column_planes[:width] = (
                column[order].view(np.uint8).reshape(-1, 8).T[:width]
            )
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        _compress(compressor, planes[:, :, start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
            "size": np.diff(offsets).astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def deserialise_records(
    serialised: pa.Table | pa.RecordBatch, num_columns: int
) -> np.ndarray:
    """Deserialise all payloads into an int64 matrix of shape ``(num_columns, num_records)``."""
    sizes = serialised["size"].to_pylist()
    planes = np.zeros((num_columns, 8, sum(sizes)), np.uint8)
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    combined_mask = np.zeros((num_columns, 8), bool)
    for size, payload in zip(sizes, serialised["parcel"]):
        content = np.frombuffer(decompressor.decompress(payload.as_py()), np.uint8)
        plane_mask = content[: num_columns * 8].view(bool).reshape(num_columns, 8)
        planes[:, :, start : start + size][plane_mask] = content[
            num_columns * 8 :
        ].reshape(-1, size)
        combined_mask |= plane_mask
        start += size
    records = np.zeros((num_columns, start, 8), np.uint8)
    for column, byte in np.argwhere(combined_mask):
        records[column, :, byte] = planes[column, byte]
    return records.view(np.int64)[:, :, 0]


def _compress(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    plane_mask = planes.any(axis=2)
    return compressor.compress(plane_mask.tobytes() + planes[plane_mask].tobytes())
