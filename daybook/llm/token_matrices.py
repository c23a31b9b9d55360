"""Write a corpus as packed token id matrices for variable-length attention.

Spark tokenises the documents and builds a histogram of segment lengths. Best-fit-decreasing bin packing
is planned on that global histogram, so the result does not depend on how the table is partitioned.
Full-length segments skip bin packing, so only the shorter ones are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    concat_ranges,
    reduce_rows,
    to_binary,
    to_lists,
)
from daybook.llm.best_fit import PlacementRun, best_fit_decreasing, assign_placements
from daybook.llm.corpus import select_keyed_text
from daybook.llm.numbering import with_row_numbers
from daybook.llm.steps import create_integer_table, lookup, store
from daybook.llm.tasks import map_blocks
from daybook.llm.tokens import Encoder

_SEGMENT_SCHEMA = "doc_id long, start long, length long, ids binary"
_SEGMENT_METADATA_FIELDS = (
    "doc_ids array<long>, starts array<long>, cu_seqlens array<int>"
)
_SEQUENCE_SCHEMA = f"n_tokens int, {_SEGMENT_METADATA_FIELDS}, dtype string, input_ids binary, position_ids binary"
_MATRIX_TOKENS = 1 << 20


@dataclass(frozen=True)
class TokenMatrix:
    """A training batch. ``cu_seqlens`` holds the segment offsets into the unpadded tokens, ``input_ids[mask]``."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    mask: np.ndarray
    cu_seqlens: np.ndarray

    @classmethod
    def of(cls, sequences: pa.RecordBatch) -> TokenMatrix:
        """Build a matrix view of one or more stored sequences, as returned by any Parquet reader."""
        shape = len(sequences), -1
        input_ids = from_binary(sequences["input_ids"], sequences["dtype"][0].as_py())[
            0
        ].reshape(shape)
        position_ids = from_binary(
            sequences["position_ids"], _position_dtype(input_ids.shape[1])
        )[0].reshape(shape)
        mask = np.arange(input_ids.shape[1]) < sequences["n_tokens"].to_numpy()[:, None]
        deltas = np.diff(sequences["cu_seqlens"].flatten().to_numpy())
        return cls(
            input_ids,
            position_ids,
            mask,
            sizes_to_offsets(deltas[deltas > 0]).astype(np.int32),
        )


def pack_sequences(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 1024,
    pad_id: int = 0,
    pool_tokens: int = 16_000_000,
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens. Longer documents are split, never truncated.

    Returns one row per sequence:

    - ``sequence_id`` and ``n_tokens``: a unique id, and the token count excluding padding;
    - ``doc_ids`` and ``starts``: each segment's document, and its token offset within that document;
    - ``cu_seqlens``: the cumulative segment lengths, starting at 0;
    - ``input_ids``: the raw bytes of ``capacity`` ids of NumPy type ``dtype``, padded with ``pad_id``;
    - ``position_ids``: the raw bytes of the positions, which reset for each segment and are 0 for padding.

    A task pads at most about ``pool_tokens`` tokens at a time; this does not affect the packing. A null or
    empty text yields a segment containing only the end id. Every row is packed, including duplicates and
    rows with a null id. Empty input yields no sequences.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)
    dtype = np.dtype(encoder.dtype)
    texts = select_keyed_text(docs).select("doc_id", "text")
    segments = store(
        map_blocks(
            texts,
            lambda block: _split_into_segments(block, encoder_bc.value, capacity),
            _SEGMENT_SCHEMA,
        )
    ).frame

    is_full = F.col("length") == capacity
    full_sequences = segments.filter(is_full).selectExpr(
        "array(doc_id) AS doc_ids",
        "array(start) AS starts",
        "array(length) AS lengths",
        "ids",
    )
    unpadded = full_sequences.unionByName(
        store(_pack_best_fit(segments.filter(~is_full), capacity)).frame
    )
    block_bytes = min(pool_tokens, _MATRIX_TOKENS) * dtype.itemsize
    sequences = map_blocks(
        unpadded,
        lambda block: _build_padded_batch(block, dtype, capacity, pad_id),
        _SEQUENCE_SCHEMA,
        "ids",
        block_bytes,
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def write_sequences(sequences: DataFrame, folder: str) -> DataFrame:
    """Write packed sequences to a new ``folder`` and return a DataFrame over the written files.

    Spark commits the Parquet files, so task retries produce no duplicates. Values of a binary
    column are contiguous, so any batch can be viewed as a matrix: see ``TokenMatrix``.
    """
    sequences.write.option("parquet.enable.dictionary", "false").parquet(folder)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(folder)


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Unpack sequences into one row per segment, with ``doc_id``, ``start`` and ``ids``."""

    def unpack_block(block: pa.RecordBatch) -> pa.RecordBatch:
        matrix = TokenMatrix.of(block)
        ids = to_lists(
            matrix.input_ids[matrix.mask].astype(np.int64), matrix.cu_seqlens
        )
        return pa.record_batch(
            {
                "doc_id": block["doc_ids"].flatten(),
                "start": block["starts"].flatten(),
                "ids": ids,
            }
        )

    return map_blocks(
        sequences,
        unpack_block,
        "doc_id long, start long, ids array<long>",
        sized_by="input_ids",
    )


def _position_dtype(capacity: int) -> str:
    return "<u2" if capacity <= 2**16 else "<u4"


def _split_into_segments(
    block: pa.RecordBatch, encoder: Encoder, capacity: int
) -> pa.RecordBatch:
    """Tokenise each document and split it into segments of ``capacity`` tokens. Only the last may be shorter."""
    ids, doc_offsets = encoder.encode(block["text"])
    segment_counts = -(-np.diff(doc_offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(block)), segment_counts)
    starts = concat_ranges(np.zeros_like(segment_counts), segment_counts) * capacity
    segment_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
    columns = [
        block["doc_id"].take(doc_indices),
        starts,
        np.diff(segment_offsets),
        to_binary(ids, segment_offsets),
    ]
    return pa.record_batch(columns, names=["doc_id", "start", "length", "ids"])


def _pack_best_fit(segments: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack segments into one row per sequence: ``doc_ids``, ``starts``, ``lengths`` and concatenated ``ids``."""
    runs = assign_placements(
        best_fit_decreasing(
            dict(segments.groupBy("length").count().collect()), capacity
        )
    )
    placements = create_integer_table(segments.sparkSession, runs, PlacementRun._fields)
    ranked = with_row_numbers(segments, ["length"], ["doc_id", "start", "ids"], "rank")
    assigned = ranked.join(lookup(placements, len(runs)), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    offset = F.expr("first_offset + (rank - first_rank) % each * length AS offset")
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(offset, *segments.columns))
    ).alias("parts")
    bins = assigned.groupBy(F.expr("first_bin + (rank - first_rank) div each")).agg(
        sorted_parts
    )
    ids_expr = (
        "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids"
    )
    return bins.selectExpr(
        "parts.doc_id AS doc_ids",
        "parts.start AS starts",
        "parts.length AS lengths",
        ids_expr,
    )


def _build_padded_batch(
    block: pa.RecordBatch, dtype: np.dtype, capacity: int, pad_id: int
) -> pa.RecordBatch:
    """Pad each row's ``ids`` to ``capacity`` and compute per-segment position ids."""
    lengths = block["lengths"].flatten().to_numpy()
    offsets = sizes_to_offsets(block["lengths"].value_lengths().to_numpy())
    n_tokens = reduce_rows(np.add, lengths, offsets)
    mask = np.arange(capacity) < n_tokens[:, None]
    input_ids = np.full(mask.shape, pad_id, dtype)
    input_ids[mask] = from_binary(block["ids"], dtype)[0]
    position_ids = np.zeros(mask.shape, _position_dtype(capacity))
    position_ids[mask] = concat_ranges(np.zeros_like(lengths), lengths)
    segment_ends = np.cumsum(lengths) - np.repeat(
        sizes_to_offsets(n_tokens)[:-1], np.diff(offsets)
    )
    row_indices = np.arange(len(offsets))
    return pa.record_batch(
        {
            "n_tokens": n_tokens.astype(np.int32),
            "doc_ids": to_lists(block["doc_ids"].flatten(), offsets),
            "starts": to_lists(block["starts"].flatten(), offsets),
            "cu_seqlens": to_lists(
                np.insert(segment_ends, offsets[:-1], 0).astype(np.int32),
                offsets + row_indices,
            ),
            "dtype": pa.repeat(input_ids.dtype.str, len(mask)),
            "input_ids": to_binary(input_ids, row_indices * capacity),
            "position_ids": to_binary(position_ids, row_indices * capacity),
        }
    )
