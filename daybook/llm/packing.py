"""Pack a corpus into as few training sequences as possible using exact-complement hashing.

Spark tokenises the documents and counts the pieces of each length. The packing plan is computed from that
histogram alone, whose size is bounded by the sequence length. Spark then ranks the pieces of each length
and joins them to their placements, so the packing is global regardless of corpus size.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import concat_ranges, to_binary
from daybook.llm.best_fit import (
    BinPattern,
    PlacementRun,
    best_fit_decreasing,
    assign_placements,
)
from daybook.llm.corpus import select_keyed_text
from daybook.llm.numbering import with_row_numbers
from daybook.llm.steps import create_integer_table, lookup, store
from daybook.llm.tasks import map_blocks
from daybook.llm.tokens import Encoder

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 1024, with_ids: bool = False
) -> DataFrame:
    """Split documents into pieces and assign each piece to a sequence of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split. The first piece may be shorter; the rest are full length.
    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (within the document), ``length``,
    ``ids_crc32`` (checksum of its token ids as little-endian uint32), ``sequence_id`` and ``offset`` (within the
    sequence, without gaps). ``with_ids`` adds ``ids``, as bytes of the encoder's ``dtype``.

    A null or empty text yields one piece containing the end token id. Every row is packed, including
    duplicates and rows with a null id. Empty input returns no rows.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    texts_df = select_keyed_text(docs).select("doc_id", "text")
    schema = _PIECES_SCHEMA + ", ids binary" * with_ids
    pieces_df = store(
        map_blocks(
            texts_df,
            lambda block: _split_into_pieces(
                block, broadcast_encoder.value, capacity, with_ids
            ),
            schema,
        )
    ).frame

    runs = assign_placements(
        complement_packing(
            dict(pieces_df.groupBy("length").count().collect()), capacity
        )
    )
    placements_df = create_integer_table(spark, runs, PlacementRun._fields)
    ranked_df = with_row_numbers(
        pieces_df, ["length"], ["doc_id", "piece", "ids_crc32"], "rank"
    )
    assigned_df = ranked_df.join(lookup(placements_df, len(runs)), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned_df.select(
        *pieces_df.columns,
        F.expr("first_bin + (rank - first_rank) div each AS sequence_id"),
        F.expr("first_offset + (rank - first_rank) % each * length AS offset"),
    )


def complement_packing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Compute a bin packing plan for ``counts[length]`` items of each length.

    Open a bin with the longest remaining item, fill it exactly with up to three others, and repeat that
    pattern as often as the counts allow. Items with no exact complement fall back to best-fit decreasing.
    """
    remaining = Counter(counts)
    sum_index = _SumIndex(remaining)
    patterns = []
    for longest in sorted(counts, reverse=True):
        while (
            remaining[longest]
            and (complement := sum_index.complement(longest, capacity - longest))
            is not None
        ):
            required = Counter((longest, *complement))
            num_bins = min(
                remaining[length] // per_bin for length, per_bin in required.items()
            )
            remaining.subtract(
                {length: per_bin * num_bins for length, per_bin in required.items()}
            )
            patterns.append(BinPattern(tuple(required.items()), num_bins))
    return patterns + best_fit_decreasing(+remaining, capacity)


class _SumIndex:
    """Hash index from a total to the single lengths, pairs and triples that sum to it.

    Entries are computed lazily and pruned as lengths are exhausted. The most balanced combinations
    come first, which reserves short items for the gaps that only they can fill.
    """

    def __init__(self, remaining: Counter[int]) -> None:
        self._left = remaining
        self._pairs: dict[int, list[tuple[int, int]]] = {}
        self._triples: dict[int, list[int]] = {}

    def complement(self, first_length: int, gap: int) -> tuple[int, ...] | None:
        """Return the fewest available lengths that sum to ``gap``, after reserving one item of ``first_length``."""
        for lengths in self._combinations(gap):
            required = (first_length, *lengths)
            if all(self._left[length] >= required.count(length) for length in lengths):
                return lengths
        return None

    def _combinations(self, total: int) -> Iterator[tuple[int, ...]]:
        yield (total,) if total else ()
        yield from self._pairs_of(total)
        # Only a triple's shortest length is stored; the other two come from the pair index.
        shortest = self._triples.get(total, range(total // 3, 0, -1))
        self._triples[total] = [length for length in shortest if self._left[length]]
        for length in self._triples[total]:
            yield from (
                (*pair, length)
                for pair in self._pairs_of(total - length)
                if pair[1] >= length
            )

    def _pairs_of(self, total: int) -> list[tuple[int, int]]:
        pairs = self._pairs.get(
            total, ((total - length, length) for length in range(total // 2, 0, -1))
        )
        self._pairs[total] = [
            pair for pair in pairs if self._left[pair[0]] and self._left[pair[1]]
        ]
        return self._pairs[total]


def _split_into_pieces(
    block: pa.RecordBatch, encoder: Encoder, capacity: int, with_ids: bool
) -> pa.RecordBatch:
    ids, doc_offsets = encoder.encode(block["text"])
    doc_lengths = np.diff(doc_offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(block)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
    ids_uint32 = ids.astype("<u4")
    columns = {
        "doc_id": block["doc_id"].take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids_crc32": np.array(
            [
                zlib.crc32(ids_uint32[start:end])
                for start, end in zip(piece_offsets, piece_offsets[1:])
            ],
            np.int64,
        ),
    }
    return pa.record_batch(
        columns | ({"ids": to_binary(ids, piece_offsets)} if with_ids else {})
    )
