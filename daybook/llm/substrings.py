"""Substring deduplication: remove passages that occur in an earlier document, found by level-wise doubling.

A window can be a duplicate only if both of its halves are. Short windows are therefore compared first, and
only those shared with another document are merged into windows of twice the length, whose fingerprints are
derived from those of the halves. Each level shuffles only the candidates left by the previous level.

The first level would have one window per word of the corpus, so it is pruned losslessly: only the short
window with the minimum fingerprint in each passage (its anchor) is compared, since identical passages
select the same one (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import parcels
from daybook.llm.arrays import (
    from_binary,
    reduce_rows,
    offsets_to_row_indices,
    run_offsets,
    run_starts,
    to_binary,
)
from daybook.llm.corpus import KEY, select_keyed_text, select_keyed_rows
from daybook.llm.steps import store
from daybook.llm.tasks import block_column, map_blocks
from daybook.llm.words import TokenizedTexts, combine_hashes, ngram_hashes
from daybook.sources.scratch import StagedTable

# A window's mark packs the position of its first word above two flag bits: whether the window occurs in
# any other document, and whether it occurs in an earlier one.
_FLAG_BITS, _SHARED, _SEEN_EARLIER = 2, 1, 2
_WINDOWS_SCHEMA = "doc_key long, text_key long, starts binary, prints binary"
_WINDOW_BLOCK_BYTES = 4 << 20
_LEVELS_BELOW = 2
_LOW_32_MASK = np.uint64(2**32 - 1)
_REMOVAL_RESULT_TYPE = "struct<text: string, n_words: long, n_removed: long, spans: array<struct<start: long, end: long>>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_duplicate_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every span of at least ``min_words`` consecutive words that also occurs in a document with a lower id.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words`` (before removal),
    ``n_removed`` and the removed word ``spans``, each with an exclusive ``end``. Whitespace between retained
    words is preserved. Windows are matched on the original input and compared by 64-bit fingerprints.

    Text with nothing to remove, including null or empty text, is returned unchanged. Repeats within a document
    or between rows with the same id are retained. Null ids sort last. Empty input returns no rows.
    """
    return _with_removal_results(docs, min_words).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), "cut.*"
    )


def deduplicate_substrings(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return ``docs`` with the text left by ``remove_duplicate_spans``, dropping rows that lose all their words."""
    retained = _with_removal_results(docs, min_words).filter(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    return retained.select(
        F.col("row").withField("text", F.col("cut.text")).alias("row")
    ).select("row.*")


def find_shared_windows(
    docs: DataFrame, min_words: int = 50
) -> Iterator[tuple[int, StagedTable]]:
    """Yield each level's window length and the documents that share windows of that length, with their ``marks``.

    Lengths start at a quarter of ``min_words`` and double until no candidates remain. Levels from
    ``min_words`` upwards are complete; earlier levels hold only candidates that can still reach that length.
    """
    docs = select_keyed_text(docs).drop("doc_id")
    spark = docs.sparkSession
    lengths = _window_lengths(min_words)
    seed, length = next(lengths), next(lengths)
    # Estimate the anchor count: a word takes at least two bytes, and winnowing selects about two in every
    # ``min_words - seed + 1`` seed windows.
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = parcels.choose_bucket_count(spark, text_bytes // (min_words - seed + 1))
    partition_fn = partial(
        _partition_anchors, seed=seed, min_words=min_words, buckets=buckets
    )
    # A window's bucket depends on its block, so a retried task must produce the same blocks.
    shared = _match_windows(
        map_blocks(docs.sortWithinPartitions(KEY), partition_fn, parcels.SCHEMA)
    )
    yield seed, shared

    extend_fn = partial(_extend_anchors, seed=seed, length=length, min_words=min_words)
    windows = _store_windows(
        map_blocks(docs.join(shared.frame, KEY), extend_fn, _WINDOWS_SCHEMA)
    )
    while True:
        buckets = parcels.choose_bucket_count(spark, windows.metrics["windows"])
        partition_fn = partial(_partition_windows, buckets=buckets)
        shared = _match_windows(
            map_blocks(
                windows.frame,
                partition_fn,
                parcels.SCHEMA,
                "prints",
                _WINDOW_BLOCK_BYTES,
            )
        )
        try:
            yield length, shared
            if not shared.rows:
                return
            next_length = next(lengths)
            double_fn = partial(_double_windows, step=next_length - length)
            next_windows = _store_windows(
                map_blocks(
                    windows.frame.join(shared.frame, KEY),
                    double_fn,
                    _WINDOWS_SCHEMA,
                    "prints",
                )
            )
        finally:
            windows.discard()
        windows, length = next_windows, next_length


def _with_removal_results(docs: DataFrame, min_words: int) -> DataFrame:
    # Longer duplicates are fully covered by duplicate windows of ``min_words``, so later levels can be skipped.
    shared = next(
        level
        for length, level in find_shared_windows(docs, min_words)
        if length == min_words or not level.rows
    )
    inputs = F.struct(F.col("row.text").cast("string").alias("text"), "marks")
    removal_result = block_column(
        docs.sparkSession,
        partial(_remove_flagged_spans, width=min_words),
        _REMOVAL_RESULT_TYPE,
        inputs,
    )
    return (
        select_keyed_rows(docs)
        .join(shared.frame, KEY, "left")
        .select("row", removal_result.alias("cut"))
    )


def _window_lengths(min_words: int) -> Iterator[int]:
    """Generate doubling window lengths that include ``min_words``. The halves of an odd-length window overlap by a word."""
    if min_words < 2**_LEVELS_BELOW:
        raise ValueError(f"min_words must be at least {2**_LEVELS_BELOW}")
    return (math.ceil(min_words * 2**level) for level in count(-_LEVELS_BELOW))


def _store_windows(windows: DataFrame) -> StagedTable:
    window_count = F.coalesce(F.sum(F.expr("length(prints) div 8")), F.lit(0))
    return store(windows.filter("length(prints) > 0"), windows=window_count)


def _match_windows(bucketed_windows: DataFrame) -> StagedTable:
    """Match identical windows within each bucket, then group the marks of shared windows by document."""
    matches = bucketed_windows.groupBy("bucket").applyInArrow(
        _answer, "doc_key long, text_key long, mark long"
    )
    return store(matches.groupBy(*KEY).agg(F.collect_list("mark").alias("marks")))


def _deduplicate_rows(block: pa.RecordBatch) -> pa.RecordBatch:
    return block.take(
        np.unique([block[name].to_numpy() for name in KEY], axis=1, return_index=True)[
            1
        ]
    )


def _select_anchors(
    words: TokenizedTexts, seed_hashes: np.ndarray, seed: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every passage of ``min_words``, and the start of its minimum-hash seed window."""
    rolling_min = (seed_hashes & ~_LOW_32_MASK) | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    covered = 1
    seeds_per_passage = min_words - seed + 1
    while step := min(covered, seeds_per_passage - covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered += step
    passage_starts = words.windows(min_words)
    return passage_starts, (rolling_min[passage_starts] & _LOW_32_MASK).view(np.int64)


def _partition_anchors(
    block: pa.RecordBatch, seed: int, min_words: int, buckets: int
) -> pa.RecordBatch:
    block = _deduplicate_rows(block)
    words = TokenizedTexts.split(block["text"])
    seed_hashes = ngram_hashes(words.prints(), seed)
    _, anchors = _select_anchors(words, seed_hashes, seed, min_words)
    anchors = anchors[run_starts(anchors)]
    rows = offsets_to_row_indices(np.searchsorted(anchors, words.bounds))
    return _partition_by_fingerprint(
        block, rows, anchors - words.bounds[rows], seed_hashes[anchors], buckets
    )


def _partition_windows(block: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    starts, offsets = from_binary(block["starts"], np.uint32)
    return _partition_by_fingerprint(
        block,
        offsets_to_row_indices(offsets),
        starts,
        from_binary(block["prints"], np.uint64)[0],
        buckets,
    )


def _partition_by_fingerprint(
    block: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    fingerprints: np.ndarray,
    buckets: int,
) -> pa.RecordBatch:
    """Serialise windows into buckets. Only a block's earliest document with a fingerprint goes to that fingerprint's bucket.

    Later documents' windows are already known duplicates and are spread evenly, so common passages cause no skew.
    """
    doc_keys, text_keys = (block[name].to_numpy()[rows] for name in KEY)
    marks = (starts.astype(np.int64) << _FLAG_BITS) | _compute_duplicate_flags(
        fingerprints, doc_keys
    )
    is_duplicate = (marks & _SEEN_EARLIER) > 0
    partition_keys = np.where(
        is_duplicate, combine_hashes(doc_keys, text_keys), fingerprints
    )
    return parcels.serialise_by_bucket(
        partition_keys,
        buckets,
        [
            np.where(is_duplicate, np.uint64(0), fingerprints),
            doc_keys,
            text_keys,
            marks,
        ],
    )


def _compute_duplicate_flags(
    fingerprints: np.ndarray, doc_keys: np.ndarray
) -> np.ndarray:
    """Flag whether each window occurs in another of the given documents, and whether it occurs in an earlier one."""
    order = np.argsort(fingerprints)
    offsets = run_offsets(fingerprints[order])
    ordered_keys = doc_keys[order]
    min_keys, max_keys = (
        np.repeat(reduce_rows(ufunc, ordered_keys, offsets), np.diff(offsets))
        for ufunc in (np.minimum, np.maximum)
    )
    flags = np.empty_like(doc_keys)
    flags[order] = _SHARED * (min_keys < max_keys) + _SEEN_EARLIER * (
        min_keys < ordered_keys
    )
    return flags


def _answer(bucket: pa.Table) -> pa.Table:
    """Return one row per shared window in the bucket."""
    fingerprints, doc_keys, text_keys, marks = parcels.deserialise_records(bucket, 4)
    marks |= _compute_duplicate_flags(fingerprints, doc_keys)
    shared = np.flatnonzero(marks & _SHARED)
    return pa.table(
        [doc_keys[shared], text_keys[shared], marks[shared]], names=[*KEY, "mark"]
    )


def _get_flagged_positions(
    block: pa.RecordBatch, flag: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start position of each of the block's ``marks`` with ``flag`` set, in row order."""
    marks = block["marks"].flatten().to_numpy()
    rows = np.repeat(
        np.arange(len(block)), block["marks"].value_lengths().fill_null(0).to_numpy()
    )
    flagged = np.flatnonzero(marks & flag)
    return rows[flagged], (marks[flagged] >> _FLAG_BITS).astype(np.int64)


def _extend_anchors(
    block: pa.RecordBatch, seed: int, length: int, min_words: int
) -> pa.RecordBatch:
    """Return both halves, of ``length`` words each, of every passage whose anchor is shared."""
    block = _deduplicate_rows(block)
    words = TokenizedTexts.split(block["text"])
    seed_hashes = ngram_hashes(words.prints(), seed)
    passage_starts, anchors = _select_anchors(words, seed_hashes, seed, min_words)
    rows, starts = _get_flagged_positions(block, _SHARED)
    is_shared, is_half = np.zeros((2, len(seed_hashes)), bool)
    is_shared[words.bounds[rows] + starts] = True
    candidate_starts = passage_starts[is_shared[anchors]]
    is_half[candidate_starts] = is_half[candidate_starts + min_words - length] = True
    halves = np.flatnonzero(is_half)
    rows = offsets_to_row_indices(np.searchsorted(halves, words.bounds))
    return _build_window_batch(
        block,
        rows,
        halves - words.bounds[rows],
        combine_hashes(seed_hashes[halves], seed_hashes[halves + length - seed]),
    )


def _double_windows(block: pa.RecordBatch, step: int) -> pa.RecordBatch:
    """Merge each shared window with the shared window that starts ``step`` words later."""
    starts, offsets = from_binary(block["starts"], np.uint32)
    fingerprints, _ = from_binary(block["prints"], np.uint64)
    shared_rows, shared_starts = _get_flagged_positions(block, _SHARED)
    positions = (offsets_to_row_indices(offsets) << 32) | starts
    shared = np.sort((shared_rows << 32) | shared_starts)
    shared = shared[run_starts(shared)]
    first_halves = np.intersect1d(shared, shared - step, assume_unique=True)
    first = np.searchsorted(positions, first_halves)
    second = np.searchsorted(positions, first_halves + step)
    return _build_window_batch(
        block,
        first_halves >> 32,
        starts[first],
        combine_hashes(fingerprints[first], fingerprints[second]),
    )


def _build_window_batch(
    block: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    offsets = np.searchsorted(rows, np.arange(len(block) + 1))
    windows = {
        "starts": to_binary(starts.astype(np.uint32), offsets),
        "prints": to_binary(fingerprints, offsets),
    }
    return pa.record_batch({name: block[name] for name in KEY} | windows)


def _remove_flagged_spans(block: pa.RecordBatch, width: int) -> pa.Array:
    words = TokenizedTexts.split(block["text"])
    texts = block["text"].cast(pa.binary()).to_pylist()
    spans = [[] for _ in range(len(block))]
    removed_counts = np.zeros(len(block), np.int64)
    rows, starts = _get_flagged_positions(block, _SEEN_EARLIER)
    offsets = run_offsets(rows)
    for row, window_starts in zip(rows[offsets[:-1]], np.split(starts, offsets[1:-1])):
        window_starts = np.sort(window_starts)
        gaps = np.flatnonzero(np.diff(window_starts) > width)
        span_starts = window_starts[np.append(0, gaps + 1)]
        span_ends = window_starts[np.append(gaps, -1)] + width
        spans[row], removed_counts[row] = (
            list(zip(span_starts.tolist(), span_ends.tolist())),
            (span_ends - span_starts).sum(),
        )
        texts[row] = _text_without_spans(words, row, span_starts, span_ends)
    columns = [
        pa.array(texts, pa.binary()).view(pa.string()),
        words.counts,
        removed_counts,
        pa.array(spans, _SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(
        columns, names=["text", "n_words", "n_removed", "spans"]
    )


def _text_without_spans(
    words: TokenizedTexts, row: int, span_starts: np.ndarray, span_ends: np.ndarray
) -> bytes:
    """Return a row's text without the given word spans. Each retained segment but the last keeps its trailing whitespace."""
    first_word = words.bounds[row]
    segments = zip(
        first_word + np.append(0, span_ends),
        np.append(first_word + span_starts, words.bounds[row + 1]),
    )
    retained = [(start, end) for start, end in segments if start < end]
    parts = [
        words.data[words.starts[start] : words.starts[end]]
        for start, end in retained[:-1]
    ]
    return b"".join(
        parts
        + [
            words.data[words.starts[start] : words.ends[end - 1]]
            for start, end in retained[-1:]
        ]
    )
