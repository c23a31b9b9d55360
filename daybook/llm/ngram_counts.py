"""Exact word, bigram and trigram counts over a corpus.

Each text is tokenised into words, with A-Z lower-cased, followed by an end token. The end token also serves
as the context of the first word. Words are identified by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daybook import settings
from daybook.llm import parcels
from daybook.llm.arrays import (
    offsets_to_row_indices,
    run_offsets,
    run_starts,
    stable_argsort,
    sum_rows,
)
from daybook.llm.ngram_trie import Vocabulary
from daybook.llm.steps import store
from daybook.llm.tasks import map_blocks
from daybook.llm.words import TokenizedTexts, combine_hashes, mix64
from daybook.sources.scratch import StagedTable

END = 0
# Sentinel that pads a bigram to three words. Word codes start above it.
NO_WORD = 0
# Larger blocks contain more repeated words, leaving fewer partial counts for Spark to aggregate.
_WORD_BLOCK_BYTES = 8 << 20
_RARE_WORD_FLAG = 1 << 62
_LEVELS_PER_DOUBLING = 8
_PRIME, _MULTIPLIER = 2**31 - 1, 48271
# Capped because every task receives the counts of all pairs of hot words.
_MAX_HOT_WORDS = 1000
_COUNTS_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "size": pa.int32(), "parcel": pa.binary()}
    | dict.fromkeys(["code", "next", "count", "bigrams"], pa.int64())
)


@dataclass(frozen=True)
class Tokens:
    """Token fingerprints for a block of texts. Every text has at least an end token."""

    prints: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = TokenizedTexts.split(texts, lower=True)
        fingerprints = np.insert(words.prints().view(np.int64), words.bounds[1:], END)
        return cls(fingerprints, words.bounds + np.arange(len(words.bounds)))

    def trigrams(self, common: CommonWords) -> list[np.ndarray]:
        """Return the previous, current and next token codes at each position of each text."""
        codes = common.codes(self.prints)
        next_codes = np.roll(codes, -1)
        next_codes[self.bounds[1:] - 1] = NO_WORD
        return [np.roll(codes, 1), codes, next_codes]


@dataclass(frozen=True)
class CommonWords:
    """A table of the most frequent words, sorted by descending ``count`` and small enough to broadcast.

    This is only an optimisation: short codes reduce shuffle size. All other words are encoded by fingerprint.
    """

    table: pa.Table

    @classmethod
    def of(cls, words: DataFrame, max_words: int) -> CommonWords:
        """Collect all words above a count threshold, chosen so that at most ``max_words`` qualify."""
        level = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
        histogram = sorted(
            words.groupBy(level).agg(F.count("*")).collect(), reverse=True
        )
        cutoff = np.searchsorted(
            np.cumsum([size for _, size in histogram]), max_words, side="right"
        )
        common_df = (
            words
            if cutoff == len(histogram)
            else words.where(level > histogram[cutoff][0])
        )
        return cls(
            common_df.toArrow()
            .sort_by([("count", "descending"), ("word", "ascending")])
            .combine_chunks()
        )

    def ranks(self, prints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's row index in the table, or -1 if absent."""
        ranks = self._slots.take(prints & (len(self._slots) - 1)).astype(np.int64)
        if len(self.table):
            collisions = np.flatnonzero(
                (ranks >= 0) & (self._index.to_numpy().take(ranks) != prints)
            )
            ranks[collisions] = self._index.get_indexer(prints[collisions])
        return ranks

    def codes(self, prints: np.ndarray) -> np.ndarray:
        """Encode each fingerprint as a positive integer."""
        ranks = self.ranks(prints)
        return np.where(
            ranks >= 0, ranks + 1, prints & (_RARE_WORD_FLAG - 1) | _RARE_WORD_FLAG
        )

    @cached_property
    def _slots(self) -> np.ndarray:
        """Map low fingerprint bits to the most frequent matching word, so most tokens skip the index lookup."""
        slots = np.full(2 << len(self.table).bit_length(), -1, np.int32)
        slot_ids = self._index.to_numpy() & (len(slots) - 1)
        np.minimum.at(
            slots.view(np.uint32), slot_ids, np.arange(len(slot_ids), dtype=np.uint32)
        )
        return slots

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.table["word"].to_numpy(), copy=False)


def count_words(texts: DataFrame) -> DataFrame:
    """Return the fingerprint (``word``) and ``count`` of each distinct token."""

    def count_block(block: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = np.sort(Tokens.of(block["text"]).prints)
        offsets = run_offsets(fingerprints)
        return pa.record_batch(
            {"word": fingerprints[offsets[:-1]], "count": np.diff(offsets)}
        )

    partial_counts = map_blocks(
        texts, count_block, "word long, count long", block_bytes=_WORD_BLOCK_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class NgramCounts:
    """A corpus's distinct trigrams, keyed by shard, and the statistics gathered while counting them.

    Words with codes up to ``last_hot`` are hot keys: trigrams ending in two of them are counted across many tasks.
    """

    stored: StagedTable
    last_hot: int
    min_count: int

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        common: Broadcast[CommonWords],
        tokens: int,
        shards: int,
        min_count: int,
    ) -> NgramCounts:
        """Count trigrams, partitioning by middle word so that the same task can count that word's bigrams.

        To limit skew, the last word is added to the key when a common word is too frequent for one task.
        """
        spark = texts.sparkSession
        num_frequent = int(
            (
                common.value.table["count"].to_numpy() > settings.hot_key_rows(spark)
            ).sum()
        )
        last_hot = min(num_frequent, _MAX_HOT_WORDS)
        num_buckets = parcels.choose_bucket_count(spark, tokens)
        partition_block = partial(
            _partition_trigrams,
            common=common,
            last_hot=last_hot,
            last_frequent=num_frequent,
            shards=shards,
            buckets=num_buckets,
        )
        buckets = map_blocks(texts, partition_block, parcels.SCHEMA).groupBy("bucket")
        schema = from_arrow_schema(_COUNTS_SCHEMA)
        counts_df = buckets.applyInArrow(
            lambda bucket: _count_bucket(bucket, last_hot, shards, min_count), schema
        )
        return cls(store(counts_df), last_hot, min_count)

    def trigrams(self) -> DataFrame:
        """Return the serialised trigram records for each shard (``bucket``).

        A record holds three words, their count and, unless both are hot, the bigram count of the last two.
        A text's last bigram is padded with ``NO_WORD``, so a shard's trigram counts sum to its bigram counts.
        A record starting with ``NO_WORD`` describes one of the shard's rare words: its code, its count,
        and its two aggregates from ``contexts``.
        """
        return self.stored.frame.where("size IS NOT NULL").select(
            "bucket", "size", "parcel"
        )

    def contexts(self) -> DataFrame:
        """Return the number of distinct ``bigrams`` and their total ``count`` for each first word (``code``).

        Only bigrams that occur at least ``min_count`` times are included.
        """
        non_hot_df = self.stored.frame.select("code", "bigrams", "count").dropna()
        hot_df = (
            self._hot_bigrams()
            .where(F.col("count") >= self.min_count)
            .select("code", F.lit(1), "count")
        )
        return (
            non_hot_df.union(hot_df)
            .groupBy("code")
            .agg(*(F.sum(name).alias(name) for name in ("bigrams", "count")))
        )

    def hot_counts(self) -> np.ndarray:
        """Return the matrix of bigram counts for pairs of hot words, indexed by word code."""
        first, second, counts = (
            column.to_numpy() for column in self._hot_bigrams().toArrow().columns
        )
        matrix = np.zeros((self.last_hot + 1, self.last_hot + 1), np.int64)
        matrix[first, second] = counts
        return matrix

    def _hot_bigrams(self) -> DataFrame:
        return (
            self.stored.frame.where("next IS NOT NULL")
            .groupBy("code", "next")
            .agg(F.sum("count").alias("count"))
        )


def compute_shard_ids(first: np.ndarray, second: np.ndarray, shards: int) -> np.ndarray:
    """Hash the first two words of each n-gram to a shard id."""
    hashes = _remainder(
        _remainder(first, _PRIME) * _MULTIPLIER + _remainder(second, _PRIME), _PRIME
    )
    return _remainder(_remainder(hashes * _MULTIPLIER, _PRIME), shards).view(np.uint64)


def serialise_trigrams(
    partition_keys: np.ndarray, buckets: int, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Serialise records that start with three words, separating long codes from short for better compression."""
    rare_bitmasks = sum(
        (codes >= _RARE_WORD_FLAG) * np.uint8(1 << i)
        for i, codes in enumerate(columns[:3])
    )
    return parcels.serialise_by_bucket(partition_keys, buckets, columns, rare_bitmasks)


def _remainder(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` via floor division, which is much faster in NumPy for a constant divisor."""
    multiples = values // divisor
    multiples *= divisor
    return np.subtract(values, multiples, out=multiples)


def _trigram_order(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    """Return the indices that sort trigrams by middle, last, then first word."""
    vocabulary = Vocabulary.of(first, second, third)
    suffix_keys = vocabulary.numbers(second) * len(vocabulary) + vocabulary.numbers(
        third
    )
    order = stable_argsort(suffix_keys)
    suffix_keys = offsets_to_row_indices(run_offsets(suffix_keys[order]))
    return order[
        stable_argsort(suffix_keys * len(vocabulary) + vocabulary.numbers(first)[order])
    ]


def _sum_trigram_counts(
    words: Sequence[np.ndarray], counts: np.ndarray, order: np.ndarray
) -> list[np.ndarray]:
    """Apply ``order``, then return the words and total count of each run of equal trigrams."""
    words = [codes[order] for codes in words]
    offsets = run_offsets(*words)
    return [*(codes[offsets[:-1]] for codes in words), sum_rows(counts[order], offsets)]


def _partition_trigrams(
    block: pa.RecordBatch,
    common: Broadcast[CommonWords],
    last_hot: int,
    last_frequent: int,
    shards: int,
    buckets: int,
) -> pa.RecordBatch:
    tokens = Tokens.of(block["text"])
    trigrams = tokens.trigrams(common.value)
    starts = tokens.bounds[:-1]
    # A text's first bigram is not the suffix of any trigram, so left-pad it with NO_WORD.
    first_bigrams = [
        np.full(len(starts), NO_WORD),
        trigrams[0][starts],
        trigrams[1][starts],
    ]
    first, second, third = map(np.concatenate, zip(trigrams, first_bigrams))
    order = stable_argsort(combine_hashes(combine_hashes(mix64(second), third), first))
    first, second, third, _ = partial_counts = _sum_trigram_counts(
        [first, second, third], np.ones_like(first), order
    )

    # Only the task that owns a rare word has its count. A zero-count record requests it on behalf of a shard.
    rare_indices = np.flatnonzero(third >= _RARE_WORD_FLAG)
    zeros = np.zeros_like(rare_indices)
    requests = [
        compute_shard_ids(first[rare_indices], second[rare_indices], shards).view(
            np.int64
        ),
        third[rare_indices],
        zeros,
        zeros,
    ]
    first, second, third, _ = records = list(
        map(np.concatenate, zip(partial_counts, requests))
    )

    partition_keys = mix64(second)
    frequent_indices = np.flatnonzero(second <= last_frequent)
    partition_keys[frequent_indices] = combine_hashes(
        partition_keys[frequent_indices], third[frequent_indices]
    )
    hot_indices = np.flatnonzero(np.maximum(second, third) <= last_hot)
    partition_keys[hot_indices] = combine_hashes(
        partition_keys[hot_indices], first[hot_indices]
    )
    return serialise_trigrams(partition_keys, buckets, records)


def _count_bucket(
    bucket: pa.Table, last_hot: int, shards: int, min_count: int
) -> pa.Table:
    *words, counts = parcels.deserialise_records(bucket, 4)
    requests = [column[counts == 0] for column in words[:2]]
    order = _trigram_order(*words)
    first, second, third, counts = _sum_trigram_counts(
        words, counts, order[(counts > 0)[order]]
    )
    bigram_offsets = run_offsets(second, third)
    bigrams = (
        second[bigram_offsets[:-1]],
        third[bigram_offsets[:-1]],
        sum_rows(counts, bigram_offsets),
    )
    hot_counts, contexts = _partial_bigram_counts(*bigrams, last_hot, min_count)

    has_first_word = first != NO_WORD
    trigrams = [
        column[has_first_word]
        for column in (
            first,
            second,
            third,
            counts,
            np.repeat(bigrams[2], np.diff(bigram_offsets)),
        )
    ]
    sharded_trigrams = [compute_shard_ids(*trigrams[:2], shards), *trigrams]
    shard_ids, *records = map(
        np.concatenate,
        zip(
            sharded_trigrams,
            _route_rare_words(sharded_trigrams, bigrams, contexts, requests, shards),
        ),
    )
    serialised = pa.table(serialise_trigrams(shard_ids, shards, records))
    return pa.concat_tables(
        [_COUNTS_SCHEMA.empty_table(), serialised, hot_counts, contexts],
        promote_options="default",
    )


def _route_rare_words(
    sharded_trigrams: Sequence[np.ndarray],
    bigrams: Sequence[np.ndarray],
    contexts: pa.Table,
    requests: Sequence[np.ndarray],
    shards: int,
) -> list[np.ndarray]:
    """Route the statistics of this task's rare words to every shard that uses them in any trigram position."""
    is_rare_middle = sharded_trigrams[2] >= _RARE_WORD_FLAG
    is_rare_first = (bigrams[0] >= _RARE_WORD_FLAG) & (bigrams[1] != NO_WORD)
    shard_ids, _, codes, _, counts, _ = (
        column[is_rare_middle] for column in sharded_trigrams
    )
    first, second, _ = (column[is_rare_first] for column in bigrams)
    offsets = run_offsets(codes)
    vocabulary = Vocabulary(codes[offsets[:-1]])
    word_stats = np.zeros((5, len(vocabulary)), np.int64)
    word_stats[0], word_stats[1], word_stats[2] = (
        NO_WORD,
        vocabulary.codes,
        sum_rows(counts, offsets),
    )
    rare_contexts = contexts.filter(contexts["code"].to_numpy() >= _RARE_WORD_FLAG)
    word_stats[3:, vocabulary.numbers(rare_contexts["code"].to_numpy())] = (
        rare_contexts["bigrams"],
        rare_contexts["count"],
    )

    routes = [
        (shard_ids, codes),
        (compute_shard_ids(first, second, shards), first),
        requests,
    ]
    keys = np.sort(
        np.concatenate(
            [
                vocabulary.numbers(word_codes) * shards + target_shards.view(np.int64)
                for target_shards, word_codes in routes
            ]
        )
    )
    word_ids, shard_ids = np.divmod(keys[run_starts(keys)], shards)
    return [shard_ids.view(np.uint64), *word_stats.take(word_ids, axis=1)]


def _partial_bigram_counts(
    first: np.ndarray,
    second: np.ndarray,
    counts: np.ndarray,
    last_hot: int,
    min_count: int,
) -> list[pa.Table]:
    """Return this task's partial counts of hot bigrams, and its other bigrams aggregated per first-word run."""
    is_bigram = second != NO_WORD
    is_hot = np.maximum(first, second) <= last_hot
    hot_mask = is_bigram & is_hot
    context_mask = is_bigram & ~is_hot & (counts >= min_count)
    offsets = run_offsets(first[context_mask])
    totals = sum_rows(counts[context_mask], offsets)
    return [
        pa.table(
            {
                "code": first[hot_mask],
                "next": second[hot_mask],
                "count": counts[hot_mask],
            }
        ),
        pa.table(
            {
                "code": first[context_mask][offsets[:-1]],
                "bigrams": np.diff(offsets),
                "count": totals,
            }
        ),
    ]
