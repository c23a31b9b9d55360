"""Scan-time filtering of large tables by a key set, including sets too large to broadcast."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook import settings
from daybook.sources.scratch import StagedResult, stage

_KEYS_PER_WORD = 6
_BITS_PER_KEY = 5
# Each scan rebroadcasts the keys, so they get only a fraction of the broadcast limit.
_SCANS = 10


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a DataFrame of ``size`` 64-bit ``words``, with a false positive rate of about 2%."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, keys: StagedResult, key_col: str) -> BloomFilter | None:
        """Build a Bloom filter from the staged keys, or return None if it would be too large to broadcast."""
        num_words = max(math.ceil(keys.rows / _KEYS_PER_WORD), 1)
        if num_words > settings.broadcast_rows(keys.frame.sparkSession):
            return None
        words = keys.frame.groupBy(_word(key_col, num_words).alias("_word")).agg(
            F.bit_or(_bits(key_col)).alias("_bits")
        )
        return cls(stage(words).frame, num_words)

    def marked(self, df: DataFrame, key_col: str, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is true if the filter might contain the key. Null keys never match."""
        joined_df = df.join(
            F.broadcast(self.words), _word(key_col, self.size) == F.col("_word"), "left"
        )
        might_contain = F.col(key_col).isNotNull() & F.col("_bits").bitwiseAND(
            _bits(key_col)
        ).eqNullSafe(_bits(key_col))
        return joined_df.select(*df.columns, might_contain.alias(flag_col))


@dataclass(frozen=True)
class KeySet:
    """An exact membership filter over the ``key`` column of ``keys``.

    A large set is represented by a Bloom filter (``sieve``) and its false positives (``strays``).
    Tables are shuffled only if these are also too large to broadcast.
    """

    keys: StagedResult
    key: str
    sieve: BloomFilter | None = None
    strays: StagedResult | None = None

    @classmethod
    def of(
        cls, staged: StagedResult, key_col: str, among: Sequence[DataFrame]
    ) -> KeySet:
        """Build a key set from staged rows, valid only for filtering the DataFrames in ``among`` or their subsets."""
        max_broadcast_keys = (
            settings.broadcast_rows(staged.frame.sparkSession) // _SCANS
        )
        keys = (
            staged
            if staged.rows <= max_broadcast_keys
            else stage(staged.frame.select(key_col).distinct())
        )
        if keys.rows <= max_broadcast_keys or not (
            bloom_filter := BloomFilter.of(keys, key_col)
        ):
            return cls(keys, key_col)
        all_keys_df = reduce(DataFrame.union, (df.select(key_col) for df in among))
        candidates_df = (
            bloom_filter.marked(all_keys_df, key_col, "_passes")
            .filter("_passes")
            .select(key_col)
            .distinct()
        )
        false_positives = stage(
            candidates_df.join(keys.frame.hint("merge"), key_col, "left_anti")
        )
        return (
            cls(keys, key_col, bloom_filter, false_positives)
            if false_positives.is_small
            else cls(keys, key_col)
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the set."""
        return (
            self._sifted(df, True) if self.sieve else self.keys.matching(df, self.key)
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is null or not in the set."""
        return self._sifted(df, False) if self.sieve else self.keys.others(df, self.key)

    def _sifted(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        false_positives_df = F.broadcast(
            self.strays.frame.withColumn("_stray", F.lit(True))
        )
        flagged_df = self.sieve.marked(df, self.key, "_passes").join(
            false_positives_df, self.key, "left"
        )
        return flagged_df.filter(
            F.expr("_passes AND _stray IS NULL") == keep_matches
        ).select(*df.columns)


def _word(key_col: str, num_words: int) -> Column:
    return F.expr(
        f"pmod(shiftrightunsigned(xxhash64({key_col}), {6 * _BITS_PER_KEY}), {num_words})"
    )


def _bits(key_col: str) -> Column:
    bit_positions = (
        f"int(shiftright(xxhash64({key_col}), {6 * i}) & 63)"
        for i in range(_BITS_PER_KEY)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
