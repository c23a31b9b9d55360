"""Compressed integer sequences that support vectorized queries without full decoding.

Each sequence is a single array of 64-bit words starting with a header, so it can be memory-mapped.
A sequence is only fully decoded when a batch of queries is large enough to read all of it anyway.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from daybook.llm.arrays import sizes_to_offsets

# Select lookup table: for each byte value, the positions of its set bits in order, then those of its clear bits.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()
# One query on the compressed data costs about as much as decoding this many values.
_VALUES_PER_QUERY = 16


class PackedInts:
    """Fixed-width, bit-packed array of non-negative integers."""

    def __init__(self, words: np.ndarray) -> None:
        self.width, self._words = int(words[0]), words[1:]

    @staticmethod
    def encode(values: np.ndarray, width: int) -> np.ndarray:
        """Pack the lowest ``width`` bits of each value into 64-bit words."""
        # A block of 64 values fills exactly ``width`` words, so each lane (index within a block) has a fixed shift.
        lanes = (
            np.pad(
                values.astype(np.uint64) & ((1 << width) - 1), (0, -len(values) % 64)
            )
            .reshape(-1, 64)
            .T.copy()
        )
        words = np.zeros((width + 1, lanes.shape[1]), np.uint64)
        for lane_idx, lane in enumerate(lanes):
            word_idx, shift = divmod(lane_idx * width, 64)
            words[word_idx] |= lane << shift
            if shift + width > 64:
                words[word_idx + 1] = lane >> (64 - shift)
        packed = words[:width].T.ravel()[: (len(values) * width + 63) // 64]
        return np.concatenate(
            [[width], packed, [0, 0]], dtype=np.uint64, casting="unsafe"
        )

    def unpacked(self, size: int) -> np.ndarray:
        """Decode the whole array, given its length ``size``."""
        n_blocks = (size + 63) // 64
        words = (
            np.pad(self._words, (0, self.width))[: n_blocks * self.width]
            .reshape(n_blocks, self.width)
            .T.copy()
        )
        values = np.zeros((64, n_blocks), np.uint64)
        for lane_idx in range(64 if self.width else 0):
            word_idx, shift = divmod(lane_idx * self.width, 64)
            np.right_shift(words[word_idx], shift, out=values[lane_idx])
            if shift + self.width > 64:
                values[lane_idx] |= words[word_idx + 1] << (64 - shift)
        values &= (1 << self.width) - 1
        return values.T.ravel()[:size].view(np.int64)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self.width
        word_idx = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        bits = (self._words.take(word_idx) >> shift) | (
            self._words.take(word_idx + 1) << (63 - shift) << 1
        )
        return bits.view(np.int64) & ((1 << self.width) - 1)


class EliasFano:
    """Elias-Fano encoding of ``n`` non-decreasing integers up to ``u``, in about ``2 + log2(u / n)`` bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded: the value at index ``i`` sets
    bit ``high + i``. A cumulative popcount before each word speeds up select queries.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._size, self._last, n_high_words = (int(word) for word in words[:3])
        counts_end = 3 + n_high_words + (n_high_words + 1) // 2
        self._high = words[3 : 3 + n_high_words]
        self._ones_before = words[3 + n_high_words : counts_end].view(np.uint32)[
            :n_high_words
        ]
        self._zeros_before = (
            np.arange(0, 64 * n_high_words, 64, dtype=np.uint32) - self._ones_before
        )
        self._low = PackedInts(words[counts_end:])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a sorted sequence of non-negative integers as 64-bit words."""
        size = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(size, 1)).bit_length() - 1, 0)
        bits = np.zeros(size + (max_value >> width) + 1, bool)
        bits[(values >> width) + np.arange(size)] = True
        high = _pack_bits(bits)
        counts = (
            sizes_to_offsets(np.bitwise_count(high))[: len(high) + len(high) % 2]
            .astype(np.uint32)
            .view(np.uint64)
        )
        header = np.array([size, max_value, len(high)], np.uint64)
        return np.concatenate([header, high, counts, PackedInts.encode(values, width)])

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        if len(indices) * _VALUES_PER_QUERY > self._size > 0:
            return self._unpacked[indices]
        return (
            self._select(indices, ones=True) - indices
        ) << self._low.width | self._low[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``len(self)`` if none) and an exact-match mask."""
        if len(targets) * _VALUES_PER_QUERY > self._size > 0:
            indices = np.searchsorted(self._unpacked, targets)
            return indices, self._unpacked.take(indices, mode="clip") == targets
        clipped = np.minimum(targets, self._last)
        high = clipped >> self._low.width
        low = clipped & ((1 << self._low.width) - 1)
        # The bucket of values sharing these high bits lies between two consecutive clear bits.
        end = self._select(high, ones=False) - high
        indices = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), ones=False) - high + 1, 0
        )
        limits = end.copy()
        active = np.flatnonzero(indices < end)
        while len(active):
            start, limit = indices[active], limits[active]
            middle = (start + limit) >> 1
            too_small = self._low[middle] < low[active]
            start = np.where(too_small, middle + 1, start)
            limit = np.where(too_small, limit, middle)
            indices[active], limits[active] = start, limit
            active = active[start < limit]
        above_max = targets > self._last
        return (
            np.where(above_max, self._size, indices),
            (indices < end) & (self._low[indices] == low) & ~above_max,
        )

    @cached_property
    def _unpacked(self) -> np.ndarray:
        values = np.flatnonzero(
            np.unpackbits(self._high.view(np.uint8), bitorder="little").view(bool)
        )
        values -= np.arange(self._size)
        if self._low.width:
            values <<= self._low.width
            values |= self._low.unpacked(self._size)
        return values

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the set (if ``ones``) or clear bits with these ranks in the high bit vector."""
        base_ranks = self._ones_before if ones else self._zeros_before
        word_idx = (
            np.searchsorted(base_ranks, ranks.astype(np.uint32), side="right") - 1
        )
        bits = self._high.take(word_idx) if ones else ~self._high.take(word_idx)
        remaining = (ranks - base_ranks.take(word_idx)).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_count = np.bitwise_count(bits & np.uint64((1 << half_width) - 1))
            in_upper_half = remaining >= lower_count
            shift = in_upper_half * np.uint8(half_width)
            remaining -= in_upper_half * lower_count
            bit_offset += shift
            bits >>= shift
        return (
            (word_idx << 6)
            + bit_offset
            + _SET_BITS.take((bits.view(np.int64) & 255) * 8 + remaining)
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)
