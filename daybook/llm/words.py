"""Split a block of texts into words and compute 64-bit hashes of words and n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from daybook.llm.arrays import from_binary, concat_ranges

# The multipliers of the SplitMix64 finaliser, and the golden ratio as a 64-bit fraction.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left.view(np.uint64) * _GOLDEN + right.view(np.uint64))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of ``width`` consecutive ``hashes`` by recursively combining its two halves."""
    if width == 1:
        return hashes
    shift = width // 2
    half_hashes = ngram_hashes(hashes, width - shift)
    return combine_hashes(half_hashes[:-shift], half_hashes[shift:])


@dataclass(frozen=True)
class TokenizedTexts:
    """A block of texts split into words on spaces, tabs and line breaks. A null text has no words.

    Word ``j`` is ``data[starts[j]:ends[j]]``. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``
    and bytes ``byte_bounds[i]`` to ``byte_bounds[i + 1]``, including an appended trailing space.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, lower: bool = False) -> TokenizedTexts:
        """Split UTF-8 texts into words. ``lower`` lowercases ASCII letters only."""
        data, byte_bounds = from_binary(texts, np.uint8)
        data = np.insert(data, byte_bounds[1:], ord(" "))
        byte_bounds = byte_bounds + np.arange(len(byte_bounds))
        if lower:
            data |= (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
        in_word = (data != ord(" ")) & (
            data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
        )
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = word_boundaries[0::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def prints(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Hashing is vectorised across words, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = combine_hashes(
            lengths,
            mix64(
                uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
            ),
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_bytes = (
                uint64_view[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], next_bytes)
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))
