"""Word shingle sets for a batch of texts, and their MinHash and bitmap sketches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from daybook.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    reduce_rows,
    offsets_to_row_indices,
    run_starts,
)
from daybook.llm.words import TokenizedTexts, combine_hashes, mix64, ngram_hashes

_BITMAP_LONGS = 32


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, deduplicated shingle hashes of each text."""

    prints: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build shingles of ``width`` words, ignoring ASCII case.

        A shorter text produces a single shingle, or none if it has no words.
        """
        words = TokenizedTexts.split(texts, lower=True)
        word_hashes = words.prints()
        widths = np.minimum(words.counts, width)
        sizes = np.where(widths > 0, words.counts - widths + 1, 0)
        offsets = sizes_to_offsets(sizes)
        hashes = np.empty(offsets[-1], np.uint64)
        is_full_width = widths == width
        hashes[concat_ranges(offsets[:-1][is_full_width], sizes[is_full_width])] = (
            ngram_hashes(word_hashes, width)[words.windows(width)]
        )
        for text_index in np.flatnonzero(~is_full_width & (sizes > 0)):
            text_word_hashes = word_hashes[
                words.bounds[text_index] : words.bounds[text_index + 1]
            ]
            hashes[offsets[text_index]] = ngram_hashes(
                text_word_hashes, len(text_word_hashes)
            )[0]
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        unique_indices = run_starts(hashes, offsets_to_row_indices(offsets))
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, offsets))

    def set_prints(self) -> np.ndarray:
        """Return a 64-bit fingerprint of each shingle set."""
        return reduce_rows(np.add, mix64(self.prints), self.bounds).view(np.int64)

    def half_keys(self, num_halves: int, hashes_per_half: int) -> np.ndarray:
        """Return ``num_halves`` half-band keys per set, each combining ``hashes_per_half`` MinHash values.

        Each column has its own seed, so keys differ across columns.
        """
        values = self.prints.astype(np.uint32)
        multipliers = mix64(np.arange(1, num_halves * hashes_per_half + 1)).astype(
            np.uint32
        ) | np.uint32(1)
        keys = np.empty((len(self.bounds) - 1, num_halves), np.uint64)
        for half_index, half_multipliers in enumerate(
            multipliers.reshape(num_halves, -1)
        ):
            key = np.full(len(keys), half_index + 1)
            for multiplier in half_multipliers:
                key = combine_hashes(
                    key,
                    reduce_rows(np.minimum, values * multiplier, self.bounds).astype(
                        np.uint64
                    ),
                )
            keys[:, half_index] = key
        return keys.view(np.int64)

    def parity_bitmaps(self) -> np.ndarray:
        """Return a parity bitmap per set, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference,
        so it can prune pairs without false negatives.
        """
        num_bits = 64 * _BITMAP_LONGS
        num_sets = len(self.bounds) - 1
        bit_indices = offsets_to_row_indices(self.bounds) * num_bits + (
            self.prints.view(np.int64) & (num_bits - 1)
        )
        parity = np.zeros(num_sets * num_bits, np.uint8)
        np.add.at(parity, bit_indices, np.uint8(1))
        return np.packbits(parity & 1).view(np.int64).reshape(num_sets, _BITMAP_LONGS)
