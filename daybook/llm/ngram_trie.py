"""A file-backed Elias-Fano trie for one shard of an n-gram model (Pibiri and Venturini, 2017).

The first level is the shard's sorted vocabulary. Each subsequent level lists the successors of every node
in the previous level. Monotone pointers mark where a node's successors start, and each successor is stored
relative to its context, as its word id offset by the end of the previous context's values. Each level is
therefore a single increasing sequence, and an n-gram lookup is a successor search.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from daybook.llm.arrays import sizes_to_offsets, run_starts, stable_argsort
from daybook.llm.elias_fano import EliasFano, PackedInts

# Base-10 logarithms are stored as multiples of this step.
QUANTISATION_STEP = 1 / 512
_ARRAYS_PER_LEVEL = 4
_SMALL_CODE_LIMIT = 1 << 20


class Vocabulary:
    """Maps sorted, distinct, non-negative ``codes`` to ids. Small codes use a lookup table; the rest are hashed."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self._small = int(np.searchsorted(codes, _SMALL_CODE_LIMIT))
        self._table = np.full(codes[: self._small].max(initial=0) + 2, -1, np.int32)
        self._table[codes[: self._small]] = np.arange(self._small)
        self._large = pd.Index(codes[self._small :], copy=False)

    @classmethod
    def of(cls, *columns: np.ndarray) -> Vocabulary:
        """Build a vocabulary from the distinct codes in ``columns``."""
        seen = np.zeros(_SMALL_CODE_LIMIT + 1, bool)
        for codes in columns:
            seen[np.minimum(codes, _SMALL_CODE_LIMIT)] = True
        large_codes = np.sort(
            np.concatenate(
                [codes.compress(codes >= _SMALL_CODE_LIMIT) for codes in columns]
            )
        )
        return cls(
            np.concatenate(
                [np.flatnonzero(seen[:-1]), large_codes[run_starts(large_codes)]]
            )
        )

    def __len__(self) -> int:
        return len(self.codes)

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's index in the vocabulary, or -1 if absent."""
        word_ids = self._table.take(codes, mode="clip").astype(np.int64)
        large_indices = np.flatnonzero(codes >= _SMALL_CODE_LIMIT)
        positions = self._large.get_indexer(codes[large_indices])
        word_ids[large_indices] = np.where(positions >= 0, positions + self._small, -1)
        return word_ids


class Trie:
    """A trie backed by zero-copy views of one buffer, so a memory-mapped file is read on demand."""

    def __init__(self, buffer: bytes | pa.Buffer) -> None:
        data = np.frombuffer(buffer, np.uint64)
        num_arrays = int(data[0])
        vocabulary, *level_arrays = np.split(
            data[1 + num_arrays :], data[1:num_arrays].cumsum().view(np.int64)
        )
        self._vocabulary = Vocabulary(vocabulary.view(np.int64))
        self._levels = [
            _TrieLevel(*arrays) for arrays in batched(level_arrays, _ARRAYS_PER_LEVEL)
        ]

    @staticmethod
    def encode(levels: Sequence[tuple[Sequence[np.ndarray], np.ndarray]]) -> bytes:
        """Serialise a trie from one ``(ngrams, values)`` pair per level, starting with bigrams.

        ``ngrams`` holds one array of word codes per position. The n-grams must be distinct, and each one's
        context must exist in the previous level.
        """
        vocabulary = Vocabulary.of(*(codes for ngrams, _ in levels for codes in ngrams))
        arrays = [vocabulary.codes.view(np.uint64)]
        vocab_size = len(vocabulary)
        level_keys = []
        for ngrams, values in levels:
            contexts, *suffix_ids = map(vocabulary.numbers, ngrams)
            for keys, word_ids in zip(level_keys, suffix_ids):
                contexts = np.searchsorted(keys, contexts * vocab_size + word_ids)
            keys = contexts * vocab_size + suffix_ids[-1]
            order = stable_argsort(keys)
            num_parents = len(level_keys[-1]) if level_keys else vocab_size
            arrays += _TrieLevel.encode(
                contexts[order], suffix_ids[-1][order], values[order], num_parents
            )
            level_keys.append(keys[order])
        return np.concatenate(
            [np.array([len(arrays), *map(len, arrays)], np.uint64), *arrays]
        ).tobytes()

    @classmethod
    def open(cls, uri: str) -> Trie:
        """Open a trie file, memory-mapping it if it is local and reading it in full otherwise."""
        file_system, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as file:
            return cls(file.read_buffer())

    def path_sums(self, ngrams: np.ndarray) -> np.ndarray:
        """Sum the values of the stored prefixes of each column of ``ngrams``, in units of ``QUANTISATION_STEP``."""
        sums = np.zeros(ngrams.shape[1], np.int64)
        nodes = self._vocabulary.numbers(ngrams[0])
        active_indices = np.arange(len(sums))
        for level, codes in zip(self._levels, ngrams[1:]):
            word_ids = self._vocabulary.numbers(codes[active_indices])
            candidates = np.flatnonzero((nodes >= 0) & (word_ids >= 0))
            # Sort the lookups so that the level is read sequentially.
            candidates = candidates[
                stable_argsort(
                    nodes[candidates] * len(self._vocabulary) + word_ids[candidates]
                )
            ]
            matches, nodes, quantised = level.find(
                nodes[candidates], word_ids[candidates]
            )
            active_indices = active_indices[candidates[matches]]
            sums[active_indices] += quantised
        return sums


def write_trie(uri: str, content: bytes) -> None:
    """Write an encoded trie to any file system that Arrow supports."""
    file_system, path = fs.FileSystem.from_uri(uri)
    with file_system.open_output_stream(path) as file:
        file.write(content)


class _TrieLevel:
    def __init__(
        self,
        pointers: np.ndarray,
        successors: np.ndarray,
        min_value: np.ndarray,
        steps: np.ndarray,
    ) -> None:
        self._pointers = EliasFano(pointers)
        self._successors = EliasFano(successors)
        self._least = min_value.view(np.int64)[0]
        self._steps = PackedInts(steps)

    @staticmethod
    def encode(
        contexts: np.ndarray, word_ids: np.ndarray, values: np.ndarray, num_parents: int
    ) -> list[np.ndarray]:
        """Encode one level as arrays. Entries must be sorted by context and word."""
        pointers = sizes_to_offsets(np.bincount(contexts, minlength=num_parents))
        base_offsets = sizes_to_offsets(
            np.append(0, word_ids + 1)[pointers[1:]] * (np.diff(pointers) > 0)
        )
        quantised = np.rint(values / QUANTISATION_STEP).astype(np.int64)
        min_value = quantised.min(initial=0, keepdims=True)
        packed = PackedInts.encode(
            quantised - min_value,
            int((quantised - min_value).max(initial=0)).bit_length(),
        )
        return [
            EliasFano.encode(pointers),
            EliasFano.encode(base_offsets[contexts] + word_ids),
            min_value.view(np.uint64),
            packed,
        ]

    def find(
        self, contexts: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up (context, word) pairs and return the input indices, nodes and quantised values of the matches."""
        starts = self._pointers[contexts]
        ends = self._pointers[contexts + 1]
        targets, has_offset = word_ids.copy(), starts > 0
        targets[has_offset] += self._successors[starts[has_offset] - 1] + 1
        positions, is_exact = self._successors.successor(targets)
        matches = np.flatnonzero(is_exact & (positions < ends))
        return (
            matches,
            positions[matches],
            self._steps[positions[matches]] + self._least,
        )
