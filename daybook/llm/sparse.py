"""Sparse feature vectors for a batch of documents, and size-limited sampling of classifier training data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    reduce_rows,
    run_offsets,
    run_starts,
    to_binary,
)
from daybook.llm.corpus import KEY
from daybook.llm.steps import lookup, store
from daybook.llm.tasks import map_blocks


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` holds the ``features`` and ``values`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, packed_indices: np.ndarray, num_rows: int, feature_bits: int
    ) -> SparseRows:
        """Build a count matrix from indices that pack a row number above a feature index of ``feature_bits`` bits."""
        packed_indices = np.sort(packed_indices)
        runs = run_offsets(packed_indices)
        packed_indices = packed_indices[runs[:-1]]
        offsets = np.searchsorted(
            packed_indices,
            np.arange(num_rows + 1, dtype=packed_indices.dtype) << feature_bits,
        )
        return cls(
            offsets,
            (packed_indices & ((1 << feature_bits) - 1)).astype(np.int32),
            np.diff(runs).astype(np.float32),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Return the row sums of ``per_value``, which holds one scalar or vector per stored value."""
        return reduce_rows(np.add, per_value, self.bounds)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each row's scalar or vector once per stored value in that row."""
        return np.repeat(per_row, np.diff(self.bounds), axis=0)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        return np.stack(
            [
                self.sums(column.take(self.features) * self.values)
                for column in weights.T
            ],
            axis=1,
        )

    def unit_length(self, values: np.ndarray) -> SparseRows:
        """Return a copy with the given positive ``values``, L2-normalised per row."""
        return replace(
            self, values=values / self.spread(np.sqrt(self.sums(values * values)))
        )

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select the rows at the given indices."""
        starts = self.bounds[row_indices]
        ends = self.bounds[row_indices + 1]
        spans = [slice(0), *map(slice, starts, ends)]
        columns = (
            np.concatenate([column[span] for span in spans])
            for column in (self.features, self.values)
        )
        return SparseRows(sizes_to_offsets(ends - starts), *columns)

    def compacted(self) -> tuple[np.ndarray, SparseRows]:
        """Return the sorted distinct features, and a copy with each feature remapped to its index in that array."""
        sorted_features = np.sort(self.features)
        unique_features = sorted_features[run_starts(sorted_features)]
        feature_to_index = np.empty(unique_features.max(initial=0) + 1, np.int32)
        feature_to_index[unique_features] = np.arange(len(unique_features))
        return unique_features, replace(self, features=feature_to_index[self.features])

    def transposed_dot(self, per_row: np.ndarray) -> np.ndarray:
        """Multiply this matrix's transpose by a dense matrix with ``len(self)`` rows. This matrix must be compacted."""
        return np.stack(
            [
                np.bincount(self.features, self.spread(column) * self.values)
                for column in per_row.T
            ],
            axis=1,
        )


def minibatches(
    num_rows: int, batch_size: int, epochs: int, min_steps: int
) -> Iterator[np.ndarray]:
    """Yield deterministically shuffled batches of row indices for ``epochs`` epochs, or more to reach ``min_steps``."""
    rng = np.random.default_rng(0)
    steps_per_epoch = -(-num_rows // batch_size)
    for _ in range(max(epochs, -(-min_steps // steps_per_epoch)) if num_rows else 0):
        yield from np.array_split(rng.permutation(num_rows), steps_per_epoch)


def collect_training_sample(
    docs: DataFrame,
    examples: DataFrame,
    max_rows: int,
    featurise: Callable[[pa.RecordBatch], SparseRows],
) -> tuple[SparseRows, np.ndarray]:
    """Collect the features and labels of the ``max_rows`` ``examples`` with the lowest ``priority`` values.

    ``examples`` holds the document key, ``label`` and ``priority``. Executors compute the features from the
    keyed ``docs``, so no text reaches the driver. The row order depends only on the content.
    """

    def serialise_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = featurise(batch)
        serialised = {
            "features": to_binary(matrix.features, matrix.bounds),
            "values": to_binary(matrix.values, matrix.bounds),
        }
        return pa.record_batch({name: batch[name] for name in key_columns} | serialised)

    key_columns = [*reversed(KEY), "label"]
    sampled_keys = store(
        examples.orderBy("priority", *key_columns).limit(max_rows).select(key_columns)
    )
    sampled_docs = docs.join(
        lookup(sampled_keys.frame, sampled_keys.rows), KEY
    ).dropDuplicates(key_columns)
    schema = f"{sampled_keys.frame.schema.toDDL()}, features binary, values binary"
    sample = (
        map_blocks(sampled_docs, serialise_features, schema)
        .toArrow()
        .sort_by([(name, "ascending") for name in key_columns])
    )
    features, offsets = from_binary(sample["features"].combine_chunks(), np.int32)
    values, _ = from_binary(sample["values"].combine_chunks(), np.float32)
    return SparseRows(offsets, features, values), sample["label"].to_numpy()
