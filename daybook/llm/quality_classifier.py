"""Score document quality with a factorisation machine (Rendle, 2010).

The features are hashed words, structural text statistics and hashed metadata. Each feature has a weight
and a short latent vector, and each pair of features interacts through the dot product of their vectors.
The sum over all pairs is half of (the square of the sum minus the sum of the squares), so scoring takes
time linear in the document's length.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import from_binary, reduce_rows, offsets_to_row_indices
from daybook.llm.corpus import KEY, key_columns
from daybook.llm.sparse import SparseRows, minibatches, collect_training_sample
from daybook.llm.tasks import map_blocks
from daybook.llm.words import TokenizedTexts, ngram_hashes

_WORD_BITS = 18
_NUM_METADATA_FEATURES = 1 << 12
_FINGERPRINT_BITS = 40
_PHRASE_WORDS = 3
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>",
    "\n",
)
# One statistic per character class, five word-level statistics, and a constant bias term.
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 6
NUM_FEATURES = (1 << _WORD_BITS) + _NUM_METADATA_FEATURES + _NUM_STATISTICS


@dataclass(frozen=True)
class Training:
    """AdaGrad training settings. ``max_examples`` caps the labelled sample; ``rank`` is the latent dimension."""

    max_examples: int = 20_000
    rank: int = 8
    epochs: int = 4
    min_steps: int = 300
    batch: int = 64
    learning_rate: float = 0.1
    penalty: float = 1e-4


@dataclass(frozen=True)
class FactorisationMachine:
    """A factorisation machine with one row of ``parameters`` per feature: its weight, then its latent vector."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, features: int, config: Training
    ) -> FactorisationMachine:
        """Minimise the L2-regularised logistic loss. Features unseen in training keep zero parameters."""
        parameters = np.zeros((features, 1 + config.rank), np.float32)
        seen_features = np.flatnonzero(np.bincount(rows.features))
        parameters[seen_features, 1:] = np.random.default_rng(0).normal(
            0, 0.05, (len(seen_features), config.rank)
        )
        squared_grad_sums = np.full_like(parameters, 1e-3)
        for batch_indices in minibatches(
            len(rows), config.batch, config.epochs, config.min_steps
        ):
            active_features, batch = rows.take(batch_indices).compacted()
            active_params = parameters[active_features]
            gradient = (
                cls(active_params).gradient(batch, labels[batch_indices])
                + config.penalty * active_params
            )
            squared_grad_sums[active_features] += gradient**2
            parameters[active_features] -= (
                config.learning_rate
                * gradient
                / np.sqrt(squared_grad_sums[active_features])
            )
        return cls(np.asfortranarray(parameters))

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return each row's log-odds: the linear term plus all pairwise feature interactions."""
        sums = rows.dot(self.parameters)
        self_interactions = rows.sums(
            self._squared_lengths.take(rows.features) * rows.values**2
        )
        return sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - self_interactions) / 2

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return (1 + np.tanh(self.log_odds(rows).astype(np.float64) / 2)) / 2

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean logistic loss over compacted rows."""
        errors = ((self.probabilities(rows) - labels) / len(rows))[:, None]
        sums = rows.dot(self.parameters)
        sums[:, 0] = 1
        gradient = rows.transposed_dot(errors * sums)
        gradient[:, 1:] -= self.parameters[:, 1:] * replace(
            rows, values=rows.values**2
        ).transposed_dot(errors)
        return gradient

    @cached_property
    def _squared_lengths(self) -> np.ndarray:
        return (self.parameters[:, 1:] ** 2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the column expressions for its metadata features."""

    machine: FactorisationMachine
    metadata: Sequence[Column]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        config: Training = Training(),
    ) -> QualityModel:
        """Train on text and categorical ``metadata`` to predict ``labels`` (``doc_id``, and ``quality`` 0 or 1).

        Invalid or null labels, labels for unknown documents, and documents with conflicting labels are ignored.
        With no usable labels, every score is 0.5.
        """
        inputs_df = _select_inputs(docs, metadata)
        valid_labels = labels.select(
            F.col("doc_id").cast("long"), F.col("quality").cast("int")
        ).filter("quality IN (0, 1)")
        consistent_labels = (
            valid_labels.groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
            .filter("label IN (0, 1)")
        )
        examples_df = inputs_df.join(consistent_labels, "doc_id").select(
            *KEY, "label", F.xxhash64(*KEY).alias("priority")
        )
        rows, targets = collect_training_sample(
            inputs_df, examples_df, config.max_examples, featurise
        )
        return cls(
            FactorisationMachine.fit(rows, targets, NUM_FEATURES, config), metadata
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row. Null text is treated as empty."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)

        def score_block(block: pa.RecordBatch) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "score": broadcast_model.value.probabilities(featurise(block)),
                }
            )

        return map_blocks(
            _select_inputs(docs, self.metadata).drop(*KEY),
            score_block,
            "doc_id long, score double",
        )


def featurise(block: pa.RecordBatch) -> SparseRows:
    """Build each text's features: L2-normalised log word counts, then ``metadata``, then text statistics."""
    words = TokenizedTexts.split(block["text"], lower=True)
    fingerprints = words.prints()
    row_indices = offsets_to_row_indices(words.bounds)
    word_counts = _count_hashed_features(
        fingerprints, row_indices, len(block), _WORD_BITS
    )
    starts = words.windows(_PHRASE_WORDS)
    phrase_counts = _count_hashed_features(
        ngram_hashes(fingerprints, _PHRASE_WORDS)[starts],
        row_indices[starts],
        len(block),
        _FINGERPRINT_BITS,
    )
    statistics = _compute_text_statistics(block["text"], word_counts, phrase_counts)
    metadata = block["metadata"].flatten().to_numpy().reshape(len(block), -1)

    statistic_indices = np.broadcast_to(
        np.arange(NUM_FEATURES - _NUM_STATISTICS, NUM_FEATURES), statistics.shape
    )
    features = np.hstack(
        [(1 << _WORD_BITS) + metadata % _NUM_METADATA_FEATURES, statistic_indices]
    )
    values = np.hstack([np.ones(metadata.shape), statistics])
    bag_of_words = word_counts.unit_length(1 + np.log(word_counts.values))
    row_ends = np.repeat(word_counts.bounds[1:], features.shape[1])
    return SparseRows(
        bag_of_words.bounds + np.arange(len(block) + 1) * features.shape[1],
        np.insert(bag_of_words.features, row_ends, features.ravel()),
        np.insert(bag_of_words.values, row_ends, values.ravel()),
    )


def _select_inputs(docs: DataFrame, metadata: Sequence[Column]) -> DataFrame:
    hashes = F.array(
        *(F.xxhash64(F.lit(i), value) for i, value in enumerate(metadata))
    ).cast("array<long>")
    content_cols = F.col("doc_id").cast("long"), F.col("text").cast("string")
    return docs.select(*key_columns(), *content_cols, hashes.alias("metadata"))


def _count_hashed_features(
    fingerprints: np.ndarray, row_indices: np.ndarray, rows: int, bits: int
) -> SparseRows:
    return SparseRows.counted(
        (row_indices << bits) | (fingerprints >> np.uint64(64 - bits)).view(np.int64),
        rows,
        bits,
    )


def _compute_text_statistics(
    texts: pa.Array, word_counts: SparseRows, phrase_counts: SparseRows
) -> np.ndarray:
    """Compute vocabulary-independent statistics for each text, scaled to roughly unit magnitude."""
    data, offsets = from_binary(texts, np.uint8)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(word_counts.sums(word_counts.values), 1)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    ratios = [
        byte_counts[:, list(chars.encode())].sum(axis=1) / n_bytes
        for chars in _CHARACTER_CLASSES
    ]
    ratios += [
        word_counts.sums(word_counts.values - 1) / n_words,
        phrase_counts.sums(phrase_counts.values - 1) / n_words,
        reduce_rows(np.maximum, word_counts.values, word_counts.bounds) / n_words,
    ]
    length_features = [
        np.log(n_words) / 4,
        np.log(n_bytes / n_words) / 2,
        np.ones(len(texts)),
    ]
    return np.column_stack([*(3 * np.sqrt(ratios)), *length_features])
