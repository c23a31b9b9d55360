"""Language identification using sparse multinomial logistic regression on character n-grams.

Each text is represented as a TF-IDF vector of hashed n-grams. The weights are trained with FTRL-Proximal
(McMahan et al., 2013), whose elastic-net penalty leaves most of them at exactly zero. Probabilities are
then calibrated by temperature scaling on a holdout set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.corpus import KEY, key_columns, select_keyed_text
from daybook.llm.sparse import SparseRows, minibatches, collect_training_sample
from daybook.llm.steps import store, join_summary
from daybook.llm.tasks import split_into_blocks, map_blocks, ship_library

UNDETERMINED_LANGUAGE = "und"
_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 3
_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_BYTES = 128 << 10
_CALIBRATION_INTERVAL = 5
_TEMPERATURES = np.geomspace(0.02, 20, 181)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the sample, which is balanced by language where possible."""

    max_examples: int = 6000
    epochs: int = 3
    min_steps: int = 200
    batch: int = 16
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model.

    ``places`` maps each hashed n-gram to its row in ``weights``. N-grams with no nonzero weight
    share row 0, which is all zeros.
    """

    languages: list[str]
    idf: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> LanguageIdentifier:
        """Train on documents with a non-null ``lang`` and at least one letter in ``text``.

        Document frequencies are computed over all of them, and the weights are fitted on a bounded sample.
        If there are no such documents, the model has no languages and always predicts ``und``.
        """
        columns = [
            *key_columns(),
            F.col("text").cast("string"),
            F.col("lang").cast("string").alias("label"),
        ]
        labelled = docs.select(columns).filter(
            F.col("label").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
        )
        counts, label_names = collect_training_sample(
            labelled.drop("label"),
            _with_sampling_priority(labelled),
            config.max_examples,
            count_grams,
        )
        languages, first_indices, labels = np.unique(
            label_names, return_index=True, return_inverse=True
        )
        idf = _inverse_document_frequencies(labelled)
        if not len(languages):
            return cls(
                [], idf, np.zeros(len(idf), np.int32), np.zeros((1, 0), np.float32)
            )

        is_holdout = np.arange(len(labels)) % _CALIBRATION_INTERVAL == 0
        is_holdout[first_indices] = False
        train_idx = np.flatnonzero(~is_holdout)
        holdout_idx = np.flatnonzero(is_holdout)
        ngram_ids, train_rows = _tf_idf(counts.take(train_idx), idf).compacted()
        weights = fit_ftrl(train_rows, labels[train_idx], len(languages), config)
        nonzero = np.flatnonzero(weights.any(axis=1))
        weight_index = np.zeros(len(idf), np.int32)
        weight_index[ngram_ids[nonzero]] = np.arange(1, len(nonzero) + 1)
        model = cls(
            languages.tolist(),
            idf,
            weight_index,
            np.asfortranarray(np.insert(weights[nonzero], 0, 0, axis=0)),
        )
        return replace(
            model,
            temperature=fit_temperature(
                model._logits(counts.take(holdout_idx)), labels[holdout_idx]
            ),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` (its calibrated probability) for each input row.

        Predictions use only the text, without truncation. Text that is null or has no letters gets ``und``
        with score 0. Ties between languages are broken alphabetically.
        """
        texts = select_keyed_text(docs).select(
            "doc_id",
            F.when(F.col("text").rlike(_LETTER_PATTERN), F.col("text")).alias("text"),
        )
        if not self.languages:
            return texts.select(
                "doc_id",
                F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"),
                F.lit(0.0).alias("score"),
            )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "doc_id long, lang_pred string, score double"
        return map_blocks(
            texts,
            lambda block: broadcast_model.value._predict(block),
            schema,
            block_bytes=_BLOCK_BYTES,
        )

    def _predict(self, block: pa.RecordBatch) -> pa.RecordBatch:
        probs = _softmax(self._logits(count_grams(block)) / self.temperature)
        has_letter = block["text"].is_valid().to_numpy(zero_copy_only=False)
        class_idx = np.where(has_letter, probs.argmax(axis=1), len(self.languages))
        predictions = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(class_idx)
        scores = probs.max(axis=1) * has_letter
        return pa.record_batch(
            {"doc_id": block["doc_id"], "lang_pred": predictions, "score": scores}
        )

    def _logits(self, counts: SparseRows) -> np.ndarray:
        rows = _tf_idf(counts, self.idf)
        return (
            replace(rows, features=self.places.take(rows.features))
            .dot(self.weights)
            .astype(np.float64)
        )


def count_grams(block: pa.RecordBatch) -> SparseRows:
    """Count hashed character 1- to 3-grams in each text, after lowercasing and padding each end with a space."""
    texts = [
        f" {(text or b'').decode(errors='replace').lower()} "
        for text in block["text"].cast("binary").to_pylist()
    ]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    row_prefixes = (
        np.arange(len(texts), dtype=np.min_scalar_type(len(texts) << _HASH_BITS))
        << _HASH_BITS
    )
    char_rows = np.repeat(row_prefixes, [len(text) for text in texts])
    packed_keys = []
    hashes = np.ones_like(code_points)
    for offset in range(_MAX_NGRAM_LENGTH):
        n_ngrams = len(code_points) - offset
        hashes = (hashes[:n_ngrams] + code_points[offset:]) * _HASH_MULTIPLIER
        packed_keys.append(
            (char_rows[:n_ngrams] | (hashes >> (32 - _HASH_BITS)))[
                char_rows[:n_ngrams] == char_rows[offset:]
            ]
        )
    return SparseRows.counted(np.concatenate(packed_keys), len(texts), _HASH_BITS)


def fit_ftrl(
    rows: SparseRows, labels: np.ndarray, n_classes: int, config: TrainingConfig
) -> np.ndarray:
    """Fit softmax regression on compacted rows with FTRL-Proximal and return the (features, classes) weights."""
    linear_acc, grad_sq_acc = np.zeros(
        (2, rows.features.max() + 1, n_classes), np.float32
    )

    def compute_weights(features: np.ndarray | slice) -> np.ndarray:
        linear = linear_acc[features]
        quadratic = (
            config.smoothing + np.sqrt(grad_sq_acc[features])
        ) / config.learning_rate + config.l2
        return -np.sign(linear) * np.maximum(np.abs(linear) - config.l1, 0) / quadratic

    for batch_indices in minibatches(
        len(rows), config.batch, config.epochs, config.min_steps
    ):
        feature_ids, batch = rows.take(batch_indices).compacted()
        weights = compute_weights(feature_ids)
        errors = _softmax(batch.dot(weights))
        errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
        grad = batch.transposed_dot(errors)
        prev_grad_sq = grad_sq_acc[feature_ids]
        linear_acc[feature_ids] += (
            grad
            - (np.sqrt(prev_grad_sq + grad**2) - np.sqrt(prev_grad_sq))
            / config.learning_rate
            * weights
        )
        grad_sq_acc[feature_ids] += grad**2
    return compute_weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature with the lowest cross-entropy. Return 1 if there are no examples.

    Targets are smoothed as in Platt scaling to avoid overconfidence when every example is classified correctly.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (1 + n_examples * (labels[:, None] == np.arange(n_classes))) / (
        n_examples + n_classes
    )
    losses = [
        -(targets * _log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(_log_softmax(logits))


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    return counts.unit_length((1 + np.log(counts.values)) * idf.take(counts.features))


def _with_sampling_priority(docs: DataFrame) -> DataFrame:
    """Assign hash-based priorities scaled by class size, so the lowest values form a language-balanced sample."""
    labels = store(docs.select(*KEY, "label"))
    label_counts = labels.frame.groupBy("label").count()
    priority = F.abs(F.xxhash64(*KEY).cast("double")) * F.col("count")
    return join_summary(labels.frame, labels.rows, "label", label_counts).withColumn(
        "priority", priority
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hashed n-gram.

    Counts are pre-aggregated per partition, so each task shuffles at most one row per n-gram.
    """
    doc_count_idx = 1 << _HASH_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(doc_count_idx + 1, np.int64)
        for block in split_into_blocks(batches, block_bytes=_BLOCK_BYTES):
            np.add.at(doc_freqs, count_grams(block).features, 1)
            doc_freqs[doc_count_idx] += len(block)
        ngram_ids = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"gram": ngram_ids, "documents": doc_freqs[ngram_ids]})

    ship_library(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "gram long, documents long"
    )
    totals = (
        partial_counts.groupBy("gram")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(doc_count_idx + 1)
    doc_freqs[totals["gram"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[doc_count_idx]) / (1 + doc_freqs[:doc_count_idx]))
    ).astype(np.float32)
