"""Test the quality classifier and language identifier for numerical correctness and held-out accuracy."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm import language_id, quality_classifier
from daybook.llm.corpus import KEY, select_keyed_text
from daybook.llm.language_id import (
    LanguageIdentifier,
    fit_temperature,
    count_grams,
    fit_ftrl,
)
from daybook.llm.quality_classifier import FactorisationMachine, QualityModel
from daybook.llm.sparse import SparseRows, collect_training_sample
from daybook.sources.literals import create_literal_df
from tests.llm.made_up import VOCABULARY, documents, edge_case_rows, random_text
from tests.support import to_multiset


def to_sparse_rows(matrix):
    rows, features = np.nonzero(matrix)
    return SparseRows(
        np.searchsorted(rows, np.arange(len(matrix) + 1)),
        features,
        matrix[rows, features],
    )


def test_linear_time_score_and_gradient_match_pairwise_formula():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(20, 6)) * (rng.random((20, 6)) < 0.6)
    labels = rng.integers(2, size=20)
    matrix[3] = 0
    parameters = rng.normal(size=(6, 4))
    perturbation = rng.normal(size=(6, 4)) * 1e-6

    def log_odds(weights):
        interactions = sum(
            matrix[:, i] * matrix[:, j] * (weights[i, 1:] @ weights[j, 1:])
            for i, j in combinations(range(6), 2)
        )
        return matrix @ weights[:, 0] + interactions

    def loss(weights):
        return np.mean(np.logaddexp(0, log_odds(weights)) - labels * log_odds(weights))

    model = FactorisationMachine(parameters)
    assert model.log_odds(to_sparse_rows(matrix)) == pytest.approx(log_odds(parameters))
    directional_derivative = (
        model.gradient(to_sparse_rows(matrix), labels) * perturbation
    ).sum()
    assert directional_derivative == pytest.approx(
        loss(parameters + perturbation) - loss(parameters), rel=1e-3
    )


def test_feature_interactions_learn_xor():
    first, second = np.random.default_rng(1).integers(2, size=(2, 400))
    rows = to_sparse_rows(np.eye(4)[first] + np.eye(4)[2 + second])
    model = FactorisationMachine.fit(
        rows, first ^ second, 4, quality_classifier.Training()
    )
    assert model.probabilities(rows) == pytest.approx(first ^ second, abs=0.1)


def test_quality_is_learned_from_words_structure_and_metadata(spark_at_scale):
    rng = Random(10)
    # One clean variant, then synthetic low-quality variants that are each detectable by only one feature type.
    variants = [
        lambda text: (text, None, "trusted"),
        lambda text: (text.upper(), None, "trusted"),
        lambda text: (f"{text} cheap pills casino bonus winner", None, "trusted"),
        lambda text: (text, None, "content farm"),
    ]
    rows = [
        (i, *variants[i % 4](random_text(rng, rng.randint(20, 40))))
        for i in range(1200)
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(1000)]
    label_rows += [(0, 0), (1, None), (None, 1), (7777, 1), (9000, 0)]
    labels = create_literal_df(
        spark_at_scale,
        ({"doc_id": a, "quality": b} for a, b in label_rows),
        "doc_id long, quality int",
    )
    docs = documents(spark_at_scale, rows + edge_case_rows())

    scores = (
        QualityModel.fit(docs, labels, metadata=[F.col("source")]).score(docs).collect()
    )
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in rows + edge_case_rows()
    )
    assert all(0 <= score <= 1 for _, score in scores)
    is_correct = [
        (score > 0.5) == (doc_id % 4 == 0)
        for doc_id, score in scores
        if doc_id in range(1000, 1200)
    ]
    assert np.mean(is_correct) > 0.95


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = QualityModel.fit(
        docs, create_literal_df(spark, [], "doc_id long, quality int")
    )
    assert to_multiset(model.score(docs)) == to_multiset([(1, 0.5), (2, 0.5)])


def test_training_sample_is_bounded_with_duplicate_rows(spark):
    docs = select_keyed_text(
        documents(spark, [(i % 10, "a" * (i % 10)) for i in range(100)])
    )
    examples = docs.select(
        *KEY, F.col("doc_id").alias("label"), (-F.col("doc_id")).alias("priority")
    ).distinct()
    rows, labels = collect_training_sample(docs, examples, 3, count_grams)
    assert (len(rows), sorted(labels)) == (3, [7, 8, 9])


def test_ngrams_are_counted_per_text():
    counts = count_grams(pa.record_batch({"text": ["ÄÄä", None, "äää"]}))
    first, empty, last = (counts.take(np.array([row])) for row in range(3))
    assert (first.features.tolist(), first.values.tolist()) == (
        last.features.tolist(),
        last.values.tolist(),
    )
    assert (sorted(first.values), sorted(empty.values)) == (
        [1, 1, 1, 1, 1, 2, 2, 3],
        [1, 2],
    )


def test_l1_penalty_zeroes_uninformative_feature_weights():
    rng = np.random.default_rng(2)
    labels = rng.integers(3, size=600)
    rows = to_sparse_rows(
        np.hstack([np.eye(3)[labels], 0.2 * (rng.random((600, 50)) < 0.1)])
    )
    weights = fit_ftrl(rows, labels, 3, language_id.TrainingConfig(l1=1.0))
    assert (rows.dot(weights).argmax(axis=1) == labels).all()
    assert not weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(size=(5000, 4)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_identifies_languages_despite_class_imbalance(spark_at_scale):
    rng = Random(11)
    # Synthetic languages: the same vocabulary with different vowels.
    vowels = {"aa": "aeiou", "bb": "äeiöü", "cc": "аеиоу"}
    vocabularies = {
        lang: [
            word.translate(str.maketrans("aeiou", lang_vowels)) for word in VOCABULARY
        ]
        for lang, lang_vowels in vowels.items()
    }
    train_langs = ["aa"] * 400 + ["bb"] * 60 + ["cc"] * 6
    train_rows = [
        (i, random_text(rng, 30, vocabularies[lang]), lang)
        for i, lang in enumerate(train_langs)
    ]
    train_rows += [*edge_case_rows(), (1, "123", "digits"), (2, None, "nothing")]
    model = LanguageIdentifier.fit(
        documents(spark_at_scale, train_rows),
        language_id.TrainingConfig(max_examples=90),
    )
    assert model.languages == list(vowels)

    test_rows = [
        (i, random_text(rng, 15, vocabularies[lang]), "misleading")
        for i, lang in enumerate(list(vowels) * 20)
    ]
    # Only the end of this text identifies its language.
    test_rows.append(
        (62, f"{'12 ' * 5000} {random_text(rng, 200, vocabularies['cc'])}", None)
    )
    predictions = model.identify(
        documents(spark_at_scale, test_rows + edge_case_rows())
    ).collect()
    test_predictions = [row for row in predictions if row.doc_id in range(99)]
    assert all(
        lang == list(vowels)[doc_id % 3] and 0.5 < score <= 1
        for doc_id, lang, score in test_predictions
    )
    assert to_multiset(
        (doc_id, lang == "und", score == 0) for doc_id, lang, score in predictions
    ) == to_multiset(
        (doc_id, *[not any(map(str.isalpha, text or ""))] * 2)
        for doc_id, text, *_ in test_rows + edge_case_rows()
    )


@pytest.mark.parametrize(
    ("lang", "wanted"), [(None, ("und", 0.0)), ("xx", ("xx", 1.0))]
)
def test_identifier_handles_zero_or_one_training_language(spark, lang, wanted):
    docs = documents(spark, [(1, "some text", lang)])
    assert to_multiset(LanguageIdentifier.fit(docs).identify(docs)) == to_multiset(
        [(1, *wanted)]
    )
