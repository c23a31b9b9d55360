"""Test the compact trie against dictionary lookups and the language model against a reference implementation."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import language_model, ngram_counts, parcels
from daybook.llm.elias_fano import EliasFano
from daybook.llm.language_model import LanguageModel, SmoothingConfig, _answer
from daybook.llm.ngram_trie import QUANTISATION_STEP, Trie, write_trie
from daybook.llm.steps import store
from tests.llm.made_up import (
    VOCABULARY,
    documents,
    edge_case_rows,
    random_text,
    rank,
    split,
    windows,
)
from tests.support import to_multiset

END = " "
NUMBERS = st.lists(st.integers(0, 50) | st.integers(0, 2**40), max_size=300)


class ReferenceModel:
    """Reference implementation of interpolated absolute discounting."""

    def __init__(self, texts, smoothing=SmoothingConfig()):
        self.smoothing = smoothing
        self.counts = Counter()
        self.claimed = Counter()
        for text in texts:
            tokens = [END, *split(text, lower=True), END]
            self.counts.update(
                windows(tokens[1:], 1) + windows(tokens, 2) + windows(tokens, 3)
            )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[word,] for word in self.words)
        for ngram in self.counts:
            self.claimed[ngram[:-1]] += self.own(ngram)

    def own(self, ngram):
        count = self.counts[ngram]
        total = self.counts[ngram[:-1]] + self.smoothing.prior
        return (
            (count - self.smoothing.discount) / total
            if count >= self.smoothing.min_count
            else 0
        )

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.tokens + len(self.words) + 1)
        return self.own(ngram) + (1 - self.claimed[ngram[:-1]]) * self.probability(
            ngram[1:]
        )

    def score(self, text):
        tokens = [END, *split(text, lower=True), END]
        ngrams = [tuple(tokens[:2]), *windows(tokens, 3)]
        unigram_score, trigram_score = (
            sum(math.log10(self.probability(ngram[-order:])) for ngram in ngrams)
            for order in (1, 3)
        )
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.tokens,
            unigram_score,
            trigram_score,
        )


def random_sentences(rng, count):
    """Generate texts of fixed phrases separated by random words, so that context is predictive."""
    phrases = [random_text(Random(seed), 4, VOCABULARY[:40]) for seed in range(30)]
    return [
        " ".join(
            f"{rng.choice(phrases)} {random_text(rng, 1)}" for _ in range(8)
        ).title()
        for _ in range(count)
    ]


@settings(deadline=None, database=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_round_trips_values_and_finds_successors(values, extra_targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        values + extra_targets, np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    indices, is_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


@pytest.mark.parametrize("largest", [50, 5_000, 2**20, 2**62])
def test_elias_fano_handles_small_and_large_query_batches(largest):
    rng = np.random.default_rng(0)
    values = np.sort(rng.integers(0, largest, 1000))
    sequence = EliasFano(EliasFano.encode(values))
    targets = np.append(values, rng.integers(0, largest + 9, 1000))
    for queries in [targets, *np.split(targets, 200)]:
        indices, is_match = sequence.successor(queries)
        assert indices.tolist() == np.searchsorted(values, queries).tolist()
        assert is_match.tolist() == np.isin(queries, values).tolist()
        assert sequence[indices[is_match]].tolist() == queries[is_match].tolist()


def test_memory_mapped_trie_is_compact_and_matches_dict_lookups(tmp_path):
    rng = np.random.default_rng(0)
    token_ids = rng.integers(1, 2**63, 300)
    trigrams = np.unique(rng.choice(token_ids[:250], (3, 40_000)), axis=1)
    levels = [
        (ngrams, rng.uniform(-2, 6, ngrams.shape[1]))
        for ngrams in (np.unique(trigrams[:2], axis=1), trigrams)
    ]
    pairs = (
        pair for ngrams, values in levels for pair in zip(ngrams.T.tolist(), values)
    )
    quantised = {
        tuple(ngram): round(value / QUANTISATION_STEP) for ngram, value in pairs
    }
    path = tmp_path / "a shard.trie"
    write_trie(str(path), Trie.encode(levels))
    assert path.stat().st_size < 3.2 * len(quantised)

    queries = np.hstack([trigrams, rng.choice(token_ids, (3, 20_000))])
    expected = [
        quantised.get((a, b), 0) + quantised.get((a, b, c), 0)
        for a, b, c in queries.T.tolist()
    ]
    assert Trie.open(str(path)).path_sums(queries).tolist() == expected


def test_shard_lookup_returns_one_flat_row_per_document(tmp_path):
    path = str(tmp_path / "a shard.trie")
    levels = [
        (np.array([[1], [2]]), np.array([3 * QUANTISATION_STEP])),
        (np.array([[1], [2], [3]]), np.array([4 * QUANTISATION_STEP])),
    ]
    write_trie(path, Trie.encode(levels))
    records = np.array([[1, 2, 3, 10, 100], [1, 2, 1, 10, 100], [1, 2, 3, 11, 101]])
    queries = parcels.serialise_by_bucket(
        np.zeros(3, np.uint64), 1, list(records.T)
    ).append_column("uri", [path])
    assert [row for batch in _answer(iter([queries])) for row in batch.to_pylist()] == [
        {"doc_key": 10, "text_key": 100, "steps": 10},
        {"doc_key": 11, "text_key": 101, "steps": 7},
    ]


@pytest.mark.parametrize(("held", "rows"), [(100, 3), (1, 15)])
def test_task_preaggregates_documents_across_shards_until_buffer_is_full(
    tmp_path, monkeypatch, held, rows
):
    monkeypatch.setattr(language_model, "_HELD_DOCUMENTS", held, raising=False)
    paths = [str(tmp_path / f"{shard}.trie") for shard in range(5)]
    for shard, path in enumerate(paths):
        write_trie(
            path,
            Trie.encode(
                [(np.array([[1], [2]]), np.array([(shard + 1) * QUANTISATION_STEP]))]
            ),
        )
    keys = [(10, 100), (10, 101), (-11, 0)]
    records = np.array([[1, 2, 3, *key] for key in keys] * 5)
    queries = parcels.serialise_by_bucket(
        np.arange(15, dtype=np.uint64) // 3, 5, list(records.T)
    ).append_column("uri", paths)
    partial_sums = pa.Table.from_batches(_answer(iter([queries[:2], queries[2:]])))
    assert len(partial_sums) == rows
    assert partial_sums.to_pandas().groupby(
        ["doc_key", "text_key"]
    ).steps.sum().to_dict() == dict.fromkeys(keys, 15)


def test_lookup_rows_per_document_do_not_grow_with_shard_count(spark, monkeypatch):
    session = spark.newSession()
    original_lookup = _answer
    row_count = spark.sparkContext.accumulator(0)
    cores = spark.sparkContext.defaultParallelism
    texts = [random_text(Random(seed), 400) for seed in range(5)]
    session.conf.set("spark.sql.shuffle.partitions", str(4 * cores))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def lookup_and_count(batches):
        for batch in original_lookup(batches):
            row_count.add(len(batch))
            yield batch

    model = LanguageModel.fit(documents(spark, enumerate(texts)), ngrams_per_shard=20)
    monkeypatch.setattr(language_model, "_answer", lookup_and_count)
    scores = LanguageModel(session, model.folder).score(
        documents(session, enumerate(texts))
    )
    reference = ReferenceModel(texts)
    for actual, text in zip(sorted(scores.collect()), texts, strict=True):
        assert actual.score == pytest.approx(
            reference.score(text)[4], abs=QUANTISATION_STEP * actual.n_tokens
        )
    assert len(texts) <= row_count.value <= len(texts) * cores


def test_reference_model_probabilities_sum_to_one():
    texts = random_sentences(Random(0), 50)
    model, first, second = ReferenceModel(texts), *split(texts[0], lower=True)[:2]
    for context in [(END,), (END, first), (first, second), ("unseen", second)]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("session", "sizes"),
    [("spark", {}), ("spark_at_scale", {"common_words": 30, "ngrams_per_shard": 400})],
)
def test_scores_match_reference_regardless_of_sharding(
    request, session, sizes, tmp_path
):
    spark = request.getfixturevalue(session)
    rng = Random(12)
    train_rows = [*enumerate(random_sentences(rng, 150)), *edge_case_rows()]
    unseen_text = random_sentences(rng, 1)[0]
    rows = [
        *train_rows,
        (200, unseen_text),
        (201, " ".join(reversed(unseen_text.split()))),
        (202, "never seen before"),
    ]
    LanguageModel.fit(documents(spark, train_rows), str(tmp_path / "a model"), **sizes)
    scores = (
        LanguageModel(spark, str(tmp_path / "a model"))
        .score(documents(spark, rows))
        .collect()
    )

    reference = ReferenceModel(text for _, text in train_rows)
    expected_scores = [(doc_id, *reference.score(text)) for doc_id, text in rows]
    sorted_results = (
        sorted(result, key=lambda row: (rank(row[0]), row[4]))
        for result in (scores, expected_scores)
    )
    for actual, expected in zip(*sorted_results, strict=True):
        assert actual[:4] == expected[:4]
        assert actual.base_score == pytest.approx(expected[4], rel=1e-12)
        assert actual.score == pytest.approx(
            expected[5], abs=QUANTISATION_STEP * actual.n_tokens
        )
    by_id = {row.doc_id: row for row in scores}
    assert by_id[200].score > by_id[200].base_score > by_id[201].score


def test_learns_word_order_from_single_occurrence(spark):
    model = LanguageModel.fit(documents(spark, [(1, "a b c")]))
    seen_row, reversed_row = sorted(
        model.score(documents(spark, [(1, "a b c"), (2, "c b a")])).collect()
    )
    unigram_prob = 2 / 9
    discounted_prob = (1 - 0.9) / (1 + 8)
    bigram_prob = discounted_prob + (1 - discounted_prob) * unigram_prob
    trigram_prob = discounted_prob + (1 - discounted_prob) * bigram_prob
    assert seen_row.score == pytest.approx(
        math.log10(bigram_prob * trigram_prob**3),
        abs=QUANTISATION_STEP * seen_row.n_tokens,
    )
    assert seen_row.score > seen_row.base_score >= reversed_row.score


def test_training_does_not_materialise_one_row_per_ngram(spark, monkeypatch):
    steps = []

    def store_and_record(df, **metrics):
        steps.append(store(df, **metrics))
        return steps[-1]

    for module in (language_model, ngram_counts):
        monkeypatch.setattr(module, "store", store_and_record)
    text = random_text(Random(3), 5000, VOCABULARY[:100])
    LanguageModel.fit(documents(spark, [(1, text)]))
    assert max(step.rows for step in steps) < len(ReferenceModel([text]).counts) / 5


def test_training_does_not_materialise_one_row_per_rare_word_occurrence(
    spark, monkeypatch
):
    steps = []

    def store_and_record(df, **metrics):
        steps.append(store(df, **metrics))
        return steps[-1]

    monkeypatch.setattr(ngram_counts, "store", store_and_record)
    LanguageModel.fit(
        documents(spark, [(1, random_text(Random(3), 5000, VOCABULARY[:100]))]),
        common_words=0,
    )
    assert max(step.rows for step in steps) < 200


def test_ngrams_below_min_count_pass_probability_mass_to_backoff(spark_at_scale):
    texts = random_sentences(Random(4), 5)
    smoothing = SmoothingConfig(min_count=2)
    docs = documents(spark_at_scale, enumerate(texts))
    reference = ReferenceModel(texts, smoothing)
    scores = LanguageModel.fit(
        docs, smoothing=smoothing, common_words=20, ngrams_per_shard=10
    ).score(docs)
    for actual, text in zip(sorted(scores.collect()), texts, strict=True):
        assert actual.score == pytest.approx(
            reference.score(text)[4], abs=QUANTISATION_STEP * actual.n_tokens
        )


def test_model_trained_on_empty_corpus_has_no_known_words(spark):
    scores = LanguageModel.fit(documents(spark, [])).score(
        documents(spark, [(1, "two words"), (2, None)])
    )
    assert to_multiset(scores) == to_multiset(
        [(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)]
    )
