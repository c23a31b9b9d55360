"""Test text statistics against a Python reference, and robust covariance estimation with injected outliers."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from daybook.llm import quality_rules
from daybook.llm.quality_rules import (
    STATISTICS,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from daybook.llm.robust_covariance import chi_squared_quantile, fit_mcd, with_distance
from daybook.llm.steps import store
from daybook.sources.literals import create_literal_df
from tests.llm.made_up import (
    VOCABULARY,
    documents,
    edge_case_rows,
    random_text,
    split,
    windows,
    with_colliding_columns,
)
from tests.support import to_multiset


def expected_statistics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    window_counts = Counter(windows(words, 5))
    repeated_positions = {
        start + i
        for start, window in enumerate(windows(words, 5))
        if window_counts[window] > 1
        for i in range(5)
    }
    n_symbols, n_uppercase = sum(char in "#*$%&|<>" for char in text or ""), sum(
        map(str.isupper, text or "")
    )
    n_adjacent_repeats = sum(left == right for left, right in windows(words, 2))
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_uppercase,
        n_adjacent_repeats,
        len(lines),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_small_corpus_is_evaluated_with_statistics_and_fixed_rules_only(spark):
    rng = Random(2)
    texts = [
        "a b\n\n \na b\na b \n \na b\r\n#<|>",
        "ab " * 5,
        "ab " * 6,
        random_text(rng, 9),
        random_text(rng, 10),
    ]
    texts += [
        random_text(rng, 60, "abc"),
        *(f"a b c d e {random_text(rng, n_words)} a b c d e" for n_words in (39, 40)),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    expected = []
    for doc_id, text in rows:
        counts = expected_statistics(text)
        failed = counts[0] < 10 or 100 * counts[-1] > 20 * counts[0]
        expected.append((doc_id, *counts, failed, None, not failed))
    actual = evaluate_quality(documents(spark, rows)).select(
        "doc_id", *STATISTICS, "base_failed", "distance", "kept"
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100, 90, 0], [90, 100, 10], [0, 10, 64]])
    inliers = rng.multivariate_normal([5, -5, 50], covariance, 4000)
    # Each coordinate is in its typical range, but together they violate the correlation structure.
    outliers = rng.normal([20, -20, 50], 1, (1000, 3))
    cohorts = {
        "clean": inliers,
        "dirty": np.vstack([inliers, outliers]),
        "flat": np.ones((60, 3)),
        "tiny": inliers[:49],
    }
    rows = (
        {"cohort": name, "vector": vector}
        for name, vectors in cohorts.items()
        for vector in vectors.tolist()
    )
    points = create_literal_df(spark, rows, "cohort string, vector array<double>")
    estimates = fit_mcd(points, 3).frame

    fits_by_cohort = dict(estimates.collect())
    factors = {
        name: np.array([row + [0] * (3 - len(row)) for row in fit.factor])
        for name, fit in fits_by_cohort.items()
    }
    assert fits_by_cohort.keys() == {"clean", "dirty", "flat"}
    assert factors["clean"] @ factors["clean"].T == pytest.approx(covariance, abs=10)
    assert factors["flat"] == pytest.approx(np.eye(3))
    assert fits_by_cohort["dirty"].centre == pytest.approx([5, -5, 50], abs=0.7)

    distances_df = with_distance(
        points.filter("cohort = 'dirty'").join(estimates, "cohort"), 3
    ).select("vector", "distance")
    vectors, distances = map(np.array, zip(*distances_df.collect()))
    whitened = np.linalg.solve(
        factors["dirty"], (vectors - fits_by_cohort["dirty"].centre).T
    )
    assert distances == pytest.approx((whitened**2).sum(axis=0))
    assert (distances > chi_squared_quantile(0.999, 3)).sum() == pytest.approx(
        1000, abs=10
    )


def test_drops_low_quality_documents_and_keeps_cohort_inliers(spark_at_scale):
    rng = Random(3)
    compounds = [word * 4 for word in VOCABULARY]
    inliers = [
        (random_text(rng, 80), "en", rng.choice(["web", None])) for _ in range(150)
    ]
    inliers += [(random_text(rng, 80, compounds), "de", "web") for _ in range(40)]
    inliers += [
        (random_text(rng, 80).replace(" ", " | "), "en", "tables") for _ in range(30)
    ]
    inliers += [
        (random_text(rng, 80, compounds), "de", "rare source"),
        (random_text(rng, 20_000), None, None),
        inliers[0],
    ]
    # Synthetic low-quality texts, plus texts that would be inliers only in a different cohort.
    outliers = [
        (random_text(rng, 80).upper(), "en", None),
        (random_text(rng, 80).replace(" ", "### "), "xx", "rare source"),
    ]
    outliers += [
        (inliers[150][0], "en", "web"),
        (inliers[190][0], "en", "web"),
        (None, "en", "web"),
    ]
    rows = [(index % 100, *row) for index, row in enumerate(inliers + outliers)]
    filtered_df = drop_low_quality(
        documents(spark_at_scale, rows), QualityRules(min_cohort=30)
    )
    assert to_multiset(filtered_df) == to_multiset(
        with_colliding_columns(rows[: len(inliers)])
    )


def test_quality_filter_does_not_duplicate_distance_expressions_in_plan(
    spark, monkeypatch, capsys
):
    def explain_and_store(df):
        df.explain()
        return store(df)

    monkeypatch.setattr(quality_rules, "store", explain_and_store)
    rows = [(1, random_text(Random(5), 40)), (2, "too short")]
    assert to_multiset(drop_low_quality(documents(spark, rows))) == to_multiset(
        with_colliding_columns(rows[:1])
    )
    assert capsys.readouterr().out.count(".centre[0]") == 1
