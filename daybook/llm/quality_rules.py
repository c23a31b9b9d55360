"""Filter out documents that are statistical outliers for their language and source.

Two fixed rules are applied first. Documents that pass are compared with a robust estimate of their
cohort's distribution, so thresholds need no per-language tuning and outliers cannot mask themselves by
inflating the covariance. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.corpus import (
    KEY,
    WORD_PATTERN,
    count_covered_words,
    key_columns,
    extract_words,
)
from daybook.llm.robust_covariance import chi_squared_quantile, fit_mcd, with_distance
from daybook.llm.steps import CorpusFacts, lookup, store

STATISTICS = "n_words word_chars n_symbols n_capitals n_stutters n_lines n_dup_lines n_repeat_words".split()
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 5

# Each feature expression maps to its scale: the size of a difference considered negligible. Log and
# square-root transforms make the ratios approximately normal.
_FEATURE_SCALES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_stutters / n_words)": 0.07,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    windows. Its distance from its cohort must not exceed the ``1 - rejected_share`` quantile expected under
    a normal distribution. Cohorts are grouped by the ``by`` columns and estimated from their most concentrated
    ``support`` fraction. A cohort with fewer than ``min_cohort`` documents is rolled up by dropping grouping
    columns from the right, falling back to the whole corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    by: Sequence[str] = ("lang", "source")
    support: float = 0.75
    min_cohort: int = 50
    rejected_share: float = 1e-6


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``distance`` and ``kept`` for each input row.

    ``distance`` is the squared Mahalanobis distance. It is null if a fixed rule failed or the whole corpus
    is too small for an estimate, in which case only the fixed rules apply. The output ends with the
    document's key and ``traits``, the values of its cohort columns.

    Null or empty text has no words and fails. A null language or source is treated as an ordinary value.
    Duplicate rows are all counted and get the same result. Empty input returns no rows.
    """
    cohort_values = _cohort_values(rules)
    stats_df = text_statistics(
        docs.select(F.col("doc_id").cast("long"), *key_columns(), cohort_values, "text")
    )
    too_short = F.col("n_words") < max(rules.min_words, 1)
    base_failed = too_short | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    vector = F.array(
        *(
            F.expr(feature_expr) / scale
            for feature_expr, scale in _FEATURE_SCALES.items()
        )
    )
    features_df = store(
        stats_df.withColumns(
            {"base_failed": base_failed, "vector": F.when(~base_failed, vector)}
        )
    ).frame

    cohort_keys = [
        F.to_json(F.slice("traits", 1, depth)) for depth in range(len(rules.by), -1, -1)
    ]
    points_df = features_df.filter("NOT base_failed").select(
        F.explode(F.array(*cohort_keys)).alias("cohort"), "vector"
    )
    estimates = fit_mcd(
        points_df, len(_FEATURE_SCALES), rules.support, rules.min_cohort
    )

    scored_df = features_df.withColumn("narrowest", F.lit(None))
    for cohort_key in cohort_keys:
        facts = CorpusFacts(
            scored_df.withColumn("cohort", cohort_key),
            ["cohort"],
            features_df.withColumn("cohort", cohort_key),
        )
        joined_df = facts.join(estimates.frame, estimates.rows)
        scored_df = joined_df.select(
            *features_df.columns, F.coalesce("narrowest", "estimate").alias("narrowest")
        )
    scored_df = with_distance(
        scored_df.withColumnRenamed("narrowest", "estimate"), len(_FEATURE_SCALES)
    )
    max_distance = chi_squared_quantile(1 - rules.rejected_share, len(_FEATURE_SCALES))
    passed = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0)) <= max_distance)
    return scored_df.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "distance",
        passed.alias("kept"),
        *KEY,
        "traits",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    join_keys = [*KEY, "traits"]
    # Materialise the results before filtering. Otherwise Spark inlines the distance's entire triangular solve
    # into the predicate, and compiling that takes hundreds of megabytes regardless of input size.
    results = store(evaluate_quality(docs, rules).select(*join_keys, "kept"))
    rejected = store(results.frame.filter("NOT kept").select(join_keys).distinct())
    results.discard()
    keyed_df = docs.select(
        *key_columns(), _cohort_values(rules), F.struct("*").alias("row")
    )
    return keyed_df.join(
        lookup(rejected.frame, rejected.rows), join_keys, "left_anti"
    ).select("row.*")


def text_statistics(frame: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the ``STATISTICS`` columns.

    ``word_chars`` counts code points in words, ``n_stutters`` words equal to the previous word,
    ``n_lines`` lines containing a word, ``n_dup_lines`` those that duplicate an earlier line, and
    ``n_repeat_words`` words covered by five-word windows that occur more than once.
    """
    other_cols = [name for name in frame.columns if name != "text"]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenised_df = frame.withColumns({"words": extract_words(text), "lines": lines})
    stat_exprs = [
        F.size("words"),
        F.length(F.array_join("words", "")),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        F.regexp_count(text, F.lit(r"\p{Lu}")),
        F.size(F.filter("words", lambda word, i: word == F.get("words", i - 1))),
        F.size("lines"),
        F.size("lines") - F.size(F.array_distinct("lines")),
        F.coalesce(count_covered_words(F.col("repeats"), _REPEAT_WINDOW), F.lit(0)),
    ]
    stat_cols = (
        expr.cast("long").alias(name) for name, expr in zip(STATISTICS, stat_exprs)
    )
    return _with_repeats(tokenised_df).select(*other_cols, *stat_cols)


def _with_repeats(frame: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start indices of repeated windows in ``words``, or null if there are none."""
    words = F.col("words")
    sorted_windows = F.col("ordered")
    offsets = range(1, _REPEAT_WINDOW)
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0))
    )
    window_hashes = F.transform(
        start_words,
        lambda word, i: F.xxhash64(word, *(words[i + offset] for offset in offsets)),
    )
    indexed_windows = F.transform(
        "windows", lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")

    def equals_neighbour(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            F.get(sorted_windows, i - 1)["window"],
            F.get(sorted_windows, i + 1)["window"],
        )

    return (
        frame.withColumn("windows", window_hashes)
        .withColumn("ordered", F.when(has_repeats, F.sort_array(indexed_windows)))
        .withColumn(
            "repeats", F.sort_array(F.filter(sorted_windows, equals_neighbour)["start"])
        )
    )


def _cohort_values(rules: QualityRules) -> Column:
    return (
        F.array(*(F.col(name).cast("string") for name in rules.by))
        .cast("array<string>")
        .alias("traits")
    )
