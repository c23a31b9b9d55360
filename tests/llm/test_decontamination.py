"""Test benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

from random import Random

import pytest

from daybook.llm.corpus import KEY
from daybook.llm.decontamination import (
    WORD_PATTERN,
    measure_contamination,
    drop_contaminated,
)
from daybook.sources.literals import create_literal_df
from tests.llm.made_up import (
    documents,
    edge_case_rows,
    random_text,
    split,
    windows,
    with_colliding_columns,
)
from tests.support import to_multiset

RANDOM = Random(1)
LONG = random_text(RANDOM, 40)
OTHER = random_text(RANDOM, 13)
BENCHMARK_ITEMS = [
    (10, LONG),
    (9, f"{OTHER} {LONG[:110]}"),
    (2, "One"),
    (3, "É é"),
    (4, "ba ba ba"),
    (6, None),
    (7, "?!"),
]
BENCHMARK_ITEMS += [
    (5, "who is it, Sam or Max?"),
    (None, "nobody owns this item"),
    (10, LONG),
    (11, "ba " * 14),
]
TEXTS = [
    LONG.upper().replace(" ", ",\n"),
    " ".join(LONG.split()[5:17]),
    " ".join(LONG.split()[27:]),
    " ".join(reversed(LONG.split())),
    f"{OTHER} {random_text(RANDOM, 247)}",
    f"{random_text(RANDOM, 248)} {OTHER}",
    f"{OTHER} {LONG} one {LONG}",
    "é é É É ba ba",
    "ba " * 500,
    "who is it sam or",
    "is it sam or max - nobody owns this item",
]
ROWS = [
    *enumerate(TEXTS),
    (0, random_text(RANDOM, 30)),
    (2, TEXTS[2]),
    (None, LONG),
    *edge_case_rows(),
]


def benchmark(spark, items):
    return create_literal_df(
        spark,
        ({"item_id": item_id, "text": text} for item_id, text in items),
        "item_id long, text string",
    )


def expected_contamination(doc_id, text):
    words = split(text, True, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        if item_words := split(item_text, True, WORD_PATTERN):
            width = min(len(item_words), 13)
            item_ngrams = set(windows(item_words, width))
            for start in (
                start
                for start, ngram in enumerate(windows(words, width))
                if ngram in item_ngrams
            ):
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    item_ids = ",".join(sorted(map(str, matched_ids - {None})))
    return (
        doc_id,
        len(words),
        len(matched_positions),
        item_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize(("session", "shingle"), [("spark", 4), ("spark_at_scale", 2)])
def test_contamination_matches_brute_force_search(request, session, shingle):
    spark = request.getfixturevalue(session)
    actual = (
        measure_contamination(
            documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS), shingle=shingle
        )
        .drop(*KEY)
        .collect()
    )
    expected = [expected_contamination(*row) for row in ROWS]
    assert to_multiset(
        (*row[:3], ",".join(row.item_ids), row.contaminated) for row in actual
    ) == to_multiset(expected)
    assert [row[-1] for row in expected[:6]] == [True, False, True, False, True, False]


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_df = drop_contaminated(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert to_multiset(clean_df) == to_multiset(
        with_colliding_columns(
            row for row in ROWS if not expected_contamination(*row)[-1]
        )
    )


def test_empty_benchmark_produces_no_matches(spark):
    actual = measure_contamination(
        documents(spark, ROWS[:2]), benchmark(spark, [])
    ).select("n_words", "n_hit", "contaminated")
    assert to_multiset(actual) == to_multiset([(40, 0, False), (12, 0, False)])
