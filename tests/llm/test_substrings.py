"""Test substring deduplication against a brute-force index of all word windows."""

from __future__ import annotations

from random import Random

import pytest

from daybook.llm.substrings import (
    remove_duplicate_spans,
    find_shared_windows,
    deduplicate_substrings,
)
from tests.llm.made_up import (
    documents,
    edge_case_rows,
    random_text,
    rank,
    split,
    windows,
    with_colliding_columns,
)
from tests.support import to_multiset


def make_overlapping_documents(width):
    """Build documents from random words and spans of a shared text, some slightly shorter than ``width``."""
    rng = Random(width)
    shared_words = random_text(rng, 12 * width).split()

    def sample_span():
        start = rng.randrange(9 * width)
        size = rng.choice([width // 2, width - 1, width, width + 1, 3 * width])
        return rng.choice([" ", "\n", " \t"]).join(shared_words[start : start + size])

    texts = [
        " ".join(
            rng.choice([sample_span, lambda: random_text(rng, 9)])() for _ in range(4)
        )
        for _ in range(40)
    ]
    texts += [
        "la " * (width - 1),
        "la " * width,
        "la " * 4 * width,
        "LA " * width,
        f"{random_text(rng, width)} " * 3,
    ]
    texts += [texts[0]] * 30
    return [*zip(rng.sample(range(500), len(texts)), texts), *edge_case_rows()]


@pytest.mark.parametrize("width", [50, 7])
def test_removes_only_words_in_windows_seen_in_earlier_documents(spark_at_scale, width):
    rows = make_overlapping_documents(width)
    first_rank = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for window in windows(split(text), width):
            first_rank.setdefault(window, rank(doc_id))
    expected = []
    for doc_id, text in rows:
        words = split(text)
        starts = [
            start
            for start, window in enumerate(windows(words, width))
            if first_rank[window] < rank(doc_id)
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected.append(
            (
                doc_id,
                remaining_words,
                len(words),
                len(removed_positions),
                tuple(sorted(removed_positions)),
            )
        )

    actual = remove_duplicate_spans(
        documents(spark_at_scale, rows, partitions=5), width
    ).collect()
    assert to_multiset(expected) == to_multiset(
        (
            doc_id,
            tuple(split(text)),
            n_words,
            n_removed,
            tuple(position for span in spans for position in range(*span)),
        )
        for doc_id, text, n_words, n_removed, spans in actual
    )


def test_deduplication_preserves_whitespace_and_other_columns(spark):
    passage = "p1 p2 p3 p4 p5"
    unchanged_rows = [(1, f" {passage}\n"), (4, None), (5, " ")]
    rows = [*unchanged_rows, (2, f"é  b\n\n{passage} c\td {passage} "), (3, passage)]
    assert to_multiset(
        deduplicate_substrings(documents(spark, rows), 5)
    ) == to_multiset(with_colliding_columns([*unchanged_rows, (2, "é  b\n\nc\td")]))


def test_window_length_doubles_until_no_candidates_remain(spark):
    rng = Random(5)
    short_text = random_text(rng, 15)
    long_text = random_text(rng, 16)
    rows = [
        (1, short_text),
        (2, f"a {short_text}"),
        (3, f"{long_text} b"),
        (4, f"c {long_text} d"),
        (5, random_text(rng, 99)),
    ]
    levels = find_shared_windows(documents(spark, rows), 8)
    assert [(length, shared.rows) for length, shared in levels] == [
        (2, 4),
        (4, 4),
        (8, 4),
        (16, 2),
        (32, 0),
    ]


def test_spark_can_count_shared_windows_per_document(spark):
    passage = random_text(Random(6), 12)
    rows = [(1, passage), (2, f"a {passage}"), (3, random_text(Random(7), 12))]
    shared = next(
        level
        for length, level in find_shared_windows(documents(spark, rows), 8)
        if length == 8
    )
    assert to_multiset(
        shared.frame.selectExpr("doc_key", "size(marks)")
    ) == to_multiset([(1, 5), (2, 5)])
