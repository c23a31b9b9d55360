"""Test near-duplicate grouping against exact pairwise Jaccard similarity."""

from __future__ import annotations

from itertools import combinations
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import near_duplicates
from daybook.llm.minhash import ShingleSets
from daybook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from daybook.sources.scratch import stage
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


def shingles(text):
    words = split(text, lower=True)
    return set(windows(words, min(len(words), 5))) if words else set()


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def edge_case_texts():
    rng = Random(6)
    original = random_text(rng, 150)
    footer = random_text(rng, 100)
    chain_text = random_text(rng, 400)
    threshold_text = random_text(rng, 104)
    texts = [
        apply_random_edits(rng, original, rng.randint(0, 7)) for _ in range(80)
    ] + [original.upper()] * 40
    texts += [f"{random_text(rng, rng.randint(8, 40))} {footer}" for _ in range(60)]
    # A transitive chain whose ends share no shingles, and pairs with similarity exactly 0.75 and just below.
    texts += [
        " ".join(chain_text.split()[start : start + 100]) for start in range(0, 300, 12)
    ]
    texts += [
        threshold_text,
        " ".join(threshold_text.split()[:79]),
        " ".join(threshold_text.split()[26:]),
    ]
    return [
        *texts,
        "a b c",
        "A  b\nC",
        "a b c d",
        "c b a",
        "ha " * 9,
        "ha " * 5,
        "ha " * 4,
    ]


def test_groups_match_connected_components_of_similarity_graph(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TILE_SETS", 7)
    texts = edge_case_texts()
    rows = [*zip(Random(7).sample(range(999), len(texts)), texts), *edge_case_rows()]
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 4 * overlap >= 3 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    component_ids = [
        min((rows[member][0] for member in group), key=rank) for group in groups
    ]

    actual = near_duplicate_groups(documents(spark_at_scale, rows)).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        zip((doc_id for doc_id, _ in rows), map(len, shingle_sets), component_ids)
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_prunes_members_that_cannot_link_to_another_group(spark):
    mixed_bucket_rows = [(1, node, 0, 10 if node == 0 else 1) for node in range(200)]
    single_label_rows = [(2, node, 0, 10) for node in range(200)]
    rows = [
        *mixed_bucket_rows,
        *single_label_rows,
        (1, 500, 500, -5),
        (1, 501, 501, -11),
    ]
    members = stage(
        spark.createDataFrame(rows, "bucket long, node long, label long, slack long")
    )
    assert to_multiset(
        near_duplicates._filter_leader_candidates(members).select("node", "leader")
    ) == to_multiset([(500, 0)])
    linkable_df = near_duplicates._filter_linkable_members(members.frame, members.rows)
    assert to_multiset(linkable_df.select("bucket", "node")) == to_multiset(
        [(1, 0), (1, 500)]
    )


def test_large_group_is_not_reprocessed_per_lsh_table(spark):
    rng = Random(10)
    original = random_text(rng, 100)
    texts = [apply_random_edits(rng, original, 1) for _ in range(60)] + [
        original,
        " ".join(original.split()[:70]),
    ]
    with mock.patch.object(
        near_duplicates, "_with_slack", wraps=near_duplicates._with_slack
    ) as with_slack_spy:
        actual = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert [row.component_id for row in sorted(actual.collect())] == [0] * 61 + [61]
    assert with_slack_spy.call_args.args[0].rows < 10 * len(texts)


def test_merges_only_heavily_overlapping_buckets(spark_at_scale):
    group = [
        (bucket, node, 0)
        for bucket in range(10)
        for node in range(30)
        if node != bucket
    ]
    group += [(bucket, 50 + bucket % 2, 50 + bucket % 2) for bucket in range(10)]
    chain = [
        (bucket, node, 100)
        for bucket in range(100, 110)
        for node in (bucket, bucket + 1)
    ]
    chain += [(bucket, bucket + 100, bucket + 100) for bucket in range(100, 110)]
    members = stage(
        spark_at_scale.createDataFrame(
            group + chain, "bucket long, node long, label long"
        )
    )
    merged_df = near_duplicates._pool_buckets(
        stage(near_duplicates._filter_mixed_buckets(members.frame, members.rows))
    ).frame
    merged_rows = merged_df.filter("node < 100").collect()
    assert len({row.bucket for row in merged_rows}) == 1
    assert to_multiset(row[1:] for row in merged_rows) == to_multiset(
        {row[1:] for row in group}
    )
    assert to_multiset(merged_df.filter("node >= 100")) == to_multiset(chain)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = Random(8)
    text = random_text(rng, 100)
    other_text = random_text(rng, 100)
    expected = [(1, text), (2, other_text), (3, None), (4, None), (None, "no id")]
    rows = [
        *expected,
        (1, text),
        (2, f"{text} more"),
        (None, other_text),
        (None, "no id"),
    ]
    assert to_multiset(drop_near_duplicates(documents(spark, rows))) == to_multiset(
        with_colliding_columns(expected)
    )


def test_half_key_collision_rate_matches_theory_and_bitmaps_never_overestimate_distance():
    rng = Random(9)
    full_texts = [random_text(rng, 104) for _ in range(2000)]
    shingle_sets = ShingleSets.of(
        pa.array(full_texts + [" ".join(text.split()[:79]) for text in full_texts]), 5
    )
    collision_counts = np.equal(*np.split(shingle_sets.half_keys(24, 3), 2)).sum(axis=1)
    collision_prob = 0.75**3
    assert collision_counts.mean() == pytest.approx(24 * collision_prob, rel=0.02)
    assert collision_counts.var() == pytest.approx(
        24 * collision_prob * (1 - collision_prob), rel=0.1
    )
    assert SimilarityConfig().miss_chance(0.75) < 1 / 27_000
    assert (
        np.bitwise_count(
            np.bitwise_xor(*np.split(shingle_sets.parity_bitmaps().view(np.uint64), 2))
        )
        .sum(axis=1)
        .max()
        == 25
    )
