"""Test that sharding keeps shard sizes balanced and the edge cut small."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import permutations
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.sharding import (
    assign_shards,
    build_duplicate_edges,
    compute_move_quotas,
)
from daybook.llm.steps import create_integer_table
from tests.llm.made_up import documents, edge_case_rows
from tests.support import to_multiset


def assert_balanced_and_contiguous(assignments, shards):
    slots = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(shards)
    ]
    assert sum(map(len, slots)) == len(assignments)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.sampled_from(list(permutations(range(4), 2))),
        st.integers(1, 20) | st.integers(1, 10**12),
    ),
    st.lists(st.integers(0, 5), min_size=4, max_size=4),
)
def test_quotas_respect_capacity_and_only_reject_moves_to_full_shards(
    requested_moves, free_slots
):
    quotas = compute_move_quotas(requested_moves, free_slots)
    remaining_slots = list(free_slots)
    for (source, target), quota in quotas.items():
        remaining_slots[source] += quota
        remaining_slots[target] -= quota
    assert min(remaining_slots) >= 0
    assert all(
        0 <= quotas[shard_pair] <= count
        for shard_pair, count in requested_moves.items()
    )
    assert all(
        quotas[shard_pair] == count or not remaining_slots[shard_pair[1]]
        for shard_pair, count in requested_moves.items()
    )


def test_quotas_allow_cyclic_moves_between_full_shards():
    assert compute_move_quotas({(0, 1): 5, (1, 2): 7, (2, 0): 6}, [0, 0, 0]) == {
        (0, 1): 5,
        (1, 2): 5,
        (2, 0): 5,
    }


def test_duplicates_are_colocated_unless_group_exceeds_shard_capacity(spark_at_scale):
    texts = (
        ["huge group"] * 150
        + [f"group {n % 30}" for n in range(100)]
        + [f"single {n}" for n in range(180)]
    )
    rows = [*enumerate(texts), *edge_case_rows()]
    docs = documents(spark_at_scale, rows)
    assignments = assign_shards(docs, build_duplicate_edges(docs), 5).collect()
    assert_balanced_and_contiguous(assignments, 5)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert to_multiset(row[:3] for row in assignments) == to_multiset(
        (doc_id, len(payload) + 8, zlib.crc32(payload)) for doc_id, payload in encoded
    )

    shards_by_text = defaultdict(list)
    for row in sorted(row for row in assignments if row.doc_id in range(len(texts))):
        shards_by_text[texts[row.doc_id]].append(row.shard)
    large_group_shards = shards_by_text.pop("huge group")
    assert all(len(set(group_shards)) == 1 for group_shards in shards_by_text.values())
    assert large_group_shards.count(large_group_shards[0]) >= 0.8 * len(rows) / 5


def test_communities_are_colocated_even_when_all_shards_are_full(spark):
    rng = Random(13)
    edges = [
        (src, rng.randrange(src % 4, 200, 4)) for src in range(200) for _ in range(8)
    ] + [(1, 7777)]
    docs = documents(spark, [(doc_id, "") for doc_id in range(200)])
    assignments = assign_shards(
        docs, create_integer_table(spark, edges, ["doc_id", "other_id"]), 4
    ).collect()
    assert_balanced_and_contiguous(assignments, 4)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    # Random assignment would cut 75% of the edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges[:-1]
    ) < 0.3 * len(edges)


def test_fewer_documents_than_shards(spark):
    docs = documents(spark, [(1, "same"), (2, "same"), (3, None)])
    assert_balanced_and_contiguous(
        assign_shards(docs, build_duplicate_edges(docs), 24).collect(), 24
    )
