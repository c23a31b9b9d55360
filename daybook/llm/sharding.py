"""Partition documents into equal-sized shards that co-locate linked documents, using Spark built-in functions.

Implements balanced label propagation (Ugander and Backstrom, 2013). Linked documents are initially assigned
round-robin. Each iteration uses a join to find the shard holding most of a document's neighbours, and quotas
limit the moves between each pair of shards so that none exceeds its capacity. Unlinked documents fill the
remaining capacity.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from graphlib import CycleError, TopologicalSorter
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.corpus import select_keyed_text
from daybook.llm.numbering import with_row_numbers
from daybook.llm.steps import (
    CorpusFacts,
    create_integer_table,
    lookup,
    store,
    join_summary,
)
from daybook.sources.scratch import StagedResult

_ID_BYTES = 8
_EARLY_STOPPING_PATIENCE = 2
_GROUP_WEIGHT = 1024


def build_duplicate_edges(docs: DataFrame) -> DataFrame:
    """Build an edge from each duplicate (``doc_id``) to the lowest id with the same text (``other_id``).

    Null text is treated as empty. A fixed total ``weight`` is split across each group's edges, so that a
    very large group cannot displace small ones from a shard.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    digests = store(select_keyed_text(docs).select("doc_id", digest))
    groups = digests.frame.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("count")
    )
    duplicates = join_summary(
        digests.frame, digests.rows, "digest", groups.filter("count > 1")
    )
    weight = F.ceil(_GROUP_WEIGHT / F.col("count")).alias("weight")
    return duplicates.filter("doc_id <> other_id").select("doc_id", "other_id", weight)


def assign_shards(
    docs: DataFrame, edges: DataFrame, shards: int, max_steps: int = 20
) -> DataFrame:
    """Assign rows to ``shards`` shards whose row counts differ by at most one, keeping the edge cut small.

    ``edges`` (``doc_id``, ``other_id`` and an optional positive integer ``weight``) are undirected, and the
    weights of repeated edges are summed. Returns one row per input row: ``doc_id``, ``size`` (the text's
    UTF-8 bytes plus 8 for the id), ``text_crc32``, ``shard`` and ``slot``, the zero-based position in the
    shard. Only counts per shard pair are collected to the driver.

    Null text is treated as empty. Rows with a null or duplicate id are treated as unlinked, and edges to
    unknown ids are ignored. A group larger than a shard overflows into others. Empty input returns no rows.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(text_bytes).cast("long") + _ID_BYTES).alias("size")
    staged_docs = store(
        select_keyed_text(docs).select(
            "doc_id", size, F.crc32(text_bytes).alias("text_crc32")
        )
    )
    capacities = [
        staged_docs.rows // shards + (shard < staged_docs.rows % shards)
        for shard in range(shards)
    ]

    labels = _propagate_labels(
        staged_docs, _symmetrise_edges(edges), capacities, max_steps
    )
    shard_counts = Counter(dict(labels.groupBy("shard").count().collect()))
    labelled = store(
        staged_docs.frame.join(lookup(labels, shard_counts.total()), "doc_id", "left")
    ).frame
    linked = with_row_numbers(
        labelled.filter("shard IS NOT NULL"), ["shard"], ["doc_id"], "slot"
    )
    return linked.unionByName(
        _fill_remaining_capacity(
            labelled.filter("shard IS NULL"), shard_counts, capacities
        )
    )


def compute_move_quotas(
    requested: Mapping[tuple[int, int], int], free_slots: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Return how many ``requested`` moves to grant per (source, target) pair, given each shard's ``free_slots``.

    Moves that form a cycle, such as a swap, leave shard sizes unchanged and are granted first. The rest use
    the remaining capacity in topological order, so each shard's outgoing moves precede its incoming ones.
    """
    pending = Counter(requested)
    free_slots = list(free_slots)
    for source, target in requested:
        _cancel_cycle(pending, [(source, target), (target, source)])
    shard_rank = {
        shard: rank for rank, shard in enumerate(_cancel_cycles_and_sort(pending))
    }
    for source, target in sorted(
        +pending, key=lambda pair: (shard_rank[pair[1]], pair[0])
    ):
        granted = min(pending[source, target], free_slots[target])
        pending[source, target] -= granted
        free_slots[target] -= granted
        free_slots[source] += granted
    return {pair: count - pending[pair] for pair, count in requested.items()}


def _cancel_cycles_and_sort(pending: Counter[tuple[int, int]]) -> list[int]:
    """Cancel all cycles in ``pending`` in place, and return the shards in topological order, targets before sources."""
    while True:
        sorter = TopologicalSorter()
        for source, target in sorted(+pending):
            sorter.add(source, target)
        try:
            return list(sorter.static_order())
        except CycleError as error:
            _cancel_cycle(pending, list(pairwise(reversed(error.args[1]))))


def _cancel_cycle(
    pending: Counter[tuple[int, int]], cycle: list[tuple[int, int]]
) -> None:
    pending.subtract(dict.fromkeys(cycle, min(pending[pair] for pair in cycle)))


def _symmetrise_edges(edges: DataFrame) -> StagedResult:
    weight = "weight" if "weight" in edges.columns else "1"
    typed_edges = edges.selectExpr(
        "bigint(doc_id) AS one",
        "bigint(other_id) AS other",
        f"bigint({weight}) AS weight",
    )
    valid_edges = typed_edges.filter("one <> other AND weight > 0")
    return store(
        valid_edges.selectExpr(
            "stack(2, one, other, other, one) AS (doc_id, neighbour)", "weight"
        )
    )


def _propagate_labels(
    docs: StagedResult, neighbours: StagedResult, capacities: list[int], max_steps: int
) -> DataFrame:
    """Return the ``shard`` of each linked document with a unique id, from the iteration with the smallest edge cut."""
    unique_ids = docs.frame.groupBy("doc_id").count().filter("count = 1")
    nodes = store(
        neighbours.frame.select("doc_id")
        .distinct()
        .join(unique_ids, "doc_id")
        .drop("count"),
        docs.rows,
    ).frame
    # Add self-loops so that the same join also returns each document's current shard.
    self_loops = nodes.selectExpr("doc_id", "doc_id AS neighbour", "0L AS weight")
    edges = CorpusFacts(neighbours.frame.union(self_loops), ["neighbour"])
    labels = with_row_numbers(nodes, [], ["doc_id"], "turn").selectExpr(
        "doc_id", f"int(turn % {len(capacities)}) AS shard"
    )
    best, best_step = None, 0
    for step in range(max_steps + 1):
        labels = store(labels, neighbours.rows)
        neighbour_labels = edges.join(
            labels.frame.withColumnRenamed("doc_id", "neighbour"), labels.rows, "inner"
        )
        proposals = store(
            _propose_moves(neighbour_labels, step),
            neighbours.rows,
            cut=F.coalesce(F.sum("cut"), F.lit(0)),
        )
        if best is None or proposals.metrics["cut"] < best.metrics["cut"]:
            best, best_step = proposals, step
        if not best.metrics["cut"] or step - best_step >= _EARLY_STOPPING_PATIENCE:
            break
        labels = _apply_moves(proposals.frame, capacities)
    return best.frame.select("doc_id", "shard")


def _propose_moves(neighbour_labels: DataFrame, step: int) -> DataFrame:
    """Return each document's current ``shard``, ``cut`` edge weight, preferred ``target`` shard and ``gain`` from moving.

    Documents move towards lower-id and higher-id neighbours on alternate steps, so that pairs do not oscillate.
    Zero-gain moves are also proposed, which frees capacity for other documents when all shards are full.
    """
    shard_votes = neighbour_labels.groupBy("doc_id", "shard").agg(
        F.expr("sum(weight) AS votes"),
        F.expr("bool_or(neighbour = doc_id) AS home"),
        F.expr(f"bool_or(neighbour {'>' if step % 2 else '<'} doc_id) AS allowed"),
    )
    ranking_key = f"struct(votes, NOT home, xxhash64(doc_id, shard, {step}), shard)"
    choices = shard_votes.groupBy("doc_id").agg(
        F.expr("max(shard) FILTER (WHERE home) AS shard"),
        F.expr("max(votes) FILTER (WHERE home) AS at_home"),
        F.expr("sum(votes) AS links"),
        F.expr(f"max({ranking_key}) FILTER (WHERE home OR allowed) AS best"),
    )
    return choices.filter("shard IS NOT NULL").selectExpr(
        "doc_id",
        "shard",
        "links - at_home AS cut",
        "best.shard AS target",
        "best.votes - at_home AS gain",
    )


def _apply_moves(proposals: DataFrame, capacities: list[int]) -> DataFrame:
    """Apply proposed moves within their quotas, prioritising higher gains, and return the updated labels."""
    proposals = proposals.withColumn("urgency", F.expr("-ceil(log2(gain + 1))"))
    free_slots = list(capacities)
    moves_by_priority = defaultdict(Counter)
    granted = Counter()
    for source, target, priority, count in (
        proposals.groupBy("shard", "target", "urgency").count().collect()
    ):
        free_slots[source] -= count
        if source != target:
            moves_by_priority[priority][source, target] = count
    for requested in accumulate(
        moves_by_priority[priority] for priority in sorted(moves_by_priority)
    ):
        for (source, target), count in compute_move_quotas(
            requested - granted, free_slots
        ).items():
            granted[source, target] += count
            free_slots[source] += count
            free_slots[target] -= count
    quota_rows = [(*pair, quota) for pair, quota in granted.items()]
    quotas = lookup(
        create_integer_table(
            proposals.sparkSession, quota_rows, ["shard", "target", "quota"]
        ),
        len(quota_rows),
    )

    ranked = with_row_numbers(
        proposals.filter("shard <> target"),
        ["shard", "target"],
        ["doc_id"],
        "turn",
        first_by=["urgency"],
    )
    moved = ranked.join(quotas, ["shard", "target"]).selectExpr(
        "doc_id", "if(turn < quota, target, shard) AS shard"
    )
    return (
        proposals.filter("shard = target").select("doc_id", "shard").unionByName(moved)
    )


def _fill_remaining_capacity(
    unlinked: DataFrame, shard_counts: Mapping[int, int], capacities: list[int]
) -> DataFrame:
    """Assign unlinked rows to the free slots, filling shards in order."""
    ends = list(
        accumulate(
            capacity - shard_counts[shard] for shard, capacity in enumerate(capacities)
        )
    )
    slot_offsets = F.lit([capacity - end for capacity, end in zip(capacities, ends)])
    numbered = with_row_numbers(unlinked, [], ["doc_id", "text_crc32"], "turn")
    assigned = numbered.withColumn(
        "shard", F.size(F.filter(F.lit(ends), lambda end: end <= F.col("turn")))
    )
    return assigned.withColumn(
        "slot", F.col("turn") + slot_offsets[F.col("shard")]
    ).drop("turn")
