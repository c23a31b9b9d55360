"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each shingle set gets ``m`` half-band keys, and each pair of them forms the key of one hash table. The
``m (m - 1) / 2`` tables therefore need about the square root of the MinHash count of independent bands.
Sets that share a bucket are candidates, and every edge is verified against the full shingle sets.

The algorithm avoids enumerating all pairs in a bucket. Identical sets are deduplicated first, then each set
is verified against one bucket leader, which connects nearly every duplicate group. Only buckets that still
span several components are revisited, merged where they overlap and pruned without false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import matrix_to_lists, to_lists
from daybook.llm.corpus import (
    KEY,
    NULL_ID_SENTINEL,
    array_sum,
    select_keyed_text,
    select_keyed_rows,
)
from daybook.llm.minhash import ShingleSets
from daybook.llm.steps import CorpusFacts, lookup, store, join_summary
from daybook.llm.tasks import map_blocks
from daybook.operators.components import connected_components, relabel
from daybook.sources.scratch import StagedResult, StagedTable

_SKETCH_SCHEMA = (
    "doc_key long, text_key long, doc_id long, node long, size long, halves array<long>"
)
_SKETCH_BLOCK_BYTES = 512 << 10
_TILE_SETS = 1000
# Maximum ratio of the pair count in a pooled bucket to the pair count in the buckets it replaces.
_POOL_PAIRS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. Recall depends on the number of half-band keys (``halves``) and MinHash values per
    key (``hashes_per_half``). The defaults give 276 tables from 72 hashes, with a false negative rate of
    1 in 28,000 for pairs exactly at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 75
    halves: int = 24
    hashes_per_half: int = 3

    def miss_chance(self, jaccard: float) -> float:
        """Return the probability that two sets this similar share fewer than two half-band keys, and so no bucket."""
        match_prob = jaccard**self.hashes_per_half
        return (1 - match_prob) ** self.halves + self.halves * match_prob * (
            1 - match_prob
        ) ** (self.halves - 1)

    def margin(self, sizes: Column, symmetric_diff_size: Column) -> Column:
        """Return a margin that is non-negative iff two sets match, given their total size and symmetric difference."""
        return (100 - self.min_percent) * sizes - (
            100 + self.min_percent
        ) * symmetric_diff_size


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the document key for each input row.

    ``component_id`` is the smallest ID in the connected component, and ``kept`` flags the document with that ID.
    Shingles and shingle sets are compared by 64-bit fingerprints.

    Null, empty and blank texts have no shingles and match nothing. Null IDs sort last, so they are kept only
    if every ID in the group is null. Rows with the same ID are each grouped by their own text; if they tie
    for the smallest ID in a group, only the rows with one of those texts are kept. Empty input returns no rows.
    """
    docs = select_keyed_text(docs)
    sketches = store(
        map_blocks(
            docs,
            lambda block: _sketch_block(block, similarity),
            _SKETCH_SCHEMA,
            "text",
            _SKETCH_BLOCK_BYTES,
        )
    )
    labels = _find_components(docs, sketches, similarity)
    labelled = CorpusFacts(sketches.frame.drop("halves"), ["node"]).join(
        labels.frame, labels.rows
    )
    members = store(labelled.withColumn("label", F.coalesce("label", "node")))
    sketches.discard()

    groups = (
        members.frame.filter("size > 0")
        .groupBy("label")
        .agg(F.min(F.struct(*KEY)).alias("leader"), _count())
    )
    leader = F.coalesce("leader", F.struct(*KEY))
    return join_summary(
        members.frame, members.rows, "label", groups.filter("count > 1"), "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(leader["doc_key"] < NULL_ID_SENTINEL, leader["doc_key"])
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        (leader == F.struct(*KEY)).alias("kept"),
        *KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per ``near_duplicate_groups`` group, also deduplicating rows by ID and text."""
    key_counts = near_duplicate_groups(docs, similarity).groupBy(*KEY, "kept").count()
    duplicate_keys = store(
        key_counts.filter("NOT kept OR count > 1"), repeated=F.count_if("kept")
    )
    keyed_rows = select_keyed_rows(docs)
    deduplicated = keyed_rows.join(
        lookup(duplicate_keys.frame, duplicate_keys.rows), KEY, "left_anti"
    )
    if num_repeated := duplicate_keys.metrics["repeated"]:
        exact_duplicates = keyed_rows.join(
            lookup(duplicate_keys.frame.filter("kept"), num_repeated), KEY, "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(KEY))
    return deduplicated.select("row.*")


def _count() -> Column:
    return F.count("*").alias("count")


def _sketch_block(
    block: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    sets = ShingleSets.of(block["text"], similarity.shingle_words)
    return pa.record_batch(
        {
            **{name: block[name] for name in [*KEY, "doc_id"]},
            "node": sets.set_prints(),
            "size": np.diff(sets.bounds),
            "halves": matrix_to_lists(
                sets.half_keys(similarity.halves, similarity.hashes_per_half)
            ),
        }
    )


def _find_components(
    docs: DataFrame, sketches: StagedResult, similarity: SimilarityConfig
) -> StagedTable:
    """Return the connected component ``label`` of each distinct shingle set (``node``) that has an edge."""
    members = _bucket_members(sketches.frame, sketches.rows * similarity.halves)
    sets = _build_shingle_sets(docs, sketches, members.frame, similarity)
    graph = _SimilarityGraph(sets, similarity)
    graph.confirm(
        _select_best_candidates(_leader_pairs(members.frame, sets.frame, similarity))
    )

    unresolved = store(
        _filter_mixed_buckets(graph.labelled(members.frame), members.rows), members.rows
    )
    if (
        unresolved.rows
        and (
            scored_members := _with_slack(_pool_buckets(unresolved), sets, similarity)
        ).rows
    ):
        graph.confirm(
            _select_best_candidates(
                _leader_pairs(
                    _filter_leader_candidates(scored_members), sets.frame, similarity
                )
            )
        )
        linkable = _filter_linkable_members(
            graph.labelled(scored_members.frame.select("bucket", "node", "slack")),
            scored_members.rows,
        )
        if (remaining := store(linkable, scored_members.rows)).rows:
            graph.confirm(
                _cross_component_pairs(remaining.frame, sets.frame, similarity)
            )
    for staged in (members, sets, unresolved):
        staged.discard()
    return graph.labels


class _SimilarityGraph:
    """Tracks the connected components formed by the edges verified so far."""

    def __init__(self, sets: StagedResult, similarity: SimilarityConfig) -> None:
        self._sets = sets
        self._similarity = similarity
        self.labels: StagedTable | None = None

    def confirm(self, candidates: DataFrame) -> None:
        """Add an edge for each pair (``node``, ``other``) whose exact Jaccard similarity meets the threshold."""
        ordered_pairs = candidates.selectExpr(
            "least(node, other) AS low", "greatest(node, other) AS high"
        )
        pairs = store(ordered_pairs.distinct(), self._sets.rows)
        # Both sides of these joins are plain shuffles, so Spark automatically splits partitions skewed by a hot leader.
        joined = pairs.frame
        for side in ("high", "low"):
            sets = self._sets.frame.selectExpr(
                f"node AS {side}", f"shingles AS {side}_set"
            )
            joined = joined.join(
                sets.join(lookup(pairs.frame, pairs.rows), side, "left_semi"), side
            )
        sizes = F.size("low_set").cast("long") + F.size("high_set")
        symmetric_diff_size = sizes - 2 * F.size(
            F.array_intersect("low_set", "high_set")
        )
        edges = store(
            joined.filter(
                self._similarity.margin(sizes, symmetric_diff_size) >= 0
            ).select("low", "high")
        )
        if self.labels is None:
            self.labels = store(connected_components(edges))
        elif edges.rows:
            self.labels = self._merged(edges.frame)

    def labelled(self, nodes: DataFrame) -> DataFrame:
        """Add each node's component ``label``. Isolated nodes are labelled with their own ID."""
        return _apply_labels(
            nodes.withColumn("label", F.col("node")), "label", self.labels
        )

    def _merged(self, edges: DataFrame) -> StagedTable:
        """Return the labels after adding ``edges``, searching only the small graph between existing components."""
        component_edges = _apply_labels(
            _apply_labels(edges, "low", self.labels), "high", self.labels
        )
        merged_labels = store(connected_components(store(component_edges)))
        new_nodes = merged_labels.frame.join(
            lookup(self.labels.frame, self.labels.rows), "node", "left_anti"
        )
        return store(
            _apply_labels(self.labels.frame, "label", merged_labels).unionByName(
                new_nodes
            )
        )


def _apply_labels(frame: DataFrame, column: str, labels: StagedTable) -> DataFrame:
    return relabel(frame, [column], labels.frame, labels.rows)


def _bucket_members(sketches: DataFrame, num_half_keys: int) -> StagedTable:
    """Return ``node``, ``bucket`` and ``leader`` for each member of an LSH bucket with multiple nodes."""
    unique_sketches = (
        sketches.filter("size > 0").select("node", "halves").dropDuplicates(["node"])
    )
    half_keys = unique_sketches.select("node", F.explode("halves").alias("half"))
    # A half-band key unique to one set cannot be part of a shared hash table key.
    shared_keys = join_summary(
        half_keys,
        num_half_keys,
        "half",
        half_keys.groupBy("half").count().filter("count > 1"),
    )
    exploded = (
        shared_keys.groupBy("node")
        .agg(F.collect_list("half").alias("halves"))
        .withColumn("one", F.explode("halves"))
    )
    key_pairs = exploded.withColumn("two", F.explode("halves")).filter("one < two")
    entries = store(
        key_pairs.select("node", F.xxhash64("one", "two").alias("key")), num_half_keys
    )

    # Derive the bucket ID from its members so that identical buckets are deduplicated across hash tables.
    buckets = entries.frame.groupBy("key").agg(
        F.bit_xor("node").alias("bucket"), F.min("node").alias("leader"), _count()
    )
    collisions = join_summary(
        entries.frame, entries.rows, "key", buckets.filter("count > 1")
    )
    members = store(collisions.drop("key", "count").distinct(), entries.rows)
    entries.discard()
    return members


def _build_shingle_sets(
    docs: DataFrame,
    sketches: StagedResult,
    members: DataFrame,
    similarity: SimilarityConfig,
) -> StagedTable:
    """Compute ``shingles``, ``size`` and ``bitmap`` for each bucketed node from one representative document."""

    def shingle_block(block: pa.RecordBatch) -> pa.RecordBatch:
        sets = ShingleSets.of(block["text"], similarity.shingle_words)
        shingles = to_lists(sets.prints.view(np.int64), sets.bounds)
        bitmaps = matrix_to_lists(sets.parity_bitmaps())
        return pa.record_batch(
            {
                "node": block["node"],
                "size": np.diff(sets.bounds),
                "bitmap": bitmaps,
                "shingles": shingles,
            }
        )

    unique_nodes = sketches.frame.select("node", *KEY).dropDuplicates(["node"])
    representatives = store(
        unique_nodes.join(members, "node", "left_semi"), sketches.rows
    )
    texts = (
        docs.join(lookup(representatives.frame, representatives.rows), KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingle_sets = map_blocks(
        texts,
        shingle_block,
        "node long, size long, bitmap array<long>, shingles array<long>",
    )
    return store(shingle_sets, shingles=F.sum("size"))


def _leader_pairs(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = (
        members.filter("node <> leader")
        .selectExpr("node", "leader AS other")
        .distinct()
    )
    other_sets = sets.selectExpr(
        "node AS other", "size AS other_size", "bitmap AS other_bitmap"
    )
    return _filter_candidate_pairs(
        pairs.join(other_sets, "other").join(sets.drop("shingles"), "node"), similarity
    )


def _filter_candidate_pairs(
    pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that pass the size and bitmap filters, with an upper bound on their ``margin``."""
    hamming_distance = array_sum(
        F.expr("zip_with(bitmap, other_bitmap, (own, other) -> bit_count(own ^ other))")
    )
    margin = similarity.margin(
        F.expr("size + other_size"),
        F.greatest(F.expr("abs(size - other_size)"), hamming_distance),
    )
    return pairs.select("node", "other", margin.alias("margin")).filter("margin >= 0")


def _select_best_candidates(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("node").agg(F.max_by("other", "margin").alias("other"))


def _component_aggregates() -> list[Column]:
    """Return bucket aggregates: largest component (``main``), member ``count`` and count outside it (``rest``)."""
    return [
        F.max(F.struct("count", "label"))["label"].alias("main"),
        F.sum("count").alias("count"),
        (F.sum("count") - F.max("count")).alias("rest"),
    ]


def _filter_mixed_buckets(members: DataFrame, rows: int) -> DataFrame:
    """Return the members of buckets that span multiple components, with each bucket's ``main`` and ``rest``."""
    buckets = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(*_component_aggregates())
    )
    mixed_members = join_summary(members, rows, "bucket", buckets.filter("rest > 0"))
    return mixed_members.select("bucket", "node", "label", "main", "rest")


def _pool_buckets(members: StagedResult) -> StagedResult:
    """Merge buckets that have the same main component and return the updated memberships.

    A large duplicate group collides in every hash table, each time missing a few members. The pooled bucket
    lists each member once and still covers every original pair. Buckets with too little overlap are not merged.
    """
    pool_members = members.frame.groupBy("main", "node", "label").agg(
        F.sum("rest").alias("pairs"), _count()
    )
    pool_members = store(pool_members, members.rows)
    should_merge = F.expr(
        f"count(1) * count_if(label <> main) <= {_POOL_PAIRS} * sum(pairs) AS pays"
    )
    pools = (
        pool_members.frame.groupBy("main")
        .agg(should_merge, F.sum("count").alias("count"))
        .filter("pays")
    )
    merged = join_summary(
        pool_members.frame, pool_members.rows, "main", pools, "left_semi"
    )
    unmerged = join_summary(
        members.frame, members.rows, "main", pools, "left_anti"
    ).select("bucket", "node", "label")
    result = store(
        unmerged.union(merged.select(F.xxhash64("main"), "node", "label")), members.rows
    )
    pool_members.discard()
    return result


def _with_slack(
    members: StagedResult, sets: StagedResult, similarity: SimilarityConfig
) -> StagedResult:
    """Keep members that share enough shingles with other components to match one, and add their ``slack``.

    A shingle absent from all other components is in the symmetric difference of every cross-component pair
    involving its set. Slack is the set's contribution to the margin after accounting for those shingles.
    A match requires two slacks with a non-negative sum, so the member with the highest slack is tried first.
    This prunes large buckets of documents that only share boilerplate in linear time.
    """
    nodes = store(members.frame.select("node", "label").distinct(), members.rows)
    member_sets = sets.frame.join(lookup(nodes.frame, nodes.rows), "node")
    shingles = member_sets.select(
        "node", "size", "label", F.explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.expr("min(label) <> max(label) AS crosses"), _count()
    )
    shared_shingles = join_summary(
        shingles, sets.metrics["shingles"], "shingle", shingle_stats.filter("crosses")
    )
    shared_counts = shared_shingles.groupBy("node", "size").count()
    eligible_nodes = shared_counts.filter(
        100 * F.col("count") >= similarity.min_percent * F.col("size")
    )
    slacks = eligible_nodes.select(
        "node", similarity.margin(F.col("size"), F.expr("size - count")).alias("slack")
    )
    return store(members.frame.join(slacks, "node"), members.rows)


def _filter_leader_candidates(scored_members: StagedResult) -> DataFrame:
    """Return members that could match their bucket's ``leader`` (highest slack) and are in a different component."""
    leader_expr = F.expr(
        "max(struct(slack AS most, node AS leader, label AS leader_label)) AS best"
    )
    leaders = (
        scored_members.frame.groupBy("bucket")
        .agg(leader_expr, _count())
        .select("bucket", "count", "best.*")
    )
    return join_summary(
        scored_members.frame, scored_members.rows, "bucket", leaders
    ).filter("label <> leader_label AND slack + most >= 0")


def _filter_linkable_members(members: DataFrame, rows: int) -> DataFrame:
    """Return members with enough slack to match a member of another component in the same bucket.

    Each row includes its bucket's ``count``, ``main`` and ``rest`` aggregates. Slack from the rest of a
    member's own component is ignored, so a large duplicate group cannot pass the filter by matching itself.
    """
    components = members.groupBy("bucket", "label").agg(
        _count(), F.max("slack").alias("most")
    )
    slack_window = Window.partitionBy("bucket").orderBy(F.desc("most"), "label")
    buckets = (
        components.withColumn("place", F.row_number().over(slack_window))
        .groupBy("bucket")
        .agg(
            *_component_aggregates(),
            F.min_by("label", "place").alias("best"),
            F.max("most").alias("most"),
            F.expr("max(IF(place > 1, most, NULL)) AS second_most"),
        )
    )
    joined = join_summary(
        members, rows, "bucket", buckets.filter("most + second_most >= 0")
    )
    return joined.filter("slack + IF(label = best, second_most, most) >= 0").drop(
        "best", "most", "second_most"
    )


def _cross_component_pairs(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different components.

    Every such pair has a member outside the main component. Large buckets are tiled to spread the work across tasks.
    """
    member_sketches = members.join(sets.drop("shingles"), "node")
    compare_columns = ["label", "slack", "size", "bitmap"]
    num_tile_rows = F.ceil(F.col("rest") / _TILE_SETS)
    num_tile_columns = F.ceil(F.col("count") / _TILE_SETS)
    non_main_members = member_sketches.filter("label <> main").select(
        "bucket",
        F.pmod("node", num_tile_rows).alias("tile_row"),
        F.explode(F.sequence(F.lit(0), num_tile_columns - 1)).alias("tile_column"),
        "node",
        *compare_columns,
    )
    all_members = member_sketches.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), num_tile_rows - 1)).alias("tile_row"),
        F.pmod("node", num_tile_columns).alias("tile_column"),
        F.col("node").alias("other"),
        *(F.col(name).alias(f"other_{name}") for name in compare_columns),
    )
    tiled_pairs = non_main_members.join(
        all_members, ["bucket", "tile_row", "tile_column"]
    )
    return _filter_candidate_pairs(
        tiled_pairs.filter("label <> other_label AND slack + other_slack >= 0"),
        similarity,
    )
