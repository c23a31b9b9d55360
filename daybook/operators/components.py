"""Connected components of a graph with bigint node ids.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each node is mapped to the minimum of itself and its neighbours under a fresh
pseudo-random ordering. This shrinks the graph by a constant factor, so the iteration count is
logarithmic in component size, even for a long path. Star graphs, the most common shape, converge
faster: a leaf always merges into its hub, and alternate iterations use the natural node order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.skew import SkewedFacts
from daybook.sources.scratch import StagedResult, stage, stage_as_table

_EDGES_PER_TASK = 50_000


def connected_components(edges: StagedResult) -> DataFrame:
    """Return each ``node`` on an edge (``low``, ``high``) with a ``label`` that uniquely identifies its component."""
    contractions = []
    while edges.rows or not contractions:
        num_partitions = 1 + edges.rows // _EDGES_PER_TASK
        mapping = stage_as_table(
            _choose_labels(edges.frame, iteration=len(contractions)).coalesce(
                num_partitions
            )
        )
        contractions.append(mapping)
        relabelled = relabel(edges.frame, ["low", "high"], mapping.frame, mapping.rows)
        contracted = relabelled.filter("low <> high").selectExpr(
            "least(low, high) AS low", "greatest(low, high) AS high"
        )
        edges = stage(contracted.distinct().coalesce(num_partitions))

    # Propagate labels back from the smallest graph to the largest, so each node is processed once.
    last_mapping = contractions.pop()
    labels = last_mapping.frame
    num_rows = last_mapping.rows
    for mapping in reversed(contractions):
        labels = relabel(mapping.frame, ["label"], labels, num_rows)
        num_rows = mapping.rows
    return labels


def _choose_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the lowest-ranked of itself and its neighbours. Hashes of distinct bigints never collide."""
    node_hash, partner_hash = (
        f"xxhash64({iteration}, {column})" for column in ("node", "partner")
    )
    hash_label_expr = f"IF(count(1) = 1 OR min({partner_hash}) < {node_hash}, min_by(partner, {partner_hash}), node)"
    label_expr = hash_label_expr if iteration % 2 else "least(node, min(partner))"
    symmetric_edges = edges.selectExpr(
        "stack(2, low, high, high, low) AS (node, partner)"
    )
    return symmetric_edges.groupBy("node").agg(F.expr(f"{label_expr} AS label"))


def relabel(
    df: DataFrame, columns: list[str], labels: DataFrame, max_rows: int
) -> DataFrame:
    """Replace the node ids in ``columns`` with their labels. Unlabelled nodes have no edges left and keep their id."""
    relabelled = df
    for column in columns:
        lookup = labels.selectExpr(f"node AS {column}", "label AS new_label")
        joined = SkewedFacts(relabelled, [column], source=df).join(lookup, max_rows)
        relabelled = joined.withColumn(column, F.coalesce("new_label", column)).drop(
            "new_label"
        )
    return relabelled
