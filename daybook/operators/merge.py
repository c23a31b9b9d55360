"""Helpers for deduplicating changes and upserting them into keyed tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.schema import Table

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    changes: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key, according to ``order_by``.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    other_columns = [
        column
        for column in changes.columns
        if column not in key_columns and column not in order_by
    ]
    latest = F.expr(f"max(struct({', '.join([*order_by, *other_columns])})) AS latest")
    return (
        changes.groupBy(*key_columns).agg(latest).selectExpr(*key_columns, "latest.*")
    )


def classify_changes(
    changes: DataFrame, target: DataFrame, table: Table, sequence_by: Sequence[str] = ()
) -> DataFrame:
    """Add the upsert ``action`` and an ``applies`` flag to each change. Expects one change per key.

    By default, a change applies if it inserts or modifies a target row. With ``sequence_by``, it applies if
    the key is new or its sequence value exceeds the target row's, so late-arriving changes cannot overwrite newer ones.
    """
    values_sql = f"struct({', '.join(table.values)})"
    sequence_sql = f"struct({', '.join(sequence_by)})"
    existing = target.selectExpr(
        *table.key,
        f"{values_sql} AS old_values",
        *([f"{sequence_sql} AS old_stamp"] if sequence_by else []),
    )
    has_changed = f"{values_sql} IS DISTINCT FROM old_values"
    should_apply = (
        f"old_values IS NULL OR {sequence_sql} > old_stamp"
        if sequence_by
        else has_changed
    )
    action_sql = f"""
        CASE WHEN old_values IS NULL THEN '{INSERTED}'
             WHEN ({should_apply}) AND {has_changed} THEN '{UPDATED}'
             ELSE '{KEPT}' END
    """
    joined = changes.join(existing, list(table.key), "left")
    return joined.selectExpr(
        *changes.columns, f"{action_sql} AS action", f"{should_apply} AS applies"
    )
