"""Idempotent row-level appends and upserts that access only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.sizing import coalesce_for_write, spread
from daybook.sources.schema import Table
from daybook.sources.scratch import StagedResult, stage
from daybook.sources.warehouse import (
    Warehouse,
    collect_partition_names,
    rebalance_for_write,
)


def stage_for_table(table: Table, rows: DataFrame, **metrics: Column) -> StagedResult:
    """Stage rows for ``table``, recording their target partitions in the ``partitions`` metric."""
    return stage(rows, partitions=collect_partition_names(table), **metrics)


def append_new(
    warehouse: Warehouse,
    table: Table,
    incoming: StagedResult,
    key: Sequence[str] | None = None,
) -> int:
    """Append incoming rows whose key is not already in the table, and return the number appended.

    Incoming keys must be unique, the last key column must be numeric, and a redelivered row must
    map to the same partition as before. If that column increases over time, as IDs do,
    Parquet min/max statistics limit the duplicate check to recent files.
    """
    if not incoming.rows:
        return 0
    key = list(key or table.key)
    new_df = incoming.frame
    if partitions := warehouse.partitions(table) & set(incoming.metrics["partitions"]):
        min_key, max_key = new_df.agg(F.min(key[-1]), F.max(key[-1])).first()
        existing_df = warehouse.read(table, partitions, lineage=True).filter(
            F.col(key[-1]).between(min_key, max_key)
        )
        # Find duplicates with a semi join first to avoid shuffling a large table for a small batch.
        new_df = new_df.join(
            incoming.matching(existing_df.select(key), *key), key, "left_anti"
        )
    return warehouse.append(table, new_df, incoming.rows)


def upsert(
    warehouse: Warehouse,
    table: Table,
    changes: StagedResult,
    keep: Column | None = None,
) -> None:
    """Upsert ``changes`` into the table by key.

    A change that does not satisfy ``keep`` deletes the row with that key instead. For a small
    change set, unchanged rows are rewritten without a shuffle.
    Otherwise they are shuffled once for the anti join against the changed keys.
    """
    partitions = changes.metrics["partitions"]
    if not partitions:
        return
    existing_df = warehouse.read(table, partitions, lineage=True)
    new_df = changes.frame if keep is None else changes.frame.filter(keep)
    if changes.is_small:
        unchanged_df = changes.others(existing_df, *table.key)
        new_df = rebalance_for_write(new_df, table)
    else:
        row_count = existing_df.count()
        keys = changes.narrowed(
            spread(changes.frame.select(*table.key), row_count, *table.key)
        )
        unchanged_df = coalesce_for_write(
            keys.others(existing_df, *table.key), row_count
        )
        new_df = coalesce_for_write(new_df, changes.rows)
    warehouse.replace(
        table,
        unchanged_df.unionByName(new_df, allowMissingColumns=True),
        partitions,
        arranged=True,
    )
