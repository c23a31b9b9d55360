"""Merge changes into a keyed warehouse table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.merge import INSERTED, KEPT, classify_changes, latest_per_key
from daybook.sources.schema import Table
from daybook.sources.scratch import StagedResult, stage
from daybook.sources.upserts import upsert
from daybook.sources.warehouse import Warehouse, collect_partition_names


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge. ``winners`` holds the latest change per key, with its ``action``."""

    table: Table
    winners: StagedResult

    @property
    def inserted(self) -> int:
        """The number of newly inserted keys."""
        return self.winners.metrics["inserted"]

    @property
    def replaced(self) -> int:
        """The number of keys that already existed, whether or not their values changed."""
        return self.winners.rows - self.inserted

    def with_actions(self, warehouse: Warehouse) -> DataFrame:
        """Return the full merged table, with each row marked ``inserted``, ``updated`` or ``kept``."""
        join_keys = list(self.table.key)
        joined = warehouse.read(self.table).join(
            self.winners.frame.select(*join_keys, "action"), join_keys, "left"
        )
        return joined.select(
            *self.table.columns, F.coalesce("action", F.lit(KEPT)).alias("action")
        )


def merge_changes(
    warehouse: Warehouse, table: Table, changes: StagedResult, order: Sequence[str]
) -> MergeResult:
    """Upsert the latest change per key, as ranked by ``order``, replacing matched rows in full.

    If ``order`` equals the table's lineage columns, a change must also be newer than the existing row.
    Only partitions with changes are rewritten, so repeating a merge writes nothing.
    """
    version_cols = order if list(order) == table.lineage_columns else ()
    existing = changes.matching(
        warehouse.read(table, changes.metrics["partitions"], lineage=True), *table.key
    )
    latest_changes = latest_per_key(
        changes.frame.select(*table.columns, *order), table.key, order
    )
    classified = stage(
        classify_changes(latest_changes, existing, table, version_cols),
        partitions=collect_partition_names(table, where=F.col("applies")),
        inserted=F.count_if(F.col("action") == INSERTED),
    )
    upsert(warehouse, table, classified.narrowed(classified.frame.filter("applies")))
    return MergeResult(table, classified)
