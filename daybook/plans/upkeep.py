"""Maintenance jobs that write a cleaned or compacted version of a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.audit.dimensions import repaired_accounts
from daybook.operators.balances import merge_steps, to_intervals
from daybook.plans.run_log import Run, logged
from daybook.sources.tables import (
    ACCOUNTS,
    BALANCE_INTERVALS,
    BALANCES,
    REPAIRED_ACCOUNTS,
)
from daybook.sources.warehouse import Warehouse


def repair_accounts(warehouse: Warehouse) -> int:
    """Write a copy of the account dimension with non-overlapping intervals and return the row count."""
    run = Run("repair_accounts", REPAIRED_ACCOUNTS, f"source={ACCOUNTS}")
    with logged(warehouse, run):
        return run.finish(
            warehouse.replace(
                REPAIRED_ACCOUNTS, repaired_accounts(warehouse.read(ACCOUNTS))
            )
        )


def store_balance_intervals(
    warehouse: Warehouse, steps: DataFrame | None = None
) -> int:
    """Write the balance mart as constant-balance intervals and return the row count.

    Pass the mart's precomputed ``steps`` to avoid scanning its daily rows.
    """
    run = Run("store_balance_intervals", BALANCE_INTERVALS, f"source={BALANCES}")
    with logged(warehouse, run):
        intervals = (
            to_intervals(warehouse.read(BALANCES))
            if steps is None
            else merge_steps(steps)
        )
        return run.finish(warehouse.replace(BALANCE_INTERVALS, intervals))
