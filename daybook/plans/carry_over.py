"""Carry the previous period's closing balances forward as opening balances."""

from __future__ import annotations

from daybook.audit.closing import opening_check
from daybook.period import Period
from daybook.plans.marts import backfill
from daybook.plans.run_log import Run, logged, format_period_subject
from daybook.sources.tables import BALANCES, OPENING_CHECK, SNAPSHOTS
from daybook.sources.warehouse import Warehouse


def carry_over(warehouse: Warehouse, period: Period) -> int:
    """Backfill a period from the preceding day's stored balances and reconcile those with the source snapshot.

    Earlier days are not modified. Writes the reconciliation to ``logs.opening_check`` and returns its
    row count. A mismatch does not change any balance or fail the job.
    """
    backfill(warehouse, period)
    run = Run("check_opening", OPENING_CHECK, format_period_subject(period))
    with logged(warehouse, run):
        balances = warehouse.read(BALANCES, [period.eve, period.last])
        reconciliation = opening_check(
            balances, warehouse.read_days(SNAPSHOTS, Period.day(period.eve)), period
        )
        return run.finish(warehouse.replace(OPENING_CHECK, reconciliation, [period]))
