"""Populate the turnover and balance marts for a single day or a date range.

Every job overwrites all rows for its dates, even if the result is empty, and leaves other dates
unchanged, so it is idempotent. Changes are not propagated to later dates; those are marked stale
and recomputed by the next restatement.

By default, the single-day jobs emit a row for each overlapping version or rate, so bad dimension data
is visible in the mart. These duplicates multiply from day to day, and nothing downstream builds on them.
The date range jobs use the effective version and report the overlaps instead. A nightly run that feeds
downstream jobs should also select the effective version, with ``Overlaps.LATEST``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.audit.dimensions import find_interval_violations
from daybook.functions.log_text import SEED_PROCESS, SEED_TEXT
from daybook.operators.balances import (
    balance_steps,
    daily_balances,
    opening_balances,
    roll_forward,
)
from daybook.operators.history import (
    Overlaps,
    account_history,
    currency_history,
    stage_days,
)
from daybook.operators.merge import union_by_name
from daybook.operators.turnover import account_totals, convert_totals
from daybook.period import Period
from daybook.plans.feeds import read_late_postings, read_streamed_postings
from daybook.plans.parallel import side_by_side
from daybook.plans.progress import mark_stale, refilling_balances
from daybook.plans.run_log import DailyRuns, Run, logged
from daybook.sizing import coalesce_for_write
from daybook.sources.schema import Table
from daybook.sources.scratch import StagedResult, stage
from daybook.sources.tables import (
    ACCOUNTS,
    BALANCES,
    OVERLAP_REPORT,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    TURNOVER,
)
from daybook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def seed_balances(
    warehouse: Warehouse, day: date, overlaps: Overlaps = Overlaps.REPEAT
) -> int:
    """Seed the balance mart from the source snapshot for ``day`` and return the row count."""
    run = Run(SEED_PROCESS.format(day), BALANCES, SEED_TEXT, linked=False)
    with logged(warehouse, run), refilling_balances(warehouse, Period.day(day)):
        snapshot = warehouse.read_days(SNAPSHOTS, Period.day(day))
        balances = opening_balances(snapshot, warehouse.read(RATES), day, overlaps)
        return run.finish(warehouse.replace(BALANCES, balances, Period.day(day)))


def fill_turnover(
    warehouse: Warehouse, day: date, overlaps: Overlaps = Overlaps.REPEAT
) -> int:
    """Populate one day of the turnover mart from its postings and return the row count."""
    period = Period.day(day)
    runs = DailyRuns(TURNOVER, period)
    with logged(warehouse, *runs):
        return runs.finish(_refill_turnover(warehouse, period, overlaps))


def fill_balances(
    warehouse: Warehouse, day: date, overlaps: Overlaps = Overlaps.REPEAT
) -> int:
    """Populate one day of the balance mart from its stored turnover and the previous day's stored balances."""
    period = Period.day(day)
    runs = DailyRuns(BALANCES, period)
    with logged(warehouse, *runs), refilling_balances(warehouse, period):
        balances = _compute_day_balances(
            warehouse, day, warehouse.read_days(TURNOVER, period), overlaps
        )
        return runs.finish(_replace_days(warehouse, BALANCES, balances, period))


def close_day(
    warehouse: Warehouse, day: date, overlaps: Overlaps = Overlaps.REPEAT
) -> None:
    """Run the nightly load of both marts for one day. If either calculation fails, neither mart changes."""
    period = Period.day(day)
    runs = DailyRuns(TURNOVER, period), DailyRuns(BALANCES, period)
    with logged(warehouse, *chain(*runs)):
        turnover = stage(_compute_turnover(warehouse, period, overlaps))
        balances = stage(
            _compute_day_balances(warehouse, day, turnover.frame, overlaps)
        )
        _publish(warehouse, period, runs, turnover, balances)


def backfill_turnover(
    warehouse: Warehouse, period: Period, overlaps: Overlaps = Overlaps.LATEST
) -> int:
    """Backfill the turnover mart for a date range in one pass and return the row count."""
    runs = DailyRuns(TURNOVER, period)
    with logged(warehouse, *runs):
        row_count, _ = side_by_side(
            warehouse.spark,
            lambda: runs.finish(_refill_turnover(warehouse, period, overlaps)),
            lambda: report_overlaps(warehouse, period),
        )
        return row_count


def backfill(
    warehouse: Warehouse,
    period: Period,
    review: Callable[[DataFrame], None] | None = None,
    reviewed: DataFrame | None = None,
) -> None:
    """Backfill both marts for a date range, starting from the preceding day's stored balances.

    The number of Spark jobs does not depend on the length of the range. If either calculation fails,
    neither mart changes. The ``review`` callback receives the computed turnover and may raise to abort the run.
    To rerun part of an aborted range without rereading the postings, pass that turnover as ``reviewed``.
    """
    _backfill(warehouse, period, review, reviewed=reviewed)


def rebuild(warehouse: Warehouse, period: Period) -> None:
    """Run the monthly rebuild: seed balances from the preceding day's source snapshot and backfill the period.

    Raises ``ValueError`` if that day has stored balances but no snapshot to replace them with.
    """
    previous_day = Period.day(period.eve)
    if (
        str(period.eve) in warehouse.partitions(BALANCES)
        and warehouse.read_days(SNAPSHOTS, previous_day).isEmpty()
    ):
        raise ValueError(
            f"there is no snapshot of {period.eve}; backfill from its stored balances instead"
        )
    _backfill(
        warehouse,
        period,
        None,
        lambda: seed_balances(warehouse, period.eve, Overlaps.LATEST),
    )


def _backfill(
    warehouse: Warehouse,
    period: Period,
    review: Callable[[DataFrame], None] | None,
    *concurrent_tasks: Callable[[], object],
    reviewed: DataFrame | None = None,
) -> None:
    def stage_turnover() -> StagedResult:
        if reviewed is None:
            return stage(_compute_turnover(warehouse, period, Overlaps.LATEST))
        period_turnover = reviewed.filter(period.covers("on_date"))
        return StagedResult(period_turnover, period_turnover.count(), {})

    runs = DailyRuns(TURNOVER, period), DailyRuns(BALANCES, period)
    with logged(warehouse, *chain(*runs)):
        turnover, *_ = side_by_side(
            warehouse.spark,
            stage_turnover,
            lambda: report_overlaps(warehouse, period),
            *concurrent_tasks,
        )
        if review:
            review(turnover.frame)
        steps = balance_steps(
            _read_previous_balances(warehouse, period),
            turnover.frame,
            warehouse.read(ACCOUNTS),
            period,
        )
        _publish(warehouse, period, runs, turnover, stage_days(steps))


def report_overlaps(warehouse: Warehouse, period: Period) -> int:
    """Record account versions and rates that overlap an earlier one within the period, and warn if any exist."""
    histories = {
        ACCOUNTS: account_history(warehouse.read(ACCOUNTS)),
        RATES: currency_history(warehouse.read(RATES)),
    }
    violations = find_interval_violations(
        {table: history.within(period) for table, history in histories.items()}
    )
    report = violations.filter("fault = 'overlap'").withColumns(
        {"from_date": F.lit(period.first), "to_date": F.lit(period.last)}
    )
    overlap_count = warehouse.replace(OVERLAP_REPORT, report, [period])
    if overlap_count:
        logger.warning(
            "%d versions overlap in %s; the later ones are used, see %s",
            overlap_count,
            period,
            OVERLAP_REPORT,
        )
    return overlap_count


def _read_previous_balances(warehouse: Warehouse, period: Period) -> DataFrame:
    return warehouse.read_days(BALANCES, Period.day(period.eve))


def _compute_day_balances(
    warehouse: Warehouse, day: date, turnover: DataFrame, overlaps: Overlaps
) -> DataFrame:
    inputs = (
        _read_previous_balances(warehouse, Period.day(day)),
        turnover,
        warehouse.read(ACCOUNTS),
    )
    return (
        roll_forward(*inputs, day)
        if overlaps is Overlaps.REPEAT
        else daily_balances(*inputs, Period.day(day))
    )


def _compute_turnover(
    warehouse: Warehouse, period: Period, overlaps: Overlaps
) -> DataFrame:
    """Compute turnover from booked, late and streamed postings; each row records the last load and batch it includes."""
    booked = warehouse.read_days(POSTINGS, period)
    postings = union_by_name(
        [
            booked,
            read_late_postings(warehouse, period),
            read_streamed_postings(warehouse, period),
        ]
    )
    totals = account_totals(postings, *TURNOVER.lineage_columns)
    return convert_totals(
        totals, warehouse.read(ACCOUNTS), warehouse.read(RATES), period, overlaps
    )


def _refill_turnover(
    warehouse: Warehouse, period: Period, overlaps: Overlaps
) -> dict[date, int]:
    mark_stale(warehouse, period)
    return _replace_days(
        warehouse, TURNOVER, _compute_turnover(warehouse, period, overlaps), period
    )


def _replace_days(
    warehouse: Warehouse,
    mart: Table,
    frame: DataFrame,
    period: Period,
    arranged: bool = False,
) -> dict[date, int]:
    rows_written = warehouse.replace(mart, frame, period, arranged=arranged)
    return (
        {period.first: rows_written}
        if len(period) == 1
        else warehouse.rows_per_day(mart, period)
    )


def _publish(
    warehouse: Warehouse,
    period: Period,
    runs: tuple[DailyRuns, DailyRuns],
    turnover: StagedResult,
    balances: StagedResult,
) -> None:
    """Write staged results to both marts. Only storage errors can occur at this point, and a rerun recovers from them."""

    def write_mart(mart: Table, staged: StagedResult) -> dict[date, int]:
        return _replace_days(
            warehouse,
            mart,
            coalesce_for_write(staged.frame, staged.rows),
            period,
            arranged=True,
        )

    with refilling_balances(warehouse, period):
        row_counts = side_by_side(
            warehouse.spark,
            lambda: write_mart(TURNOVER, turnover),
            lambda: write_mart(BALANCES, balances),
        )
    for mart_runs, rows_per_day in zip(runs, row_counts, strict=True):
        mart_runs.finish(rows_per_day)
