"""Mart processing state shared between jobs. Each state table has at most one row per day."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from daybook.period import ONE_DAY, Period
from daybook.sources.tables import BALANCES, COUNTED_LOADS, STALE_DAYS
from daybook.sources.warehouse import Warehouse


def stale_days(warehouse: Warehouse) -> set[date]:
    """Return closed days whose balances predate a rewrite of their turnover or the previous day's balances."""
    return {row.on_date for row in warehouse.read(STALE_DAYS).collect()}


def mark_stale(warehouse: Warehouse, days: Iterable[date | str]) -> None:
    """Mark these days' balances as stale before their inputs change. Days not yet closed are skipped."""
    closed_days = warehouse.partitions(BALANCES) & set(map(str, days))
    _change_stale_days(
        warehouse, added=set(map(date.fromisoformat, closed_days)), removed=set()
    )


def mark_current(warehouse: Warehouse, period: Period) -> None:
    """Mark the period's balances as up to date with their inputs."""
    _change_stale_days(warehouse, added=set(), removed=set(period))


@contextmanager
def refilling_balances(warehouse: Warehouse, period: Period) -> Iterator[None]:
    """Mark the period's balances as stale until the enclosed write succeeds. The following day is left stale."""
    mark_stale(warehouse, [*period, period.last + ONE_DAY])
    yield
    mark_current(warehouse, period)


def counted_loads(warehouse: Warehouse) -> dict[date, int]:
    """Return each booking day's high-water mark: the load through which both marts include all late postings."""
    return dict(warehouse.read(COUNTED_LOADS).collect())


def mark_counted(warehouse: Warehouse, period: Period, load_no: int) -> None:
    """Record that both marts include the period's late postings through ``load_no``."""
    watermarks = counted_loads(warehouse) | dict.fromkeys(period, load_no)
    warehouse.replace_values(
        COUNTED_LOADS,
        [{"on_date": day, "load_no": number} for day, number in watermarks.items()],
    )


def _change_stale_days(
    warehouse: Warehouse, added: set[date], removed: set[date]
) -> None:
    before = stale_days(warehouse)
    if (after := (before | added) - removed) != before:
        warehouse.replace_values(STALE_DAYS, [{"on_date": day} for day in after])
