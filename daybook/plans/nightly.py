"""Nightly close that incorporates late postings and retains the history of published balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.editions import (
    build_balance_versions,
    extend_history,
    nightly_movements,
    balances_as_of,
)
from daybook.period import ONE_DAY, Period
from daybook.plans import feeds, marts, restatement
from daybook.plans.run_log import Run, logged, format_period_subject
from daybook.sources.tables import (
    ACCOUNTS,
    BALANCE_HISTORY,
    BALANCES,
    PUBLISHED_NIGHTS,
    RATES,
    TURNOVER,
)
from daybook.sources.warehouse import Warehouse


def publish_nights(
    warehouse: Warehouse, feed: DataFrame, period: Period, nights: Period
) -> int:
    """Publish the period's balances on each of ``nights``; return the number of history rows written.

    Each night publishes balances through that date, using the ``feed`` messages entered by then.
    Both marts are left as of the last night. The Spark job count is independent of the number of nights.

    The first call takes opening balances from the source snapshot. Later calls resume from the stored marts
    after the last published night: missed nights are backfilled, and published nights are immutable.
    """
    run = Run(
        "publish_nights",
        BALANCE_HISTORY,
        f"{format_period_subject(period)}; nights={nights}",
    )
    with logged(warehouse, run):
        last_published = last_published_night(warehouse, period)
        first_night = (
            last_published + ONE_DAY
            if last_published
            else max(nights.first, period.first)
        )
        if first_night > nights.last:
            return run.finish(0)
        nights, days = Period(first_night, nights.last), Period(
            period.first, min(period.last, nights.last)
        )
        _advance_marts(
            warehouse,
            feed.filter(F.to_date("entered_at") <= nights.last),
            days,
            last_published,
        )

        messages = feeds.read_late_messages(warehouse, days).filter(
            F.to_date("entered_at") > nights.first
        )
        dimensions = warehouse.read(ACCOUNTS), warehouse.read(RATES)
        movements = nightly_movements(
            messages, warehouse.read_days(TURNOVER, days), *dimensions, days
        )
        history = build_balance_versions(
            warehouse.read_days(BALANCES, days), movements, nights
        )
        if last_published:
            history = extend_history(
                warehouse.read_days(BALANCE_HISTORY, days), history, nights
            )
        rows_written = warehouse.replace(
            BALANCE_HISTORY, history, days, arranged=not last_published
        )
        # Write the checkpoint last, so a rerun after a failure republishes the same nights.
        checkpoint = {
            "from_date": period.first,
            "to_date": period.last,
            "night": nights.last,
        }
        warehouse.append_values(PUBLISHED_NIGHTS, [checkpoint])
        return run.finish(rows_written)


def published_balances(warehouse: Warehouse, period: Period, night: date) -> DataFrame:
    """Return the period's balances as of ``night``, reading only the partitions through that date."""
    return balances_as_of(
        warehouse.read(BALANCE_HISTORY, [day for day in period if day <= night]), night
    )


def last_published_night(warehouse: Warehouse, period: Period) -> date | None:
    """Return the last night on which the period was published, if any."""
    return warehouse.read(PUBLISHED_NIGHTS, [period]).agg(F.max("night")).first()[0]


def _advance_marts(
    warehouse: Warehouse, messages: DataFrame, days: Period, last_published: date | None
) -> None:
    """Restate the days closed by ``last_published`` with the messages, then close the remaining days."""
    if last_published is None:
        feeds.load_posting_feed(warehouse, messages)
        marts.rebuild(warehouse, days)
        return
    restatement.restate_postings(
        warehouse, messages, Period(days.first, min(last_published, days.last))
    )
    if last_published < days.last:
        marts.backfill(warehouse, Period(last_published + ONE_DAY, days.last))
