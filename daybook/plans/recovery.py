"""Resumable backfill that checkpoints completed days and restarts from the first open day."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import total
from daybook.operators.merge import union_by_name
from daybook.period import ONE_DAY, Period
from daybook.plans.marts import backfill
from daybook.sources.tables import BALANCES, CLOSED_DAYS, TURNOVER
from daybook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# SQLSTATE codes for data errors: data exceptions (class 22) and errors a query raises explicitly (P0001).
_DATA_ERROR_PATTERN = re.compile("SQLSTATE: (22|P0001)")

# Callback that takes a day and its computed turnover and returns whether the day may be closed.
SignOff = Callable[[date, DataFrame], bool]


class DayRejectedError(RuntimeError):
    """Raised when the sign-off callback rejects a day."""

    def __init__(self, day: date) -> None:
        super().__init__(f"{day} was not signed off")
        self.day = day


def resume_backfill(
    warehouse: Warehouse, period: Period, sign_off: SignOff | None = None
) -> None:
    """Backfill the days of ``period`` that no earlier call for the same period has closed.

    All open days are attempted as one batch. If a day fails on bad data, the preceding days are still
    closed. After any failure, the remaining open days are cleared in both marts and the error is re-raised.
    Progress is checkpointed in a separate table, since a day without postings may have no mart rows.
    """
    progress = warehouse.read(CLOSED_DAYS, [period])
    last_closed, last_attempt = progress.agg(F.max("on_date"), F.max("attempt")).first()
    if last_closed == period.last:
        return
    attempt = (last_attempt or 0) + 1
    first_open = last_closed + ONE_DAY if last_closed else period.first
    # Once turnover is computed for all open days, retries on shorter ranges reuse it.
    open_days, cached_turnover = Period(first_open, period.last), None

    def record_progress(days: Iterable[date | None]) -> None:
        common_fields = {
            "from_date": period.first,
            "to_date": period.last,
            "attempt": attempt,
        }
        warehouse.append_values(
            CLOSED_DAYS, [{**common_fields, "on_date": day} for day in days]
        )

    def validate_turnover(days: Period, turnover: DataFrame) -> None:
        nonlocal cached_turnover
        if days == open_days:
            cached_turnover = turnover
        for day in days if sign_off else ():
            if not sign_off(day, turnover.filter(F.col("on_date") == day)):
                raise DayRejectedError(day)

    def close_days(days: Period) -> None:
        nonlocal first_open
        try:
            backfill(warehouse, days, partial(validate_turnover, days), cached_turnover)
        except DayRejectedError as rejection:
            if rejection.day > days.first:
                close_days(days.split(rejection.day)[0])
            raise
        except Exception as error:
            if len(days) == 1 or not _DATA_ERROR_PATTERN.search(str(error)):
                raise
            # Spark does not report which day caused the failure, so bisect the range to find it.
            for half in days.split(days.first + len(days) // 2 * ONE_DAY):
                close_days(half)
        else:
            record_progress(days)
            first_open = days.last + ONE_DAY

    # Write a row with a null date so the attempt is recorded even if it closes no days.
    record_progress([None])
    try:
        close_days(open_days)
    except Exception:
        _try_clear_days(warehouse, Period(first_open, period.last))
        raise


def closed_day_totals(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the closing attempt, mart row counts and rouble totals for each day of the period."""
    combined = union_by_name(
        [
            period.calendar(warehouse.spark),
            warehouse.read(CLOSED_DAYS, [period]).filter("on_date IS NOT NULL"),
            warehouse.read_days(TURNOVER, period).withColumn(
                "in_turnover", F.lit(True)
            ),
            warehouse.read_days(BALANCES, period).withColumn(
                "in_balances", F.lit(True)
            ),
        ]
    )
    return combined.groupBy("on_date").agg(
        F.max("attempt").alias("attempt"),
        F.count("in_turnover").alias("turnover_rows"),
        F.count("in_balances").alias("balance_rows"),
        *(
            total(amount).alias(amount)
            for amount in ("debet_amount_rub", "credit_amount_rub", "balance_out_rub")
        ),
    )


def _try_clear_days(warehouse: Warehouse, days: Period) -> None:
    """Clear ``days`` in both marts, logging cleanup failures so they do not mask the original error."""
    for mart in (TURNOVER, BALANCES):
        try:
            warehouse.clear(mart, days)
        except Exception:
            logger.exception("could not empty %s of %s", days, mart)
