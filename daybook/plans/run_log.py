"""Run logging: each job records a START event, then an END with its row count or an ERROR with its message."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from daybook.functions.log_text import (
    BALANCE_PROCESS,
    DATE_TEXT,
    END,
    ERROR,
    START,
    TURNOVER_PROCESS,
)
from daybook.operators.runs import event_text
from daybook.period import Period
from daybook.sources.literals import create_literal_df
from daybook.sources.schema import Table
from daybook.sources.tables import BALANCES, RUN_LOG, TURNOVER
from daybook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_MART_PROCESSES = {TURNOVER: TURNOVER_PROCESS, BALANCES: BALANCE_PROCESS}

_EVENT_SCHEMA = """
    log_id bigint, process string, object_name string, event string, started_at timestamp_ntz,
    finished_at timestamp_ntz, rows_affected bigint, created_at timestamp_ntz,
    subject string, parent_log_id bigint, message string
"""


class _LogIdGenerator:
    """Generates strictly increasing IDs from nanosecond timestamps, without a shared counter."""

    def __init__(self) -> None:
        self._last = 0
        self._lock = threading.Lock()

    def next(self) -> int:
        with self._lock:
            self._last = max(time.time_ns(), self._last + 1)
            return self._last


_log_id_generator = _LogIdGenerator()


def now() -> datetime:
    """Return the current time as naive UTC, so daylight saving changes cannot distort durations."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class Run:
    """A single job run against one target table.

    ``subject`` is the text of the START event. If the run is ``linked``, its END or ERROR event
    repeats the subject and references the START event's ID.
    """

    process: str
    target: Table
    subject: str
    linked: bool = True
    log_id: int = field(default_factory=_log_id_generator.next, init=False)
    started_at: datetime = field(default_factory=now, init=False)
    finished_at: datetime | None = field(default=None, init=False)
    rows: int | None = field(default=None, init=False)

    def finish(self, row_count: int) -> int:
        """Mark the run as finished with ``row_count`` rows written, and return that count."""
        self.rows, self.finished_at = row_count, now()
        return row_count


class DailyRuns:
    """The runs of a job that loads a mart over a period. Each day is logged as a separate run."""

    def __init__(self, mart: Table, period: Period, *notes: str) -> None:
        self._runs = {
            day: Run(
                _MART_PROCESSES[mart], mart, "; ".join([f"{DATE_TEXT}{day}", *notes])
            )
            for day in period
        }

    def __iter__(self) -> Iterator[Run]:
        return iter(self._runs.values())

    def finish(self, rows_per_day: Mapping[date, int]) -> int:
        """Mark all daily runs as finished with the same timestamp, and return the total row count."""
        finished_at = now()
        for day, run in self._runs.items():
            run.rows, run.finished_at = rows_per_day.get(day, 0), finished_at
        return sum(rows_per_day.values())


def format_period_subject(period: Period) -> str:
    """Format the log subject for a period report, which is logged under the period's last day."""
    last_day = f"{DATE_TEXT}{period.last}"
    return last_day if len(period) == 1 else f"{last_day}; from_date={period.first}"


@contextmanager
def logged(warehouse: Warehouse, *runs: Run) -> Iterator[None]:
    """Log the start and outcome of each run. The wrapped block must call ``finish`` on every run.

    Events are written separately from the job's output, so they persist if it fails. On failure,
    unfinished runs get an ERROR event and the exception is re-raised.
    """
    _append_events(warehouse, [_build_event(run, START) for run in runs])
    try:
        yield
    except BaseException as error:
        try:
            _close_runs(warehouse, runs, _format_error(error))
        except Exception:
            logger.exception(
                "could not log the failure of %s",
                ", ".join(run.process for run in runs),
            )
        raise
    _close_runs(warehouse, runs, "the job ended without finishing this run")


def _format_error(error: BaseException) -> str:
    """Format the error and its causes as a single line, omitting JVM stack frames."""
    lines = (
        line.strip() for line in str(error).splitlines() if not line.startswith("\t")
    )
    return " ".join([f"{type(error).__name__}:", *filter(None, lines)])


def _close_runs(warehouse: Warehouse, runs: tuple[Run, ...], message: str) -> None:
    _append_events(
        warehouse,
        [
            (
                _build_event(run, END)
                if run.finished_at
                else _build_event(run, ERROR, message)
            )
            for run in runs
        ],
    )


def _build_event(
    run: Run, event_type: str, message: str | None = None
) -> dict[str, object]:
    is_terminal = event_type != START
    return {
        "log_id": _log_id_generator.next() if is_terminal else run.log_id,
        "process": run.process,
        "object_name": str(run.target),
        "event": event_type,
        "started_at": run.started_at,
        "finished_at": (run.finished_at or now()) if is_terminal else None,
        "rows_affected": run.rows,
        "created_at": now(),
        "subject": run.subject,
        "parent_log_id": run.log_id if run.linked else None,
        "message": message,
    }


def _append_events(warehouse: Warehouse, events: list[dict[str, object]]) -> None:
    events_df = create_literal_df(warehouse.spark, events, _EVENT_SCHEMA)
    warehouse.append(RUN_LOG, events_df.withColumn("extra", event_text()), len(events))
