"""Test consecutive periods, nightly balance history and trial balance reconciliation on the example ledger."""

from __future__ import annotations

from datetime import datetime, time
from decimal import Decimal
from unittest import mock

import pytest

from daybook import Period
from daybook.audit.runs import daily_mart_events, find_stale_dates
from daybook.functions.accounts import ASSET, LIABILITY
from daybook.functions.log_text import BALANCE_PROCESS, TURNOVER_PROCESS
from daybook.operators.runs import filter_closing_events
from daybook.plans import marts, nightly, publishing
from daybook.plans.carry_over import carry_over
from daybook.sources import tables
from daybook.sources.tables import (
    BALANCE_HISTORY,
    BALANCES,
    F101,
    OPENING_CHECK,
    POSTING_FEED,
    RUN_LOG,
    TURNOVER,
)
from tests import worked_ledger as worked
from tests.support import (
    to_multiset,
    expected,
    list_data_files,
    frame,
    jan,
    read_run_log,
)
from tests.worked_ledger import PERIOD, create_example_warehouse

CLOSING_PERIOD = Period(jan(1), jan(7))


def message(message_id, entry_day, *posting):
    return message_id, datetime.combine(jan(entry_day), time(23, 59)), *posting


# Synthetic late-arriving postings: a duplicated one that is later reversed, a pair that nets to zero in one run,
# one for an account whose balance expires the next day, one with a null date, and one entered after the last run.
MESSAGES = [
    *[message(1, 3, jan(1), 9, 1, 5, 5)] * 2,
    message(2, 6, jan(1), 1, 9, 5, 5),
    message(3, 5, jan(2), 9, 2, 7, 7),
    message(4, 5, jan(2), 2, 9, 7, 7),
    message(5, 4, jan(1), 9, 3, 1, 1),
    message(6, 2, None, 9, 1, 1, 1),
    message(7, 8, jan(2), 9, 1, 1000, 1000),
]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    warehouse = create_example_warehouse(spark, tmp_path_factory.mktemp("published"))
    nightly.publish_nights(
        warehouse, frame(spark, POSTING_FEED, MESSAGES), PERIOD, CLOSING_PERIOD
    )
    return warehouse


def test_history_adds_version_only_when_balance_changes(published):
    history_df = published.read(BALANCE_HISTORY)
    assert to_multiset(
        history_df.filter("account_rk = 1 AND day(on_date) IN (1, 4)")
    ) == expected(
        BALANCE_HISTORY,
        [
            (jan(1), 1, jan(1), jan(2), 200, 200),
            (jan(1), 1, jan(3), jan(5), 205, 205),
            (jan(1), 1, jan(6), None, 200, 200),
            (jan(4), 1, jan(4), jan(5), 25, 25),
            (jan(4), 1, jan(6), None, 20, 20),
        ],
    )
    superseded_df = history_df.filter("account_rk <> 1 AND known_to IS NOT NULL")
    assert to_multiset(superseded_df) == expected(
        BALANCE_HISTORY, [(jan(1), 3, jan(1), jan(3), 7, 350)]
    )
    assert [
        row.message_id
        for row in published.read(tables.quarantine_table_for(POSTING_FEED)).collect()
    ] == [6]


def test_published_balances_support_point_in_time_reads(published):
    original_balances = [row for row in worked.BALANCES if row[0] in (jan(1), jan(2))]
    assert to_multiset(
        nightly.published_balances(published, PERIOD, jan(2))
    ) == expected(BALANCES, original_balances)
    assert to_multiset(
        nightly.published_balances(published, PERIOD, CLOSING_PERIOD.last)
    ) == to_multiset(published.read_days(BALANCES, PERIOD))
    assert nightly.published_balances(published, PERIOD, jan(0)).isEmpty()


def test_nightly_publish_handles_split_missed_repeated_and_retried_runs(
    spark, published, tmp_path
):
    warehouse = create_example_warehouse(spark, tmp_path)

    def publish(first_day, last_day):
        feed_df = frame(spark, POSTING_FEED, MESSAGES)
        return nightly.publish_nights(
            warehouse, feed_df, PERIOD, Period(jan(first_day), jan(last_day))
        )

    publish(1, 2)
    assert warehouse.partitions(BALANCES) == {str(jan(day)) for day in range(3)}
    with mock.patch.object(
        warehouse, "append_values", side_effect=OSError("made-up")
    ), pytest.raises(OSError):
        publish(3, 5)
    publish(5, 7)
    files_before = list_data_files(warehouse, BALANCE_HISTORY)
    assert publish(7, 7) == 0
    assert list_data_files(warehouse, BALANCE_HISTORY) == files_before
    for table in (BALANCE_HISTORY, BALANCES, TURNOVER):
        assert to_multiset(warehouse.read(table)) == to_multiset(published.read(table))
    events = [
        row.event for row in read_run_log(warehouse) if row.process == "publish_nights"
    ]
    assert events[1::2] == ["END", "ERROR", "END", "END"]


def test_carry_over_matches_single_period_despite_reconciliation_breaks(
    spark, tmp_path
):
    # Synthetic source snapshot for the last day of the first period.
    snapshot_rows = [
        (jan(2), 1, 1, 20),
        (jan(2), 2, 2, 10),
        (jan(2), 4, 1, 5),
        (jan(2), 8, 1, None),
    ]
    snapshots_df = frame(spark, tables.SNAPSHOTS, worked.SNAPSHOTS + snapshot_rows)
    warehouse = create_example_warehouse(spark, tmp_path).reading(
        tables.SNAPSHOTS, snapshots_df
    )
    first_period, second_period = PERIOD.split(jan(3))
    marts.rebuild(warehouse, first_period)
    files_before = list_data_files(warehouse, BALANCES)
    assert carry_over(warehouse, second_period) == 7
    assert list_data_files(warehouse, BALANCES, first_period.with_eve) == files_before
    assert to_multiset(warehouse.read(BALANCES)) == expected(BALANCES, worked.BALANCES)
    assert {
        row.account_rk: (row.status, row.difference)
        for row in warehouse.read(OPENING_CHECK).collect()
    } == {
        1: ("match", 0),
        2: ("break", 1),
        3: ("new", None),
        4: ("unchecked", None),
        5: ("mart_only", None),
        6: ("mart_only", None),
        8: ("source_only", None),
    }


def test_f101_reconciliation_explains_differences_and_is_read_only(closed):
    publishing.fill_f101(closed, PERIOD)
    files_before = [
        list_data_files(closed, table) for table in (F101, BALANCES, TURNOVER)
    ]
    breakdown_cols = [
        "difference_rub",
        "dropped_rub",
        "unbooked_rub",
        "retyped_rub",
        "accounts_off",
    ]
    reconciliation_df = publishing.check_f101(closed, PERIOD).select(
        "characteristic", *breakdown_cols
    )
    retyped_rub = Decimal("-0.00000002")
    assert to_multiset(reconciliation_df) == to_multiset(
        [(ASSET, 359, 350 + 5, 4, 0, 2), (LIABILITY, retyped_rub, 0, 0, retyped_rub, 1)]
    )
    assert [
        list_data_files(closed, table) for table in (F101, BALANCES, TURNOVER)
    ] == files_before


def test_each_run_logs_start_and_end_events_per_date(closed):
    marts.backfill(closed, Period.day(jan(2)))
    rows = daily_mart_events(closed.read(RUN_LOG)).collect()
    events = {(row.run_no, row.process, row.on_date, row.event): row for row in rows}
    assert len(events) == len(rows) == 4 * (len(PERIOD) + 1)
    for process, mart_rows in {
        TURNOVER_PROCESS: worked.TURNOVER,
        BALANCE_PROCESS: worked.BALANCES,
    }.items():
        for run_no, day in [*((1, day) for day in PERIOD), (2, jan(2))]:
            start, end = (
                events[run_no, process, day, event] for event in ("START", "END")
            )
            assert (start.rows_affected, end.rows_affected) == (
                None,
                sum(row[0] == day for row in mart_rows),
            )
            assert end.extra.startswith(
                f"on_date={day}; parent_log_id={start.log_id}; duration_sec="
            )
    stale_df = find_stale_dates(
        filter_closing_events(closed.read(RUN_LOG)), PERIOD.eve
    ).filter("stale")
    assert {row.on_date for row in stale_df.collect()} == {jan(3), jan(4)}
