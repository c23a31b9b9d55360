"""Test the mart jobs against an example ledger with hand-calculated results."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from daybook import Overlaps, Period
from daybook.audit.runs import find_stale_dates
from daybook.operators.runs import filter_closing_events
from daybook.plans import marts, publishing, recovery, restatement
from daybook.sources.tables import (
    ACCOUNTS,
    BALANCES,
    OVERLAP_REPORT,
    POSTING_FEED,
    POSTINGS,
    RUN_LOG,
    TURNOVER,
)
from tests import worked_ledger as worked
from tests.support import (
    to_multiset,
    expected,
    failing_writes,
    list_data_files,
    frame,
    jan,
    read_run_log,
)
from tests.worked_ledger import PERIOD, create_example_warehouse

OVERFLOW_ERROR_CLASS = "NUMERIC_VALUE_OUT_OF_RANGE"


def assert_expected_marts(warehouse, through=PERIOD.last):
    assert to_multiset(warehouse.read(TURNOVER)) == expected(
        TURNOVER, (row for row in worked.TURNOVER if row[0] <= through)
    )
    assert to_multiset(warehouse.read(BALANCES)) == expected(
        BALANCES, (row for row in worked.BALANCES if row[0] <= through)
    )


def with_postings(warehouse, postings):
    return warehouse.reading(POSTINGS, frame(warehouse.spark, POSTINGS, postings))


def balance(warehouse, day, account):
    return [
        row.balance_out
        for row in warehouse.read(BALANCES, [day]).collect()
        if row.account_rk == account
    ]


def make_balance_overflow_posting(day):
    """Return a posting whose turnover fits the mart's decimal type but whose resulting balance overflows."""
    return day, 1, 1, -9 * 10**14, 9 * 10**14


def test_backfill_builds_expected_marts_and_rerun_overwrites_only_its_partition(closed):
    assert_expected_marts(closed)
    other_days = [day for day in PERIOD.with_eve if day != jan(2)]
    files_before = list_data_files(closed, BALANCES, other_days), list_data_files(
        closed, TURNOVER, other_days
    )
    marts.close_day(closed, jan(2))
    assert_expected_marts(closed)
    assert (
        list_data_files(closed, BALANCES, other_days),
        list_data_files(closed, TURNOVER, other_days),
    ) == files_before


def test_daily_jobs_and_backfills_can_be_interleaved(spark, tmp_path):
    warehouse = create_example_warehouse(spark, tmp_path)
    assert marts.seed_balances(warehouse, jan(0)) == 5
    assert marts.fill_turnover(warehouse, jan(1)) == 2
    assert marts.fill_balances(warehouse, jan(1)) == 6
    marts.backfill(warehouse, Period(jan(2), jan(3)))
    marts.close_day(warehouse, jan(4))
    assert_expected_marts(warehouse)


def test_rerun_clears_turnover_partition_when_postings_are_removed(closed):
    marts.close_day(with_postings(closed, worked.POSTINGS[:-2]), jan(4))
    assert closed.read(TURNOVER, [jan(4)]).isEmpty()
    assert to_multiset(closed.read(BALANCES, [jan(4)]).drop("on_date")) == to_multiset(
        closed.read(BALANCES, [jan(3)]).drop("on_date")
    )


def test_only_backfill_propagates_changes_to_later_days(closed):
    modified_warehouse = with_postings(closed, worked.POSTINGS[1:])
    marts.close_day(modified_warehouse, jan(1))
    assert (balance(closed, jan(1), 1), balance(closed, jan(2), 1)) == ([150], [20])
    marts.backfill(modified_warehouse, PERIOD)
    assert balance(closed, jan(2), 1) == [-30]


def test_rebuild_with_missing_snapshot_fails_and_preserves_closed_day(closed):
    with pytest.raises(ValueError, match="no snapshot of 2018-01-04"):
        marts.rebuild(closed, Period(jan(5), jan(9)))
    assert_expected_marts(closed)


def test_overlapping_rates_duplicate_daily_rows_and_are_reported_by_backfill(
    spark, tmp_path
):
    warehouse = create_example_warehouse(
        spark, tmp_path, rates=[*worked.RATES, (jan(1), jan(1), 2, 55, None)]
    )

    def get_credit_amounts_rub():
        return sorted(
            row.credit_amount_rub
            for row in warehouse.read(TURNOVER).filter("account_rk = 2").collect()
        )

    marts.seed_balances(warehouse, jan(0))
    marts.close_day(warehouse, jan(1))
    assert get_credit_amounts_rub() == [100, 110]
    assert balance(warehouse, jan(1), 2) == [12, 12]

    with pytest.raises(Exception, match="account 2 has several"):
        marts.backfill(warehouse, Period(jan(2), jan(4)))
    with pytest.raises(Exception, match="account 2 has several"):
        publishing.fill_f101(warehouse, Period.day(jan(1)))

    marts.backfill(warehouse, Period.day(jan(1)))
    assert get_credit_amounts_rub() == [110]
    assert to_multiset(warehouse.read(OVERLAP_REPORT)) == to_multiset(
        [(jan(1), jan(1), "md_exchange_rate_d", 2, jan(1), jan(1))]
    )


def test_daily_runs_with_latest_versions_match_rebuild_after_restatement(
    spark, tmp_path
):
    warehouse = create_example_warehouse(
        spark, tmp_path, rates=[*worked.RATES, (jan(1), jan(2), 2, 55, None)]
    )
    overlapping_versions = [
        *worked.ACCOUNTS,
        worked.version(2, jan(2), jan(3), worked.ASSET, 2),
    ]
    warehouse = warehouse.reading(
        ACCOUNTS, frame(spark, ACCOUNTS, overlapping_versions)
    )
    period = Period(jan(1), jan(3))
    marts.seed_balances(warehouse, jan(0), Overlaps.LATEST)
    marts.close_day(warehouse, jan(1), Overlaps.LATEST)
    marts.fill_turnover(warehouse, jan(2), Overlaps.LATEST)
    marts.fill_balances(warehouse, jan(2), Overlaps.LATEST)
    marts.close_day(warehouse, jan(3), Overlaps.LATEST)
    late_postings_df = frame(
        spark, POSTING_FEED, [(1, datetime(2018, 2, 1), jan(3), 2, 1, 1, 60)]
    )
    assert (
        restatement.restate_postings(warehouse, late_postings_df, period).count() == 2
    )

    incremental_result = to_multiset(warehouse.read(TURNOVER)), to_multiset(
        warehouse.read(BALANCES)
    )
    marts.rebuild(warehouse, period)
    assert (
        to_multiset(warehouse.read(TURNOVER)),
        to_multiset(warehouse.read(BALANCES)),
    ) == incremental_result


def test_backfill_logs_each_day_for_stale_date_detection(spark, closed):
    def get_stale_flags():
        dates_df = find_stale_dates(filter_closing_events(closed.read(RUN_LOG)), jan(0))
        return [row.stale for row in sorted(dates_df.collect())]

    runs_df = filter_closing_events(closed.read(RUN_LOG)).filter(
        "process = 'fill_account_turnover_f'"
    )
    assert to_multiset(runs_df.select("on_date", "rows_affected")) == to_multiset(
        zip(PERIOD, [2, 6, 0, 3])
    )
    assert get_stale_flags() == [False] * 4
    marts.backfill_turnover(closed, Period(jan(2), jan(5)))
    assert get_stale_flags() == [False, True, True, True]
    restatement.restate_postings(closed, frame(spark, POSTING_FEED, []), PERIOD)
    assert get_stale_flags() == [False] * 4


def test_failed_calculation_leaves_marts_unchanged_and_logs_error(closed):
    with pytest.raises(Exception, match=OVERFLOW_ERROR_CLASS):
        marts.fill_turnover(with_postings(closed, [(jan(2), 1, 2, 1, 10**14)]), jan(2))
    with pytest.raises(Exception, match=OVERFLOW_ERROR_CLASS):
        marts.close_day(
            with_postings(closed, [make_balance_overflow_posting(jan(2))]), jan(2)
        )
    assert_expected_marts(closed)

    events = read_run_log(closed)[-6:]
    assert [event.event for event in events] == [
        "START",
        "ERROR",
        "START",
        "START",
        "ERROR",
        "ERROR",
    ]
    assert events[1].extra.startswith(
        f"on_date=2018-01-02; parent_log_id={events[0].log_id}; sqlerrm="
    )
    assert OVERFLOW_ERROR_CLASS in events[1].extra


def test_successful_runs_log_matching_start_and_end_events(spark, tmp_path):
    warehouse = create_example_warehouse(spark, tmp_path)
    marts.seed_balances(warehouse, jan(0))
    marts.fill_turnover(warehouse, jan(2))
    seed_start, seed_end, start, end = read_run_log(warehouse)

    assert (seed_start.process, seed_start.extra) == (
        "seed_balance_2017_12_31",
        "init from ds.ft_balance_f",
    )
    assert (seed_end.object_name, seed_end.extra) == ("dm.dm_account_balance_f", None)
    assert (start.extra, start.finished_at, start.rows_affected) == (
        "on_date=2018-01-02",
        None,
        None,
    )
    duration_match = re.fullmatch(
        rf"on_date=2018-01-02; parent_log_id={start.log_id}; duration_sec=(\d+\.\d{{3}})",
        end.extra,
    )
    assert float(duration_match[1]) == pytest.approx(
        (end.finished_at - start.started_at).total_seconds(), abs=0.00051
    )

    runs_df = filter_closing_events(warehouse.read(RUN_LOG)).select(
        "log_id", "on_date", "status", "rows_affected"
    )
    assert to_multiset(runs_df) == to_multiset(
        [(seed_start.log_id, None, "END", 5), (start.log_id, jan(2), "END", 6)]
    )


def test_backfill_keeps_completed_days_and_resumes_after_data_error(spark, tmp_path):
    warehouse = create_example_warehouse(spark, tmp_path)
    marts.seed_balances(warehouse, jan(0), Overlaps.LATEST)
    with pytest.raises(Exception, match=OVERFLOW_ERROR_CLASS):
        recovery.resume_backfill(
            with_postings(
                warehouse, [*worked.POSTINGS, make_balance_overflow_posting(jan(4))]
            ),
            PERIOD,
        )
    assert_expected_marts(warehouse, through=jan(3))

    files_before = list_data_files(warehouse, BALANCES) | list_data_files(
        warehouse, TURNOVER
    )
    recovery.resume_backfill(warehouse, PERIOD)
    assert_expected_marts(warehouse)
    files_after = list_data_files(warehouse, BALANCES) | list_data_files(
        warehouse, TURNOVER
    )
    assert files_before < files_after
    totals_df = recovery.closed_day_totals(warehouse, PERIOD).select(
        "on_date", "attempt", "turnover_rows"
    )
    assert to_multiset(totals_df) == to_multiset(
        [(jan(1), 1, 2), (jan(2), 1, 6), (jan(3), 1, 0), (jan(4), 2, 3)]
    )

    recovery.resume_backfill(warehouse, PERIOD)
    assert (
        list_data_files(warehouse, BALANCES) | list_data_files(warehouse, TURNOVER)
        == files_after
    )


@pytest.mark.parametrize("mart", [TURNOVER, BALANCES], ids=str)
def test_failed_write_rolls_back_open_days_and_is_not_retried(spark, tmp_path, mart):
    warehouse = create_example_warehouse(spark, tmp_path)
    marts.seed_balances(warehouse, jan(0), Overlaps.LATEST)
    with failing_writes(warehouse, mart), pytest.raises(OSError, match="made-up"):
        recovery.resume_backfill(warehouse, PERIOD)
    assert_expected_marts(warehouse, through=jan(0))
    assert sum(event.event == "ERROR" for event in read_run_log(warehouse)) == 2 * len(
        PERIOD
    )
    recovery.resume_backfill(warehouse, PERIOD)
    assert_expected_marts(warehouse)


def test_backfill_stops_when_day_fails_validation(spark, tmp_path):
    def has_no_null_credit_amounts(_day, turnover_df):
        return turnover_df.filter("credit_amount IS NULL").isEmpty()

    warehouse = create_example_warehouse(spark, tmp_path)
    marts.seed_balances(warehouse, jan(0), Overlaps.LATEST)
    with pytest.raises(recovery.DayRejectedError, match="2018-01-02"):
        recovery.resume_backfill(warehouse, PERIOD, has_no_null_credit_amounts)
    assert_expected_marts(warehouse, through=jan(1))
    assert any(
        event.event == "ERROR" and "not signed off" in event.extra
        for event in read_run_log(warehouse)
    )
