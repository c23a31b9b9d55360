"""Tests that restatements match a full rebuild, rewrite only affected data, and recover from failures."""

from __future__ import annotations

from datetime import datetime
from itertools import count
from random import Random

import pytest

from daybook import Overlaps, Period
from daybook.defaults import MONTH
from daybook.plans import feeds, marts, restatement
from daybook.plans.sandbox import create_closed_warehouse
from daybook.sources.folders import read_table
from daybook.sources.tables import (
    ACCOUNT_FEED,
    ACCOUNTS,
    BALANCES,
    POSTING_FEED,
    POSTINGS,
    RATE_FEED,
    RATES,
    TURNOVER,
)
from tests.support import to_multiset, failing_writes, list_data_files, frame, jan
from tests.worked_ledger import PERIOD

ENTERED_AT = datetime(2018, 2, 1)


def read_marts(warehouse):
    return to_multiset(warehouse.read(TURNOVER)), to_multiset(warehouse.read(BALANCES))


def test_sequential_restatements_match_rebuild_without_reading_booked_postings(
    spark, rough_folder
):
    warehouse = create_closed_warehouse(
        spark, rough_folder, MONTH, changes=(ACCOUNTS, RATES)
    )
    warehouse_without_postings = warehouse.reading(POSTINGS, frame(spark, POSTINGS, []))
    jobs = {
        POSTING_FEED: restatement.restate_postings,
        ACCOUNT_FEED: restatement.restate_accounts,
        RATE_FEED: restatement.restate_rates,
    }

    def restate_and_count_changes():
        feed_dfs = {feed: read_table(spark, rough_folder, feed) for feed in jobs}
        return [
            job(warehouse_without_postings, feed_dfs[feed], MONTH).count()
            for feed, job in jobs.items()
        ]

    assert all(restate_and_count_changes())
    files_before = list_data_files(warehouse, TURNOVER), list_data_files(
        warehouse, BALANCES
    )
    assert restate_and_count_changes() == [0, 0, 0]
    assert (
        list_data_files(warehouse, TURNOVER),
        list_data_files(warehouse, BALANCES),
    ) == files_before

    restated_marts = read_marts(warehouse)
    marts.rebuild(warehouse, MONTH)
    assert read_marts(warehouse) == restated_marts


def test_late_postings_are_counted_once_after_failure_and_backfill(spark, closed):
    unaffected_files = list_data_files(closed, BALANCES, [jan(0), jan(1)])

    first_batch = [
        (1, ENTERED_AT, jan(2), 9, 1, 5, 5),
        (2, ENTERED_AT, jan(3), 9, 1, 7, 7),
    ]
    with failing_writes(closed, TURNOVER), pytest.raises(OSError, match="made-up"):
        restatement.restate_postings(
            closed, frame(spark, POSTING_FEED, first_batch), PERIOD
        )
    marts.backfill(closed, Period.day(jan(2)))
    second_batch = [(3, ENTERED_AT, jan(4), 2, 9, 1, 60)]
    changes_df = restatement.restate_postings(
        closed, frame(spark, POSTING_FEED, second_batch), PERIOD
    )

    assert to_multiset(changes_df) == to_multiset(
        [(jan(4), 2, "changed", 9, 10, 420, 480)]
    )
    assert (
        closed.read(BALANCES, [jan(4)]).filter("account_rk = 1").first().balance_out
        == 20 + 5 + 7
    )
    assert list_data_files(closed, BALANCES, [jan(0), jan(1)]) == unaffected_files
    restated_marts = read_marts(closed)
    marts.rebuild(closed, PERIOD)
    assert read_marts(closed) == restated_marts


def test_restatement_propagates_to_closed_days_after_period(spark, closed):
    feed_df = frame(spark, POSTING_FEED, [(1, ENTERED_AT, jan(2), 9, 1, 5, 5)])
    changes_df = restatement.restate_postings(closed, feed_df, Period(jan(1), jan(2)))
    assert to_multiset(changes_df) == to_multiset(
        (jan(day), 1, "changed", 20, 25, 20, 25) for day in (2, 3, 4)
    )


def test_restatement_carries_forward_posting_applied_by_single_day_backfill(
    spark, closed
):
    feed_df = frame(spark, POSTING_FEED, [(1, ENTERED_AT, jan(2), 9, 1, 5, 5)])
    feeds.load_posting_feed(closed, feed_df)
    marts.backfill(closed, Period.day(jan(2)))
    changes_df = restatement.restate_postings(closed, feed_df, PERIOD)
    assert to_multiset(changes_df) == to_multiset(
        (jan(day), 1, "changed", 20, 25, 20, 25) for day in (3, 4)
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_restatement_matches_rebuild_regardless_of_job_order(spark, closed, seed):
    rng, message_ids = Random(seed), count()

    def pick_day():
        return rng.choice(list(PERIOD))

    def make_feed():
        messages = [
            (
                next(message_ids),
                ENTERED_AT,
                pick_day(),
                *rng.sample(range(1, 7), 2),
                3,
                3,
            )
            for _ in range(4)
        ]
        return frame(spark, POSTING_FEED, messages)

    jobs = [
        lambda: feeds.load_posting_feed(closed, make_feed()),
        lambda: marts.fill_turnover(closed, pick_day(), Overlaps.LATEST),
        lambda: marts.fill_balances(closed, pick_day(), Overlaps.LATEST),
        lambda: marts.close_day(closed, pick_day(), Overlaps.LATEST),
        lambda: restatement.restate_postings(closed, make_feed(), PERIOD),
    ]
    for job in [jobs[0], *rng.sample(jobs, len(jobs)), jobs[-1]]:
        job()
    restated_marts = read_marts(closed)
    marts.rebuild(closed, PERIOD)
    assert read_marts(closed) == restated_marts
