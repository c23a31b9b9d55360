"""Exhaustive and round-trip tests for the core operators."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product

import pytest

from daybook import Period
from daybook.audit.dimensions import find_interval_violations, repaired_accounts
from daybook.audit.runs import normalise_log
from daybook.books import Books
from daybook.functions.accounts import ASSET, LIABILITY
from daybook.operators.balances import (
    daily_balances,
    from_intervals,
    merge_steps,
    to_intervals,
)
from daybook.operators.constraints import count_violations
from daybook.operators.history import account_history, currency_history
from daybook.operators.runs import filter_closing_events, starts
from daybook.reports.accounts import trailing_turnover
from daybook.sources.scratch import stage
from daybook.sources.tables import (
    ACCOUNTS,
    BALANCES,
    POSTINGS,
    RATES,
    RUN_LOG,
    TURNOVER,
)
from tests.support import to_multiset, frame, jan
from tests.worked_ledger import version


def test_daily_balances_match_recurrence_for_all_five_day_patterns(spark):
    signs = {ASSET: 1, LIABILITY: -1}
    period = Period(jan(1), jan(5))
    accounts = []
    turnover = []
    opening_rows = []
    expected_rows = []
    # On each day, an account is an asset, is a liability, has an unknown type, or has no valid version.
    for account, (opening_balance, *types) in enumerate(
        product([1000, None], *[[ASSET, LIABILITY, "?", None]] * 5)
    ):
        opening_rows.append(
            (jan(0), account, opening_balance, opening_balance and 3 * opening_balance)
        )
        balance = opening_balance
        for day, char_type in enumerate(types, start=1):
            debit = 0 if (account + day) % 3 == 0 else 2**day
            if debit:
                turnover.append((jan(day), account, None, None, debit, 3 * debit))
            balance = (
                (balance or 0) + signs[char_type] * debit
                if char_type in signs
                else None
            )
            if char_type:
                accounts.append(version(account, jan(day), jan(day), char_type, 1))
                expected_rows.append(
                    (jan(day), account, balance, balance and 3 * balance)
                )
    inputs = (
        frame(spark, BALANCES, opening_rows),
        frame(spark, TURNOVER, turnover),
        frame(spark, ACCOUNTS, accounts),
    )
    assert to_multiset(daily_balances(*inputs, period)) == to_multiset(expected_rows)


def test_selects_latest_valid_version_for_all_end_date_combinations(spark):
    start_days = (1, 2, 4, 5)
    period = Period(jan(2), jan(9))
    rates, expected_rows = [], []
    for currency, end_days in enumerate(
        product([1, 2, 4, 5, 6, 8, None], repeat=len(start_days))
    ):
        rates += [
            (jan(start), end and jan(end), currency, 1, None)
            for start, end in zip(start_days, end_days)
        ]
        for day in range(2, 10):
            if valid_starts := [
                start
                for start, end in zip(start_days, end_days)
                if start <= day <= (end or day)
            ]:
                expected_rows.append((jan(day), currency, jan(max(valid_starts))))
    assert to_multiset(
        currency_history(frame(spark, RATES, rates)).days(period)
    ) == to_multiset(expected_rows)


def test_deeply_nested_versions_resume_when_inner_version_ends(spark):
    depth = 20_000
    rates_df = spark.range(depth + 1).selectExpr(
        "1L AS currency_rk",
        "DATE '1970-01-01' - int(id) AS data_actual_date",
        f"IF(id < {depth}, DATE '1970-01-01' + int(100 * id), NULL) AS data_actual_end_date",
    )
    epoch = date(1970, 1, 1)
    expected_rows = []
    for level in range(depth + 1):
        start = epoch - timedelta(level)
        end = epoch + timedelta(100 * level)
        expected_rows.append((1, start, start, start))
        if level:
            expected_rows.append(
                (1, start, end - timedelta(99), end if level < depth else date.max)
            )
    assert to_multiset(currency_history(rates_df).spans()) == to_multiset(expected_rows)


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_all_long_histories_use_bucketed_range_join(request, session):
    spark = request.getfixturevalue(session)
    days_df = spark.range(600 * 70).selectExpr(
        "id % 600 AS currency_rk", "date('2018') + int(id DIV 600) AS day", "id"
    )
    rates_df = days_df.selectExpr(
        "currency_rk",
        "day AS data_actual_date",
        "day AS data_actual_end_date",
        "id AS version_id",
    )
    lookup = currency_history(rates_df).lookup("version_id")
    bucket_sizes_df = (
        lookup.indexed_intervals("currency_rk")
        .groupBy("currency_rk", "_bucket")
        .count()
    )
    assert bucket_sizes_df.selectExpr("max(count)").first()[0] == 32
    assert lookup.join(days_df, "day").selectExpr(
        "count(1)", "count_if(version_id = id)"
    ).first() == (600 * 70, 600 * 70)


def test_normalise_log_preserves_runs_and_start_messages(spark, rough_folder):
    log_df = Books(spark, rough_folder).read(RUN_LOG)
    normalised_df = stage(normalise_log(log_df)).frame
    assert to_multiset(starts(normalised_df)) == to_multiset(starts(log_df))
    assert to_multiset(
        filter_closing_events(normalised_df).drop("closing_id")
    ) == to_multiset(filter_closing_events(log_df).drop("closing_id"))
    assert max(to_multiset(normalised_df.select("log_id")).values()) == 1
    assert normalised_df.filter(
        "event <> 'START' AND (extra LIKE ';%' OR extra NOT LIKE '%parent_log_id=%')"
    ).isEmpty()


def test_balance_intervals_round_trip(spark, rough_folder):
    dataset = Books(spark, rough_folder)
    intervals_df = to_intervals(dataset.balance_mart)
    assert to_multiset(from_intervals(intervals_df)) == to_multiset(
        dataset.balance_mart
    )
    assert to_multiset(intervals_df) == to_multiset(merge_steps(dataset.steps))


def test_history_repair_removes_violations_and_is_idempotent(spark, rough_folder):
    repaired_df = repaired_accounts(Books(spark, rough_folder).accounts)
    assert find_interval_violations({ACCOUNTS: account_history(repaired_df)}).isEmpty()
    assert to_multiset(repaired_accounts(repaired_df)) == to_multiset(repaired_df)


def test_new_month_resets_month_to_date_but_not_seven_day_window(spark):
    turnover_df = frame(
        spark, TURNOVER, [(jan(day), 1, day, day, None, None) for day in (25, 26, 32)]
    )
    assert max(trailing_turnover(turnover_df).collect()) == (
        jan(32),
        1,
        26 + 32,
        0,
        32,
        0,
        2,
    )


def test_counts_constraint_violations_per_rule(spark):
    rows = [
        (jan(1), None, 1, 1, "8400"),
        (jan(1), None, 1, 2, ""),
        (None, None, 1, 1, None),
        (None, None, 1, 1, "руб"),
    ]
    assert to_multiset(
        count_violations(frame(spark, RATES, rows), RATES)
    ) == to_multiset(
        [
            (RATES.name, "not_null", "data_actual_date", 2, 4),
            (RATES.name, "not_null", "currency_rk", 0, 4),
            (RATES.name, "too_long", "code_iso_num", 1, 4),
            (RATES.name, "duplicate_key", "data_actual_date", 2, 4),
        ]
    )
    keyless_violations_df = count_violations(
        frame(spark, POSTINGS, [(jan(1), None, 2, 3, 3)] * 2), POSTINGS
    )
    assert to_multiset(
        keyless_violations_df.filter("violating_rows > 0")
    ) == to_multiset([(POSTINGS.name, "not_null", "credit_account_rk", 2, 2)])
