"""Predefined report queries over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.books import Books
from daybook.defaults import MONTH
from daybook.operators.balances import closing_balances
from daybook.operators.turnover import (
    ACCOUNT_DAY_KEY,
    account_totals,
    add_totals,
    convert_totals,
)
from daybook.period import Period
from daybook.plans.feeds import deduplicate_complete_messages
from daybook.plans.parallel import side_by_side
from daybook.reports import accounts, currency, trial_balance
from daybook.sizing import spread
from daybook.sources.scratch import stage
from daybook.sources.tables import CHART_OF_ACCOUNTS, CURRENCIES, POSTING_FEED


def f101_restatement_diff(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the trial balance measures changed by late-arriving postings."""
    dataset = Books(spark, folder, period)
    booked_turnover, opening = side_by_side(
        spark, lambda: stage(dataset.turnover), lambda: stage(dataset.opening).frame
    )

    def build_report(turnover: DataFrame) -> DataFrame:
        balances = opening.unionByName(
            closing_balances(opening, turnover, dataset.accounts, period)
        )
        return stage(
            trial_balance.form_101(
                balances,
                turnover,
                dataset.accounts,
                dataset.read(CHART_OF_ACCOUNTS),
                period,
            )
        ).frame

    def restate_turnover() -> DataFrame:
        late_totals = account_totals(
            deduplicate_complete_messages(dataset.read(POSTING_FEED)).filter(
                period.covers("oper_date")
            )
        )
        # Both joins sort all booked turnover, so size their partitions by its row count even if few rows are late.
        totals = add_totals(
            spread(late_totals, booked_turnover.rows, *ACCOUNT_DAY_KEY),
            booked_turnover.frame,
        )
        updates = stage(convert_totals(totals, dataset.accounts, dataset.rates, period))
        if not updates.is_small:
            updates = updates.narrowed(
                spread(updates.frame, booked_turnover.rows, *ACCOUNT_DAY_KEY)
            )
        return updates.patch(booked_turnover.frame, *ACCOUNT_DAY_KEY)

    report_versions = side_by_side(
        spark,
        lambda: build_report(booked_turnover.frame),
        lambda: build_report(restate_turnover()),
    )
    return trial_balance.form_101_changes(*report_versions)


def daily_trial_balance(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the daily trial balance by ledger account."""
    dataset = Books(spark, folder, period)
    return trial_balance.trial_balance_by_day(
        dataset.balance_mart, dataset.turnover, dataset.accounts, period
    )


def balance_sheet_rollup(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Roll up period-end assets and liabilities to every level of the chart of accounts."""
    dataset = Books(spark, folder, period)
    return trial_balance.balance_sheet(
        dataset.closing, dataset.accounts, dataset.read(CHART_OF_ACCOUNTS), period.last
    )


def ledger_correspondence(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Aggregate the period's postings by debit and credit ledger account."""
    dataset = Books(spark, folder, period)
    return trial_balance.correspondence(
        dataset.postings, dataset.accounts, dataset.rates, period
    )


def top_accounts_by_ledger(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the ten largest period-end balances for each ledger account."""
    dataset = Books(spark, folder, period)
    return trial_balance.largest_balances(
        dataset.closing, dataset.accounts, period.last
    )


def account_statement_lines(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return each account's statement lines for the period."""
    dataset = Books(spark, folder, period)
    return accounts.statement_lines(
        dataset.postings, dataset.opening, dataset.accounts, period
    )


def account_month_summary(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return each account's turnover and its opening, closing, minimum, maximum and average balance."""
    dataset = Books(spark, folder, period)
    return accounts.period_summary(dataset.balance_mart, dataset.totals, period)


def rolling_turnover(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return rolling seven-day and month-to-date rouble turnover for each account's active days."""
    return accounts.trailing_turnover(Books(spark, folder, period).turnover)


def dormant_accounts(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return open accounts with a non-zero balance and no postings in the period."""
    dataset = Books(spark, folder, period)
    return accounts.find_dormant_accounts(dataset.closing, dataset.postings, period)


def balance_ageing(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Split period-end balances into ageing buckets."""
    dataset = Books(spark, folder, period)
    return accounts.aged_balances(
        dataset.closing, dataset.totals, dataset.accounts, period.last
    )


def currency_position(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the bank's daily position in each currency."""
    dataset = Books(spark, folder, period)
    return currency.daily_position(
        dataset.steps, dataset.accounts, dataset.rates, dataset.read(CURRENCIES), period
    )


def currency_revaluation(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Revalue foreign-currency balances at the period-end exchange rate."""
    dataset = Books(spark, folder, period)
    return currency.revaluation(
        dataset.closing, dataset.accounts, dataset.rates, period.last
    )
