"""Audit checks exposed as predefined queries over a folder of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.audit import dimensions, marts, postings, runs
from daybook.books import Books
from daybook.defaults import DAY, MONTH
from daybook.operators.constraints import count_violations, find_violations
from daybook.operators.history import (
    DimensionHistory,
    Overlaps,
    account_history,
    chart_history,
    currency_history,
)
from daybook.operators.merge import union_by_name
from daybook.operators.runs import filter_closing_events
from daybook.period import Period
from daybook.plans.marts import backfill_turnover
from daybook.plans.sandbox import (
    create_closed_warehouse,
    create_sandbox_warehouse,
    create_warehouse_with_day_rerun,
)
from daybook.plans.upkeep import repair_accounts
from daybook.sources import tables
from daybook.sources.folders import read_table
from daybook.sources.schema import Table

FEED_TARGETS = {
    tables.ACCOUNT_FEED: tables.ACCOUNTS,
    tables.RATE_FEED: tables.RATES,
    tables.POSTING_FEED: tables.POSTINGS,
}


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return every feed record's violations of its target table's not-null, length and key constraints."""
    return union_by_name(
        find_violations(read_table(spark, folder, feed), target, feed.key[0]).select(
            F.lit(feed.name).alias("source_table"), "*"
        )
        for feed, target in FEED_TARGETS.items()
    )


def detail_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each constraint of the detail tables and the run log."""
    audited_tables = (*tables.DETAIL_TABLES, tables.RUN_LOG)
    return union_by_name(
        count_violations(read_table(spark, folder, table), table)
        for table in audited_tables
    )


def _load_dimension_histories(ledger: Books) -> dict[Table, DimensionHistory]:
    return {
        tables.ACCOUNTS: account_history(ledger.accounts),
        tables.RATES: currency_history(ledger.rates),
        tables.CURRENCIES: currency_history(ledger.read(tables.CURRENCIES)),
        tables.CHART_OF_ACCOUNTS: chart_history(ledger.read(tables.CHART_OF_ACCOUNTS)),
    }


def validity_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping and inverted validity intervals in the four dimensions."""
    return dimensions.find_interval_violations(
        _load_dimension_histories(Books(spark, folder))
    )


def validity_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find validity gaps in the four dimensions, where balances reset to zero or rates fall back to 1."""
    return dimensions.find_interval_gaps(
        _load_dimension_histories(Books(spark, folder))
    )


def repair_account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the account dimension with non-overlapping intervals in a separate table and return it."""
    warehouse = create_sandbox_warehouse(spark, folder, (tables.ACCOUNTS,))
    repair_accounts(warehouse)
    return warehouse.read(tables.REPAIRED_ACCOUNTS)


def account_reference_check(
    spark: SparkSession, folder: str, day: date = MONTH.last
) -> DataFrame:
    """Find accounts inconsistent with the chart of accounts or the currency dimension on a reporting day."""
    ledger = Books(spark, folder)
    return dimensions.find_account_violations(
        ledger.accounts,
        ledger.read(tables.CURRENCIES),
        ledger.read(tables.CHART_OF_ACCOUNTS),
        day,
    )


def mart_coverage(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Report daily mart coverage, with turnover duplicated for overlapping versions as in the daily job."""
    warehouse = create_closed_warehouse(spark, folder, period)
    backfill_turnover(warehouse, period, Overlaps.REPEAT)
    stored_marts = {
        "turnover": warehouse.read(tables.TURNOVER),
        "balance": warehouse.read(tables.BALANCES),
    }
    return marts.compute_coverage(stored_marts, period.with_eve)


def mart_continuity_check(
    spark: SparkSession, folder: str, day: date = DAY, period: Period = MONTH
) -> DataFrame:
    """Find stored balances that went stale because one day was recomputed and later days were not."""
    warehouse = create_warehouse_with_day_rerun(spark, folder, day, period)
    return marts.find_balance_discontinuities(
        warehouse.read(tables.BALANCES),
        warehouse.read(tables.TURNOVER),
        warehouse.read(tables.ACCOUNTS),
        period,
    )


def orphan_turnover(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Find turnover booked on accounts that were unknown, not yet open, closed or in a validity gap that day."""
    ledger = Books(spark, folder, period)
    return marts.find_orphan_turnover(ledger.totals, ledger.accounts, period)


def default_rate_exposure(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Find foreign-currency turnover converted at rate 1 because the exchange rate was missing."""
    ledger = Books(spark, folder, period)
    return marts.find_missing_rate_turnover(
        ledger.totals, ledger.accounts, ledger.rates, period
    )


def dropped_balances(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Find balances dropped because their account closes, has a validity gap or no longer has a known type."""
    return marts.find_dropped_balances(Books(spark, folder, period).steps, period)


def negative_balance_spells(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Find the date ranges during which an account had a negative balance."""
    return marts.find_negative_balance_periods(
        Books(spark, folder, period).balances, period
    )


def turnover_spikes(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Find days on which an account's turnover exceeds ten times its prior median."""
    return marts.find_turnover_spikes(Books(spark, folder, period).turnover, period)


def daily_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare total debits with total credits, in roubles, for each booking day."""
    ledger = Books(spark, folder)
    return postings.compute_control_totals(
        ledger.postings, ledger.accounts, ledger.rates
    )


def unbalanced_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find postings that fail the double-entry check because their legs differ in value."""
    ledger = Books(spark, folder)
    return postings.find_unbalanced_postings(
        ledger.postings, ledger.accounts, ledger.rates
    )


def duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find postings that occur more than once."""
    return postings.find_duplicate_postings(Books(spark, folder).postings)


def reversal_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match postings with the reversals that cancel them."""
    return postings.match_reversals(Books(spark, folder).postings)


def monetary_unit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a monetary-unit sample of postings with a sampling interval of five million roubles."""
    ledger = Books(spark, folder)
    return postings.sample_by_value(ledger.postings, ledger.accounts, ledger.rates)


def snapshot_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the source system's snapshots against the postings booked between them."""
    ledger = Books(spark, folder)
    return postings.reconcile_snapshots(
        ledger.read(tables.SNAPSHOTS), ledger.postings, ledger.accounts
    )


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return filter_closing_events(read_table(spark, folder, tables.RUN_LOG))


def run_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return every logged run with its status and duration."""
    return _runs(spark, folder).drop("closing_id")


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the run log by process and day."""
    return runs.summarise_runs(_runs(spark, folder))


def stale_balance_dates(
    spark: SparkSession, folder: str, seed_day: date = MONTH.eve
) -> DataFrame:
    """Flag the balance dates that need a rerun according to the run log."""
    return runs.find_stale_dates(_runs(spark, folder), seed_day)


def tidy_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the run log to at most one linked closing event per run."""
    return runs.normalise_log(read_table(spark, folder, tables.RUN_LOG))
