"""Query wrappers for the streaming jobs.

Each query replays a table from a folder through its streaming job in several batches, restarting
the job between them, and returns the job's final output from a fresh warehouse.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.defaults import MONTH
from daybook.period import Period
from daybook.plans.sandbox import create_closed_warehouse, create_sandbox_warehouse
from daybook.sources.folders import read_table
from daybook.sources.tables import (
    ACCOUNT_FEED,
    ACCOUNTS,
    BALANCES,
    LATE_POSTINGS,
    POSTING_FEED,
    POSTINGS,
    RATES,
    RUN_LOG,
    TURNOVER,
)
from daybook.streaming import ledger, monitors
from daybook.streaming.runner import replay


def stream_posting_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete posting messages, deduplicated, with each one's entry delay in days."""
    warehouse = create_sandbox_warehouse(spark, folder)
    replay(
        read_table(spark, folder, POSTING_FEED),
        POSTING_FEED,
        partial(ledger.ingest_postings, warehouse),
    )
    return warehouse.read(LATE_POSTINGS)


def stream_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return the turnover mart for all dates, built incrementally from a stream of postings."""
    warehouse = create_sandbox_warehouse(spark, folder, (ACCOUNTS, RATES))
    replay(
        read_table(spark, folder, POSTINGS),
        POSTINGS,
        partial(ledger.maintain_turnover, warehouse),
    )
    return warehouse.read(TURNOVER)


def stream_balances(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the balance mart for a closed period after applying a stream of late postings."""
    warehouse = create_closed_warehouse(spark, folder, period)
    job = partial(ledger.maintain_marts, warehouse, period=period)
    replay(read_table(spark, folder, POSTING_FEED), POSTING_FEED, job)
    return warehouse.read(BALANCES)


def stream_account_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account dimension after applying a change stream, with lineage to each version's source change."""
    warehouse = create_sandbox_warehouse(spark, folder, changes=(ACCOUNTS,))
    replay(
        read_table(spark, folder, ACCOUNT_FEED),
        ACCOUNT_FEED,
        partial(ledger.maintain_accounts, warehouse),
    )
    return warehouse.read(ACCOUNTS, lineage=True).drop("entered_at")


def stream_run_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs that failed, took over 30 seconds or never finished."""
    warehouse = create_sandbox_warehouse(spark, folder)
    replay(
        read_table(spark, folder, RUN_LOG),
        RUN_LOG,
        partial(monitors.watch_runs, warehouse),
    )
    return warehouse.read(monitors.ALERTS)


def stream_feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of late postings and their earliest booking date for each hour."""
    warehouse = create_sandbox_warehouse(spark, folder)
    replay(
        read_table(spark, folder, POSTING_FEED),
        POSTING_FEED,
        partial(monitors.watch_lateness, warehouse),
    )
    return warehouse.read(monitors.LATENESS)
