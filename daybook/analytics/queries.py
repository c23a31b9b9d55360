"""Predefined approximate aggregation and ML queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import jobs, sketches
from daybook.books import Books
from daybook.period import Period
from daybook.plans.sandbox import create_sandbox_warehouse
from daybook.sources.tables import ACCOUNTS, ACTIVITY_SKETCHES, POSTINGS, RATES

# Train on the working weeks after the New Year holidays and forecast the following week.
TRAINING_PERIOD = Period(date(2018, 1, 9), date(2018, 1, 28))
FORECAST_WEEK = Period(date(2018, 1, 29), date(2018, 2, 4))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active accounts per ledger by day, week and month from stored daily sketches."""
    warehouse = create_sandbox_warehouse(spark, data_dir, (POSTINGS, ACCOUNTS))
    jobs.build_activity_sketches(warehouse)
    return sketches.active_accounts(warehouse.read(ACTIVITY_SKETCHES))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles and the maximum of posting amounts per debited ledger."""
    dataset = Books(spark, data_dir)
    return sketches.estimate_amount_quantiles(
        dataset.postings, dataset.accounts, dataset.rates
    )


def approx_busy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose estimated share of all legs is at least 0.1%."""
    return sketches.find_frequent_accounts(Books(spark, data_dir).postings)


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct payees and payers for each account."""
    return sketches.estimate_counterparty_counts(Books(spark, data_dir).postings)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into six behavioural segments."""
    return jobs.train_segment_model(
        create_sandbox_warehouse(spark, data_dir, (POSTINGS, ACCOUNTS, RATES))
    )


def predict_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each account is an asset, based on its postings."""
    return jobs.train_account_type_model(
        create_sandbox_warehouse(spark, data_dir, (POSTINGS, ACCOUNTS))
    )


def forecast_ledger_activity(
    spark: SparkSession,
    data_dir: str,
    train_period: Period = TRAINING_PERIOD,
    horizon: Period = FORECAST_WEEK,
) -> DataFrame:
    """Return forecast and actual daily leg counts per ledger over ``horizon``."""
    return jobs.forecast_ledgers(
        create_sandbox_warehouse(spark, data_dir, (POSTINGS, ACCOUNTS)),
        train_period,
        horizon,
    )
