"""Standalone queries that run the marts' core transformations on a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.books import Books
from daybook.defaults import DAY, MONTH
from daybook.functions.money import rate_or_par
from daybook.operators.balances import convert_snapshots
from daybook.operators.history import Overlaps, account_history, currency_history
from daybook.operators.legs import convert_legs
from daybook.period import Period
from daybook.plans.sandbox import create_sandbox_warehouse
from daybook.plans.upkeep import store_balance_intervals
from daybook.sources.tables import BALANCE_INTERVALS, SNAPSHOTS

_ATTRIBUTES = ("account_number", "char_type", "currency_rk")


def posting_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both legs of every posting, with account attributes and rouble amount as of the booking date."""
    dataset = Books(spark, data_dir)
    return convert_legs(dataset.postings, dataset.accounts, dataset.rates)


def account_rates_on_date(
    spark: SparkSession, data_dir: str, day: date = DAY
) -> DataFrame:
    """Join each account version valid on ``day`` to every valid rate for its currency, defaulting to a rate of 1."""
    dataset = Books(spark, data_dir)
    versions = (
        account_history(dataset.accounts)
        .valid_on(day, *_ATTRIBUTES)
        .withColumn("on_date", F.lit(day))
    )
    rate_lookup = currency_history(dataset.rates).lookup(
        "version_date",
        "reduced_cource",
        period=Period.day(day),
        overlaps=Overlaps.REPEAT,
    )
    return rate_lookup.join(versions, "on_date", prefix="rate_").select(
        "account_rk",
        "version_date",
        F.col("rate_version_date").alias("rate_date"),
        *_ATTRIBUTES,
        rate_or_par("rate_reduced_cource").alias("rate"),
    )


def snapshots_in_roubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each balance snapshot to roubles at every rate valid for its currency and date."""
    dataset = Books(spark, data_dir)
    return convert_snapshots(dataset.read(SNAPSHOTS), dataset.rates)


def account_days(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return one row per account and day of ``period``, using the effective account version."""
    return account_history(Books(spark, data_dir).accounts).days(period, *_ATTRIBUTES)


def balance_intervals(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the balance mart, losslessly compressed into intervals of unchanged balance."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    store_balance_intervals(warehouse, Books(spark, data_dir, period).steps)
    return warehouse.read(BALANCE_INTERVALS)
