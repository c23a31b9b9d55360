"""A ledger backed by a folder of Parquet tables, for queries that do not need a warehouse."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from daybook import defaults
from daybook.operators import balances, turnover
from daybook.operators.history import explode_days
from daybook.period import Period
from daybook.sources import tables
from daybook.sources.folders import read_table
from daybook.sources.schema import Table


class Books:
    """The tables in ``folder`` and one period's marts, derived from them lazily. The marts are not persisted."""

    def __init__(
        self, spark: SparkSession, folder: str, period: Period = defaults.MONTH
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.period = period

    def read(self, table: Table) -> DataFrame:
        """Read a declared table or feed from the folder."""
        return read_table(self.spark, self.folder, table)

    @cached_property
    def postings(self) -> DataFrame:
        """Postings for all dates."""
        return self.read(tables.POSTINGS)

    @cached_property
    def accounts(self) -> DataFrame:
        """All account versions."""
        return self.read(tables.ACCOUNTS)

    @cached_property
    def rates(self) -> DataFrame:
        """All exchange rates."""
        return self.read(tables.RATES)

    @cached_property
    def totals(self) -> DataFrame:
        """The period's turnover in account currency only, which requires no dimension join."""
        return turnover.account_totals(
            self.postings.filter(self.period.covers("oper_date"))
        )

    @cached_property
    def turnover(self) -> DataFrame:
        """The period's turnover mart."""
        return turnover.daily_turnover(
            self.postings, self.accounts, self.rates, self.period
        )

    @cached_property
    def opening(self) -> DataFrame:
        """Opening balances, from the source snapshot for the day before the period."""
        return balances.opening_balances(
            self.read(tables.SNAPSHOTS), self.rates, self.period.eve
        )

    @cached_property
    def balances(self) -> DataFrame:
        """Daily balances for the period."""
        return balances.daily_balances(
            self.opening, self.turnover, self.accounts, self.period
        )

    @cached_property
    def closing(self) -> DataFrame:
        """Closing balances on the last day of the period."""
        return balances.closing_balances(
            self.opening, self.turnover, self.accounts, self.period
        )

    @cached_property
    def steps(self) -> DataFrame:
        """The opening and in-period balances as intervals, each valid until the next change."""
        return balances.balance_steps(
            self.opening, self.turnover, self.accounts, self.period, with_opening=True
        )

    @cached_property
    def balance_mart(self) -> DataFrame:
        """The opening balances plus the period's daily balances."""
        return explode_days(self.steps)
