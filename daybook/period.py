"""Inclusive date ranges, the unit of work for every job."""

from __future__ import annotations

import calendar
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """The date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"period starts on {self.first}, after its last day {self.last}"
            )

    @classmethod
    def day(cls, day: date) -> Period:
        """Create a period covering a single day."""
        return cls(day, day)

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Create a period covering a calendar month."""
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + offset * ONE_DAY for offset in range(len(self)))

    def __str__(self) -> str:
        return f"{self.first}_{self.last}"

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    @property
    def with_eve(self) -> Period:
        """The period extended to include the preceding day."""
        return Period(self.eve, self.last)

    def split(self, split_date: date) -> tuple[Period, Period]:
        """Split the period in two, with the second part starting on ``split_date``."""
        return Period(self.first, split_date - ONE_DAY), Period(split_date, self.last)

    def covers(self, column: str) -> Column:
        """Return a date range predicate on ``column`` that Spark can push down to the scan."""
        return F.expr(
            f"{column} >= DATE '{self.first}' AND {column} <= DATE '{self.last}'"
        )

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one ``on_date`` row per day."""
        days = F.sequence(F.lit(self.first), F.lit(self.last))
        return spark.range(1, numPartitions=1).select(F.explode(days).alias("on_date"))
