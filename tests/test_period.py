"""Tests for Period and for parsing periods from command-line arguments."""

from __future__ import annotations

from datetime import date

import pytest

from daybook import Period
from daybook.cli import parse_period
from tests.support import jan


def test_period_bounds_are_inclusive(spark):
    period = Period(jan(0), jan(2))
    assert (
        list(period)
        == [jan(0), jan(1), jan(2)]
        == [row.on_date for row in period.calendar(spark).collect()]
    )
    assert period.split(jan(2)) == (Period(jan(0), jan(1)), Period.day(jan(2)))


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its last day"):
        Period(jan(2), jan(1))


def test_parses_months_and_date_ranges():
    assert parse_period("2020-02") == Period(date(2020, 2, 1), date(2020, 2, 29))
    assert parse_period("2018-01-09..2018-01-15") == Period(jan(9), jan(15))
