"""Default dates for the predefined queries."""

from datetime import date

from daybook.period import Period

MONTH = Period.month(2018, 1)
DAY = date(2018, 1, 15)
