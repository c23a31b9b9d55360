"""Exact decimal arithmetic for amounts and exchange rates.

Spark silently reduces the scale when a result's precision would exceed 38 digits. The types
here are sized to prevent that: ``MONEY * RATE`` is exactly ``decimal(38,16)``, and ``TOTAL``
has headroom for a few additions and subtractions. Cast a sum back before multiplying it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)
TOTAL = DecimalType(33, 8)


def zero() -> Column:
    """Return a zero literal of type ``MONEY``."""
    return F.expr(f"CAST(0 AS {MONEY.simpleString()})")


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return F.coalesce(amount, zero())


def as_money(value: Column) -> Column:
    """Round ``value`` half away from zero to eight decimals; fail the job if its magnitude reaches 10^15.

    In ANSI mode the cast itself raises on overflow. Otherwise it returns null, which must not be
    mistaken for a missing amount.
    """
    overflow = F.raise_error(
        "[NUMERIC_VALUE_OUT_OF_RANGE] an amount reaches 10^15 in size"
    )
    return F.coalesce(
        value.cast(MONEY.simpleString()), F.when(value.isNotNull(), overflow)
    )


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum the amounts, optionally only for rows matching ``condition``; return zero if there are none."""
    if condition is not None:
        amount = F.when(condition, F.col(amount) if isinstance(amount, str) else amount)
    return as_money(coalesce_zero(F.sum(amount)))


def null_safe_add(left: str, right: str) -> Column:
    """Add two amounts with ``SUM`` null semantics: the result is null only if both are null."""
    return F.coalesce(as_money(F.col(left) + F.col(right)), left, right)


def rate_or_par(rate: str = "reduced_cource") -> Column:
    """Return the rate, defaulting to 1 if it is null. A zero rate stays zero."""
    return F.coalesce(rate, F.expr(f"CAST(1 AS {RATE.simpleString()})"))


def convert_to_roubles(amount: str, rate: str = "reduced_cource") -> Column:
    """Convert the amount at the given rate, rounding once. A null rate leaves the amount unchanged."""
    return F.coalesce(as_money(F.col(rate) * F.col(amount)), amount)
