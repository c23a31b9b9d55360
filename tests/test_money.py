"""Test that decimal arithmetic preserves precision, rounds once and raises on overflow."""

from __future__ import annotations

from decimal import Decimal

import pytest

from daybook.functions.money import convert_to_roubles
from daybook.sources.literals import create_literal_df


def converted(spark, amount, rate):
    row = {
        "amount": amount and Decimal(amount),
        "reduced_cource": rate and Decimal(rate),
    }
    df = create_literal_df(
        spark, [row], "amount decimal(23,8), reduced_cource decimal(14,8)"
    )
    return df.select(convert_to_roubles("amount")).first()[0]


@pytest.mark.parametrize(
    ("amount", "rate", "roubles"),
    [
        ("0.00000001", "0.49999999", "0"),
        ("0.00000001", "0.5", "0.00000001"),
        ("-0.00000001", "0.5", "-0.00000001"),
        ("123456789012.12345678", "1833.71740001", "226384862160894.16153576"),
        ("999999999999999.99999999", None, "999999999999999.99999999"),
        ("7", "0", "0"),
        (None, "60", None),
    ],
)
def test_converts_amount_to_roubles(spark, amount, rate, roubles):
    assert converted(spark, amount, rate) == (roubles and Decimal(roubles))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises_regardless_of_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        converted(session, "100000000000000", "10")
