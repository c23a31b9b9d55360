"""Reports that revalue balances at the current exchange rate. The balance mart itself is never revalued."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.accounts import (
    HOME_CURRENCY,
    balance_change,
    is_asset,
    is_liability,
)
from daybook.functions.money import as_money, convert_to_roubles, rate_or_par, total
from daybook.operators.balances import as_steps
from daybook.operators.history import account_history, currency_history, explode_days
from daybook.period import Period


def daily_position(
    balances: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    currencies: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute assets minus liabilities per day and currency, in that currency and in roubles at the day's rate.

    ``balances`` holds either mart rows or the ``balance_steps`` for the same period and accounts. A single account
    version applies throughout a step, so steps are exploded into days after the join, just before aggregation.
    """
    account_lookup = account_history(accounts).lookup(
        "currency_rk", "char_type", period=period
    )
    steps = as_steps(balances).filter(
        period.covers("valid_from") & F.col("balance_out").isNotNull()
    )
    positions = (
        explode_days(account_lookup.join_daily(steps, "valid_from"))
        .groupBy("on_date", "currency_rk")
        .agg(
            total("balance_out", is_asset()).alias("assets"),
            total("balance_out", is_liability()).alias("liabilities"),
        )
        .withColumn("net_position", as_money(F.expr("assets - liabilities")))
    )
    positions = (
        currency_history(currencies)
        .lookup("code_iso_char", period=period)
        .join_daily(positions)
    )
    positions = (
        currency_history(rates)
        .lookup("reduced_cource", period=period)
        .join_daily(positions)
    )
    return positions.select(
        "on_date",
        "currency_rk",
        "code_iso_char",
        "assets",
        "liabilities",
        "net_position",
        rate_or_par().alias("rate"),
        convert_to_roubles("net_position").alias("net_position_rub"),
    )


def revaluation(
    balances: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    day: date,
    home_currency: str = HOME_CURRENCY,
) -> DataFrame:
    """Revalue foreign-currency balances at the day's rate, with the bank's gain over their historical rouble value."""
    account_versions = account_history(accounts).in_force_on(
        day, "currency_rk", "char_type", "currency_code"
    )
    foreign_balances = balances.filter(
        (F.col("on_date") == day) & F.col("balance_out").isNotNull()
    ).join(
        account_versions.filter(F.col("currency_code") != home_currency), "account_rk"
    )
    return (
        currency_history(rates)
        .lookup("reduced_cource", period=Period.day(day))
        .join(foreign_balances, "on_date")
        .select(
            "account_rk",
            "currency_rk",
            "char_type",
            "balance_out",
            "balance_out_rub",
            rate_or_par().alias("rate"),
            F.col("reduced_cource").isNull().alias("rate_missing"),
            convert_to_roubles("balance_out").alias("revalued_rub"),
        )
        .withColumn(
            "gain_rub",
            as_money(balance_change(F.expr("revalued_rub - balance_out_rub"))),
        )
    )
