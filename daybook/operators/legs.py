"""Split postings into credit and debit legs and convert their amounts to roubles."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import convert_to_roubles, rate_or_par
from daybook.operators.history import account_history, currency_history
from daybook.operators.skew import HotKeyFinder, HotKeys, find_hot_keys
from daybook.period import Period
from daybook.sources.scratch import stage

CREDIT = "credit"
DEBIT = "debit"


def split_legs(postings: DataFrame, *extra_columns: str) -> DataFrame:
    """Split each posting into a credit row and a debit row in a single scan.

    Returns ``oper_date``, ``side``, ``account_rk``, ``counter_account_rk``, ``amount`` and any
    ``extra_columns``. The two amounts may differ because each is in its own account's currency.
    """
    legs_sql = f"""
        inline(array(
            struct('{CREDIT}' AS side, credit_account_rk AS account_rk,
                   debet_account_rk AS counter_account_rk, credit_amount AS amount),
            struct('{DEBIT}' AS side, debet_account_rk AS account_rk,
                   credit_account_rk AS counter_account_rk, debet_amount AS amount)))
    """
    return postings.selectExpr("oper_date", legs_sql, *extra_columns)


def signed_amount() -> Column:
    """Return a leg's amount, positive for a debit and negative for a credit."""
    return F.expr(f"IF(side = '{DEBIT}', amount, -amount)")


def convert_legs(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each leg with its booking-date ledger account, currency, rate and rouble amount, plus ``extra_columns``."""
    find_hot_accounts, find_hot_currencies = _make_hot_key_finders(postings, accounts)
    account_lookup = account_history(accounts).lookup("ledger_account", "currency_rk")
    legs = account_lookup.join(
        split_legs(postings, *extra_columns), "oper_date", hot=find_hot_accounts
    )
    legs = (
        currency_history(rates)
        .lookup("reduced_cource")
        .join(legs, "oper_date", hot=find_hot_currencies)
    )
    return legs.select(
        "oper_date",
        "side",
        "account_rk",
        "counter_account_rk",
        "ledger_account",
        "currency_rk",
        "amount",
        rate_or_par().alias("rate"),
        convert_to_roubles("amount").alias("amount_rub"),
        *extra_columns,
    )


def convert_postings(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period | None = None,
    sides: tuple[str, ...] = ("credit", "debet"),
) -> DataFrame:
    """Convert posting amounts to roubles, keeping one row per posting and filtering to ``period`` if given.

    Adds ``<side>_ledger_account``, ``<side>_currency_rk`` and ``<side>_amount_rub`` for each side.
    """
    if period:
        postings = postings.filter(period.covers("oper_date"))
    account_lookup = account_history(accounts).lookup(
        "ledger_account", "currency_rk", period=period
    )
    rate_lookup = currency_history(rates).lookup("reduced_cource", period=period)
    find_hot_accounts, find_hot_currencies = _make_hot_key_finders(postings, accounts)
    enriched = postings
    for side in sides:
        enriched = account_lookup.join(
            enriched,
            "oper_date",
            key=f"{side}_account_rk",
            prefix=f"{side}_",
            hot=find_hot_accounts,
        )
        enriched = rate_lookup.join(
            enriched, "oper_date", key=f"{side}_currency_rk", hot=find_hot_currencies
        )
        enriched = enriched.withColumn(
            f"{side}_amount_rub", convert_to_roubles(f"{side}_amount")
        ).drop("reduced_cource")
    return enriched


def _make_hot_key_finders(
    postings: DataFrame, accounts: DataFrame
) -> tuple[HotKeyFinder, HotKeyFinder]:
    """Return hot key finders for the accounts and currencies of both sides. They share one scan, run on demand."""

    @cache
    def count_legs_per_account() -> DataFrame:
        return stage(split_legs(postings).groupBy("account_rk").count()).frame

    @cache
    def find_hot_accounts() -> HotKeys | None:
        return find_hot_keys(count_legs_per_account(), ["account_rk"], "count")

    @cache
    def find_hot_currencies() -> HotKeys | None:
        # Count an account's legs towards every currency it has ever had. A hot account may also have
        # many legs on dates with no valid version, so count it towards the null currency too.
        currencies = accounts.select("account_rk", "currency_rk").distinct()
        leg_counts = count_legs_per_account().join(currencies, "account_rk", "left")
        if hot_accounts := find_hot_accounts():
            leg_counts = leg_counts.unionByName(
                count_legs_per_account().filter(hot_accounts.test),
                allowMissingColumns=True,
            )
        return find_hot_keys(leg_counts, ["currency_rk"], "count")

    return find_hot_accounts, find_hot_currencies
