"""Daily turnover: credit and debit totals per account, in the account currency and in roubles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import null_safe_add, as_money, convert_to_roubles
from daybook.operators.history import Overlaps, account_history, currency_history
from daybook.operators.legs import CREDIT, DEBIT, split_legs
from daybook.period import Period
from daybook.sources.tables import TURNOVER

ACCOUNT_DAY_KEY = ["on_date", "account_rk"]


def account_totals(
    postings: DataFrame, *max_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Sum posting legs into ``credit_amount`` and ``debet_amount`` per day and account, in the account currency.

    A leg counts as zero on the opposite side and sums ignore nulls, so a total is null only if all of
    the account's legs are null amounts on that side. ``max_cols`` are aggregated with ``max``,
    and ``extra_aggs`` are additional aggregates over the legs.
    Spark partially aggregates each input partition, so a high-volume account does not skew the shuffle.
    """

    def sum_side(side: str) -> Column:
        return as_money(F.expr(f"sum(IF(side = '{side}', amount, 0))"))

    return (
        split_legs(postings, *max_cols)
        .groupBy(F.col("oper_date").alias("on_date"), "account_rk")
        .agg(
            sum_side(CREDIT).alias("credit_amount"),
            sum_side(DEBIT).alias("debet_amount"),
            *(F.max(column).alias(column) for column in max_cols),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
    )


def convert_totals(
    totals: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period | None = None,
    overlaps: Overlaps = Overlaps.LATEST,
) -> DataFrame:
    """Convert account totals to turnover rows by applying the exchange rate to each daily sum and rounding once.

    The rate defaults to 1 if the account is unknown or not valid on that day, or if its currency
    has no rate. Extra columns in ``totals`` are preserved.
    """
    account_lookup = account_history(accounts).lookup(
        "currency_rk", period=period, overlaps=overlaps
    )
    rate_lookup = currency_history(rates).lookup(
        "reduced_cource", period=period, overlaps=overlaps
    )
    converted = rate_lookup.join(
        account_lookup.join_daily(totals), "on_date"
    ).withColumns(
        {
            "credit_amount_rub": convert_to_roubles("credit_amount"),
            "debet_amount_rub": convert_to_roubles("debet_amount"),
        }
    )
    return converted.select(
        *TURNOVER.columns,
        *(name for name in totals.columns if name not in TURNOVER.columns),
    )


def daily_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period,
    overlaps: Overlaps = Overlaps.LATEST,
) -> DataFrame:
    """Compute the turnover mart rows for a period in a single scan of its postings."""
    totals = account_totals(postings.filter(period.covers("oper_date")))
    return convert_totals(totals, accounts, rates, period, overlaps)


def add_totals(totals: DataFrame, previous_totals: DataFrame) -> DataFrame:
    """Add the account-currency amounts in ``previous_totals`` to ``totals`` where the day and account match."""
    amount_aliases = {
        column: f"earlier_{column}" for column in ("credit_amount", "debet_amount")
    }
    joined = totals.join(
        previous_totals.withColumnsRenamed(amount_aliases), ACCOUNT_DAY_KEY, "left"
    )
    summed = joined.withColumns(
        {
            column: null_safe_add(column, alias)
            for column, alias in amount_aliases.items()
        }
    )
    return summed.drop(*amount_aliases.values())


def uncounted_totals(
    turnover: DataFrame, postings: DataFrame, sequence_col: str
) -> DataFrame:
    """Compute account totals for the ``postings`` not yet included in the stored turnover.

    Postings arrive in numbered loads, and each turnover row records the last load it includes in
    ``sequence_col``. A day's rows are always overwritten together, so the maximum is that day's
    high-water mark and replaying a load is a no-op.
    """
    # One row per day, so the broadcast size is bounded by the number of days.
    high_water_marks = turnover.groupBy(F.col("on_date").alias("oper_date")).agg(
        F.max(sequence_col).alias("counted")
    )
    new_postings = postings.join(
        F.broadcast(high_water_marks), "oper_date", "left"
    ).filter(f"counted IS NULL OR {sequence_col} > counted")
    return account_totals(new_postings, sequence_col)
