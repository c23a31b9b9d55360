"""Bitemporal balance history: balances as known at each nightly run, corrected by late-arriving postings.

A *version* is the balance of one account and day over a range of nights, from ``known_from`` to ``known_to``.
Past nights are not recomputed: versions are derived backwards from the current marts by subtracting
the effect of each night's postings. Balances are shuffled at most once, for the join with their corrections,
and the row count per account is bounded by the calendar regardless of posting volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.accounts import balance_change
from daybook.functions.money import TOTAL, as_money, coalesce_zero, total
from daybook.operators.balances import CURRENCY_SUFFIXES, net_debit
from daybook.operators.history import account_history, explode_days, merge_adjacent
from daybook.operators.legs import CREDIT, DEBIT, split_legs
from daybook.operators.turnover import ACCOUNT_DAY_KEY, convert_totals
from daybook.period import Period
from daybook.sizing import coalesce_for_write, spread
from daybook.sources.key_sets import KeySet
from daybook.sources.scratch import stage
from daybook.sources.tables import BALANCES

_SIDE_BY_AMOUNT_COLUMN = {"credit_amount": CREDIT, "debet_amount": DEBIT}


def nightly_movements(
    messages: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute the balance change caused by ``messages`` per account, booking date and entry date (``night``).

    ``turnover`` must already include the messages. Each daily total is rounded once, so ``change_rub`` is the
    difference between two converted totals rather than the converted ``change``.
    """
    nightly_totals = (
        split_legs(messages.withColumn("night", F.to_date("entered_at")), "night")
        .groupBy(F.col("oper_date").alias("on_date"), "account_rk", "night")
        .agg(
            *(
                total("amount", F.col("side") == side).alias(f"late_{amount}")
                for amount, side in _SIDE_BY_AMOUNT_COLUMN.items()
            )
        )
    )
    current_totals = turnover.select(
        *ACCOUNT_DAY_KEY,
        *_SIDE_BY_AMOUNT_COLUMN,
        *(net_debit(suffix).alias(f"current{suffix}") for suffix in CURRENCY_SUFFIXES),
    )
    window = Window.partitionBy(*ACCOUNT_DAY_KEY).orderBy(F.desc("night"))
    prior_totals = nightly_totals.join(current_totals, ACCOUNT_DAY_KEY).withColumns(
        {
            amount: as_money(
                coalesce_zero(amount) - F.sum(f"late_{amount}").over(window)
            )
            for amount in _SIDE_BY_AMOUNT_COLUMN
        }
    )
    converted = convert_totals(prior_totals, accounts, rates, period)
    with_account_type = (
        account_history(accounts)
        .lookup("char_type", period=period)
        .join_daily(converted)
    )
    changes = {
        f"change{suffix}": F.coalesce(
            F.lag(net_debit(suffix)).over(window), f"current{suffix}"
        )
        - net_debit(suffix)
        for suffix in CURRENCY_SUFFIXES
    }
    return with_account_type.withColumns(changes).select(
        *ACCOUNT_DAY_KEY,
        "night",
        *(balance_change(F.col(change)).alias(change) for change in changes),
    )


def build_balance_versions(
    balances: DataFrame, movements: DataFrame, run_period: Period
) -> DataFrame:
    """Build the versions published in ``run_period`` from the current ``balances`` and their ``nightly_movements``.

    Each day is first published by its own nightly run. ``known_to`` is null for versions current as of the last run.
    """
    staged_movements = stage(movements)
    row_count = balances.count()
    first_run_date = F.greatest("on_date", F.lit(run_period.first))
    affected = KeySet.of(staged_movements, "account_rk", among=[balances]).matching(
        balances
    )
    corrections = stage(
        _carry_forward_movements(
            staged_movements.frame,
            spread(affected.filter("balance_out IS NOT NULL"), row_count, "account_rk"),
        )
        .filter(F.col("night") > first_run_date)
        .groupBy(*ACCOUNT_DAY_KEY, F.col("night").alias("known_from"))
        .agg(
            *(
                total(f"change{suffix}").alias(f"change{suffix}")
                for suffix in CURRENCY_SUFFIXES
            )
        )
        .filter("change <> 0 OR change_rub <> 0")
    )
    correction_versions = _build_correction_versions(
        spread(corrections.frame, row_count, *ACCOUNT_DAY_KEY)
    )
    versions = balances.join(correction_versions, ACCOUNT_DAY_KEY, "left").select(
        *ACCOUNT_DAY_KEY,
        F.coalesce("known_from", first_run_date).alias("known_from"),
        "known_to",
        *(
            as_money(
                F.col(f"balance_out{suffix}") - coalesce_zero(f"later{suffix}")
            ).alias(f"balance_out{suffix}")
            for suffix in CURRENCY_SUFFIXES
        ),
    )
    return coalesce_for_write(
        _versions_as_of(versions, run_period.last), row_count + corrections.rows
    )


def extend_history(
    history: DataFrame, versions: DataFrame, run_period: Period
) -> DataFrame:
    """Append ``versions`` to the ``history`` before ``run_period``, merging adjacent versions with equal balances."""
    prior_versions = _versions_as_of(history, run_period.eve)

    def to_intervals(df: DataFrame, default_end: date) -> DataFrame:
        return df.select(
            F.struct(*ACCOUNT_DAY_KEY).alias("account_day"),
            F.col("known_from").alias("valid_from"),
            F.coalesce("known_to", F.lit(default_end)).alias("valid_to"),
            *BALANCES.values,
        )

    intervals = to_intervals(
        prior_versions.filter("known_to IS NULL"), run_period.eve
    ).union(to_intervals(versions, run_period.last))
    merged = merge_adjacent(intervals, "account_day", *BALANCES.values).selectExpr(
        "account_day.*",
        "valid_from AS known_from",
        "valid_to AS known_to",
        *BALANCES.values,
    )
    return prior_versions.filter("known_to IS NOT NULL").unionByName(
        _versions_as_of(merged, run_period.last)
    )


def balances_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return a point-in-time snapshot of the balance mart after the nightly run of ``as_of_date``."""
    return (
        _versions_as_of(history, as_of_date)
        .filter("known_to IS NULL")
        .select(BALANCES.columns)
    )


def _versions_as_of(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return the versions known by ``as_of_date``, with a null ``known_to`` for those current on that date."""
    known_to = F.when(F.col("known_to") < as_of_date, F.col("known_to"))
    return versions.filter(F.col("known_from") <= as_of_date).withColumn(
        "known_to", known_to
    )


def _carry_forward_movements(movements: DataFrame, balances: DataFrame) -> DataFrame:
    """Repeat each movement for every day from its booking date up to the account's next gap in ``balances``."""
    balance_days = balances.selectExpr(
        *ACCOUNT_DAY_KEY,
        "on_date - row_number() OVER (PARTITION BY account_rk ORDER BY on_date) AS chain",
    )
    contiguous_ranges = balance_days.groupBy("account_rk", "chain").agg(
        F.min("on_date").alias("since"), F.max("on_date").alias("valid_to")
    )
    matched = movements.join(contiguous_ranges, "account_rk").filter(
        "on_date BETWEEN since AND valid_to"
    )
    return explode_days(
        matched.drop("chain", "since").withColumnRenamed("on_date", "valid_from")
    )


def _build_correction_versions(corrections: DataFrame) -> DataFrame:
    """Build the versions of each corrected account-day, with subsequent corrections summed in ``later``.

    The initial version has a null ``known_from``.
    """
    window = Window.partitionBy(*ACCOUNT_DAY_KEY).orderBy("known_from")

    def build_version(
        known_from: Column, superseded_on: Column, row_offset: int
    ) -> Column:
        following_window = window.rowsBetween(row_offset, Window.unboundedFollowing)
        return F.struct(
            known_from.alias("known_from"),
            F.date_sub(superseded_on, 1).alias("known_to"),
            *(
                F.sum(f"change{suffix}")
                .over(following_window)
                .cast(TOTAL)
                .alias(f"later{suffix}")
                for suffix in CURRENCY_SUFFIXES
            ),
        )

    return corrections.select(
        *ACCOUNT_DAY_KEY,
        F.lag("known_from").over(window).isNull().alias("earliest"),
        build_version(F.expr("date(NULL)"), F.col("known_from"), 0).alias("before"),
        build_version(F.col("known_from"), F.lead("known_from").over(window), 1).alias(
            "after"
        ),
    ).selectExpr(
        *ACCOUNT_DAY_KEY, "inline(IF(earliest, array(before, after), array(after)))"
    )
