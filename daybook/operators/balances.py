"""Closing balance calculations.

Balances follow a recurrence. For every account valid on a given day, the closing balance is the
previous calendar day's balance plus that day's turnover, signed by account type. Missing or null
values count as zero, so an account resets to zero after a day without a balance. An account of
unknown type has a null balance. Rouble balances accumulate turnover converted at each day's own
rate and are never revalued.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.accounts import balance_change, has_known_type
from daybook.functions.money import (
    as_money,
    convert_to_roubles,
    coalesce_zero,
    rate_or_par,
)
from daybook.operators.history import (
    Overlaps,
    account_history,
    currency_history,
    explode_days,
    merge_adjacent,
)
from daybook.operators.merge import union_by_name
from daybook.period import Period
from daybook.sources.tables import BALANCES

# Column suffixes for the two currencies in which every amount is stored.
CURRENCY_SUFFIXES = ("", "_rub")

# Account event types, in the order they are applied.
_OPENING, _SPAN_STARTS, _TURNOVER = 0, 1, 2


def net_debit(suffix: str = "") -> Column:
    """Return debit minus credit for a turnover row, treating nulls as zero."""
    return coalesce_zero(f"debet_amount{suffix}") - coalesce_zero(
        f"credit_amount{suffix}"
    )


def convert_snapshots(
    snapshots: DataFrame,
    rates: DataFrame,
    period: Period | None = None,
    overlaps: Overlaps = Overlaps.REPEAT,
) -> DataFrame:
    """Convert source snapshots to roubles at the rate for each row's currency and date."""
    rate_lookup = currency_history(rates).lookup(
        "version_date", "reduced_cource", period=period, overlaps=overlaps
    )
    if period:
        snapshots = snapshots.filter(period.covers("on_date"))
    return rate_lookup.join(snapshots, "on_date").select(
        "on_date",
        "account_rk",
        F.col("version_date").alias("rate_date"),
        "currency_rk",
        "balance_out",
        rate_or_par().alias("rate"),
        convert_to_roubles("balance_out").alias("balance_out_rub"),
    )


def opening_balances(
    snapshots: DataFrame,
    rates: DataFrame,
    day: date,
    overlaps: Overlaps = Overlaps.LATEST,
) -> DataFrame:
    """Return one day's snapshot in the balance mart schema. The account dimension is not used."""
    return convert_snapshots(snapshots, rates, Period.day(day), overlaps).select(
        BALANCES.columns
    )


def roll_forward(
    previous: DataFrame, turnover: DataFrame, accounts: DataFrame, day: date
) -> DataFrame:
    """Compute one day's balances from the previous day's balances and that day's turnover.

    If an account has multiple valid versions, previous rows or turnover rows, the joins fan out to
    one row per combination. Use ``daily_balances`` for one row per account.
    """
    period = Period.day(day)
    return (
        account_history(accounts)
        .valid_on(day, "char_type")
        .join(
            previous.filter(F.col("on_date") == period.eve).drop("on_date"),
            "account_rk",
            "left",
        )
        .join(
            turnover.filter(period.covers("on_date")).drop("on_date"),
            "account_rk",
            "left",
        )
        .select(
            F.lit(day).alias("on_date"),
            "account_rk",
            *(
                as_money(
                    coalesce_zero(f"balance_out{suffix}")
                    + balance_change(net_debit(suffix))
                ).alias(f"balance_out{suffix}")
                for suffix in CURRENCY_SUFFIXES
            ),
        )
    )


def daily_balances(
    opening: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    period: Period,
    with_opening: bool = False,
) -> DataFrame:
    """Return each account's balance for every day in the period on which it has a valid version.

    ``opening`` holds the balances for the day before the period; ``with_opening`` includes them in the output.
    A single query plan covers a period of any length. Days are exploded after the last shuffle and the
    rows stay partitioned by account, so a downstream window or aggregation by account needs no extra shuffle.
    """
    return explode_days(
        balance_steps(opening, turnover, accounts, period, with_opening)
    )


def closing_balances(
    opening: DataFrame, turnover: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return the ``daily_balances`` rows for the period's last day, without generating the other days."""
    last_steps = balance_steps(opening, turnover, accounts, period).filter(
        F.col("valid_to") == period.last
    )
    return last_steps.withColumnRenamed("valid_to", "on_date").select(BALANCES.columns)


def balance_steps(
    opening: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    period: Period,
    with_opening: bool = False,
) -> DataFrame:
    """Return balances as steps: intervals between events, from ``valid_from`` to ``valid_to``.

    The recurrence is a running sum that resets wherever the chain of consecutive days breaks. It runs
    over events, so inactive days cost nothing and an account has at most two rows per day regardless
    of volume. The job fails if the opening balances or the turnover contain a duplicate account-day,
    since summing would hide the duplicate.
    """
    window_spec = "PARTITION BY account_rk ORDER BY day, kind"
    duplicate_error = """
        raise_error(concat('account ', account_rk, ' has several balance or turnover rows for ', day,
                           '; store that day again with one row per account'))
    """
    valid_events = (
        account_history(accounts)
        .spread(_build_balance_events(opening, turnover, accounts, period), period)
        .selectExpr(
            "*",
            f"last(new_span) IGNORE NULLS OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS span",
            f"lead(day) OVER ({window_spec}) AS next_day",
            f"lead(kind) OVER ({window_spec}) AS next_kind",
        )
        .filter(
            f"IF(next_day = day AND next_kind = kind, {duplicate_error}, day <= span.valid_to)"
        )
    )

    is_opening = F.col("kind") == _OPENING
    account_window = Window.partitionBy("account_rk").orderBy("day", "kind")
    running_window = account_window.rowsBetween(Window.unboundedPreceding, 0)

    def signed_amount(suffix: str) -> Column:
        amount = F.col(f"amount{suffix}")
        return F.when(is_opening, amount).otherwise(
            balance_change(amount, "span.char_type")
        )

    # Subtract the total of earlier chains instead of partitioning by chain, so all windows share one sort.
    def chain_sum(suffix: str) -> Column:
        total = F.col(f"total{suffix}")
        prior_total = F.last(
            F.when(F.col("restarts"), total - coalesce_zero(signed_amount(suffix))),
            ignorenulls=True,
        ).over(running_window)
        return F.coalesce(total - prior_total, total)

    def closing_balance(suffix: str) -> Column:
        total = F.col(f"sum{suffix}")
        return as_money(
            F.when(is_opening, total).when(
                has_known_type("span.char_type"), coalesce_zero(total)
            )
        )

    is_new_chain = F.lag("span.chain").over(account_window) != F.col("span.chain")
    totals = {
        f"total{suffix}": F.sum(signed_amount(suffix)).over(running_window)
        for suffix in CURRENCY_SUFFIXES
    }
    running_totals = valid_events.withColumns({"restarts": is_new_chain, **totals})
    steps = running_totals.withColumns(
        {f"sum{suffix}": chain_sum(suffix) for suffix in CURRENCY_SUFFIXES}
    )
    end_of_day = steps.filter("next_day IS DISTINCT FROM day")
    return (end_of_day if with_opening else end_of_day.filter(~is_opening)).select(
        "account_rk",
        F.expr("day AS valid_from"),
        F.expr("least(span.valid_to, next_day - 1) AS valid_to"),
        *(
            closing_balance(suffix).alias(f"balance_out{suffix}")
            for suffix in CURRENCY_SUFFIXES
        ),
    )


def _build_balance_events(
    opening: DataFrame, turnover: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Union the events that affect a balance: account version starts, opening balances and turnover.

    A span is a date range with one valid account version. It belongs to a ``chain``: a run of consecutive
    days over which the balance carries forward, identified by its first day. The opening balance is a
    one-day span in the chain that starts on the period's first day.
    """
    over_clause = "OVER (PARTITION BY account_rk ORDER BY valid_from)"
    span_events = (
        account_history(accounts)
        .spans("char_type", period=period)
        .withColumn("typed", has_known_type())
        .selectExpr(
            "*",
            f"lag(valid_to) {over_clause} + 1 = valid_from AND lag(typed) {over_clause} AS carries_on",
        )
        .selectExpr(
            "*", f"max(IF(carries_on, NULL, valid_from)) {over_clause} AS chain"
        )
        .selectExpr(
            "account_rk",
            "valid_from AS day",
            f"{_SPAN_STARTS} AS kind",
            "struct(valid_to, char_type, chain) AS new_span",
        )
    )
    opening_events = opening.filter(F.col("on_date") == period.eve).selectExpr(
        "account_rk",
        "on_date AS day",
        f"{_OPENING} AS kind",
        "struct(on_date AS valid_to, string(NULL) AS char_type, on_date + 1 AS chain) AS new_span",
        *(f"balance_out{suffix} AS amount{suffix}" for suffix in CURRENCY_SUFFIXES),
    )
    turnover_events = turnover.filter(period.covers("on_date")).select(
        "account_rk",
        F.expr("on_date AS day"),
        F.expr(f"{_TURNOVER} AS kind"),
        *(net_debit(suffix).alias(f"amount{suffix}") for suffix in CURRENCY_SUFFIXES),
    )
    return union_by_name([span_events, opening_events, turnover_events])


def with_previous_day_balance(balances: DataFrame) -> DataFrame:
    """Add ``balance_in`` and ``balance_in_rub``: the previous day's closing balance, or zero if there is none."""
    account_window = Window.partitionBy("account_rk").orderBy("on_date")
    is_consecutive = F.lag("on_date").over(account_window) == F.date_sub("on_date", 1)
    return balances.withColumns(
        {
            f"balance_in{suffix}": coalesce_zero(
                F.when(
                    is_consecutive, F.lag(f"balance_out{suffix}").over(account_window)
                )
            )
            for suffix in CURRENCY_SUFFIXES
        }
    )


def as_steps(balances: DataFrame) -> DataFrame:
    """Convert balance mart rows to one-day steps. Output of ``balance_steps`` is returned unchanged."""
    if "on_date" not in balances.columns:
        return balances
    return balances.withColumns(
        {"valid_from": F.col("on_date"), "valid_to": F.col("on_date")}
    ).drop("on_date")


def to_intervals(balances: DataFrame) -> DataFrame:
    """Collapse consecutive days with an unchanged balance into intervals. Inverse of ``from_intervals``."""
    return merge_steps(as_steps(balances))


def merge_steps(steps: DataFrame) -> DataFrame:
    """Build the same intervals as ``to_intervals`` directly from ``balance_steps``, without exploding the days."""
    intervals = merge_adjacent(steps, "account_rk", *BALANCES.values)
    return intervals.withColumnsRenamed(
        {"valid_from": "from_date", "valid_to": "to_date"}
    )


def from_intervals(intervals: DataFrame) -> DataFrame:
    """Expand balance intervals into daily balance mart rows."""
    return explode_days(intervals, "from_date", "to_date")


def compare_balances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the account-days that were ``added``, ``removed`` or ``changed``, with old and new balances."""

    def nest_values(balances: DataFrame, name: str) -> DataFrame:
        return balances.select(*BALANCES.key, F.struct(*BALANCES.values).alias(name))

    return (
        nest_values(old, "old")
        .join(nest_values(new, "new"), list(BALANCES.key), "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *BALANCES.key,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            *(
                f"{side}.{column} AS {side}_{column}"
                for column in BALANCES.values
                for side in ("old", "new")
            ),
        )
    )
