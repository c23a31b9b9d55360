"""Audit checks on postings: double entry, duplicates, reversals and audit sampling."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook import settings
from daybook.functions.accounts import balance_change
from daybook.functions.money import TOTAL, as_money, coalesce_zero, total
from daybook.operators.history import account_history
from daybook.operators.legs import (
    CREDIT,
    signed_amount,
    split_legs,
    convert_legs,
    convert_postings,
)
from daybook.operators.merge import union_by_name
from daybook.operators.skew import running_totals
from daybook.sources.key_sets import BloomFilter
from daybook.sources.scratch import stage
from daybook.sources.tables import POSTINGS

# Maximum pairs exploded from one row. Larger ranges are chunked and repartitioned first.
_PAIRS_PER_ROW = 10_000


def compute_control_totals(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute posting counts and debit and credit rouble totals per booking day, rounding each leg separately."""
    # The legs are never joined back together, so each posting is counted through its credit leg.
    flags = {
        "incomplete": F.expr("credit_amount IS NULL OR debet_amount IS NULL"),
        "self_postings": F.expr("credit_account_rk = debet_account_rk"),
    }
    is_credit = F.col("side") == CREDIT
    return (
        convert_legs(postings.withColumns(flags), accounts, rates, *flags)
        .groupBy("oper_date")
        .agg(
            F.count_if(is_credit).alias("postings"),
            *(F.count_if(is_credit & F.col(flag)).alias(flag) for flag in flags),
            total("amount_rub", ~is_credit).alias("debet_rub"),
            total("amount_rub", is_credit).alias("credit_rub"),
        )
        .withColumn("difference_rub", as_money(F.expr("debet_rub - credit_rub")))
    )


def find_unbalanced_postings(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Return postings whose debit and credit legs differ in value.

    The ``reason`` is ``missing_amount``, ``unequal`` (same currency) or ``rate_gap`` (cross-currency).
    Cross-currency rouble values may differ by up to ``tolerance``, relative to the larger value.
    """
    difference = F.expr("debet_amount_rub - credit_amount_rub")
    exceeds_tolerance = (
        F.abs(difference)
        > F.expr("greatest(abs(debet_amount_rub), abs(credit_amount_rub))") * tolerance
    )
    reason = (
        F.when(
            F.expr("credit_amount IS NULL OR debet_amount IS NULL"), "missing_amount"
        )
        .when(
            F.expr(
                "credit_currency_rk = debet_currency_rk AND credit_amount <> debet_amount"
            ),
            "unequal",
        )
        .when(
            F.expr("credit_currency_rk <> debet_currency_rk") & exceeds_tolerance,
            "rate_gap",
        )
    )
    return (
        convert_postings(
            _find_unbalanced_candidates(postings, accounts), accounts, rates
        )
        .select(
            *POSTINGS.columns,
            reason.alias("reason"),
            as_money(difference).alias("difference_rub"),
        )
        .filter("reason IS NOT NULL")
    )


def _find_unbalanced_candidates(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pre-filter postings: equal amounts balance if both accounts only ever used the most common currency."""
    main_currency = accounts.agg(F.mode("currency_rk")).first()[0]
    foreign_accounts = stage(
        accounts.filter(F.col("currency_rk") != main_currency)
        .select("account_rk")
        .distinct()
    )
    if not (bloom := BloomFilter.of(foreign_accounts, "account_rk")):
        return postings
    flagged = bloom.marked(
        bloom.marked(postings, "credit_account_rk", "_credit"),
        "debet_account_rk",
        "_debet",
    )
    return flagged.filter(
        "_credit OR _debet OR (credit_amount = debet_amount) IS NOT TRUE"
    ).drop("_credit", "_debet")


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Return duplicate postings with their number of ``copies`` and the excess amount on each side."""

    def excess_amount(amount_col: str) -> Column:
        # A 14-digit factor is the widest that preserves the product's scale.
        return as_money(F.expr(f"{amount_col} * CAST(copies - 1 AS decimal(14,0))"))

    return (
        postings.groupBy(POSTINGS.columns)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .withColumns(
            {
                "excess_credit": excess_amount("credit_amount"),
                "excess_debet": excess_amount("debet_amount"),
            }
        )
    )


def match_reversals(postings: DataFrame) -> DataFrame:
    """Match postings one to one, in date order, with reversals that swap their accounts and amounts.

    The posting that debits the smaller account key is the forward one. Instead of numbering rows,
    postings are counted per day, and the running counts in both directions define ranges of pair
    numbers that share the same two dates. A window partition therefore holds at most two rows per
    day, even if one posting is duplicated a billion times.
    """
    key_cols = [
        "debet_account_rk",
        "credit_account_rk",
        "debet_amount",
        "credit_amount",
    ]
    swapped_cols = [
        "credit_account_rk",
        "debet_account_rk",
        "credit_amount",
        "debet_amount",
    ]
    is_forward = "debet_account_rk < credit_account_rk"
    daily_counts = (
        postings.filter("debet_account_rk <> credit_account_rk")
        .filter("debet_amount IS NOT NULL AND credit_amount IS NOT NULL")
        .selectExpr(
            "oper_date",
            f"{is_forward} AS forward",
            *(
                f"IF({is_forward}, {col}, {other}) AS {col}"
                for col, other in zip(key_cols, swapped_cols, strict=True)
            ),
        )
        .groupBy(*key_cols, "oper_date")
        .agg(
            F.expr("count_if(forward) AS forwards"),
            F.expr("count_if(NOT forward) AS mirrors"),
        )
    )

    date_window = Window.partitionBy(*key_cols).orderBy("oper_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    range_starts_sql = """
        inline(array(
            struct(IF(forwards > 0, last_forward - forwards + 1, NULL) AS first_no,
                   oper_date AS forward_date, date(NULL) AS mirror_date),
            struct(IF(mirrors > 0, last_mirror - mirrors + 1, NULL) AS first_no,
                   date(NULL) AS forward_date, oper_date AS mirror_date)))
    """
    range_starts = (
        daily_counts.withColumns(
            {
                "last_forward": F.sum("forwards").over(running_window),
                "last_mirror": F.sum("mirrors").over(running_window),
                "pairs": F.least(
                    F.sum("forwards").over(full_window),
                    F.sum("mirrors").over(full_window),
                ),
            }
        )
        .filter("pairs > 0")
        .selectExpr(*key_cols, "pairs", range_starts_sql)
        .filter("first_no <= pairs")
    )

    pair_window = Window.partitionBy(*key_cols).orderBy("first_no")
    pair_ranges = range_starts.withColumns(
        {
            "forward_date": F.max("forward_date").over(pair_window),
            "mirror_date": F.max("mirror_date").over(pair_window),
            "last_no": F.coalesce(F.lead("first_no").over(pair_window) - 1, "pairs"),
        }
    ).filter("first_no <= last_no")

    return (
        pair_ranges.withColumn(
            "first_no",
            F.expr(f"explode(sequence(first_no, last_no, {_PAIRS_PER_ROW}))"),
        )
        .repartition(
            settings.shuffle_partitions(postings.sparkSession), *key_cols, "first_no"
        )
        .selectExpr(
            *key_cols,
            f"explode(sequence(first_no, least(first_no + {_PAIRS_PER_ROW - 1}, last_no))) AS pair_no",
            "forward_date",
            "mirror_date",
            "abs(datediff(forward_date, mirror_date)) AS days_apart",
        )
    )


def sample_by_value(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    interval: int = 5_000_000,
) -> DataFrame:
    """Return a deterministic monetary-unit sample: the postings containing every ``interval``-th debited rouble.

    Positive posting values are accumulated in a fixed order; ``hits`` counts the multiples of the
    interval that fall within each posting's part of the running total.
    """

    def interval_count_sql(amount: str) -> str:
        # Decimal division is slow, so use it only for totals that overflow a bigint.
        return f"coalesce(try_cast({amount} AS bigint) DIV {interval:d}, ({amount}) DIV {interval:d})"

    population = (
        convert_postings(postings, accounts, rates, sides=("debet",))
        .selectExpr(*POSTINGS.columns, "debet_amount_rub AS value_rub")
        .filter("value_rub > 0")
    )
    order_cols = [
        "oper_date",
        "debet_account_rk",
        "credit_account_rk",
        "debet_amount",
        "credit_amount",
    ]
    return (
        running_totals(population, [], order_cols, {"running": F.col("value_rub")})
        .selectExpr(
            *population.columns,
            "CAST(running AS decimal(38,8)) AS running_rub",
            f"{interval_count_sql('running')} - {interval_count_sql('running - value_rub')} AS hits",
        )
        .filter("hits > 0")
    )


def reconcile_snapshots(
    snapshots: DataFrame, postings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Reconcile each snapshot against the account's previous snapshot and the postings between them.

    The movement between two snapshots is the difference of a running sum over the account's daily
    totals, which avoids a range join on the postings.
    """
    net = F.sum(signed_amount()).alias("net")
    movements = (
        split_legs(postings)
        .groupBy("account_rk", F.col("oper_date").alias("on_date"))
        .agg(net)
    )
    reported = snapshots.select(
        "account_rk", "on_date", F.col("balance_out").alias("reported")
    )
    events = union_by_name(
        [
            movements.withColumn("is_snapshot", F.lit(False)),
            reported.withColumn("is_snapshot", F.lit(True)),
        ]
    )

    account_window = Window.partitionBy("account_rk").orderBy("on_date", "is_snapshot")
    running_net = (
        F.sum("net")
        .over(account_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast(TOTAL)
    )
    snapshot_pairs = (
        events.withColumn("running", coalesce_zero(running_net))
        .filter("is_snapshot")
        .select(
            "account_rk",
            F.lag("on_date").over(account_window).alias("from_date"),
            F.col("on_date").alias("to_date"),
            F.lag("reported").over(account_window).alias("earlier"),
            (F.col("running") - F.lag("running").over(account_window)).alias("net"),
            "reported",
        )
        .filter("from_date IS NOT NULL")
    )
    return (
        account_history(accounts)
        .lookup("char_type")
        .join_daily(snapshot_pairs, "to_date")
        .withColumn(
            "expected", as_money(F.col("earlier") + balance_change(F.col("net")))
        )
        .withColumn("difference", as_money(F.expr("reported - expected")))
        .selectExpr(
            "account_rk",
            "from_date",
            "to_date",
            "expected",
            "reported",
            "difference",
            "CASE WHEN difference IS NULL THEN 'unchecked' WHEN difference = 0 THEN 'match' ELSE 'break' END AS status",
        )
    )
