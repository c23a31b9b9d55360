"""Account-level reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.accounts import balance_change, is_asset
from daybook.functions.money import TOTAL, as_money, coalesce_zero, total, zero
from daybook.operators.balances import balance_steps, net_debit
from daybook.operators.history import account_history
from daybook.operators.legs import signed_amount, split_legs
from daybook.operators.merge import union_by_name
from daybook.operators.skew import running_totals
from daybook.operators.turnover import ACCOUNT_DAY_KEY, account_totals
from daybook.period import Period
from daybook.sizing import spread
from daybook.sources.scratch import stage


def statement_lines(
    postings: DataFrame, opening: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Build account statements: one row per posting leg, with its line number and running balance.

    Days on which an account has no balance are excluded. ``opening`` holds the balances of the day before
    the period. To handle skewed accounts, rows are partitioned by account and day, and very large partitions
    are split further. Each partition starts with a header row that seeds the running totals with the line
    offset, opening balance and account sign, which avoids joining the legs.
    """
    partition_cols = ["account_rk", "oper_date"]
    postings = postings.filter(period.covers("oper_date"))
    legs = split_legs(postings)

    # Compute partition sizes and totals in one pass. Statements use the account currency, so no rates are needed.
    daily_totals = stage(account_totals(postings, count=F.count("*")))
    turnover = daily_totals.frame.withColumns(
        {"credit_amount_rub": zero(), "debet_amount_rub": zero()}
    )
    # Every day with turnover starts a balance step, so inactive days do not need to be forward-filled.
    closing = balance_steps(opening, turnover, accounts, period).withColumnRenamed(
        "valid_from", "on_date"
    )
    partitioned_totals = spread(daily_totals.frame, daily_totals.rows, *ACCOUNT_DAY_KEY)
    account_days = partitioned_totals.join(
        closing, ACCOUNT_DAY_KEY, "left"
    ).withColumnRenamed("on_date", "oper_date")
    has_balance = F.col("balance_out").isNotNull()
    prior_days_window = (
        Window.partitionBy("account_rk")
        .orderBy("oper_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    headers = stage(
        account_history(accounts)
        .lookup("char_type", period=period)
        .join_daily(account_days, "oper_date")
        .select(
            *partition_cols,
            "count",
            F.coalesce(
                F.sum(F.when(has_balance, F.col("count"))).over(prior_days_window),
                F.lit(0),
            ).alias("lines"),
            coalesce_zero(balance_change(F.col("balance_out")) - net_debit()).alias(
                "net_debit"
            ),
            F.coalesce(F.when(has_balance, balance_change(F.lit(1))), F.lit(0)).alias(
                "sign"
            ),
        )
    ).frame

    # A leg's increments depend only on its own columns, so they are computed after the shuffle.
    increments = {
        "line_no": F.coalesce("lines", F.lit(1)),
        "debit_balance": F.coalesce("net_debit", coalesce_zero(signed_amount())),
        "direction": F.coalesce("sign", F.lit(0)),
    }
    order_cols = ["side", "counter_account_rk", "amount"]
    return (
        running_totals(
            union_by_name([headers.drop("count"), legs]),
            partition_cols,
            order_cols,
            increments,
            sizes=headers,
        )
        .filter("side IS NOT NULL AND direction <> 0")
        .select(
            "account_rk",
            "line_no",
            "oper_date",
            *order_cols,
            as_money(F.expr("IF(direction > 0, debit_balance, -debit_balance)")).alias(
                "balance_after"
            ),
        )
    )


def period_summary(
    balances: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Return balance statistics and total turnover for each account with a balance row in the period.

    ``balances`` must include the day before the period.
    """
    day = F.col("on_date")
    in_period = period.covers("on_date")
    balance = F.when(in_period, F.col("balance_out"))
    balance_rub = F.when(in_period, F.col("balance_out_rub"))
    balance_stats = (
        balances.filter(period.with_eve.covers("on_date"))
        .groupBy("account_rk")
        .agg(
            F.max(F.when(day == period.eve, F.col("balance_out"))).alias("opening"),
            F.max(F.when(day == period.last, F.col("balance_out"))).alias("closing"),
            F.count(balance).cast("int").alias("balance_days"),
            F.min(balance).alias("min_balance"),
            F.max(balance).alias("max_balance"),
            # Spark averages to 12 decimal places, which cannot affect rounding to 8 for fewer than 10,000 days.
            as_money(F.avg(balance)).alias("avg_balance"),
            as_money(F.avg(balance_rub)).alias("avg_balance_rub"),
            F.bool_or(in_period).alias("listed"),
        )
        .filter("listed")
        .drop("listed")
    )
    turnover_stats = (
        turnover.filter(in_period)
        .groupBy("account_rk")
        .agg(
            total("credit_amount").alias("credit_amount"),
            total("debet_amount").alias("debet_amount"),
            F.count("*").cast("int").alias("active_days"),
        )
    )
    return balance_stats.join(turnover_stats, "account_rk", "left").fillna(
        0, ["credit_amount", "debet_amount", "active_days"]
    )


def trailing_turnover(turnover: DataFrame, days: int = 7) -> DataFrame:
    """Compute rolling rouble turnover over the last ``days`` days and month to date for each turnover row."""
    account_window = Window.partitionBy("account_rk").orderBy(F.unix_date("on_date"))
    trailing_window = account_window.rangeBetween(1 - days, 0)
    mtd_window = Window.partitionBy("account_rk", F.trunc("on_date", "month")).orderBy(
        "on_date"
    )
    sums = {
        f"{side}_{label}_rub": F.sum(f"{side}_amount_rub").over(window)
        for label, window in {f"{days}d": trailing_window, "mtd": mtd_window}.items()
        for side in ("credit", "debet")
    }
    active_days_col = f"active_days_{days}d"
    return turnover.withColumns(
        {**sums, active_days_col: F.count("*").over(trailing_window)}
    ).select(
        *ACCOUNT_DAY_KEY,
        *(as_money(coalesce_zero(name)).alias(name) for name in sums),
        F.col(active_days_col).cast("int"),
    )


def find_dormant_accounts(
    balances: DataFrame, postings: DataFrame, period: Period
) -> DataFrame:
    """Return accounts with a non-zero closing balance and no postings in the period, with their last posting date."""
    activity = (
        split_legs(postings.filter(F.col("oper_date") <= period.last))
        .groupBy("account_rk")
        .agg(F.max("oper_date").alias("last_posting_date"))
    )
    last_posting = F.col("last_posting_date")
    return (
        balances.filter((F.col("on_date") == period.last) & (F.col("balance_out") != 0))
        .join(activity, "account_rk", "left")
        .filter(last_posting.isNull() | (last_posting < period.first))
        .withColumn("idle_days", F.datediff("on_date", last_posting))
        .drop("on_date")
    )


def aged_balances(
    balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    day: date,
    bucket_bounds: Sequence[int] = (6, 13, 30),
) -> DataFrame:
    """Split the positive balances on ``day`` into ageing buckets on a FIFO basis.

    ``bucket_bounds`` gives each bucket's maximum age in days. Any balance not covered by inflows in those
    buckets goes to ``age_older``. An inflow is a day's turnover on the side that increases the balance.
    """
    age = F.datediff(F.lit(day), "on_date")
    inflows = (
        turnover.filter(age.between(0, bucket_bounds[-1]))
        .groupBy("account_rk")
        .agg(
            *(
                F.sum(
                    F.when(
                        (age <= max_age) & (F.col(f"{side}_amount") > 0),
                        F.col(f"{side}_amount"),
                    )
                ).alias(f"{side}_{max_age}")
                for max_age in bucket_bounds
                for side in ("debet", "credit")
            )
        )
    )
    positive_balances = (
        balances.filter((F.col("on_date") == day) & (F.col("balance_out") > 0))
        .join(inflows, "account_rk", "left")
        .join(account_history(accounts).in_force_on(day, "char_type"), "account_rk")
    )
    buckets, min_age, allocated = [], 0, zero()
    for max_age in bucket_bounds:
        inflow = F.when(is_asset(), F.col(f"debet_{max_age}")).otherwise(
            F.col(f"credit_{max_age}")
        )
        cumulative_amount = F.least(
            F.col("balance_out").cast(TOTAL), coalesce_zero(inflow)
        )
        buckets.append(
            as_money(cumulative_amount - allocated).alias(f"age_{min_age}_{max_age}")
        )
        min_age = max_age + 1
        allocated = cumulative_amount
    return positive_balances.select(
        "account_rk",
        "balance_out",
        *buckets,
        as_money(F.col("balance_out") - allocated).alias("age_older"),
    )
