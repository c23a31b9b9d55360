"""Data quality checks for the turnover and balance marts, including data their business rules silently exclude."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.accounts import HOME_CURRENCY, balance_change
from daybook.functions.money import as_money, coalesce_zero, total
from daybook.operators.balances import (
    CURRENCY_SUFFIXES,
    as_steps,
    net_debit,
    with_previous_day_balance,
)
from daybook.operators.history import account_history, currency_history
from daybook.operators.merge import union_by_name
from daybook.operators.turnover import ACCOUNT_DAY_KEY
from daybook.period import Period
from daybook.sources.tables import BALANCES


def compute_coverage(marts: Mapping[str, DataFrame], period: Period) -> DataFrame:
    """Count rows, distinct accounts, duplicated accounts and rows with a null amount per mart and calendar day."""

    def compute_mart_coverage(name: str, mart: DataFrame) -> DataFrame:
        has_null = " OR ".join(
            f"{column} IS NULL"
            for column in mart.columns
            if column not in ACCOUNT_DAY_KEY
        )
        daily_counts = (
            mart.filter(period.covers("on_date"))
            .groupBy(ACCOUNT_DAY_KEY)
            .agg(
                F.expr("count(1) AS row_count"),
                F.expr(f"count_if({has_null}) AS null_rows"),
            )
            .groupBy("on_date")
            .agg(
                F.expr("sum(row_count) AS row_count"),
                F.expr("count(1) AS account_count"),
                F.expr("count_if(row_count > 1) AS repeated_accounts"),
                F.expr("sum(null_rows) AS null_rows"),
            )
        )
        dense_counts = (
            period.calendar(mart.sparkSession)
            .join(daily_counts, "on_date", "left")
            .fillna(0)
        )
        return dense_counts.select(F.lit(name).alias("mart"), "*")

    return union_by_name(
        compute_mart_coverage(name, mart) for name, mart in marts.items()
    )


def find_balance_discontinuities(
    balances: DataFrame, turnover: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Find balances in the period that differ from the previous day's balance plus the day's net turnover.

    ``balances`` must include the day before the period. The result is empty for freshly backfilled marts.
    """
    history = account_history(accounts)
    daily_balances = with_previous_day_balance(history.spread(balances, period))
    non_null_balances = daily_balances.filter(
        period.covers("on_date") & F.col("balance_out").isNotNull()
    )
    balances_with_type = history.lookup("char_type", period=period).join_daily(
        non_null_balances
    )
    movements = turnover.filter(period.covers("on_date")).select(
        F.col("account_rk").alias("moved_rk"),
        F.col("on_date").alias("moved_on"),
        *(net_debit(suffix).alias(f"moved{suffix}") for suffix in CURRENCY_SUFFIXES),
    )
    # Use the account as the only equi-join key to avoid reshuffling balances. The period bounds the rows per account.
    join_condition = F.expr("account_rk = moved_rk AND datediff(on_date, moved_on) = 0")

    def expected_balance(suffix: str) -> Column:
        return as_money(
            F.col(f"balance_in{suffix}")
            + balance_change(coalesce_zero(f"moved{suffix}"))
        )

    return (
        balances_with_type.join(movements, join_condition, "left")
        .select(
            *BALANCES.columns,
            *(
                expected_balance(suffix).alias(f"expected{suffix}")
                for suffix in CURRENCY_SUFFIXES
            ),
        )
        .filter(
            "balance_out IS DISTINCT FROM expected OR balance_out_rub IS DISTINCT FROM expected_rub"
        )
    )


def find_orphan_turnover(
    turnover: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Find turnover that is excluded from balances because the account has no valid version on that date."""
    history = account_history(accounts)
    valid_versions = history.versions(period=period).withColumnRenamed(
        "account_rk", "valid_rk"
    )
    account_lifetimes = (
        history.versions()
        .groupBy("account_rk")
        .agg(F.min("valid_from").alias("opened"), F.max("valid_to").alias("closed"))
    )
    reason_sql = """
        CASE WHEN opened IS NULL THEN 'unknown'
             WHEN opened > on_date THEN 'not_yet_open'
             WHEN closed < on_date THEN 'closed'
             ELSE 'gap' END
    """
    return (
        turnover.filter(period.covers("on_date"))
        .join(
            valid_versions,
            F.expr("account_rk = valid_rk AND on_date BETWEEN valid_from AND valid_to"),
            "left_anti",
        )
        .join(account_lifetimes, "account_rk", "left")
        .selectExpr(
            *ACCOUNT_DAY_KEY, "credit_amount", "debet_amount", f"{reason_sql} AS reason"
        )
    )


def find_missing_rate_turnover(
    turnover: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period,
    home_currency: str = HOME_CURRENCY,
) -> DataFrame:
    """Return foreign turnover with no exchange rate per day and currency, and its misstatement at the last known rate."""
    account_lookup = account_history(accounts).lookup(
        "currency_rk", "currency_code", period=period
    )
    foreign_turnover = (
        account_lookup.join_daily(turnover.filter(period.covers("on_date")))
        .filter(F.col("currency_code") != home_currency)
        .groupBy("on_date", "currency_rk")
        .agg(
            F.count("*").alias("accounts"),
            total(coalesce_zero("credit_amount") + coalesce_zero("debet_amount")).alias(
                "gross_amount"
            ),
        )
    )
    rate_lookup = currency_history(rates).lookup("reduced_cource", period=period)
    # Null out the end dates so that the lookup forward-fills the last quoted rate.
    open_ended_rates = rates.filter("reduced_cource IS NOT NULL").selectExpr(
        "currency_rk",
        "data_actual_date",
        "date(NULL) AS data_actual_end_date",
        "reduced_cource AS last_rate",
    )
    missing_rate_df = (
        rate_lookup.join_daily(foreign_turnover)
        .filter("reduced_cource IS NULL")
        .drop("reduced_cource")
    )
    misstatement = as_money(
        as_money(F.expr("gross_amount * last_rate")) - F.col("gross_amount")
    )
    last_rate_lookup = currency_history(open_ended_rates).lookup(
        "last_rate", period=period
    )
    return last_rate_lookup.join_daily(missing_rate_df).withColumn(
        "misstated_rub", misstatement
    )


def find_dropped_balances(balances: DataFrame, period: Period) -> DataFrame:
    """Find non-zero balances that are not carried forward to the next day, and the date the account resumes.

    Covers the day before the period through its second-to-last day. ``balances`` can be mart rows or the period's
    ``balance_steps``: a balance can only be dropped at the end of a step, so inactive days need not be sorted.
    """
    desc_window = Window.partitionBy("account_rk").orderBy(F.desc("on_date"))
    later_dates_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        as_steps(balances)
        .withColumnRenamed("valid_to", "on_date")
        .filter(period.with_eve.covers("on_date"))
        .withColumns(
            {
                "next_row_on": F.lag("valid_from").over(desc_window),
                "resumes_on": F.min(
                    F.expr("IF(balance_out IS NULL, NULL, valid_from)")
                ).over(later_dates_window),
            }
        )
        .filter(F.col("on_date") < period.last)
        .filter(
            "(balance_out <> 0 OR balance_out_rub <> 0) AND resumes_on IS DISTINCT FROM on_date + 1"
        )
        .selectExpr(
            *BALANCES.columns,
            "IF(next_row_on = on_date + 1, 'unknown_type', 'no_version') AS reason",
            "resumes_on",
        )
    )


def find_negative_balance_periods(balances: DataFrame, period: Period) -> DataFrame:
    """Find each maximal run of consecutive days in the period on which an account's balance is negative."""
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    island_key = F.date_sub(
        "on_date",
        F.row_number().over(Window.partitionBy("account_rk").orderBy("on_date")),
    )
    return (
        balances.filter(period.covers("on_date") & (F.col("balance_out") < 0))
        .withColumn("spell", island_key)
        .groupBy("account_rk", "spell")
        .agg(
            F.expr("min(on_date) AS from_date"),
            F.expr("max(on_date) AS to_date"),
            F.expr("int(count(1)) AS day_count"),
            F.expr("min(balance_out) AS lowest_balance"),
            F.expr("min(struct(balance_out, on_date)).on_date AS lowest_on"),
        )
        .withColumn("ongoing", F.col("to_date") == period.last)
        .drop("spell")
    )


def find_turnover_spikes(
    turnover: DataFrame, period: Period, factor: int = 10, min_history_days: int = 5
) -> DataFrame:
    """Find days on which an account's gross turnover exceeds ``factor`` times the median of its preceding days.

    The median is exact, using the lower median for an even count. The collected list is bounded to
    one entry per day of the period.
    """
    gross_turnover = as_money(
        F.abs(coalesce_zero("credit_amount_rub"))
        + F.abs(coalesce_zero("debet_amount_rub"))
    )
    preceding_window = (
        Window.partitionBy("account_rk")
        .orderBy("on_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        turnover.filter(period.covers("on_date"))
        .select(*ACCOUNT_DAY_KEY, gross_turnover.alias("gross_rub"))
        .withColumn("earlier", F.collect_list("gross_rub").over(preceding_window))
        .filter(F.size("earlier") >= min_history_days)
        .selectExpr(
            *ACCOUNT_DAY_KEY,
            "gross_rub",
            "get(sort_array(earlier), int((size(earlier) - 1) DIV 2)) AS median_rub",
            "size(earlier) AS earlier_days",
        )
        .filter(f"gross_rub > {factor:d} * median_rub AND median_rub > 0")
    )
