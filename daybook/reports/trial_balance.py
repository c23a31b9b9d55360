"""Ledger-level reports. Accounts are skewed towards a few ledgers, so reports pre-aggregate before shuffling by ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.accounts import (
    HOME_CURRENCY,
    is_asset,
    is_liability,
    has_known_type,
)
from daybook.functions.money import as_money, total
from daybook.operators.balances import with_previous_day_balance
from daybook.operators.history import account_history, chart_history
from daybook.operators.legs import convert_postings
from daybook.operators.merge import union_by_name
from daybook.period import Period
from daybook.sources.scratch import stage
from daybook.sources.tables import F101, F101_FIGURES, F101_MEASURES

CHART_LEVELS = ("chapter", "section_number", "ledger1_account", "ledger_account")


def form_101(
    balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    period: Period,
    home_currency: str = HOME_CURRENCY,
) -> DataFrame:
    """Build the period trial balance: opening balance, turnover and closing balance per ledger and account type.

    All figures are in roubles, split into home-currency and foreign-currency accounts. Each account is
    classified by its latest-starting version valid in the period, and excluded if it has none.
    Only ``balances`` for the day before the period and its last day are used. The job fails if either
    mart has duplicate account-day rows, since aggregation would hide them.
    """
    is_home_currency = F.col("currency_code") == home_currency
    return (
        account_history(accounts)
        .latest_in(period, "ledger_account", "char_type", "currency_code")
        .join(_account_figures(balances, turnover, period), "account_rk", "left")
        .groupBy("ledger_account", F.col("char_type").alias("characteristic"))
        .agg(
            *(
                total(figure, is_home_currency).alias(f"{figure}_rub")
                for figure in F101_FIGURES
            ),
            *(
                total(figure, ~is_home_currency).alias(f"{figure}_val")
                for figure in F101_FIGURES
            ),
        )
        .join(
            chart_history(chart).in_force_on(period.last, "chapter"),
            "ledger_account",
            "left",
        )
        .withColumns(
            {
                f"{figure}_total": as_money(F.expr(f"{figure}_rub + {figure}_val"))
                for figure in F101_FIGURES
            }
        )
        .withColumns({"from_date": F.lit(period.first), "to_date": F.lit(period.last)})
        .selectExpr(*F101.columns)
    )


def _account_figures(
    balances: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Aggregate Form 101 figures per account, detecting duplicates with a bitmap of one bit per mart and day."""
    is_opening = f"on_date = DATE '{period.eve}'"
    balance_figures = balances.filter(
        F.col("on_date").isin(period.eve, period.last)
    ).selectExpr(
        "account_rk",
        f"IF({is_opening}, 0, 1) AS bit",
        f"IF({is_opening}, balance_out_rub, NULL) AS balance_in",
        f"IF({is_opening}, NULL, balance_out_rub) AS balance_out",
    )
    turnover_figures = turnover.filter(period.covers("on_date")).selectExpr(
        "account_rk",
        f"2 + datediff(on_date, DATE '{period.first}') AS bit",
        "debet_amount_rub AS turn_deb",
        "credit_amount_rub AS turn_cre",
    )
    bitmap_words = range((len(period) + 1) // 64 + 1)
    bits_set = " + ".join(
        f"bit_count(bit_or(IF(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0)))"
        for word in bitmap_words
    )
    duplicate_error_sql = """
        raise_error(concat('account ', account_rk, ' has several balance or turnover rows for one day',
                           '; fill the period again with one row per account'))
    """
    return (
        union_by_name([balance_figures, turnover_figures])
        .groupBy("account_rk")
        .agg(
            F.expr(f"count(1) = {bits_set} AS sound"),
            *(F.sum(figure).alias(figure) for figure in F101_FIGURES),
        )
        .filter(f"IF(sound, true, {duplicate_error_sql})")
    )


def form_101_changes(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return the measures that differ between two versions of a period's report, treating missing rows as zero."""
    key_cols = ["ledger_account", "characteristic"]
    measures = union_by_name(
        report.unpivot(
            [*key_cols, "chapter"], list(F101_MEASURES), "measure", value_col
        )
        for value_col, report in {
            "old_value": old_report,
            "new_value": new_report,
        }.items()
    )
    return (
        measures.groupBy(*key_cols, "measure")
        .agg(
            F.expr("max_by(chapter, new_value IS NOT NULL) AS chapter"),
            total("old_value").alias("old_value"),
            total("new_value").alias("new_value"),
        )
        .filter("old_value <> new_value")
        .withColumn("difference", as_money(F.expr("new_value - old_value")))
    )


def trial_balance_by_day(
    balances: DataFrame, turnover: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Compute the rouble opening balance, turnover and closing balance to reconcile per day, ledger and type.

    ``balances`` must include the day before the period. Each mart is enriched with account attributes
    separately, then both are unioned and aggregated to avoid joining them to each other.
    """
    amount_cols = [
        "balance_in_rub",
        "debet_amount_rub",
        "credit_amount_rub",
        "balance_out_rub",
    ]
    account_lookup = account_history(accounts).lookup(
        "ledger_account", "char_type", period=period
    )
    marts = [
        with_previous_day_balance(balances).withColumn("has_balance", F.lit(True)),
        turnover,
    ]
    return (
        union_by_name(
            account_lookup.join_daily(mart.filter(period.covers("on_date")))
            for mart in marts
        )
        .filter(has_known_type())
        .groupBy(
            "on_date", "ledger_account", F.col("char_type").alias("characteristic")
        )
        .agg(
            F.count("has_balance").alias("accounts"),
            *(total(column).alias(column) for column in amount_cols),
        )
    )


def balance_sheet(
    balances: DataFrame, accounts: DataFrame, chart: DataFrame, day: date
) -> DataFrame:
    """Roll up assets and liabilities on ``day`` to every chart ``depth``, from 4 (ledger) to 0 (grand total)."""
    ledger_totals = (
        balances.filter((F.col("on_date") == day) & F.col("balance_out").isNotNull())
        .join(
            account_history(accounts).in_force_on(day, "ledger_account", "char_type"),
            "account_rk",
        )
        .groupBy("ledger_account")
        .agg(
            F.count("*").alias("accounts"),
            total("balance_out_rub", is_asset()).alias("assets_rub"),
            total("balance_out_rub", is_liability()).alias("liabilities_rub"),
        )
        .join(
            chart_history(chart).in_force_on(day, *CHART_LEVELS[:-1]),
            "ledger_account",
            "left",
        )
    )
    # A rollup of empty input has no grand total, so add a zero-valued placeholder row.
    placeholder = balances.sparkSession.sql("SELECT 0L AS accounts")
    return (
        union_by_name([ledger_totals, placeholder])
        .rollup(*CHART_LEVELS)
        .agg(
            (len(CHART_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("accounts").alias("accounts"),
            total("assets_rub").alias("assets_rub"),
            total("liabilities_rub").alias("liabilities_rub"),
        )
        .select("depth", *CHART_LEVELS, "accounts", "assets_rub", "liabilities_rub")
        .filter("accounts > 0 OR depth = 0")
    )


def correspondence(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Aggregate the period's postings by debit and credit ledger. Unknown accounts have a null ledger."""
    return (
        convert_postings(postings, accounts, rates, period)
        .groupBy(
            F.expr("debet_ledger_account AS debet_ledger"),
            F.expr("credit_ledger_account AS credit_ledger"),
        )
        .agg(
            F.count("*").alias("postings"),
            total("debet_amount_rub").alias("debet_rub"),
            total("credit_amount_rub").alias("credit_rub"),
        )
    )


def largest_balances(
    balances: DataFrame, accounts: DataFrame, day: date, top_n: int = 10
) -> DataFrame:
    """Return each ledger's ``top_n`` positive rouble balances on ``day``, with their share of its positive total.

    Spark applies the row number limit within each input partition before the shuffle, so even a
    heavily skewed ledger shuffles only a few rows per partition.
    """
    positive_balances = balances.filter(
        (F.col("on_date") == day) & (F.col("balance_out_rub") > 0)
    ).join(account_history(accounts).in_force_on(day, "ledger_account"), "account_rk")
    positive_balances = stage(
        positive_balances.select("ledger_account", "account_rk", "balance_out_rub")
    ).frame
    rank_window = Window.partitionBy("ledger_account").orderBy(
        F.desc("balance_out_rub"), "account_rk"
    )
    top_balances = positive_balances.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    ledger_totals = positive_balances.groupBy("ledger_account").agg(
        F.sum("balance_out_rub").cast("double").alias("whole")
    )
    return (
        top_balances.withColumn("so_far", F.sum("balance_out_rub").over(rank_window))
        .join(ledger_totals, "ledger_account")
        .selectExpr(
            "ledger_account",
            "place",
            "account_rk",
            "balance_out_rub",
            "double(balance_out_rub) / whole AS ledger_share",
            "double(so_far) / whole AS cumulative_share",
        )
    )
