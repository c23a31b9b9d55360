"""Period-close checks: reconcile opening balances with the source and validate the trial balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.accounts import balance_change, has_known_type
from daybook.functions.money import TOTAL, as_money, coalesce_zero, total
from daybook.operators.balances import net_debit
from daybook.operators.history import account_history
from daybook.operators.merge import union_by_name
from daybook.period import Period
from daybook.sources.tables import BALANCES

_REPORT_LINE_KEY = ["ledger_account", "characteristic"]
_CAUSE_COLUMNS = ("dropped_rub", "unbooked_rub", "retyped_rub")


def opening_check(
    balances: DataFrame, snapshots: DataFrame, period: Period
) -> DataFrame:
    """Return each account's opening and closing balances, reconciling the opening with the source snapshot.

    ``status`` is ``new`` if neither side has a row for the day before the period, ``mart_only`` or
    ``source_only`` if only one does, ``unchecked`` if either amount is null, and otherwise ``match`` or ``break``.
    """
    amounts = F.struct(*BALANCES.values)
    is_opening_date = F.col("on_date") == period.eve
    balance_dfs = {
        "opened": balances.filter(is_opening_date).select(
            "account_rk", amounts.alias("opened")
        ),
        "closed": balances.filter(F.col("on_date") == period.last).select(
            "account_rk", amounts.alias("closed")
        ),
        "source": snapshots.filter(is_opening_date).select(
            "account_rk", F.struct("balance_out").alias("source")
        ),
    }
    status_sql = """
        CASE WHEN opened IS NULL AND source IS NULL THEN 'new'
             WHEN source IS NULL THEN 'mart_only'
             WHEN opened IS NULL THEN 'source_only'
             WHEN source.balance_out = opened.balance_out THEN 'match'
             WHEN source.balance_out <> opened.balance_out THEN 'break'
             ELSE 'unchecked' END
    """
    return (
        union_by_name(balance_dfs.values())
        .groupBy("account_rk")
        .agg(*(F.max(column).alias(column) for column in balance_dfs))
        .select(
            F.lit(period.first).alias("from_date"),
            F.lit(period.last).alias("to_date"),
            "account_rk",
            F.expr("opened.balance_out AS opening"),
            F.expr("opened.balance_out_rub AS opening_rub"),
            F.expr("source.balance_out AS source_balance"),
            as_money(F.expr("source.balance_out - opened.balance_out")).alias(
                "difference"
            ),
            F.expr(status_sql).alias("status"),
            F.expr("closed.balance_out AS closing"),
            F.expr("closed.balance_out_rub AS closing_rub"),
        )
    )


def reconcile_trial_balance(
    report: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    period: Period,
) -> DataFrame:
    """Reconcile opening balance plus turnover with the closing balance for each form 101 asset or liability line.

    ``balances`` must include the day before the period. A daily balance is missing if it has no row or is
    null. Provided the report was built from these marts, the difference is the sum of three components:

    - ``dropped_rub``: balances not carried forward because the next day's balance was missing;
    - ``unbooked_rub``: turnover that was never applied because that day's balance was missing;
    - ``retyped_rub``: twice the turnover on days when the account type was the opposite of the reported type.
    """
    line_totals = (
        _account_differences(balances, turnover, accounts, period)
        .groupBy(*_REPORT_LINE_KEY)
        .agg(
            F.sum("moved").cast(TOTAL).alias("moved"),
            *(total(cause).alias(cause) for cause in _CAUSE_COLUMNS),
            F.expr("count_if(opened + moved <> closed) AS accounts_off"),
        )
    )
    expected_closing = coalesce_zero("balance_in_total") + coalesce_zero("moved")
    return (
        report.filter(has_known_type("characteristic"))
        .join(line_totals, _REPORT_LINE_KEY, "left")
        .select(
            *_REPORT_LINE_KEY,
            as_money(expected_closing).alias("expected_rub"),
            "balance_out_total",
            as_money(expected_closing - coalesce_zero("balance_out_total")).alias(
                "difference_rub"
            ),
            *(coalesce_zero(cause).alias(cause) for cause in _CAUSE_COLUMNS),
            F.expr("coalesce(accounts_off, 0) AS accounts_off"),
        )
    )


def _account_differences(
    balances: DataFrame, turnover: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Compute each account's contribution to its report line. The dense balances are shuffled once, by account."""
    history = account_history(accounts)
    classified_accounts = history.latest_in(
        period, "ledger_account", "char_type"
    ).filter(has_known_type())
    movements = history.lookup("char_type", period=period).join_daily(
        turnover.filter(period.covers("on_date"))
    )
    marts = [
        balances.filter(period.with_eve.covers("on_date")),
        movements.select(
            *BALANCES.key, "char_type", net_debit("_rub").alias("net_debit")
        ),
    ]
    on_date = F.col("on_date")
    balance = F.col("balance_out_rub")
    movement = F.col("movement")
    has_balance = F.col("balance_out").isNotNull()
    next_balance_date = F.lead(F.when(has_balance, on_date)).over(
        Window.partitionBy("account_rk").orderBy("on_date")
    )

    def sum_if(amount: Column, condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, amount)).cast(TOTAL))

    return (
        union_by_name(marts)
        .repartition("account_rk")
        .groupBy("account_rk", "on_date")
        .agg(
            *(
                F.max(column).alias(column)
                for column in (*BALANCES.values, "char_type", "net_debit")
            )
        )
        .withColumn("carried", next_balance_date.eqNullSafe(F.date_add(on_date, 1)))
        .join(
            classified_accounts.withColumnRenamed("char_type", "characteristic"),
            "account_rk",
        )
        .withColumn("movement", balance_change(F.col("net_debit"), "characteristic"))
        .groupBy("account_rk", *_REPORT_LINE_KEY)
        .agg(
            sum_if(balance, on_date == period.eve).alias("opened"),
            sum_if(movement, on_date > period.eve).alias("moved"),
            sum_if(balance, on_date == period.last).alias("closed"),
            sum_if(balance, (on_date < period.last) & ~F.col("carried")).alias(
                "dropped_rub"
            ),
            sum_if(movement, ~has_balance).alias("unbooked_rub"),
            sum_if(
                movement + movement, has_balance & F.expr("char_type <> characteristic")
            ).alias("retyped_rub"),
        )
    )
