"""Forecast daily leg counts per ledger to help detect missing or duplicate data loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.history import account_history
from daybook.operators.legs import split_legs
from daybook.period import Period


def ledger_activity(
    postings: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Count ``legs`` per day and ledger, excluding legs with no effective account version."""
    legs = split_legs(postings.filter(period.covers("oper_date")))
    return (
        account_history(accounts)
        .lookup("ledger_account", period=period)
        .join_daily(
            legs.groupBy(F.col("oper_date").alias("on_date"), "account_rk").count()
        )
        .filter("ledger_account IS NOT NULL")
        .groupBy("ledger_account", "on_date")
        .agg(F.sum("count").alias("legs"))
    )


def forecast_activity(
    activity: DataFrame, train_period: Period, horizon: Period
) -> DataFrame:
    """Return daily actual, baseline and forecast legs over ``horizon`` for each ledger active in ``train_period``.

    The baseline is the ledger's daily average. The forecast is its share of all legs times the
    bank-wide median total for that weekday. Weekday seasonality is pooled across ledgers because
    small ledgers have too few legs to estimate their own, and uses medians to be robust to outlier
    days. Both the baseline and the forecast use only data from ``train_period``.
    """
    train_df = activity.filter(train_period.covers("on_date"))
    total_legs = train_df.agg(F.sum("legs")).first()[0] or 1
    # At most seven rows, so it is safe to broadcast below.
    weekday_medians = (
        train_period.calendar(activity.sparkSession)
        .join(
            train_df.groupBy("on_date").agg(F.sum("legs").alias("legs")),
            "on_date",
            "left",
        )
        .groupBy(F.weekday("on_date").alias("weekday"))
        .agg(F.expr("median(coalesce(legs, 0)) AS typical"))
    )
    forecast_dates = F.explode(F.sequence(F.lit(horizon.first), F.lit(horizon.last)))
    return (
        train_df.groupBy("ledger_account")
        .agg(F.sum("legs").alias("past_legs"))
        .withColumn("on_date", forecast_dates)
        .withColumn("weekday", F.weekday("on_date"))
        .join(F.broadcast(weekday_medians), "weekday", "left")
        .join(activity, ["ledger_account", "on_date"], "left")
        .selectExpr(
            "ledger_account",
            "on_date",
            "coalesce(legs, 0) AS actual_legs",
            f"past_legs / {len(train_period)} AS baseline_legs",
            f"coalesce(past_legs / {total_legs} * typical, past_legs / {len(train_period)}) AS forecast_legs",
        )
    )


def compute_forecast_error(
    forecast: DataFrame,
) -> tuple[int, float | None, float | None]:
    """Return the number of ledger-days and the total absolute error of the forecast and of the baseline."""
    metric_exprs = (
        "count(1)",
        "sum(abs(forecast_legs - actual_legs))",
        "sum(abs(baseline_legs - actual_legs))",
    )
    return tuple(forecast.selectExpr(*metric_exprs).first())
