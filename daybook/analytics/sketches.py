"""Approximate aggregations using bounded-size sketches that merge across partitions regardless of skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.network.edges import both_ways, transfers
from daybook.operators.history import account_history
from daybook.operators.legs import split_legs, convert_postings
from daybook.operators.skew import SkewedFacts
from daybook.sources.scratch import stage

# 2^14 HyperLogLog registers: at most 16 KB, a standard error of 0.8%, and nearly exact for small sets.
HLL_LG_CONFIG_K = 14

# Maximum rank error of a quantile, as a fraction of the group size.
QUANTILE_ERROR = 0.0005

# Frequent-items sketches are pre-aggregated into this many groups so that no single task merges them all.
_MERGE_GROUPS = 64


def build_daily_activity_sketches(
    postings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the exact ``legs`` count and a HyperLogLog sketch of ``accounts`` per day and ledger."""
    daily_counts = (
        split_legs(postings)
        .groupBy(F.col("oper_date").alias("on_date"), "account_rk")
        .count()
    )
    return (
        account_history(accounts)
        .lookup("ledger_account")
        .join_daily(daily_counts)
        .groupBy("on_date", "ledger_account")
        .agg(
            F.sum("count").alias("legs"),
            F.hll_sketch_agg("account_rk", HLL_LG_CONFIG_K).alias("accounts"),
        )
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct active accounts per ledger by day, week (from Monday) and month."""
    periods_sql = """
        stack(3, 'day', on_date, 'week', trunc(on_date, 'week'), 'month', trunc(on_date, 'month'))
        AS (period, period_start)
    """
    return (
        sketches.selectExpr("ledger_account", periods_sql, "legs", "accounts")
        .groupBy("ledger_account", "period", "period_start")
        .agg(
            F.sum("legs").alias("legs"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
        )
    )


def estimate_counterparty_counts(postings: DataFrame) -> DataFrame:
    """Estimate each account's distinct payees and payers, and count its ``legs`` with other accounts exactly."""
    return (
        both_ways(transfers(postings), "payer", "payee")
        .groupBy("account_rk")
        .agg(
            F.count("*").alias("legs"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(IF(outgoing, partner, NULL), {HLL_LG_CONFIG_K})) AS payees"
            ),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(IF(outgoing, NULL, partner), {HLL_LG_CONFIG_K})) AS payers"
            ),
        )
    )


def find_frequent_accounts(postings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find accounts with at least ``min_share`` of all legs, in a single scan and without shuffling by account.

    A frequent-items sketch tracking ``10 / min_share`` accounts only overestimates, by under ``0.35 * min_share``.
    There are therefore no false negatives, and no account below half of ``min_share`` is reported.
    """
    max_items_tracked = math.ceil(10 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        split_legs(postings)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(account_rk, {max_items_tracked}) AS sketch"
            ),
            F.expr("count(1) AS legs"),
        )
        # Spark cannot combine an empty set of sketches. With a dummy grouping key, empty input yields no groups.
        .groupBy(F.expr("legs > 0"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(legs) AS total_legs"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (account_rk, legs)",
            "total_legs",
        )
        .filter(F.col("legs") >= F.floor(F.col("total_legs") * min_share))
    )


def estimate_amount_quantiles(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Return the count, approximate percentiles and maximum of non-null RUB amounts per debited ledger.

    Spark's quantile sketch uses doubles, which cannot represent every decimal amount. A second pass
    selects the amount at the target rank from those that cast to the same double as the estimate, so
    each result is an actual input amount at full decimal precision.
    """
    # Wrap the join key in a struct to make it null-safe: unknown accounts have a null ledger.
    amounts = stage(
        convert_postings(postings, accounts, rates, sides=("debet",))
        .selectExpr(
            "struct(debet_ledger_account AS ledger_account) AS ledger",
            "debet_amount_rub AS amount",
        )
        .filter("amount IS NOT NULL")
        .withColumn("near", F.col("amount").cast("double"))
    ).frame
    probabilities = [percentile / 100 for percentile in percentiles]
    ledger_stats = stage(
        amounts.groupBy("ledger").agg(
            F.count("*").alias("postings"),
            F.percentile_approx(
                "near", probabilities, math.ceil(1 / QUANTILE_ERROR)
            ).alias("estimates"),
            F.max("amount").alias("max_rub"),
        )
    )
    # Amounts matching an estimate are counted per value; those between two estimates share one bucket.
    bucket_sql = " + ".join(
        f"int(signum(near - estimates[{index}]))" for index in range(len(percentiles))
    )
    rank_window = Window.partitionBy("ledger").orderBy("band", "candidate")
    candidates = (
        SkewedFacts(amounts, ["ledger"])
        .join(
            ledger_stats.frame.select("ledger", "estimates"), ledger_stats.rows, "inner"
        )
        .selectExpr(
            "ledger",
            f"{bucket_sql} AS band",
            "IF(array_contains(estimates, near), amount, NULL) AS candidate",
        )
        .groupBy("ledger", "band", "candidate")
        .count()
        .withColumn("last_rank", F.sum("count").over(rank_window))
        .join(ledger_stats.frame, "ledger")
    )

    def build_percentile_sql(index: int, percentile: int) -> str:
        matches_estimate = f"double(candidate) = estimates[{index}]"
        amount_at_rank = f"min(IF({matches_estimate} AND last_rank * 100 >= postings * {percentile}, candidate, NULL))"
        return f"coalesce({amount_at_rank}, max(IF({matches_estimate}, candidate, NULL))) AS p{percentile}_rub"

    return candidates.groupBy("ledger.ledger_account").agg(
        F.expr("max(postings) AS postings"),
        *(
            F.expr(build_percentile_sql(index, percentile))
            for index, percentile in enumerate(percentiles)
        ),
        F.expr("max(max_rub) AS max_rub"),
    )
