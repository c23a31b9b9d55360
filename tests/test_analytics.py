"""Test approximate aggregates against exact results, and models against held-out data."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.analytics import account_types, jobs, queries, segments, sketches
from daybook.analytics.tables import MODEL_QUALITY, SEGMENT_MODEL
from daybook.definitions import definition
from daybook.functions.accounts import ASSET, LIABILITY
from daybook.plans.sandbox import TURNOVER_INPUTS, create_sandbox_warehouse
from daybook.sources.tables import ACCOUNTS, POSTINGS, RATES
from tests.support import connect_duckdb, frame, jan

POSTING_LEGS_SUBQUERY = f"({definition('posting_legs')})"


@pytest.fixture(
    params=[("spark", "medium_folder"), ("spark_at_scale", "rough_folder")],
    ids=["ordinary", "rough"],
)
def ledger(request):
    return tuple(map(request.getfixturevalue, request.param))


def compute_exact_results(folder, sql, key_width=1):
    with connect_duckdb(folder) as conn:
        return index_by_key(conn.sql(sql).fetchall(), key_width)


def index_by_key(rows, key_width=1):
    result = {tuple(row[:key_width]): tuple(row[key_width:]) for row in rows}
    assert len(result) == len(rows) > 0
    return result


def assert_counts_and_estimates(result, exact):
    assert result.keys() == exact.keys()
    for key, (leg_count, *counts) in exact.items():
        assert result[key][0] == leg_count
        for estimate, count in zip(result[key][1:], counts, strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_approx_active_accounts_within_tolerance(ledger):
    sql = f"""
        SELECT ledger_account, period, date_trunc(period, oper_date)::DATE, count(*), count(DISTINCT account_rk)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM {POSTING_LEGS_SUBQUERY}) GROUP BY ALL
    """
    assert_counts_and_estimates(
        index_by_key(queries.approx_active_accounts(*ledger).collect(), 3),
        compute_exact_results(ledger[1], sql, 3),
    )


def test_approx_counterparties_within_tolerance(ledger):
    sql = f"""
        SELECT account_rk, count(*), count(DISTINCT counter_account_rk) FILTER (side = 'debit'),
               count(DISTINCT counter_account_rk) FILTER (side = 'credit')
        FROM {POSTING_LEGS_SUBQUERY} WHERE account_rk <> counter_account_rk GROUP BY ALL
    """
    assert_counts_and_estimates(
        index_by_key(queries.approx_counterparties(*ledger).collect()),
        compute_exact_results(ledger[1], sql),
    )


def test_finds_frequent_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    # Of 400,000 legs, account -1 has a sixth, -2 exactly 0.1% and -3 just under 0.05%.
    debit_account_expr = "CASE WHEN id % 500 = 0 THEN -2 WHEN id % 1010 = 1 THEN -3 WHEN id % 3 = 0 THEN -1 ELSE id END"
    postings_df = spark.range(200_000).selectExpr(
        "DATE '2018-01-01' AS oper_date",
        "id + 1000000 AS credit_account_rk",
        f"{debit_account_expr} AS debet_account_rk",
        "decimal(NULL) AS credit_amount",
        "decimal(NULL) AS debet_amount",
    )
    exact = dict(
        postings_df.filter("debet_account_rk < 0")
        .groupBy("debet_account_rk")
        .count()
        .collect()
    )
    assert (exact[-2], exact[-3]) == (400, 199)
    result = sketches.find_frequent_accounts(postings_df).collect()
    assert {row.account_rk for row in result} == {-1, -2}
    assert all(
        row.total_legs == 400_000 and abs(row.legs - exact[row.account_rk]) <= 200
        for row in result
    )


def test_approx_busy_accounts_match_exact_counts(ledger):
    exact = compute_exact_results(
        ledger[1],
        f"SELECT account_rk, count(*), sum(count(*)) OVER () FROM {POSTING_LEGS_SUBQUERY} GROUP BY account_rk",
    )
    result = index_by_key(queries.approx_busy_accounts(*ledger).collect())
    for account, (leg_count, total_legs) in exact.items():
        if account in result:
            assert leg_count >= 0.0005 * total_legs and result[account] == (
                leg_count,
                total_legs,
            )
        else:
            assert leg_count < 0.001 * total_legs


def assert_quantiles(row, values):
    count, *estimates, max_value = row
    assert (count, max_value, estimates) == (len(values), values[-1], sorted(estimates))
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.002 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * count <= max_rank + tolerance
        )


def test_approx_quantiles_within_tolerance(ledger):
    sql = f"""
        SELECT ledger_account, list(amount_rub ORDER BY amount_rub)
        FROM {POSTING_LEGS_SUBQUERY} WHERE side = 'debit' AND amount_rub IS NOT NULL GROUP BY ALL
    """
    result = index_by_key(queries.approx_amount_quantiles(*ledger).collect())
    exact = compute_exact_results(ledger[1], sql)
    assert result.keys() == exact.keys()
    for key, (values,) in exact.items():
        assert_quantiles(result[key], values)


def test_quantiles_distinguish_amounts_beyond_double_precision(spark):
    values = [10**14 + Decimal(step).scaleb(-8) for step in range(2000)]
    postings_df = frame(
        spark, POSTINGS, [(jan(1), 1, 2, None, value) for value in values]
    )
    (row,) = sketches.estimate_amount_quantiles(
        postings_df, frame(spark, ACCOUNTS, []), frame(spark, RATES, [])
    ).collect()
    assert_quantiles(row[1:], values)


def test_segments_have_low_inertia_and_stored_model_assigns_new_accounts(
    spark, medium_folder
):
    warehouse = create_sandbox_warehouse(spark, medium_folder, TURNOVER_INPUTS)
    segments_df = jobs.train_segment_model(warehouse)
    result = index_by_key(segments_df.collect())
    sql = f"""
        SELECT account_rk, ln(1 + count(*)), avg((side = 'debit')::INT), avg(ln(1 + abs(ifnull(amount_rub, 0))))
        FROM {POSTING_LEGS_SUBQUERY} GROUP BY ALL
    """
    exact = compute_exact_results(medium_folder, sql)
    assert result.keys() == exact.keys()
    features = np.array([result[key][:3] for key in exact])
    labels = np.array([result[key][3] for key in exact])
    assert features == pytest.approx(np.array(list(exact.values())))

    points = (features - features.mean(0)) / features.std(0)
    centroids = np.array([points[labels == segment].mean(0) for segment in range(6)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95

    new_accounts_df = segments_df.withColumn(
        "account_rk", -F.col("account_rk")
    ).withColumnRenamed("segment", "of_twin")
    assert (
        segments.assign_segments(new_accounts_df, warehouse.read(SEGMENT_MODEL))
        .filter("segment <> of_twin")
        .isEmpty()
    )


def test_identical_accounts_form_one_segment(spark):
    features_df = spark.range(3).selectExpr(
        "id AS account_rk", "0.1D AS activity", "1D AS debit_share", "0D AS log_size"
    )
    assert {
        row.segment
        for row in segments.assign_segments(
            features_df, segments.fit_segments(features_df)
        ).collect()
    } == {0}


def test_account_type_model_beats_baseline_without_label_leakage(spark, medium_folder):
    warehouse = create_sandbox_warehouse(spark, medium_folder, TURNOVER_INPUTS)
    rows = jobs.train_account_type_model(warehouse).collect()
    y_train = np.array(
        [row.known_type == ASSET for row in rows if row.split == "train"]
    )
    y_test, y_prob = np.array(
        [
            (row.known_type == ASSET, row.asset_probability)
            for row in rows
            if row.split == "test"
        ]
    ).T
    brier_score = ((y_prob - y_test) ** 2).mean()
    baseline_score = ((y_train.mean() - y_test) ** 2).mean()
    assert len(y_test) >= 300 and brier_score <= 0.85 * baseline_score
    assert warehouse.read(MODEL_QUALITY).first()[2:] == pytest.approx(
        (len(y_test), brier_score, baseline_score)
    )
    for row in rows:
        assert row.split == (
            "unlabelled"
            if row.known_type is None
            else "train" if row.account_rk % 5 else "test"
        )
        assert row.predicted_type == (
            ASSET if row.asset_probability >= 0.5 else LIABILITY
        )

    relabelled_type = F.when(F.col("account_rk") % 5 == 0, ASSET).otherwise(
        F.col("char_type")
    )
    accounts_df = warehouse.read(ACCOUNTS).withColumn("char_type", relabelled_type)
    retrained_df = jobs.train_account_type_model(
        warehouse.reading(ACCOUNTS, accounts_df)
    )
    probabilities = {row.account_rk: row.asset_probability for row in rows}
    assert dict(
        retrained_df.select("account_rk", "asset_probability").collect()
    ) == pytest.approx(probabilities)


@pytest.mark.parametrize(
    ("char_type", "probability"), [(ASSET, 1.0), (LIABILITY, 0.0), ("A", 0.5)]
)
def test_account_type_model_handles_single_class_or_no_labels(
    spark, char_type, probability
):
    accounts_df = frame(
        spark, ACCOUNTS, [(jan(1), jan(1), 1, "1", char_type, 1, "810")]
    )
    examples_df = account_types.build_examples(
        frame(spark, POSTINGS, [(jan(1), 1, 2, None, None)]), accounts_df
    )
    predictions_df = account_types.predict_types(
        examples_df, account_types.fit_type_model(examples_df)
    )
    assert [row.asset_probability for row in predictions_df.collect()] == [
        probability
    ] * 2


def test_forecast_beats_mean_baseline_without_data_leakage(spark, medium_folder):
    warehouse = create_sandbox_warehouse(spark, medium_folder, TURNOVER_INPUTS)
    train_period = queries.TRAINING_PERIOD
    forecast_week = queries.FORECAST_WEEK
    result = index_by_key(
        jobs.forecast_ledgers(warehouse, train_period, forecast_week).collect(), 2
    )
    leg_counts = compute_exact_results(
        medium_folder,
        f"SELECT ledger_account, oper_date, count(*) FROM {POSTING_LEGS_SUBQUERY} GROUP BY ALL",
        2,
    )
    ledgers = {
        ledger
        for ledger, day in leg_counts
        if ledger is not None and train_period.first <= day <= train_period.last
    }
    assert result.keys() == {
        (ledger, day) for ledger in ledgers for day in forecast_week
    }
    for (ledger, day), (actual, baseline, _) in result.items():
        assert actual == leg_counts.get((ledger, day), [0])[0]
        assert (
            baseline
            == sum(
                leg_counts.get((ledger, train_day), [0])[0]
                for train_day in train_period
            )
            / 20
        )

    actual, baseline, forecast = np.array(list(result.values())).T
    errors = abs(forecast - actual).sum(), abs(baseline - actual).sum()
    assert forecast.min() >= 0 and errors[0] <= 0.6 * errors[1]
    assert warehouse.read(MODEL_QUALITY).first()[3:] == pytest.approx(errors)

    train_warehouse = warehouse.reading(
        POSTINGS,
        warehouse.read(POSTINGS).filter(F.col("oper_date") <= train_period.last),
    )
    train_only_result = index_by_key(
        jobs.forecast_ledgers(train_warehouse, train_period, forecast_week).collect(), 2
    )
    assert {key: row[2] for key, row in train_only_result.items()} == {
        key: row[2] for key, row in result.items()
    }
