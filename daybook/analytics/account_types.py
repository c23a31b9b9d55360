"""Classify accounts as assets or liabilities based on their postings.

Predictions are intended for accounts that have no valid type and therefore no balance. One in
five labelled accounts is held out as a test set to measure prediction error.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.analytics.tables import TYPE_MODEL
from daybook.functions.accounts import ASSET, LIABILITY, is_asset, has_known_type
from daybook.operators.legs import DEBIT, split_legs
from daybook.sources.literals import create_literal_df

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
HOLDOUT_MODULUS = 5
INTERCEPT = "intercept"

# Log-odds of debit vs. credit, with add-two smoothing to avoid extreme values for accounts with few legs.
_DEBIT_LOG_ODDS = "ln((count_if(debit) + 2) / (count_if(NOT debit) + 2))"

FEATURES = {
    "debit_odds": _DEBIT_LOG_ODDS,
    "weighted_debit_odds": f"{_DEBIT_LOG_ODDS} * log1p(count(1))",
    "activity": "log1p(count(1))",
    "debit_share": "avg(double(debit))",
    "mean_size": "avg(size)",
    "size_spread": "stddev_pop(size)",
    "debit_size_lead": "avg(IF(debit, size, NULL)) - avg(IF(debit, NULL, size))",
}


def build_examples(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the features, ``known_type`` and ``split`` of each account with postings. Features use postings only."""
    features = (
        split_legs(postings)
        .selectExpr(
            "account_rk",
            f"side = '{DEBIT}' AS debit",
            "log1p(abs(double(amount))) AS size",
        )
        .groupBy("account_rk")
        .agg(
            *(
                F.expr(f"coalesce({sql_expr}, 0D) AS {name}")
                for name, sql_expr in FEATURES.items()
            )
        )
    )
    labels = accounts.groupBy("account_rk").agg(
        F.max_by("char_type", "data_actual_date").alias("known_type")
    )
    split_sql = f"""
        CASE WHEN known_type IS NULL THEN '{UNLABELLED}'
             WHEN pmod(account_rk, {HOLDOUT_MODULUS}) = 0 THEN '{TEST}'
             ELSE '{TRAIN}' END
    """
    return features.join(
        labels.filter(has_known_type("known_type")), "account_rk", "left"
    ).withColumn("split", F.expr(split_sql))


def fit_type_model(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training split and return its weights as model table rows."""
    train_df = examples.filter(F.col("split") == TRAIN).select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        is_asset("known_type").cast("double").alias("label"),
    )
    weights = {}
    if not train_df.isEmpty():
        model = LogisticRegression(
            family="binomial", regParam=0.001, maxIter=30, tol=1e-4
        ).fit(train_df)
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(FEATURES, model.coefficients.toArray(), strict=True)),
        }
    rows = (
        {"feature": feature, "weight": float(weight)}
        for feature, weight in weights.items()
    )
    return create_literal_df(examples.sparkSession, rows, TYPE_MODEL.schema())


def predict_types(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return each account's ``asset_probability`` and ``predicted_type``. An empty model gives a probability of 0.5."""
    weights = dict(model.collect())
    log_odds = F.lit(weights.pop(INTERCEPT, 0.0))
    for feature, weight in sorted(weights.items()):
        log_odds += F.col(feature) * weight
    predicted_type = F.when(F.col("asset_probability") >= 0.5, ASSET).otherwise(
        LIABILITY
    )
    return examples.select(
        "account_rk",
        "split",
        "known_type",
        (1 / (1 + F.exp(-log_odds))).alias("asset_probability"),
    ).withColumn("predicted_type", predicted_type)


def held_out_error(predictions: DataFrame) -> tuple[int, float | None, float | None]:
    """Return the test set size and the test MSE of the model and of a baseline that predicts the training mean."""
    label_sql = f"double(known_type = '{ASSET}')"
    is_test_sql = f"split = '{TEST}'"
    metrics = predictions.selectExpr(
        f"count_if({is_test_sql}) AS cases",
        f"avg(IF({is_test_sql}, pow(asset_probability - {label_sql}, 2), NULL)) AS error",
        f"avg(IF({is_test_sql}, {label_sql}, NULL)) AS actual",
        f"avg(IF(split = '{TRAIN}', {label_sql}, NULL)) AS guess",
    )
    baseline_mse_sql = "actual * pow(1 - guess, 2) + (1 - actual) * pow(guess, 2)"
    return tuple(metrics.selectExpr("cases", "error", baseline_mse_sql).first())
