"""Behavioural account segmentation using k-means clustering."""

from __future__ import annotations

from collections import defaultdict

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.analytics.tables import SEGMENT_MODEL
from daybook.operators.legs import DEBIT
from daybook.sources.literals import create_literal_df

FEATURES = ("activity", "debit_share", "log_size")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def build_behaviour_features(legs: DataFrame) -> DataFrame:
    """Compute log leg count, debit share and mean log amount per account from currency-converted legs."""
    return legs.groupBy("account_rk").agg(
        F.expr("log1p(count(1)) AS activity"),
        F.expr(f"count_if(side = '{DEBIT}') / count(1) AS debit_share"),
        F.expr("avg(log1p(abs(coalesce(double(amount_rub), 0)))) AS log_size"),
    )


def fit_segments(
    features: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Fit k-means and return the scaling parameters and centroids as model table rows.

    Returns fewer than ``num_segments`` segments only if there are too few distinct feature vectors.
    """
    stats = features.agg(
        F.count("*").alias("accounts"),
        *(F.avg(name).alias(f"{name}_mean") for name in FEATURES),
        *(F.stddev_pop(name).alias(f"{name}_spread") for name in FEATURES),
    ).first()
    model_rows = []
    if stats["accounts"]:
        scaling = {
            name: (stats[f"{name}_mean"], stats[f"{name}_spread"]) for name in FEATURES
        }
        scaled_features = F.array(
            *(_standardise(name, *scaling[name]) for name in FEATURES)
        )
        train_df = features.select(array_to_vector(scaled_features).alias("features"))
        centroids = (
            KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01)
            .fit(train_df)
            .clusterCenters()
        )
        model_rows = [
            dict(
                zip(
                    SEGMENT_MODEL.columns,
                    (segment, name, *scaling[name], float(value)),
                    strict=True,
                )
            )
            for segment, centroid in enumerate(sorted(map(tuple, centroids)))
            for name, value in zip(FEATURES, centroid, strict=True)
        ]
    return create_literal_df(features.sparkSession, model_rows, SEGMENT_MODEL.schema())


def assign_segments(features: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each account the ``segment`` of its nearest centroid, including accounts unseen in training."""
    distances = defaultdict(float)
    # The model has one row per segment and feature.
    for row in model.collect():
        distances[row.segment] += (
            _standardise(row.feature, row.mean, row.spread) - row.centre
        ) ** 2
    if not distances:
        return features.withColumn("segment", F.lit(None).cast("int"))
    candidates = (
        F.struct(dist.alias("distance"), F.lit(segment).alias("segment"))
        for segment, dist in distances.items()
    )
    return features.withColumn("segment", F.array_min(F.array(*candidates))["segment"])


def _standardise(feature: str, mean: float, stddev: float) -> Column:
    return (F.col(feature) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
