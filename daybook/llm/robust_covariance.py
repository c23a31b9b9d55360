"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using Spark built-in functions.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999). A concentration step (C-step) refits an estimate
on the fraction of points closest to it, which lowers the determinant. Several initial estimates get two
C-steps each, and the best is iterated to convergence. Each step is one aggregation over all points that
sums their moments in narrow distance bins, so no cohort is ever sorted or collected, regardless of size.

Every covariance matrix is regularised by adding the identity, which keeps it invertible when most points
have the same value in a coordinate. Scale each coordinate so that a difference of 1 is negligible.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.steps import CorpusFacts, store
from daybook.sources.scratch import StagedTable

_NUM_RANDOM_STARTS = 9
_TRIAL_STEPS = 2
_SHELLS_PER_DOUBLING = 64
_USUAL_SHELLS = 10 * _SHELLS_PER_DOUBLING
_NORMAL_IQR = 1.349


def fit_mcd(
    points: DataFrame,
    dimensions: int,
    support_fraction: float = 0.75,
    min_points: int = 50,
    max_steps: int = 20,
    tolerance: float = 0.01,
) -> StagedTable:
    """Fit each ``cohort`` with at least ``min_points`` on the most concentrated ``support_fraction`` of its ``vector`` values.

    Returns ``cohort`` and ``estimate``, a struct of the ``centre`` and the Cholesky ``factor`` of the
    covariance. Iteration stops once no cohort's log-determinant changes by more than ``tolerance``.
    """
    facts = CorpusFacts(points, ["cohort"])
    quartile_init = store(_init_from_quartiles(points, dimensions, min_points)).frame
    estimates = store(
        quartile_init.union(
            _init_from_random_subsets(points, dimensions).join(
                quartile_init, "cohort", "left_semi"
            )
        )
    )
    for step in range(1, max(max_steps, _TRIAL_STEPS) + 1):
        distances = with_distance(
            facts.join(estimates.frame, estimates.rows, "inner"), dimensions
        )
        refined = _concentration_step(distances, dimensions, support_fraction)
        if step == _TRIAL_STEPS:
            rank = F.row_number().over(
                Window.partitionBy("cohort").orderBy(
                    _log_determinant(dimensions), "start"
                )
            )
            refined = (
                refined.withColumn("place", rank).filter("place = 1").drop("place")
            )
        staged = store(refined, estimates.rows * _USUAL_SHELLS, change=F.max("change"))
        estimates.discard()
        estimates = staged.narrowed(staged.frame.drop("change"))
        if step >= _TRIAL_STEPS and (staged.metrics["change"] or 0) <= tolerance:
            break
    return estimates.narrowed(estimates.frame.drop("start"))


def with_distance(df: DataFrame, dimensions: int) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of ``vector`` under ``estimate``."""
    whitened = df
    for i in range(dimensions):
        solved_terms = "".join(
            f" - estimate.factor[{i}][{j}] * _z{j}" for j in range(i)
        )
        residual = f"vector[{i}] - estimate.centre[{i}]{solved_terms}"
        whitened = whitened.withColumn(
            f"_z{i}", F.expr(f"({residual}) / estimate.factor[{i}][{i}]")
        )
    distance = " + ".join(f"_z{i} * _z{i}" for i in range(dimensions))
    return whitened.select(*df.columns, F.expr(distance).alias("distance"))


def chi_squared_quantile(probability: float, dimensions: int) -> float:
    """Approximate the squared distance within which a normally distributed point falls with the given probability."""
    return (
        dimensions * _wilson_hilferty_distribution(dimensions).inv_cdf(probability) ** 3
    )


def _wilson_hilferty_distribution(dimensions: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation of ``cbrt(chi-squared / degrees of freedom)``."""
    variance = 2 / (9 * dimensions)
    return NormalDist(1 - variance, math.sqrt(variance))


def _consistency_factor(support_fraction: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``support_fraction``."""
    cutoff = chi_squared_quantile(support_fraction, dimensions) / (dimensions + 2)
    return support_fraction / _wilson_hilferty_distribution(dimensions + 2).cdf(
        math.cbrt(cutoff)
    )


def _init_from_quartiles(
    points: DataFrame, dimensions: int, min_points: int
) -> DataFrame:
    """Build an initial estimate from per-coordinate quartiles for each cohort with at least ``min_points``."""
    # Rounding limits the number of distinct values that the exact percentile has to count.
    quartiles = [
        F.percentile(F.rint(F.col("vector")[i] * 10) / 10, [0.25, 0.5, 0.75])
        for i in range(dimensions)
    ]
    cohorts = points.groupBy("cohort").agg(
        F.count("*").alias("points"), F.array(*quartiles).alias("quartiles")
    )

    def covariance(i: int, j: int) -> Column:
        return F.expr(
            f"pow((quartiles[{i}][2] - quartiles[{i}][0]) / {_NORMAL_IQR}, 2)"
            if i == j
            else "0"
        )

    centre = F.transform("quartiles", lambda q: q[1])
    eligible_cohorts = cohorts.filter(F.col("points") >= min_points)
    return _with_estimate(eligible_cohorts, dimensions, centre, covariance).selectExpr(
        "cohort", "-1L AS start", "estimate"
    )


def _init_from_random_subsets(points: DataFrame, dimensions: int) -> DataFrame:
    """Build initial estimates from hash-sampled subsets, small enough that some are likely to contain no outliers."""
    vector_hash = F.xxhash64("vector")
    moments = _moment_expressions(dimensions)
    bucket = F.pmod(vector_hash, F.lit(_NUM_RANDOM_STARTS * (dimensions + 1))).alias(
        "seat"
    )
    sample_aggs = (
        F.min_by(F.expr(moment), vector_hash).alias(name) for name, moment in moments
    )
    sampled = points.groupBy("cohort", bucket).agg(*sample_aggs)
    subsets = sampled.groupBy(
        "cohort", (F.col("seat") % _NUM_RANDOM_STARTS).alias("start")
    )
    means = subsets.agg(*(F.avg(name).alias(name) for name, _ in moments))
    return _estimate_from_moments(means, dimensions, 1.0).select(
        "cohort", "start", "estimate"
    )


def _moment_expressions(dimensions: int) -> list[tuple[str, str]]:
    """Return the column name and the SQL expression to average for each first and second moment."""
    first_moments = [(f"mean{i}", f"vector[{i}]") for i in range(dimensions)]
    return first_moments + [
        (f"mean{i}_{j}", f"vector[{i}] * vector[{j}]")
        for i in range(dimensions)
        for j in range(i + 1)
    ]


def _concentration_step(
    distances: DataFrame, dimensions: int, support_fraction: float
) -> DataFrame:
    moments = _moment_expressions(dimensions)
    distance_bin = F.floor(F.log2(1 + F.col("distance")) * _SHELLS_PER_DOUBLING).alias(
        "shell"
    )
    bins = distances.groupBy("cohort", "start", distance_bin).agg(
        F.count("*").alias("points"),
        F.max(_log_determinant(dimensions)).alias("before"),
        *(F.expr(f"sum({moment}) AS {name}") for name, moment in moments),
    )
    cohort_window = Window.partitionBy("cohort", "start")
    preceding_count = F.sum("points").over(cohort_window.orderBy("shell")) - F.col(
        "points"
    )
    selected_count = F.least(
        "points",
        support_fraction * F.sum("points").over(cohort_window) - preceding_count,
    )
    support_bins = bins.withColumn("taken", selected_count).filter("taken > 0")
    subsets = support_bins.groupBy("cohort", "start").agg(
        F.max("before").alias("before"),
        *(
            F.expr(f"sum(taken / points * {name}) / sum(taken) AS {name}")
            for name, _ in moments
        ),
    )
    estimates = _estimate_from_moments(
        subsets, dimensions, _consistency_factor(support_fraction, dimensions)
    )
    change = F.abs(_log_determinant(dimensions) - F.col("before"))
    return estimates.select("cohort", "start", "estimate", change.alias("change"))


def _estimate_from_moments(
    means: DataFrame, dimensions: int, correction_factor: float
) -> DataFrame:
    def covariance(i: int, j: int) -> Column:
        return F.expr(f"mean{i}_{j} - mean{i} * mean{j}") * correction_factor

    return _with_estimate(
        means, dimensions, F.array(*(f"mean{i}" for i in range(dimensions))), covariance
    )


def _with_estimate(
    df: DataFrame,
    dimensions: int,
    centre: Column,
    covariance: Callable[[int, int], Column],
) -> DataFrame:
    """Add ``estimate``, computing the Cholesky factor of the covariance plus the identity one column at a time."""

    def residual(i: int, j: int) -> Column:
        return covariance(i, j) - sum(
            (F.expr(f"_l{i}_{k} * _l{j}_{k}") for k in range(j)), F.lit(0.0)
        )

    for j in range(dimensions):
        df = df.withColumn(f"_l{j}_{j}", F.sqrt(residual(j, j) + 1))
        df = df.withColumns(
            {
                f"_l{i}_{j}": residual(i, j) / F.col(f"_l{j}_{j}")
                for i in range(j + 1, dimensions)
            }
        )
    factor = F.array(
        *(F.array(*(f"_l{i}_{j}" for j in range(i + 1))) for i in range(dimensions))
    )
    return df.withColumn(
        "estimate", F.struct(centre.alias("centre"), factor.alias("factor"))
    )


def _log_determinant(dimensions: int) -> Column:
    return 2 * F.log(
        F.expr(" * ".join(f"estimate.factor[{i}][{i}]" for i in range(dimensions)))
    )
