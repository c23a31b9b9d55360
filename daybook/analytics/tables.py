"""Warehouse table definitions for model parameters and evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql.types import DoubleType

from daybook.plans.run_log import now
from daybook.sources.schema import Field, Table
from daybook.sources.tables import BIGINT, INT, TEXT, TIMESTAMP
from daybook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DOUBLE = DoubleType()

# Features are standardised as (value - mean) / spread; ``centre`` is the centroid coordinate on that scale.
SEGMENT_MODEL = Table(
    "models",
    "account_segments",
    (
        Field("segment", INT),
        Field("feature", TEXT),
        Field("mean", DOUBLE),
        Field("spread", DOUBLE),
        Field("centre", DOUBLE),
    ),
    key=("segment", "feature"),
)

# Logistic regression weights; "intercept" is stored as a feature whose value is always 1.
TYPE_MODEL = Table(
    "models",
    "account_types",
    (Field("feature", TEXT), Field("weight", DOUBLE)),
    key=("feature",),
)

MODEL_QUALITY = Table(
    "models",
    "held_out_error",
    (
        Field("model", TEXT),
        Field("measured_at", TIMESTAMP),
        Field("cases", BIGINT),
        Field("error", DOUBLE),
        Field("baseline_error", DOUBLE),
    ),
)


def report_quality(
    warehouse: Warehouse,
    model_name: str,
    test_size: int,
    error: float | None,
    baseline_error: float | None,
) -> None:
    """Log and store the held-out error of a model and of a naive baseline."""
    logger.info(
        "%s: error %s on %d held-out cases, against %s for the baseline",
        model_name,
        error,
        test_size,
        baseline_error,
    )
    row = dict(
        zip(
            MODEL_QUALITY.columns,
            (model_name, now(), test_size, error, baseline_error),
            strict=True,
        )
    )
    warehouse.append_values(MODEL_QUALITY, [row])
