"""Analytics jobs that write daily sketches, models and evaluation metrics to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.analytics import account_types, forecast, segments, sketches
from daybook.analytics.tables import SEGMENT_MODEL, TYPE_MODEL, report_quality
from daybook.operators.legs import convert_legs
from daybook.period import Period
from daybook.sources.scratch import stage
from daybook.sources.tables import ACCOUNTS, ACTIVITY_SKETCHES, POSTINGS, RATES
from daybook.sources.warehouse import Warehouse


def build_activity_sketches(warehouse: Warehouse, period: Period | None = None) -> int:
    """Write daily activity sketches for a period (all dates by default) and return the row count."""
    postings = (
        warehouse.read_days(POSTINGS, period) if period else warehouse.read(POSTINGS)
    )
    daily_sketches = sketches.build_daily_activity_sketches(
        postings, warehouse.read(ACCOUNTS)
    )
    return warehouse.replace(ACTIVITY_SKETCHES, daily_sketches, period)


def train_segment_model(warehouse: Warehouse, num_segments: int = 6) -> DataFrame:
    """Train and save the segmentation model, and return each account with its features and segment."""
    legs = convert_legs(
        warehouse.read(POSTINGS), warehouse.read(ACCOUNTS), warehouse.read(RATES)
    )
    features = stage(segments.build_behaviour_features(legs)).frame
    warehouse.replace(SEGMENT_MODEL, segments.fit_segments(features, num_segments))
    return segments.assign_segments(features, warehouse.read(SEGMENT_MODEL))


def train_account_type_model(warehouse: Warehouse) -> DataFrame:
    """Train and save the account type classifier, report its test error, and return its predictions."""
    examples = stage(
        account_types.build_examples(warehouse.read(POSTINGS), warehouse.read(ACCOUNTS))
    ).frame
    warehouse.replace(TYPE_MODEL, account_types.fit_type_model(examples))
    predictions = account_types.predict_types(examples, warehouse.read(TYPE_MODEL))
    report_quality(
        warehouse, "account_types", *account_types.held_out_error(predictions)
    )
    return predictions


def forecast_ledgers(
    warehouse: Warehouse, train_period: Period, horizon: Period
) -> DataFrame:
    """Forecast ledger activity over ``horizon`` and report the error against actuals."""
    full_period = Period(train_period.first, horizon.last)
    activity = forecast.ledger_activity(
        warehouse.read_days(POSTINGS, full_period),
        warehouse.read(ACCOUNTS),
        full_period,
    )
    result = stage(
        forecast.forecast_activity(stage(activity).frame, train_period, horizon)
    ).frame
    report_quality(
        warehouse, "ledger_activity", *forecast.compute_forecast_error(result)
    )
    return result
