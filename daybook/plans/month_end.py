"""End-to-end month-end close job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from daybook.functions.accounts import HOME_CURRENCY
from daybook.period import Period
from daybook.plans import feeds
from daybook.plans.loading import load_delivery
from daybook.plans.marts import backfill, rebuild
from daybook.plans.parallel import side_by_side
from daybook.plans.publishing import export_f101, fill_f101
from daybook.sources.warehouse import Warehouse


def close_month(
    warehouse: Warehouse,
    month: Period,
    *,
    delivery: DataFrame | str | None = None,
    account_feed: DataFrame | None = None,
    rate_feed: DataFrame | None = None,
    posting_feed: DataFrame | None = None,
    from_snapshot: bool = True,
    home_currency: str = HOME_CURRENCY,
) -> str:
    """Load the provided inputs, rebuild both marts, publish form 101 and return the export directory.

    Feeds are merged after the delivery, so corrections take precedence over delivered lines. Opening
    balances come from the source snapshot for the day before the month, or from that day's stored
    balances if ``from_snapshot`` is false. Every stage is logged, and a failure aborts the job.
    All stages are idempotent, so rerun the job to recover.
    """
    if delivery is not None:
        load_delivery(warehouse, delivery)
    feed_by_loader = {
        feeds.load_account_feed: account_feed,
        feeds.load_rate_feed: rate_feed,
        feeds.load_posting_feed: posting_feed,
    }
    load_tasks = [
        partial(loader, warehouse, feed)
        for loader, feed in feed_by_loader.items()
        if feed is not None
    ]
    side_by_side(warehouse.spark, *load_tasks)
    build_marts = rebuild if from_snapshot else backfill
    build_marts(warehouse, month)
    fill_f101(warehouse, month, home_currency)
    return export_f101(warehouse, month)
