"""Load the feeds of late postings, account corrections and exchange rate corrections.

Records that violate a constraint of their target table are quarantined. Loads are idempotent, whether
replayed in full or in part; both the batch and streaming jobs rely on this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.constraints import filter_valid_records, filter_invalid_records
from daybook.period import Period
from daybook.plans.merging import MergeResult, merge_changes
from daybook.plans.parallel import side_by_side
from daybook.plans.progress import counted_loads
from daybook.plans.run_log import Run, logged
from daybook.sources.schema import Table
from daybook.sources.tables import (
    ACCOUNT_FEED,
    ACCOUNTS,
    LATE_POSTINGS,
    POSTING_FEED,
    POSTINGS,
    RATE_FEED,
    RATES,
    STREAMED_POSTINGS,
    month_partitions,
    quarantine_table_for,
)
from daybook.sources.upserts import append_new, stage_for_table
from daybook.sources.warehouse import Warehouse

LOAD_PROCESS = "load_feed"


def deduplicate_complete_messages(feed: DataFrame) -> DataFrame:
    """Drop posting messages with a missing date or account and deduplicate the rest."""
    return filter_valid_records(feed, POSTINGS).dropDuplicates(list(POSTING_FEED.key))


def load_posting_feed(warehouse: Warehouse, feed: DataFrame) -> int:
    """Append new messages as the next load of late postings and return the number appended."""

    def append_postings() -> int:
        days_late = F.datediff(F.to_date("entered_at"), "oper_date")
        staged = stage_for_table(
            LATE_POSTINGS,
            deduplicate_complete_messages(feed).withColumn("days_late", days_late),
        )
        # The load number must exceed those in these monthly partitions and all processed loads, which need not be read.
        high_water_mark = max(counted_loads(warehouse).values(), default=0)
        existing = warehouse.read(
            LATE_POSTINGS, staged.metrics["partitions"], lineage=True
        )
        load_no = (
            existing.filter(F.col("load_no") > high_water_mark)
            .agg(F.max("load_no"))
            .first()[0]
            or high_water_mark
        ) + 1
        with_load_no = staged.frame.withColumn("load_no", F.lit(load_no))
        return append_new(warehouse, LATE_POSTINGS, staged.narrowed(with_load_no))

    run = Run(LOAD_PROCESS, LATE_POSTINGS, f"feed={POSTING_FEED.name}")
    with logged(warehouse, run):
        rows_inserted, _ = side_by_side(
            warehouse.spark,
            append_postings,
            lambda: _quarantine(warehouse, feed, POSTING_FEED, POSTINGS),
        )
        return run.finish(rows_inserted)


def load_account_feed(warehouse: Warehouse, feed: DataFrame) -> MergeResult:
    """Merge new and corrected account versions. Other versions' end dates are not adjusted."""
    return _load_changes(warehouse, feed, ACCOUNT_FEED, ACCOUNTS)


def load_rate_feed(warehouse: Warehouse, feed: DataFrame) -> MergeResult:
    """Merge new and corrected exchange rates. Other rows' end dates are not adjusted."""
    return _load_changes(warehouse, feed, RATE_FEED, RATES)


def read_late_postings(
    warehouse: Warehouse, period: Period, after_load: int = 0
) -> DataFrame:
    """Read the late postings booked in a period, including their ``load_no``.

    Each file holds a single load, so Parquet statistics let the scan skip loads up to ``after_load``.
    """
    late_postings = warehouse.read(
        LATE_POSTINGS, month_partitions(period), lineage=True
    ).filter(F.col("load_no") > after_load)
    return late_postings.filter(period.covers("oper_date")).select(
        *POSTINGS.columns, "load_no"
    )


def read_late_messages(warehouse: Warehouse, period: Period) -> DataFrame:
    """Read the late posting messages booked in a period, including their IDs and entry timestamps."""
    return warehouse.read(LATE_POSTINGS, month_partitions(period)).filter(
        period.covers("oper_date")
    )


def read_streamed_postings(warehouse: Warehouse, period: Period) -> DataFrame:
    """Read the streamed postings for a period, including their ``batch_no``."""
    return warehouse.read(
        STREAMED_POSTINGS, month_partitions(period), lineage=True
    ).filter(period.covers("oper_date"))


def _load_changes(
    warehouse: Warehouse, records: DataFrame, feed: Table, target: Table
) -> MergeResult:
    def merge_valid_records() -> MergeResult:
        return merge_changes(
            warehouse,
            target,
            stage_for_table(target, filter_valid_records(records, target)),
            target.lineage_columns,
        )

    run = Run(LOAD_PROCESS, target, f"feed={feed.name}")
    with logged(warehouse, run):
        merge_result, _ = side_by_side(
            warehouse.spark,
            merge_valid_records,
            lambda: _quarantine(warehouse, records, feed, target),
        )
        run.finish(merge_result.winners.rows)
        return merge_result


def _quarantine(
    warehouse: Warehouse, records: DataFrame, feed: Table, target: Table
) -> None:
    quarantine_table = quarantine_table_for(feed)
    rejected = filter_invalid_records(records, target).dropDuplicates(list(feed.key))
    append_new(warehouse, quarantine_table, stage_for_table(quarantine_table, rejected))
