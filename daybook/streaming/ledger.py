"""Streaming queries that maintain the detail layer and marts. Each accepts any streaming DataFrame of its feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.period import Period
from daybook.plans.feeds import load_account_feed, load_posting_feed
from daybook.plans.increments import stage_turnover_increment
from daybook.plans.parallel import side_by_side
from daybook.plans.progress import mark_stale
from daybook.plans.restatement import restate_postings
from daybook.sources.tables import POSTINGS, STREAMED_POSTINGS, TURNOVER
from daybook.sources.upserts import upsert
from daybook.sources.warehouse import Warehouse, collect_partition_names
from daybook.streaming.runner import start


def ingest_postings(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest posting messages, dropping duplicates however late they arrive and quarantining incomplete records."""
    return start(
        warehouse,
        "ingest_postings",
        messages,
        lambda df, _: load_posting_feed(warehouse, df),
        every,
    )


def maintain_accounts(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge account changes as they arrive. An out-of-order change never overwrites a newer one."""
    return start(
        warehouse,
        "maintain_accounts",
        changes,
        lambda df, _: load_account_feed(warehouse, df),
        every,
    )


def maintain_turnover(
    warehouse: Warehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Add postings of any date to the turnover mart, rewriting only the affected daily partitions.

    Each batch increments the account-currency totals and reconverts them, so rouble amounts do not
    accumulate rounding errors. Postings are also persisted so that later runs for their day include
    them. The same postings must not also be delivered in files, or they would be double-counted.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        days, months = df.agg(
            collect_partition_names(POSTINGS),
            collect_partition_names(STREAMED_POSTINGS),
        ).first()
        tagged_df = df.withColumn("batch_no", F.lit(batch_id))

        def append_batch_if_new() -> None:
            if (
                warehouse.read(STREAMED_POSTINGS, months, lineage=True)
                .filter(F.col("batch_no") == batch_id)
                .isEmpty()
            ):
                warehouse.append(STREAMED_POSTINGS, tagged_df, arranged=True)

        turnover_df = warehouse.read(TURNOVER, days, lineage=True)
        _, updates = side_by_side(
            warehouse.spark,
            append_batch_if_new,
            lambda: stage_turnover_increment(
                warehouse, turnover_df, tagged_df, "batch_no"
            ),
        )
        mark_stale(warehouse, days)
        upsert(warehouse, TURNOVER, updates)

    return start(warehouse, "maintain_turnover", postings, process_batch, every)


def maintain_marts(
    warehouse: Warehouse, messages: DataFrame, period: Period, every: str | None = None
) -> StreamingQuery:
    """Keep both marts up to date for a closed period. A backdated posting restates every subsequent day."""
    return start(
        warehouse,
        "maintain_marts",
        messages,
        lambda df, _: restate_postings(warehouse, df, period),
        every,
    )
