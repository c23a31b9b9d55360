"""Temporary warehouses backed by a folder of Parquet tables, for running jobs in isolation from the real one."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from daybook.period import Period
from daybook.plans import feeds, marts
from daybook.plans.parallel import side_by_side
from daybook.sources.folders import read_table
from daybook.sources.schema import Table
from daybook.sources.scratch import new_folder
from daybook.sources.tables import ACCOUNTS, POSTING_FEED, POSTINGS, RATES, SNAPSHOTS
from daybook.sources.warehouse import Warehouse

TURNOVER_INPUTS = (POSTINGS, ACCOUNTS, RATES)
MART_INPUTS = (*TURNOVER_INPUTS, SNAPSHOTS)


def create_sandbox_warehouse(
    spark: SparkSession,
    folder: str,
    reads: tuple[Table, ...] = (),
    changes: tuple[Table, ...] = (),
) -> Warehouse:
    """Create a warehouse in the shared scratch folder, reading ``reads`` in place and copying ``changes``."""
    external_tables = {
        table: read_table(spark, folder, table)
        for table in reads
        if table not in changes
    }
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"), external_tables)
    side_by_side(
        spark,
        *(
            partial(warehouse.replace, table, read_table(spark, folder, table))
            for table in changes
        ),
    )
    return warehouse


def create_closed_warehouse(
    spark: SparkSession,
    folder: str,
    period: Period,
    reads: tuple[Table, ...] = (),
    changes: tuple[Table, ...] = (),
) -> Warehouse:
    """Create a sandbox warehouse with marts built for ``period``, including its opening balances."""
    warehouse = create_sandbox_warehouse(spark, folder, MART_INPUTS + reads, changes)
    marts.rebuild(warehouse, period)
    return warehouse


def create_warehouse_with_day_rerun(
    spark: SparkSession, folder: str, day: date, period: Period
) -> Warehouse:
    """Create a warehouse for a closed period, load late-arriving postings and recompute only ``day``."""
    warehouse = create_closed_warehouse(spark, folder, period)
    feeds.load_posting_feed(warehouse, read_table(spark, folder, POSTING_FEED))
    marts.backfill(warehouse, Period.day(day))
    return warehouse
