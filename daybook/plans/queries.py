"""Query entry points for the warehouse jobs.

Each takes a directory of Parquet tables, runs a job end to end in a new warehouse in the shared
directory, and returns the job's stored output. The input tables are never modified.
"""

from __future__ import annotations

import uuid
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.audit.runs import daily_mart_events
from daybook.books import Books
from daybook.defaults import DAY, MONTH
from daybook.operators.history import Overlaps
from daybook.operators.merge import union_by_name
from daybook.period import Period
from daybook.plans import (
    feeds,
    loading,
    marts,
    month_end,
    nightly,
    publishing,
    recovery,
    restatement,
    setup,
)
from daybook.plans.carry_over import carry_over
from daybook.plans.first_fill import summarize_initial_load, insert_first_rows
from daybook.plans.sandbox import (
    MART_INPUTS,
    TURNOVER_INPUTS,
    create_closed_warehouse,
    create_sandbox_warehouse,
    create_warehouse_with_day_rerun,
)
from daybook.sources.catalog import Catalog
from daybook.sources.folders import read_table
from daybook.sources.scratch import new_folder
from daybook.sources.tables import (
    ACCOUNT_FEED,
    ACCOUNTS,
    BALANCE_HISTORY,
    BALANCES,
    CHART_OF_ACCOUNTS,
    DETAIL_TABLES,
    EXTRACT_LINES,
    F101,
    FEED_BY_TABLE,
    OPENING_CHECK,
    POSTING_FEED,
    POSTINGS,
    RATE_FEED,
    RATES,
    REJECTED_LINES,
    RUN_LOG,
    SNAPSHOTS,
    TURNOVER,
)
from daybook.sources.warehouse import Warehouse


def seed_opening_balances(
    spark: SparkSession, folder: str, day: date = MONTH.eve
) -> DataFrame:
    """Seed and return the balance mart using one day's source snapshot, converted to roubles."""
    warehouse = create_sandbox_warehouse(spark, folder, (SNAPSHOTS, RATES))
    marts.seed_balances(warehouse, day)
    return warehouse.read(BALANCES)


def fill_account_turnover(
    spark: SparkSession, folder: str, day: date = DAY
) -> DataFrame:
    """Build and return the turnover mart for one day."""
    warehouse = create_sandbox_warehouse(spark, folder, TURNOVER_INPUTS)
    marts.fill_turnover(warehouse, day)
    return warehouse.read(TURNOVER)


def fill_account_balance(
    spark: SparkSession, folder: str, day: date = MONTH.first
) -> DataFrame:
    """Return the balances for the first day after a snapshot, rolled forward from the stored marts."""
    warehouse = create_sandbox_warehouse(spark, folder, MART_INPUTS)
    marts.seed_balances(warehouse, Period.day(day).eve)
    marts.fill_turnover(warehouse, day)
    marts.fill_balances(warehouse, day)
    return warehouse.read(BALANCES, [day])


def close_day(
    spark: SparkSession, folder: str, day: date = DAY, period: Period = MONTH
) -> DataFrame:
    """Close the period's earlier days, run the nightly close for ``day`` and return its rows from both marts."""
    warehouse = create_closed_warehouse(spark, folder, period.split(day)[0])
    marts.close_day(warehouse, day)
    tables = {"turnover": TURNOVER, "balance": BALANCES}
    return union_by_name(
        warehouse.read(mart, [day]).select(F.lit(name).alias("mart"), "*")
        for name, mart in tables.items()
    )


def backfill_turnover(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Backfill and return the turnover mart for a period."""
    warehouse = create_sandbox_warehouse(spark, folder, TURNOVER_INPUTS)
    marts.backfill_turnover(warehouse, period)
    return warehouse.read(TURNOVER)


def backfill_balances(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the balance mart after the monthly run: opening balances plus every day of the period."""
    return create_closed_warehouse(spark, folder, period).read(BALANCES)


def backfill_daily_log(
    spark: SparkSession, folder: str, period: Period = MONTH, rerun: date = DAY
) -> DataFrame:
    """Return the START and END log events per mart and date, after the monthly run and a one-day rerun."""
    warehouse = create_sandbox_warehouse(spark, folder, MART_INPUTS)
    warehouse.replace(BALANCES, Books(spark, folder, period).opening, [period.eve])
    marts.backfill(warehouse, period)
    marts.backfill(warehouse, Period.day(rerun))
    return daily_mart_events(warehouse.read(RUN_LOG))


def carry_over_month(
    spark: SparkSession,
    folder: str,
    period: Period = MONTH,
    since: date = date(2017, 12, 25),
) -> DataFrame:
    """Carry stored closing balances into a period and return their reconciliation against the source."""
    warehouse = create_closed_warehouse(spark, folder, Period(since, period.eve))
    carry_over(warehouse, period)
    return warehouse.read(OPENING_CHECK, [period]).drop("from_date", "to_date")


def published_balance_history(
    spark: SparkSession,
    folder: str,
    period: Period = MONTH,
    last_night: date = date(2018, 2, 9),
) -> DataFrame:
    """Return every balance version published for a period as late postings arrived, with its validity range."""
    warehouse = create_sandbox_warehouse(spark, folder, MART_INPUTS)
    nightly.publish_nights(
        warehouse,
        read_table(spark, folder, POSTING_FEED),
        period,
        Period(period.first, last_night),
    )
    return warehouse.read(BALANCE_HISTORY)


def resume_stopped_backfill(
    spark: SparkSession,
    folder: str,
    period: Period = MONTH,
    stop_on: date = date(2018, 1, 17),
) -> DataFrame:
    """Simulate a failed sign-off for one day, resume the backfill and report which attempt closed each day."""
    warehouse = create_sandbox_warehouse(spark, folder, MART_INPUTS)
    marts.seed_balances(warehouse, period.eve, Overlaps.LATEST)
    with suppress(recovery.DayRejectedError):
        recovery.resume_backfill(
            warehouse, period, sign_off=lambda day, _turnover: day != stop_on
        )
    recovery.resume_backfill(warehouse, period)
    return recovery.closed_day_totals(warehouse, period)


def rerun_closed_day(
    spark: SparkSession, folder: str, day: date = DAY, period: Period = MONTH
) -> DataFrame:
    """Return the balance mart after recomputing one closed day twice with its late postings."""
    warehouse = create_warehouse_with_day_rerun(spark, folder, day, period)
    marts.backfill(warehouse, Period.day(day))
    return warehouse.read(BALANCES)


def replace_mart_dates(
    spark: SparkSession,
    folder: str,
    days: Period = Period(date(2018, 1, 13), DAY),
    period: Period = MONTH,
) -> DataFrame:
    """Build the turnover mart with the posting feed, overwrite ``days`` without the feed and return the mart."""
    warehouse = create_sandbox_warehouse(spark, folder, TURNOVER_INPUTS)
    messages = feeds.deduplicate_complete_messages(
        read_table(spark, folder, POSTING_FEED)
    )
    all_postings = warehouse.read(POSTINGS).unionByName(
        messages.select(POSTINGS.columns)
    )
    marts.backfill_turnover(warehouse.reading(POSTINGS, all_postings), period)
    marts.backfill_turnover(warehouse, days)
    return warehouse.read(TURNOVER)


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run table creation and the initial load twice, then return the catalog's table inventory."""
    catalog = Catalog(spark, prefix=f"daybook_{uuid.uuid4().hex[:12]}_")
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"), catalog=catalog)
    source_dfs = {
        table: read_table(spark, folder, table) for table in (*DETAIL_TABLES, RUN_LOG)
    }
    for _ in range(2):
        setup.create_tables(warehouse)
        setup.fill_empty_tables(warehouse, source_dfs)
    return setup.table_inventory(warehouse)


def validated_first_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Load the input tables and all three feeds into an empty warehouse; summarize stored and rejected rows."""
    warehouse = create_sandbox_warehouse(spark, folder)
    source_dfs = {
        table: read_table(spark, folder, table) for table in (*DETAIL_TABLES, RUN_LOG)
    }
    feed_dfs = {
        table: read_table(spark, folder, feed) for table, feed in FEED_BY_TABLE.items()
    }
    insert_first_rows(warehouse, source_dfs, feed_dfs)
    return summarize_initial_load(warehouse, source_dfs)


def load_detail_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered lines and return a load summary per detail table."""
    warehouse = create_sandbox_warehouse(spark, folder, changes=DETAIL_TABLES)
    return loading.summarize_loads(
        warehouse,
        loading.load_delivery(warehouse, read_table(spark, folder, EXTRACT_LINES)),
    )


def quarantine_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivered lines that fail validation, each with its rejection reason."""
    warehouse = create_sandbox_warehouse(spark, folder)
    loading.check_delivery(warehouse, read_table(spark, folder, EXTRACT_LINES))
    return warehouse.read(REJECTED_LINES).drop("line_text")


def load_posting_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered postings and return the stored rows with their source line IDs."""
    warehouse = create_sandbox_warehouse(spark, folder)
    loading.load_delivery(
        warehouse, read_table(spark, folder, EXTRACT_LINES), [POSTINGS]
    )
    return warehouse.read(POSTINGS, lineage=True).selectExpr(
        "line_no AS line_id", *POSTINGS.columns
    )


def upsert_balance_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered snapshots and return the snapshot table with each row's merge action."""
    warehouse = create_sandbox_warehouse(spark, folder, changes=(SNAPSHOTS,))
    load_results = loading.load_delivery(
        warehouse, read_table(spark, folder, EXTRACT_LINES), [SNAPSHOTS]
    )
    return load_results[SNAPSHOTS].merged.with_actions(warehouse)


def upsert_account_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the account feed and return the account dimension with each version's merge action."""
    warehouse = create_sandbox_warehouse(spark, folder, changes=(ACCOUNTS,))
    return feeds.load_account_feed(
        warehouse, read_table(spark, folder, ACCOUNT_FEED)
    ).with_actions(warehouse)


def upsert_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the rate feed and return the exchange rates with each row's merge action."""
    warehouse = create_sandbox_warehouse(spark, folder, changes=(RATES,))
    return feeds.load_rate_feed(
        warehouse, read_table(spark, folder, RATE_FEED)
    ).with_actions(warehouse)


def restate_late_postings(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the old and new values of a closed period's balances changed by late postings."""
    warehouse = create_closed_warehouse(spark, folder, period)
    return restatement.restate_postings(
        warehouse, read_table(spark, folder, POSTING_FEED), period
    ).drop("change_type")


def restate_rate_corrections(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the old and new values of a closed period's rouble balances changed by rate corrections."""
    warehouse = create_closed_warehouse(spark, folder, period, changes=(RATES,))
    return restatement.restate_rates(
        warehouse, read_table(spark, folder, RATE_FEED), period
    ).selectExpr(
        *BALANCES.key,
        "new_balance_out AS balance_out",
        "old_balance_out_rub",
        "new_balance_out_rub",
        "CAST(new_balance_out_rub - old_balance_out_rub AS decimal(23,8)) AS difference_rub",
    )


def restate_account_changes(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return a closed period's balances that are inserted, deleted or updated by account changes."""
    warehouse = create_closed_warehouse(spark, folder, period, changes=(ACCOUNTS,))
    return restatement.restate_accounts(
        warehouse, read_table(spark, folder, ACCOUNT_FEED), period
    )


def f101_report(spark: SparkSession, folder: str, period: Period = MONTH) -> DataFrame:
    """Build, store and return the trial balance for a period."""
    warehouse = create_closed_warehouse(
        spark, folder, period, reads=(CHART_OF_ACCOUNTS,)
    )
    publishing.fill_f101(warehouse, period)
    return warehouse.read(F101)


def f101_control_check(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Reconcile each line of the stored trial balance and break down differences by cause."""
    warehouse = create_closed_warehouse(
        spark, folder, period, reads=(CHART_OF_ACCOUNTS,)
    )
    publishing.fill_f101(warehouse, period)
    return publishing.check_f101(warehouse, period)


def f101_export_import(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Round-trip the trial balance through text files and check each row against the original."""
    warehouse = create_closed_warehouse(
        spark, folder, period, reads=(CHART_OF_ACCOUNTS,)
    )
    publishing.fill_f101(warehouse, period)
    publishing.import_f101(warehouse, period, publishing.export_f101(warehouse, period))
    return publishing.verify_f101_copy(warehouse, period)


def month_end_close(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Return a month's trial balance after ingesting its delivery and all three feeds."""
    warehouse = create_sandbox_warehouse(spark, folder, changes=DETAIL_TABLES)
    month_end.close_month(
        warehouse,
        month,
        delivery=read_table(spark, folder, EXTRACT_LINES),
        account_feed=read_table(spark, folder, ACCOUNT_FEED),
        rate_feed=read_table(spark, folder, RATE_FEED),
        posting_feed=read_table(spark, folder, POSTING_FEED),
    )
    return warehouse.read(F101, [month])
