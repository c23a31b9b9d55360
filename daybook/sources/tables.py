"""Definitions of all warehouse tables and input feeds.

Names follow the source banking system: ``_rk`` is a surrogate key, ``debet`` is debit,
``reduced_cource`` is roubles per unit of currency and ``balance_out`` is a closing balance.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from daybook.functions.money import MONEY, RATE
from daybook.period import Period
from daybook.sources.schema import Field, Partitioning, Table

BIGINT = LongType()
DATE = DateType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def partition_by_day(column: str) -> Partitioning:
    """Return a daily partitioning on a date column."""
    return Partitioning(column, DATE)


def partition_by_month(column: str) -> Partitioning:
    """Return a monthly partitioning on a date or timestamp column. Nulls go to partition 0."""
    return Partitioning(
        "month", INT, derived=f"coalesce(year({column}) * 100 + month({column}), 0)"
    )


def month_partitions(period: Period) -> set[int]:
    """Return the monthly partition values (``yyyyMM``) that overlap a period."""
    return {day.year * 100 + day.month for day in period}


# One partition per reporting period; the partition value matches ``str(Period)``.
BY_PERIOD = Partitioning("period", TEXT, derived="concat(from_date, '_', to_date)")


def unchecked(table: Table) -> tuple[Field, ...]:
    """Return the table's fields without constraints, as they arrive in a feed before validation."""
    return tuple(Field(field.name, field.type) for field in table.fields)


# Identifies the change that produced a row. The greater (entered_at, change_id) pair is the newer change.
CHANGE_STAMP = (
    Field("entered_at", TIMESTAMP, required=True),
    Field("change_id", BIGINT, required=True),
)

# Identifies a row's source line: a fingerprint of the file's name and content, plus the line number.
LINE_LINEAGE = (Field("file_print", BIGINT), Field("line_no", BIGINT))

# ---------------------------------------------------------------------------------- detail layer

POSTINGS = Table(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", DATE, required=True),
        Field("credit_account_rk", BIGINT, required=True),
        Field("debet_account_rk", BIGINT, required=True),
        Field("credit_amount", MONEY),
        Field("debet_amount", MONEY),
    ),
    partitioning=partition_by_day("oper_date"),
    lineage=LINE_LINEAGE,
)

SNAPSHOTS = Table(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("currency_rk", BIGINT),
        Field("balance_out", MONEY),
    ),
    key=("on_date", "account_rk"),
    partitioning=partition_by_day("on_date"),
)

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("account_number", TEXT, required=True, max_length=20),
        Field("char_type", TEXT, required=True, max_length=1),
        Field("currency_rk", BIGINT, required=True),
        Field("currency_code", TEXT, required=True, max_length=3),
    ),
    key=("data_actual_date", "account_rk"),
    partitioning=Partitioning("start_year", INT, derived="year(data_actual_date)"),
    lineage=CHANGE_STAMP,
)

CURRENCIES = Table(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", BIGINT, required=True),
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_code", TEXT, max_length=3),
        Field("code_iso_char", TEXT, max_length=3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_rk", BIGINT, required=True),
        Field("reduced_cource", RATE),
        Field("code_iso_num", TEXT, max_length=3),
    ),
    key=("data_actual_date", "currency_rk"),
    lineage=CHANGE_STAMP,
)

CHART_OF_ACCOUNTS = Table(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", TEXT, max_length=1),
        Field("chapter_name", TEXT, max_length=16),
        Field("section_number", INT),
        Field("section_name", TEXT, max_length=22),
        Field("subsection_name", TEXT, max_length=21),
        Field("ledger1_account", INT),
        Field("ledger1_account_name", TEXT, max_length=47),
        Field("ledger_account", INT, required=True),
        Field("ledger_account_name", TEXT, max_length=153),
        Field("characteristic", TEXT, max_length=1),
        Field("start_date", DATE, required=True),
        Field("end_date", DATE),
    ),
    key=("ledger_account", "start_date"),
)

DETAIL_TABLES = (SNAPSHOTS, POSTINGS, ACCOUNTS, CURRENCIES, RATES, CHART_OF_ACCOUNTS)

# ----------------------------------------------------------------------------------------- marts

TURNOVER = Table(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", DATE),
        Field("account_rk", BIGINT),
        Field("credit_amount", MONEY),
        Field("credit_amount_rub", MONEY),
        Field("debet_amount", MONEY),
        Field("debet_amount_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
    partitioning=partition_by_day("on_date"),
    # The latest late-posting load and streaming micro-batch included in the row's totals.
    lineage=(Field("load_no", BIGINT), Field("batch_no", BIGINT)),
)

BALANCES = Table(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", DATE),
        Field("account_rk", BIGINT),
        Field("balance_out", MONEY),
        Field("balance_out_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
    partitioning=partition_by_day("on_date"),
)

# Every published balance version and the range of nights it was current; a null known_to marks the current one.
BALANCE_HISTORY = Table(
    "dm",
    "dm_account_balance_history",
    (
        Field("on_date", DATE),
        Field("account_rk", BIGINT),
        Field("known_from", DATE),
        Field("known_to", DATE),
        Field("balance_out", MONEY),
        Field("balance_out_rub", MONEY),
    ),
    key=("on_date", "account_rk", "known_from"),
    partitioning=partition_by_day("on_date"),
)

# Form 101 reports each figure for local-currency accounts (rub), foreign-currency accounts (val) and in total.
F101_FIGURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
F101_MEASURES = tuple(
    f"{figure}_{suffix}"
    for figure in F101_FIGURES
    for suffix in ("rub", "val", "total")
)

F101 = Table(
    "dm",
    "dm_f101_round_f",
    (
        Field("from_date", DATE),
        Field("to_date", DATE),
        Field("chapter", TEXT, max_length=1),
        Field("ledger_account", TEXT, max_length=5),
        Field("characteristic", TEXT, max_length=1),
        *(Field(measure, MONEY) for measure in F101_MEASURES),
    ),
    key=("from_date", "to_date", "ledger_account", "characteristic"),
    partitioning=BY_PERIOD,
)

F101_COPY = replace(F101, name="dm_f101_round_f_v2")

BALANCE_INTERVALS = Table(
    "dm",
    "dm_account_balance_interval",
    (
        Field("account_rk", BIGINT),
        Field("from_date", DATE),
        Field("to_date", DATE),
        Field("balance_out", MONEY),
        Field("balance_out_rub", MONEY),
    ),
    key=("account_rk", "from_date"),
)

ACTIVITY_SKETCHES = Table(
    "dm",
    "dm_ledger_activity_sketch",
    (
        Field("on_date", DATE),
        Field("ledger_account", TEXT),
        Field("legs", BIGINT),
        Field("accounts", BinaryType()),
    ),
    key=("on_date", "ledger_account"),
    partitioning=partition_by_day("on_date"),
)

# ------------------------------------------------------------------------------------------ logs

RUN_LOG = Table(
    "logs",
    "etl_log",
    (
        Field("log_id", BIGINT, required=True),
        Field("process", TEXT, required=True),
        Field("object_name", TEXT),
        Field("event", TEXT, required=True),
        Field("started_at", TIMESTAMP),
        Field("finished_at", TIMESTAMP),
        Field("rows_affected", BIGINT),
        Field("extra", TEXT),
        Field("created_at", TIMESTAMP, required=True),
    ),
    key=("log_id",),
    partitioning=partition_by_month("created_at"),
)

CLOSED_DAYS = Table(
    "logs",
    "closed_days",
    (
        Field("from_date", DATE),
        Field("to_date", DATE),
        Field("on_date", DATE),
        Field("attempt", INT),
    ),
    key=("from_date", "to_date", "on_date"),
    partitioning=BY_PERIOD,
)

# Closed days whose balances no longer reconcile with the previous day's balances and their own turnover.
STALE_DAYS = Table("logs", "stale_days", (Field("on_date", DATE),), key=("on_date",))

# High-water mark per booking day: the late-posting load up to which both marts are known to be complete.
COUNTED_LOADS = Table(
    "logs",
    "counted_loads",
    (Field("on_date", DATE), Field("load_no", BIGINT)),
    key=("on_date",),
)

LOADED_FILES = Table(
    "logs",
    "loaded_files",
    (
        Field("target_table", TEXT),
        Field("file_print", BIGINT),
        Field("file_name", TEXT),
        Field("first_line", BIGINT),
        Field("last_line", BIGINT),
    ),
    key=("target_table", "file_print"),
)

BY_DELIVERY = Partitioning("delivery", INT)

DELIVERY_REGISTER = Table(
    "logs",
    "delivery_register",
    (
        Field("delivery", INT),
        Field("file_name", TEXT),
        Field("target_table", TEXT),
        Field("status", TEXT),
        Field("line_count", BIGINT),
        Field("accepted_lines", BIGINT),
    ),
    key=("delivery", "file_name", "target_table"),
    partitioning=BY_DELIVERY,
    lineage=(Field("file_print", BIGINT),),
)

# Per delivery and key: the last file to write the key, and the row's feed change ID after that delivery.
DELIVERED_KEYS = Table(
    "logs",
    "delivered_keys",
    (
        Field("delivery", INT),
        Field("target_table", TEXT),
        Field("row_key", TEXT),
        Field("file_name", TEXT),
        Field("change_id", BIGINT),
    ),
    key=("delivery", "target_table", "row_key"),
    partitioning=BY_DELIVERY,
)

# The last night published by each run that extended a period's balance history.
PUBLISHED_NIGHTS = Table(
    "logs",
    "published_nights",
    (Field("from_date", DATE), Field("to_date", DATE), Field("night", DATE)),
    key=("from_date", "to_date", "night"),
    partitioning=BY_PERIOD,
)

OPENING_CHECK = Table(
    "logs",
    "opening_check",
    (
        Field("from_date", DATE),
        Field("to_date", DATE),
        Field("account_rk", BIGINT),
        Field("opening", MONEY),
        Field("opening_rub", MONEY),
        Field("source_balance", MONEY),
        Field("difference", MONEY),
        Field("status", TEXT),
        Field("closing", MONEY),
        Field("closing_rub", MONEY),
    ),
    key=("from_date", "to_date", "account_rk"),
    partitioning=BY_PERIOD,
)

OVERLAP_REPORT = Table(
    "logs",
    "overlap_report",
    (
        Field("from_date", DATE),
        Field("to_date", DATE),
        Field("source_table", TEXT),
        Field("entity_id", BIGINT),
        Field("start_date", DATE),
        Field("overlap_end", DATE),
    ),
    partitioning=BY_PERIOD,
)

# Tables exposed to SQL users through the catalog.
PUBLISHED_TABLES = (*DETAIL_TABLES, TURNOVER, BALANCES, F101, F101_COPY, RUN_LOG)

# ----------------------------------------------------------------------------------------- feeds

POSTING_FEED = Table(
    "feed",
    "posting_feed",
    (
        Field("message_id", BIGINT, required=True),
        Field("entered_at", TIMESTAMP, required=True),
        *unchecked(POSTINGS),
    ),
    key=("message_id",),
)

_CHANGE_HEADER = (
    Field("change_id", BIGINT, required=True),
    Field("entered_at", TIMESTAMP, required=True),
)
ACCOUNT_FEED = Table(
    "feed", "account_feed", _CHANGE_HEADER + unchecked(ACCOUNTS), key=("change_id",)
)
RATE_FEED = Table(
    "feed", "rate_feed", _CHANGE_HEADER + unchecked(RATES), key=("change_id",)
)

FEED_BY_TABLE = {POSTINGS: POSTING_FEED, ACCOUNTS: ACCOUNT_FEED, RATES: RATE_FEED}

EXTRACT_LINES = Table(
    "feed",
    "extract_lines",
    (
        Field("line_id", BIGINT, required=True),
        Field("file_name", TEXT, required=True),
        Field("target_table", TEXT, required=True),
        Field("line_text", TEXT),
    ),
    key=("line_id",),
)

# ---------------------------------------------------------------------- tables loaded from feeds

LATE_POSTINGS = Table(
    "ds",
    "ft_late_posting_f",
    (*POSTING_FEED.fields, Field("days_late", INT)),
    key=("message_id",),
    partitioning=partition_by_month("oper_date"),
    lineage=(Field("load_no", BIGINT),),
)

STREAMED_POSTINGS = Table(
    "ds",
    "ft_streamed_posting_f",
    POSTINGS.fields,
    partitioning=partition_by_month("oper_date"),
    lineage=(Field("batch_no", BIGINT),),
)

REPAIRED_ACCOUNTS = Table(
    "ds", "md_account_repaired_d", ACCOUNTS.fields, key=ACCOUNTS.key
)


def quarantine_table_for(feed: Table) -> Table:
    """Return the table that stores a feed's rejected records in full, each with its first validation error."""
    error_fields = (Field("reason", TEXT), Field("column_name", TEXT))
    return replace(feed, layer="quarantine", fields=feed.fields + error_fields)


def rejected_rows_table_for(table: Table) -> Table:
    """Return the quarantine table for rows rejected by an initial load; ``record_id`` is set for feed records."""
    return quarantine_table_for(
        Table(table.layer, table.name, (Field("record_id", BIGINT), *unchecked(table)))
    )


REJECTED_LINES = replace(
    quarantine_table_for(EXTRACT_LINES),
    key=("file_print", "line_no"),
    lineage=LINE_LINEAGE,
)
