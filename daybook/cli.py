"""Command-line interface with one subcommand per job. Run ``python -m daybook --help`` for the list."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from daybook.functions.accounts import HOME_CURRENCY
from daybook.operators.history import Overlaps
from daybook.period import Period
from daybook.plans import (
    loading,
    marts,
    month_end,
    nightly,
    publishing,
    recovery,
    register,
    restatement,
    setup,
    upkeep,
)
from daybook.plans.carry_over import carry_over
from daybook.plans.first_fill import insert_first_rows
from daybook.registry import discover_queries
from daybook.session import get_or_create_session
from daybook.sources import tables
from daybook.sources.catalog import Catalog
from daybook.sources.folders import read_table
from daybook.sources.schema import Table
from daybook.sources.warehouse import Warehouse
from daybook.streaming import ledger, monitors
from daybook.streaming.runner import watch_folder

_RESTATEMENTS = {
    "postings": (tables.POSTING_FEED, restatement.restate_postings),
    "accounts": (tables.ACCOUNT_FEED, restatement.restate_accounts),
    "rates": (tables.RATE_FEED, restatement.restate_rates),
}

_STREAMS = {
    "postings": (tables.POSTING_FEED, ledger.ingest_postings),
    "accounts": (tables.ACCOUNT_FEED, ledger.maintain_accounts),
    "turnover": (tables.POSTINGS, ledger.maintain_turnover),
    "lateness": (tables.POSTING_FEED, monitors.watch_lateness),
    "runs": (tables.RUN_LOG, monitors.watch_runs),
}


def parse_period(text: str) -> Period:
    """A month such as ``2018-01``, or a range such as ``2018-01-09..2018-01-15``."""
    if ".." in text:
        return Period(*map(date.fromisoformat, text.split("..", 1)))
    month = datetime.strptime(text, "%Y-%m")
    return Period.month(month.year, month.month)


def _init_warehouse(warehouse: Warehouse, detail: str | None, quarantine: bool) -> None:
    """Populate the empty detail tables from a folder of Parquet tables, and create catalog tables if enabled."""
    if detail:
        source_dfs = {
            table: read_table(warehouse.spark, detail, table)
            for table in tables.DETAIL_TABLES
        }
        load_tables = insert_first_rows if quarantine else setup.fill_empty_tables
        load_tables(warehouse, source_dfs)
    if warehouse.catalog:
        setup.create_tables(warehouse)


def _read_feed(warehouse: Warehouse, feed: Table, path: str | None) -> DataFrame | None:
    return warehouse.spark.read.schema(feed.schema()).parquet(path) if path else None


def _restate(warehouse: Warehouse, kind: str, feed: str, period: Period) -> int:
    """Ingest late postings, account changes or rate corrections, and restate the closed period's marts."""
    table, job = _RESTATEMENTS[kind]
    return job(warehouse, _read_feed(warehouse, table, feed), period).count()


def _publish_nightly_balances(
    warehouse: Warehouse, feed: str, period: Period, nights: Period
) -> int:
    """Publish a period's balances nightly as late postings arrive, retaining every published version."""
    return nightly.publish_nights(
        warehouse, _read_feed(warehouse, tables.POSTING_FEED, feed), period, nights
    )


def _close_month(
    warehouse: Warehouse,
    account_feed: str | None,
    rate_feed: str | None,
    posting_feed: str | None,
    **options,
) -> str:
    """Load incoming data, rebuild both marts, and publish and export form 101."""
    return month_end.close_month(
        warehouse,
        account_feed=_read_feed(warehouse, tables.ACCOUNT_FEED, account_feed),
        rate_feed=_read_feed(warehouse, tables.RATE_FEED, rate_feed),
        posting_feed=_read_feed(warehouse, tables.POSTING_FEED, posting_feed),
        **options,
    )


def _run_stream(warehouse: Warehouse, kind: str, inbox: str, every: str | None) -> None:
    """Stream Parquet files from an input folder into the warehouse."""
    table, job = _STREAMS[kind]
    job(
        warehouse, watch_folder(warehouse.spark, inbox, table), every=every
    ).awaitTermination()


def _stream_marts(
    warehouse: Warehouse, inbox: str, period: Period, every: str | None
) -> None:
    """Update both marts of a closed period from posting messages streamed from an input folder."""
    messages = watch_folder(warehouse.spark, inbox, tables.POSTING_FEED)
    ledger.maintain_marts(warehouse, messages, period, every).awaitTermination()


def _run_query(name: str, folder: str) -> DataFrame:
    """Run a predefined query over a folder of Parquet tables."""
    return discover_queries()[name](get_or_create_session(), folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="daybook", description="Turnover, balances and reports for a ledger."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, arguments: dict[str, dict]) -> None:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for flag, options in arguments.items():
            subparser.add_argument(flag, **options)

    warehouse_args = {
        "root": {"help": "the warehouse's folder"},
        "--catalog": {
            "nargs": "?",
            "const": "",
            "metavar": "PREFIX",
            "help": "keep the tables visible to SQL",
        },
    }
    day_args = {"day": {"type": date.fromisoformat, "help": "such as 2018-01-15"}}
    period_spec = {
        "type": parse_period,
        "help": "such as 2018-01 or 2018-01-09..2018-01-15",
    }
    period_args = {"period": period_spec}
    currency_args = {"--home-currency": {"default": HOME_CURRENCY}}
    stream_args = {
        "inbox": {},
        "--every": {
            "help": "such as '1 minute'; without it, stop once the folder is drained"
        },
    }
    overlap_args = {
        "--overlaps": {
            "type": Overlaps,
            "default": Overlaps.REPEAT,
            "metavar": "{repeat,latest}",
        }
    }
    input_args = {
        f"--{name}": {"metavar": "PATH"}
        for name in ("delivery", "account-feed", "rate-feed", "posting-feed")
    }
    snapshot_args = {
        "--from-snapshot": {"action": argparse.BooleanOptionalAction, "default": True}
    }
    delivery_args = {"delivery": {"help": "a folder of text files"}}
    quarantine_args = {
        "--quarantine": {
            "action": "store_true",
            "help": "set faulty rows aside instead of refusing all",
        }
    }
    output_args = {"--out": {"help": "a new folder for the result, as Parquet"}}

    add_command(
        "init",
        _init_warehouse,
        warehouse_args | {"--detail": {"metavar": "FOLDER"}} | quarantine_args,
    )
    add_command("load", loading.load_delivery, warehouse_args | delivery_args)
    add_command(
        "receive",
        register.receive_delivery,
        warehouse_args | delivery_args | {"--number": {"type": int}},
    )
    add_command("register", register.read_register, warehouse_args | output_args)
    add_command("seed", marts.seed_balances, warehouse_args | day_args | overlap_args)
    add_command(
        "fill-turnover", marts.fill_turnover, warehouse_args | day_args | overlap_args
    )
    add_command(
        "fill-balances", marts.fill_balances, warehouse_args | day_args | overlap_args
    )
    add_command("close-day", marts.close_day, warehouse_args | day_args | overlap_args)
    add_command("backfill", marts.backfill, warehouse_args | period_args)
    add_command("rebuild", marts.rebuild, warehouse_args | period_args)
    add_command("carry-over", carry_over, warehouse_args | period_args)
    add_command(
        "publish-nights",
        _publish_nightly_balances,
        warehouse_args | {"feed": {}} | period_args | {"nights": period_spec},
    )
    add_command(
        "published",
        nightly.published_balances,
        warehouse_args | period_args | {"night": day_args["day"]} | output_args,
    )
    add_command("resume", recovery.resume_backfill, warehouse_args | period_args)
    add_command(
        "restate",
        _restate,
        warehouse_args | {"kind": {"choices": _RESTATEMENTS}, "feed": {}} | period_args,
    )
    add_command(
        "f101", publishing.fill_f101, warehouse_args | period_args | currency_args
    )
    add_command(
        "check-f101", publishing.check_f101, warehouse_args | period_args | output_args
    )
    add_command(
        "export-f101",
        publishing.export_f101,
        warehouse_args | period_args | {"--parent": {"metavar": "FOLDER"}},
    )
    add_command(
        "import-f101",
        publishing.import_f101,
        warehouse_args | period_args | {"folder": {}},
    )
    add_command(
        "close-month",
        _close_month,
        warehouse_args
        | {"month": period_spec}
        | input_args
        | snapshot_args
        | currency_args,
    )
    add_command("repair-accounts", upkeep.repair_accounts, warehouse_args)
    add_command("balance-intervals", upkeep.store_balance_intervals, warehouse_args)
    add_command(
        "stream",
        _run_stream,
        warehouse_args | {"kind": {"choices": _STREAMS}} | stream_args,
    )
    add_command(
        "stream-marts", _stream_marts, warehouse_args | stream_args | period_args
    )
    query_args = {
        "name": {
            "choices": discover_queries(),
            "metavar": "name",
            "help": "one of: %(choices)s",
        }
    }
    add_command("query", _run_query, query_args | {"folder": {}} | output_args)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the number, path or rows it returns."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("out", None)
    if "root" in options:
        spark = get_or_create_session()
        prefix = options.pop("catalog")
        catalog = None if prefix is None else Catalog(spark, prefix)
        options["warehouse"] = Warehouse(spark, options.pop("root"), catalog=catalog)
    result = job(**options)
    if isinstance(result, int | str):
        print(result)
    elif output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
