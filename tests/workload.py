"""Collect scan and shuffle metrics from the event log, across all Spark jobs in each workload.

Event logging can only be enabled at application startup, so the workloads run in a separate process.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from daybook.defaults import MONTH
from daybook.plans.parallel import side_by_side
from daybook.plans.restatement import restate_postings
from daybook.plans.sandbox import create_closed_warehouse
from daybook.registry import discover_queries
from daybook.sources.folders import read_table
from daybook.sources.tables import POSTING_FEED, POSTINGS
from tests.sessions import large_data_session, small_data_session
from tests.support import frame, jan

QUERIES = (
    "trace_unknown_funds",
    "account_statement_lines",
    "monetary_unit_sample",
    "posting_legs",
    "daily_control_totals",
    "unbalanced_postings",
)
SINGLE_MESSAGE_WORKLOAD = "one message"
MAX_SHUFFLED_ROWS_METRIC = "most rows shuffled by a stage that scans a mart"
_WORKLOAD_PROPERTY = "daybook.test.workload"


def read_workload_metrics(log_dir: Path) -> dict[str, Counter]:
    """Return rows scanned per table and ``MAX_SHUFFLED_ROWS_METRIC`` for each workload in the event log."""
    stage_workloads = {}
    scan_tables = {}
    metrics = defaultdict(Counter)
    shuffled_rows = Counter()
    for event in map(
        json.loads, next(log_dir.glob("local-*")).read_text().splitlines()
    ):
        if "sparkPlanInfo" in event:
            scan_tables.update(_iter_scan_metrics(event["sparkPlanInfo"]))
        elif event["Event"] == "SparkListenerStageSubmitted":
            stage_workloads[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                _WORKLOAD_PROPERTY
            )
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            stage_id = event["Stage ID"]
            counts = metrics[stage_workloads[event["Stage ID"]]]
            shuffled_rows[stage_id] += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            for accumulator in event["Task Info"]["Accumulables"]:
                if table := scan_tables.get(accumulator["ID"]):
                    counts[table] += int(accumulator["Update"])
                    if table.startswith("dm_"):
                        counts[MAX_SHUFFLED_ROWS_METRIC] = max(
                            counts[MAX_SHUFFLED_ROWS_METRIC], shuffled_rows[stage_id]
                        )
    return metrics


def _iter_scan_metrics(node: dict) -> Iterator[tuple[int, str]]:
    """Yield the output row accumulator ID and table name for each scan in the plan."""
    if table_match := re.search(
        r"/((?:ft|dm|md)_\w+)", node["metadata"].get("Location", "")
    ):
        row_metrics = (
            metric
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
        yield from ((metric["accumulatorId"], table_match[1]) for metric in row_metrics)
    for child in node["children"]:
        yield from _iter_scan_metrics(child)


def _run_query(spark: SparkSession, name: str, tables: str) -> None:
    spark.sparkContext.setLocalProperty(_WORKLOAD_PROPERTY, name)
    discover_queries()[name](spark, tables).write.format("noop").mode(
        "overwrite"
    ).save()


def _restate_single_message(spark: SparkSession, tables: str) -> None:
    warehouse = create_closed_warehouse(spark, tables, MONTH)
    restate_postings(warehouse, read_table(spark, tables, POSTING_FEED), MONTH)
    busiest_account = (
        warehouse.read(POSTINGS).selectExpr("mode(debet_account_rk)").first()[0]
    )
    message_df = frame(
        spark,
        POSTING_FEED,
        [(2**62, datetime(2018, 2, 10), jan(20), -1, busiest_account, 5, 5)],
    )
    spark.sparkContext.setLocalProperty(_WORKLOAD_PROPERTY, SINGLE_MESSAGE_WORKLOAD)
    assert restate_postings(warehouse, message_df, MONTH).count() == 12


def _run(tables: str, log_dir: str) -> None:
    event_log_options = {
        "enabled": "true",
        "dir": log_dir,
        "compress": "false",
        "rolling.enabled": "false",
    }
    settings = {
        f"spark.eventLog.{name}": value for name, value in event_log_options.items()
    }
    settings |= {
        "spark.sql.maxMetadataStringLength": "500",
        "spark.sql.ui.explainMode": "simple",
    }
    spark = small_data_session(settings)
    queries = (
        partial(_run_query, large_data_session(spark), name, tables) for name in QUERIES
    )
    side_by_side(spark, partial(_restate_single_message, spark, tables), *queries)
    spark.stop()


if __name__ == "__main__":
    _run(*sys.argv[1:])
