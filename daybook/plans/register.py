"""Ingestion of numbered deliveries, with a register that tracks each file's load status.

Intended for sources that deliver complete files and reuse file names: different content under
a known name is treated as a new file, and identical content under the same name as a duplicate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.extracts import fingerprint_files
from daybook.operators.merge import latest_per_key, union_by_name
from daybook.operators.skew import SkewedFacts, running_totals
from daybook.plans.loading import LoadResult, get_delivery_lines, load_delivery
from daybook.plans.run_log import Run, logged
from daybook.sources.schema import Table
from daybook.sources.scratch import StagedResult, stage, stage_as_table
from daybook.sources.tables import (
    DELIVERED_KEYS,
    DELIVERY_REGISTER,
    FEED_BY_TABLE,
    POSTINGS,
)
from daybook.sources.warehouse import Warehouse

LOADED, SKIPPED = "loaded", "skipped"

_FILE_KEY = ["file_name", "target_table"]
_ROW_KEY = ["target_table", "row_key"]
_KEYED_FEED_TABLES = [table for table in FEED_BY_TABLE if table.key]


def receive_delivery(
    warehouse: Warehouse, delivery: DataFrame | str, number: int | None = None
) -> int:
    """Load a delivery's previously unseen files and record all of its files in the register.

    ``delivery`` is a directory or a DataFrame of extract lines. Returns ``number``, which defaults to the
    next delivery number. Duplicate files are skipped without parsing. The register is written last, so
    retrying after a failure loads the missing data and registers the delivery as a clean run would.
    """
    last_number = max(map(int, warehouse.partitions(DELIVERY_REGISTER)), default=0)
    number = last_number + 1 if number is None else number
    run = Run("receive_delivery", DELIVERY_REGISTER, f"delivery={number}")
    with logged(warehouse, run):
        if number <= last_number:
            raise ValueError(f"delivery {number} cannot follow delivery {last_number}")
        lines = _with_line_numbers(get_delivery_lines(warehouse, delivery))
        files = _classify_files(lines, warehouse.read(DELIVERY_REGISTER, lineage=True))
        entries = files.frame.withColumn("accepted_lines", F.lit(0))
        if files.metrics["new"]:
            new_files = files.frame.filter(F.col("status") == LOADED).select(_FILE_KEY)
            new_lines = SkewedFacts(lines, _FILE_KEY).join(
                new_files, files.rows, "left_semi"
            )
            load_results = load_delivery(warehouse, new_lines, reused_paths=True)
            _store_keys(warehouse, load_results, number)
            counts = (
                union_by_name(
                    load.accepted.select(_FILE_KEY) for load in load_results.values()
                )
                .groupBy(_FILE_KEY)
                .count()
            )
            entries = files.frame.join(counts, _FILE_KEY, "left").selectExpr(
                "*", "coalesce(count, 0) AS accepted_lines"
            )
        run.finish(
            warehouse.replace(
                DELIVERY_REGISTER,
                entries.withColumn("delivery", F.lit(number)),
                [number],
            )
        )
    return number


def read_register(warehouse: Warehouse) -> DataFrame:
    """Return every delivered file with ``standing_lines``, its count of accepted lines not yet superseded.

    A later line or feed change with the same key supersedes a line, even if identical. Postings are never superseded.
    """
    corrections = union_by_name(
        warehouse.read(table, lineage=True)
        .filter("change_id IS NOT NULL")
        .select(
            F.lit(table.name).alias("target_table"),
            _row_key(table),
            F.col("change_id").alias("last_change"),
        )
        for table in _KEYED_FEED_TABLES
    )
    keys = warehouse.read(DELIVERED_KEYS, warehouse.partitions(DELIVERY_REGISTER))
    active_counts = (
        latest_per_key(keys, _ROW_KEY, ["delivery"])
        .join(corrections, _ROW_KEY, "left")
        .filter("change_id <=> last_change")
        .groupBy(*DELIVERY_REGISTER.key)
        .count()
    )
    active_count_expr = f"IF(target_table = '{POSTINGS.name}', accepted_lines, coalesce(count, 0)) AS standing_lines"
    entries = warehouse.read(DELIVERY_REGISTER).join(
        active_counts, list(DELIVERY_REGISTER.key), "left"
    )
    return entries.selectExpr(*DELIVERY_REGISTER.columns, active_count_expr)


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` if missing. It identifies lines, since line IDs change when a file is resent."""
    if "line_no" in lines.columns:
        return lines
    return stage_as_table(
        running_totals(lines, _FILE_KEY, ["line_id"], {"line_no": F.lit(1)})
    ).frame


def _classify_files(lines: DataFrame, register: DataFrame) -> StagedResult:
    """Mark each file as loaded or skipped. For a new file duplicated across directories, only the last path is loaded."""
    files = stage(fingerprint_files(lines)).frame
    unique_files = files.groupBy("file_print").agg(F.max("file_name").alias("chosen"))
    new_files = stage(
        unique_files.join(
            register.select("file_print").distinct(), "file_print", "left_anti"
        )
    )
    status = F.expr(f"IF(file_name = chosen, '{LOADED}', '{SKIPPED}')")
    classified = (
        SkewedFacts(files, ["file_print"])
        .join(new_files.frame, new_files.rows)
        .withColumn("status", status)
    )
    return stage(classified, new=F.count("chosen"))


def _store_keys(
    warehouse: Warehouse, load_results: Mapping[Table, LoadResult], number: int
) -> None:
    """Record which file supplied the latest line for each delivered key."""

    def get_key_sources(table: Table) -> DataFrame:
        lines = latest_per_key(
            load_results[table].accepted.select(*table.columns, "line_id", *_FILE_KEY),
            table.key,
            ["line_id"],
        )
        if table not in _KEYED_FEED_TABLES:
            return lines.select(*_FILE_KEY, _row_key(table))
        # A line identical to the stored row does not overwrite it, so the row keeps any earlier change_id.
        row_struct = F.struct(*table.columns).alias("row")
        stored = warehouse.read(table, lineage=True).select(row_struct, "change_id")
        return (
            lines.select(*_FILE_KEY, _row_key(table), row_struct)
            .join(stored, "row")
            .drop("row")
        )

    keys = union_by_name(get_key_sources(table) for table in load_results if table.key)
    warehouse.replace(
        DELIVERED_KEYS, keys.withColumn("delivery", F.lit(number)), [number]
    )


def _row_key(table: Table) -> Column:
    return F.concat_ws(";", *table.key).alias("row_key")
