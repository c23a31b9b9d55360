"""Load a delivery of text extracts into the detail layer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.extracts import (
    ACCEPTED,
    HEADER,
    REJECTED,
    fingerprint_files,
    validate_lines,
    rejected_lines,
    reject_unknown_table_lines,
)
from daybook.operators.merge import latest_per_key, union_by_name
from daybook.operators.skew import SkewedFacts
from daybook.plans.merging import MergeResult, merge_changes
from daybook.plans.parallel import side_by_side
from daybook.plans.run_log import Run, logged
from daybook.sources.deliveries import read_delivery
from daybook.sources.schema import Table
from daybook.sources.scratch import StagedResult, stage
from daybook.sources.tables import DETAIL_TABLES, LOADED_FILES, REJECTED_LINES
from daybook.sources.upserts import append_new, stage_for_table
from daybook.sources.warehouse import Warehouse, collect_partition_names

LOAD_PROCESS = "load_detail"


class ChangedFileError(ValueError):
    """Raised when the content of a previously loaded file has changed."""

    def __init__(self, name: str) -> None:
        super().__init__(
            f"{name} has changed since it was loaded; deliver its new lines under another name or folder"
        )


@dataclass(frozen=True)
class LoadResult:
    """The result of loading a delivery into one table. Postings have no key, so they have no merge result.

    ``accepted`` holds the valid lines with their typed columns, including those from previously loaded files.
    """

    accepted: DataFrame
    header_lines: int
    rejected_lines: int
    accepted_lines: int
    rows_inserted: int
    merged: MergeResult | None = None

    @property
    def rows_replaced(self) -> int:
        """The number of delivered keys that already existed in the table."""
        return self.merged.replaced if self.merged else 0


def load_delivery(
    warehouse: Warehouse,
    delivery: DataFrame | str,
    tables: Sequence[Table] = DETAIL_TABLES,
    reused_paths: bool = False,
) -> dict[Table, LoadResult]:
    """Load ``tables`` from a DataFrame of extract lines or a directory of files.

    Postings are appended, including duplicates; the other tables are upserted using the last line
    per key. Invalid lines and lines for unknown tables are quarantined. Each line is
    parsed once.

    A file is identified by its name and content and is loaded once, regardless of directory. Replaying a
    delivery is therefore a no-op and does not revert later corrections. If a path is redelivered with different
    content, its new postings cannot be identified, so the whole delivery fails with ``ChangedFileError``.
    Set ``reused_paths`` to treat it as a different file and load it in full.
    """

    def load_table(run: Run, validated: StagedResult) -> LoadResult:
        result = _store_accepted(warehouse, run.target, validated, new_files)
        run.finish(result.rows_inserted + result.rows_replaced)
        return result

    runs = [Run(LOAD_PROCESS, table, f"target={table.name}") for table in tables]
    with logged(warehouse, *runs):
        lines = get_delivery_lines(warehouse, delivery)
        new_files, *validated = _validate_delivery(
            warehouse, lines, tables, reused_paths
        )
        _store_rejected(warehouse, lines, validated, new_files)
        try:
            results = side_by_side(
                warehouse.spark,
                *(
                    partial(load_table, *pair)
                    for pair in zip(runs, validated, strict=True)
                ),
            )
        finally:
            completed_tables = [run.target.name for run in runs if run.finished_at]
            warehouse.append(
                LOADED_FILES,
                new_files.frame.filter(F.col("target_table").isin(completed_tables)),
                new_files.rows,
            )
    return dict(zip(tables, results, strict=True))


def check_delivery(warehouse: Warehouse, delivery: DataFrame | str) -> int:
    """Quarantine a delivery's invalid lines without loading the valid ones; return the number newly quarantined."""
    run = Run("check_delivery", REJECTED_LINES, "target=all")
    with logged(warehouse, run):
        lines = get_delivery_lines(warehouse, delivery)
        new_files, *validated = _validate_delivery(
            warehouse, lines, DETAIL_TABLES, reused_paths=False
        )
        return run.finish(_store_rejected(warehouse, lines, validated, new_files))


def summarize_loads(
    warehouse: Warehouse, results: dict[Table, LoadResult]
) -> DataFrame:
    """Return one row per loaded table with its load metrics and current row count."""

    def summarize_table(table: Table, result: LoadResult) -> DataFrame:
        counts = {
            "lines_read": result.header_lines
            + result.rejected_lines
            + result.accepted_lines,
            "header_lines": result.header_lines,
            "rejected_lines": result.rejected_lines,
            "accepted_lines": result.accepted_lines,
            "rows_inserted": result.rows_inserted,
            "rows_replaced": result.rows_replaced,
        }
        return warehouse.read(table).selectExpr(
            f"'{table.name}' AS target_table",
            *(f"bigint({count}) AS {name}" for name, count in counts.items()),
            "count(1) AS rows_after",
        )

    return union_by_name(
        summarize_table(table, result) for table, result in results.items()
    )


def get_delivery_lines(warehouse: Warehouse, delivery: DataFrame | str) -> DataFrame:
    """Read a delivery's lines from a directory, or return the delivery as is if it is already a DataFrame."""
    return (
        read_delivery(warehouse.spark, delivery)
        if isinstance(delivery, str)
        else delivery
    )


def _validate_delivery(
    warehouse: Warehouse, lines: DataFrame, tables: Sequence[Table], reused_paths: bool
) -> list[StagedResult]:
    """Return the delivery's new files, followed by the validated lines for each table."""
    validation_tasks = (
        partial(_stage_validated_lines, lines, table) for table in tables
    )
    return side_by_side(
        warehouse.spark,
        partial(_stage_new_files, warehouse, lines, reused_paths),
        *validation_tasks,
    )


def _stage_new_files(
    warehouse: Warehouse, lines: DataFrame, reused_paths: bool
) -> StagedResult:
    """Stage the files that have not been loaded yet, deduplicated by fingerprint."""
    loaded_files = warehouse.read(LOADED_FILES)
    new_files = latest_per_key(
        fingerprint_files(lines), ["file_print"], ["file_name"]
    ).join(loaded_files, "file_print", "left_anti")
    if reused_paths:
        return stage(new_files)
    loaded_ranges = loaded_files.selectExpr(
        "file_name AS path",
        "target_table AS target",
        "first_line AS first",
        "last_line AS last",
    )
    overlap_condition = F.expr(
        "file_name = path AND target_table = target AND first_line <= last AND first <= last_line"
    )
    staged = stage(
        new_files.join(loaded_ranges, overlap_condition, "left"), changed=F.min("path")
    )
    if staged.metrics["changed"] is not None:
        raise ChangedFileError(staged.metrics["changed"])
    return staged


def _filter_lines_by_files(lines: DataFrame, files: StagedResult) -> DataFrame:
    """Return the lines that belong to ``files``, each with its ``file_print``."""
    join_keys = ["file_name", "target_table"]
    return SkewedFacts(lines, join_keys).join(
        files.frame.select(*join_keys, "file_print"), files.rows, "inner"
    )


def _stage_validated_lines(lines: DataFrame, table: Table) -> StagedResult:
    status = F.col("verdict")
    counts = {name: F.count_if(status == name) for name in (HEADER, REJECTED, ACCEPTED)}
    return stage(
        validate_lines(lines, table),
        partitions=collect_partition_names(table, where=status == ACCEPTED),
        **counts,
    )


def _store_rejected(
    warehouse: Warehouse,
    lines: DataFrame,
    validated: list[StagedResult],
    new_files: StagedResult,
) -> int:
    rejected = union_by_name(
        [
            reject_unknown_table_lines(lines, DETAIL_TABLES),
            *(rejected_lines(staged.frame) for staged in validated),
        ]
    )
    return append_new(
        warehouse,
        REJECTED_LINES,
        stage_for_table(REJECTED_LINES, _filter_lines_by_files(rejected, new_files)),
    )


def _store_accepted(
    warehouse: Warehouse, table: Table, validated: StagedResult, new_files: StagedResult
) -> LoadResult:
    accepted = validated.frame.filter(F.col("verdict") == ACCEPTED)
    new_lines = validated.narrowed(_filter_lines_by_files(accepted, new_files))
    counts = (
        validated.metrics[HEADER],
        validated.metrics[REJECTED],
        validated.metrics[ACCEPTED],
    )
    if not table.key:
        return LoadResult(
            accepted,
            *counts,
            append_new(warehouse, table, new_lines, key=table.lineage_columns),
        )
    merge_result = merge_changes(warehouse, table, new_lines, order=["line_id"])
    return LoadResult(accepted, *counts, merge_result.inserted, merge_result)
