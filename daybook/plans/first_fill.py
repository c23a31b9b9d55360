"""Initial load of an empty warehouse, enforcing constraints per row as individual inserts would.

Unlike the all-or-nothing ``setup.fill_empty_tables``, this loads the valid rows and quarantines the
rest. It logs no run events, because the run log is one of the tables being loaded.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.constraints import validate_inserts
from daybook.operators.merge import union_by_name
from daybook.plans.parallel import side_by_side
from daybook.sources.schema import Table
from daybook.sources.tables import FEED_BY_TABLE, rejected_rows_table_for
from daybook.sources.warehouse import Warehouse


def insert_first_rows(
    warehouse: Warehouse,
    given: Mapping[Table, DataFrame],
    feeds: Mapping[Table, DataFrame] | None = None,
) -> None:
    """Insert each table's ``given`` rows, then its feed records, deduplicated by ID and in ascending ID order.

    A row is rejected if it lacks a required value, exceeds a text length limit, or duplicates the key of an
    inserted row. The full row is written to ``quarantine.<table>`` with the rejection reason. Tables that
    have already been written are skipped, so the job is safe to rerun, including after a failure.
    """
    empty_tables = [table for table in given if not warehouse.partitions(table)]
    insert_tasks = (
        partial(
            _insert_valid_rows, warehouse, table, given[table], (feeds or {}).get(table)
        )
        for table in empty_tables
    )
    side_by_side(warehouse.spark, *insert_tasks)


def summarize_initial_load(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Count each table's ``stored`` rows, and its rejected rows by reason, column and feed record."""

    def read_outcomes(table: Table) -> DataFrame:
        rejected = warehouse.read(rejected_rows_table_for(table)).selectExpr(
            "reason AS outcome", "column_name", "record_id"
        )
        stored = warehouse.read(table).selectExpr("'stored' AS outcome")
        return union_by_name([rejected, stored]).withColumn(
            "table_name", F.lit(table.name)
        )

    outcomes = union_by_name(map(read_outcomes, tables))
    return outcomes.groupBy("table_name", "outcome", "column_name", "record_id").agg(
        F.count("*").alias("row_count")
    )


def _insert_valid_rows(
    warehouse: Warehouse, table: Table, given: DataFrame, feed: DataFrame | None
) -> None:
    incoming = given.selectExpr("bigint(NULL) AS record_id", *table.columns)
    if feed is not None:
        (id_col,) = FEED_BY_TABLE[table].key
        incoming = incoming.union(
            feed.select(id_col, *table.columns).dropDuplicates([id_col])
        )
    validated = validate_inserts(incoming, table, order="record_id")
    # Write the target table last, because a rerun skips tables that have already been written.
    warehouse.replace(
        rejected_rows_table_for(table), validated.filter("reason IS NOT NULL")
    )
    warehouse.replace(table, validated.filter("reason IS NULL"))
