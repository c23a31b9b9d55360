"""Warehouse setup. Both table creation and the initial load are idempotent."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.constraints import count_violations
from daybook.operators.merge import union_by_name
from daybook.plans.parallel import side_by_side
from daybook.sources.catalog import Catalog
from daybook.sources.schema import Table
from daybook.sources.tables import F101, F101_COPY, PUBLISHED_TABLES
from daybook.sources.warehouse import Warehouse


class ConstraintViolationError(ValueError):
    """Raised when rows violate a not-null, maximum length or unique key constraint."""


def create_tables(warehouse: Warehouse) -> None:
    """Create the ``ds``, ``dm`` and ``logs`` schemas and their tables in the warehouse's catalog.

    Only missing objects are created. Existing data is registered so it can be queried with SQL.
    """
    catalog = _get_catalog(warehouse)
    for table in PUBLISHED_TABLES:
        catalog.declare(
            table, warehouse.location(table), like=F101 if table is F101_COPY else None
        )
        catalog.announce(table, warehouse.partitions(table))


def fill_empty_tables(warehouse: Warehouse, given: Mapping[Table, DataFrame]) -> None:
    """Load the ``given`` data into tables that have never been written, leaving other tables unchanged.

    If any row to be loaded violates a constraint, nothing is written and ``ConstraintViolationError``
    is raised with the list of violations.
    """
    empty_tables = [table for table in given if not warehouse.partitions(table)]
    if not empty_tables:
        return
    violations = (
        union_by_name(count_violations(given[table], table) for table in empty_tables)
        .filter("violating_rows > 0")
        .collect()
    )
    if violations:
        messages = (
            f"{name}.{column}: {rule} in {row_count} rows"
            for name, rule, column, row_count, _ in sorted(violations)
        )
        raise ConstraintViolationError("; ".join(messages))
    side_by_side(
        warehouse.spark,
        *(partial(warehouse.replace, table, given[table]) for table in empty_tables),
    )


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the column and row counts of each published table, queried through the catalog."""
    catalog = _get_catalog(warehouse)

    def describe(table: Table) -> DataFrame:
        df = warehouse.spark.table(catalog.name_of(table))
        return df.select(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    return union_by_name(describe(table) for table in PUBLISHED_TABLES)


def _get_catalog(warehouse: Warehouse) -> Catalog:
    if warehouse.catalog is None:
        raise ValueError(
            "open the warehouse with a catalog to declare or list its tables"
        )
    return warehouse.catalog
