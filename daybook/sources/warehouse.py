"""Warehouse storage: partitioned Parquet tables under ``<root>/<layer>/<table>``."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daybook.period import Period
from daybook.sources import folders
from daybook.sources.catalog import Catalog
from daybook.sources.literals import create_literal_df
from daybook.sources.schema import SINGLE_PARTITION, Table

_SMALL_WRITE_ROWS = 1000

# Concurrent appends to one path would share Hadoop's temporary directory, so writes are serialized per table.
_WRITE_LOCKS: dict[str, threading.Lock] = defaultdict(threading.Lock)


@dataclass(frozen=True)
class WriteResult:
    """The row count and partitions produced by a write."""

    rows: int
    partitions: frozenset[str]


def collect_partition_names(table: Table, where: Column | None = None) -> Column:
    """Return an aggregate expression that collects the rows' distinct partition values as strings."""
    partition_value = F.expr(table.partitioning.derived or table.partitioning.name)
    return F.collect_set(
        partition_value if where is None else F.when(where, partition_value)
    ).cast("array<string>")


class Warehouse:
    """Reads and writes declared tables.

    Overwrites use Spark's dynamic partition overwrite, which replaces partitions only after every
    task has succeeded, so a failed computation or lost executor leaves existing data intact. Parquet
    has no locking, so only one application may write to a warehouse at a time.

    ``external`` tables are managed by another system; they are read in place and never written.
    If a ``catalog`` is given, writes are registered with it so that they are visible to SQL queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        external: Mapping[Table, DataFrame] | None = None,
        catalog: Catalog | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.external = dict(external or {})
        self.catalog = catalog

    def reading(self, table: Table, rows: DataFrame) -> Warehouse:
        """Return a copy of this warehouse that treats ``table`` as an external table backed by ``rows``."""
        return Warehouse(
            self.spark, self.root, {**self.external, table: rows}, self.catalog
        )

    def location(self, table: Table) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{table.layer}/{table.name}"

    def partitions(self, table: Table) -> set[str]:
        """Return the table's existing partition values."""
        prefix = f"{table.partitioning.name}="
        names = folders.list_folder(self.spark, self.location(table))
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def read(
        self,
        table: Table,
        partitions: Iterable[object] | None = None,
        lineage: bool = False,
    ) -> DataFrame:
        """Read the table, limiting both file listing and the scan to ``partitions`` if given.

        A table that was never written reads as empty. The result references the current files, so
        stage any data that is still needed before overwriting these partitions.
        """
        if table in self.external:
            if partitions is not None or lineage:
                raise ValueError(
                    f"{table} is external and has neither partitions nor lineage here"
                )
            return self.external[table]
        schema = table.schema(lineage)
        columns = schema.fieldNames()
        selected_partitions = self.partitions(table)
        if partitions is not None:
            selected_partitions &= {str(name) for name in partitions}
        if not selected_partitions:
            return self._no_rows(table).select(columns)
        if table.partitioning.derived:
            schema.add(table.partitioning.name, table.partitioning.type)
        paths = [
            self._partition_folder(table, name) for name in sorted(selected_partitions)
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.location(table))
        return reader.parquet(*paths).selectExpr(*columns)

    def read_days(
        self, table: Table, period: Period, lineage: bool = False
    ) -> DataFrame:
        """Read the rows for a period from a table partitioned by day."""
        if table in self.external:
            return self.read(table, lineage=lineage).filter(
                period.covers(table.partitioning.name)
            )
        return self.read(table, partitions=period, lineage=lineage)

    def rows_per_day(self, table: Table, days: Iterable[date]) -> dict[date, int]:
        """Return the row count for each non-empty day in ``days``, without reading any column data."""
        return dict(
            self.read(table, days).groupBy(table.partitioning.name).count().collect()
        )

    def append(
        self,
        table: Table,
        rows: DataFrame,
        max_rows: int | None = None,
        arranged: bool = False,
    ) -> int:
        """Append rows and return the number written.

        Passing ``max_rows`` lets small writes skip the shuffle. See ``replace`` for ``arranged``.
        """
        is_small_write = max_rows is not None and max_rows <= _SMALL_WRITE_ROWS
        output_df = _conform_to_schema(rows, table)
        if not arranged:
            output_df = (
                output_df.coalesce(1)
                if is_small_write
                else rebalance_for_write(output_df, table)
            )
        return self._write(table, output_df, "append").rows

    def append_values(self, table: Table, rows: Sequence[Mapping[str, object]]) -> int:
        """Append rows from driver-side Python values."""
        return self.append(
            table, create_literal_df(self.spark, rows, table.schema()), len(rows)
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Iterable[object] | None = None,
        arranged: bool = False,
    ) -> int:
        """Overwrite the given partitions, or the whole table, with ``rows`` and return the row count.

        A ``Period`` selects its daily partitions. Target partitions that receive no rows are truncated.
        A row outside the target partitions fails the write, since it would overwrite another partition.
        Set ``arranged`` to skip the shuffle when each task already holds only a few table partitions.
        """
        stale_partitions = self.partitions(table)
        output_df = _conform_to_schema(rows, table)
        target_partitions = set()
        if partitions is not None:
            target_partitions = {str(name) for name in partitions}
            stale_partitions &= target_partitions
            output_df = _assert_in_partitions(output_df, table, target_partitions)
        if not arranged:
            output_df = rebalance_for_write(
                output_df, table, one_partition=len(target_partitions) == 1
            )
        result = self._write(table, output_df, "overwrite")
        self.clear(table, stale_partitions - result.partitions)
        return result.rows

    def replace_values(self, table: Table, rows: Sequence[Mapping[str, object]]) -> int:
        """Overwrite a small table with driver-side Python values."""
        return self.replace(
            table,
            create_literal_df(self.spark, rows, table.schema()).coalesce(1),
            arranged=True,
        )

    def clear(self, table: Table, partitions: Iterable[object]) -> None:
        """Truncate the given partitions."""
        target_partitions = sorted(
            self.partitions(table) & {str(name) for name in partitions}
        )
        for name in target_partitions:
            empty_df = self._no_rows(table).drop(table.partitioning.name)
            empty_df.write.mode("overwrite").parquet(
                self._partition_folder(table, name)
            )
        if target_partitions and self.catalog:
            self.catalog.announce(table, target_partitions)

    def _write(self, table: Table, df: DataFrame, mode: str) -> WriteResult:
        if table in self.external:
            raise ValueError(f"{table} is external and cannot be written")
        observation = Observation()
        writer = (
            df.observe(
                observation,
                F.expr("count(1) AS rows"),
                collect_partition_names(table).alias("partitions"),
            )
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(table.partitioning.name)
        )
        with _WRITE_LOCKS[self.location(table)]:
            writer.parquet(self.location(table))
        metrics = observation.get
        result = WriteResult(metrics["rows"], frozenset(metrics["partitions"]))
        if self.catalog:
            self.catalog.announce(table, result.partitions)
        return result

    def _partition_folder(self, table: Table, name: str) -> str:
        return f"{self.location(table)}/{table.partitioning.name}={name}"

    def _no_rows(self, table: Table) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {f.type.simpleString()}) AS {f.name}"
            for f in table.fields + table.lineage
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def _conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Cast and reorder columns to match the table schema, filling missing lineage columns with null."""
    missing_cols = set(table.lineage_columns) - set(rows.columns)
    select_exprs = [
        f"CAST({'NULL' if field.name in missing_cols else field.name} AS {field.type.simpleString()}) AS {field.name}"
        for field in table.fields + table.lineage
    ]
    if table.partitioning.derived:
        select_exprs.append(
            f"{table.partitioning.derived} AS {table.partitioning.name}"
        )
    return rows.selectExpr(*select_exprs)


def rebalance_for_write(
    rows: DataFrame, table: Table, one_partition: bool = False
) -> DataFrame:
    """Rebalance rows into evenly sized tasks, so small partitions get one file and large ones are split."""
    if one_partition or table.partitioning == SINGLE_PARTITION:
        return rows.hint("rebalance")
    name = table.partitioning.name
    derived = table.partitioning.derived
    return (
        rows if name in rows.columns else rows.withColumn(name, F.expr(derived))
    ).hint("rebalance", name)


def _assert_in_partitions(
    df: DataFrame, table: Table, partitions: set[str]
) -> DataFrame:
    """Add a runtime check that fails on the first row outside the given partitions."""
    column = table.partitioning.name
    allowed = ", ".join(
        f"CAST('{name}' AS {table.partitioning.type.simpleString()})"
        for name in sorted(partitions)
    )
    error_expr = f"raise_error(concat('{table}: ', {column}, ' is not among the partitions being replaced'))"
    return df.withColumn(
        column, F.expr(f"IF({column} IN ({allowed or 'NULL'}), {column}, {error_expr})")
    )
