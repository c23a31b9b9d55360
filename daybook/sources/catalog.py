"""Publishes warehouse tables in Spark's catalog, so that SQL can read ``dm.dm_account_balance_f``."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession

from daybook.sources.folders import make_folder
from daybook.sources.schema import Field, Table


@dataclass(frozen=True)
class Catalog:
    """Spark catalog wrapper with one schema per layer. ``prefix`` lets several warehouses share a metastore.

    Tables are external: the warehouse owns the files, and only its jobs write them.
    """

    spark: SparkSession
    prefix: str = ""

    def name_of(self, table: Table) -> str:
        """Return the table's schema-qualified SQL name."""
        return f"{self._schema_of(table)}.`{table.name}`"

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name_of(table))

    def declare(self, table: Table, location: str, like: Table | None = None) -> None:
        """Create the schema and table if missing, using the table's own definition or that of ``like``."""
        definition = f"LIKE {self.name_of(like)}" if like else _table_ddl(table)
        make_folder(self.spark, location)
        schema_location = location.rpartition("/")[0]
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._schema_of(table)} LOCATION {_quote_literal(schema_location)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name_of(table)} {definition} LOCATION {_quote_literal(location)}"
        )

    def announce(self, table: Table, partitions: Collection[str]) -> None:
        """Register newly written partitions and refresh the table, if it exists in the catalog."""
        if not self.has(table):
            return
        if partitions and not table.partitioning.derived:
            specs = (
                f"PARTITION ({table.partitioning.name} = {_quote_literal(value)})"
                for value in partitions
            )
            self.spark.sql(
                f"ALTER TABLE {self.name_of(table)} ADD IF NOT EXISTS {' '.join(specs)}"
            )
        self.spark.catalog.refreshTable(self.name_of(table))

    def _schema_of(self, table: Table) -> str:
        return f"`{self.prefix}{table.layer}`"


def _table_ddl(table: Table) -> str:
    columns = ", ".join(_column_ddl(field) for field in table.fields)
    if table.partitioning.derived:
        return f"({columns}) USING parquet OPTIONS (recursiveFileLookup 'true')"
    return f"({columns}) USING parquet PARTITIONED BY ({table.partitioning.name})"


def _column_ddl(field: Field) -> str:
    sql_type = (
        f"varchar({field.max_length})"
        if field.max_length
        else field.type.simpleString()
    )
    return f"{field.name} {sql_type}{' NOT NULL' if field.required else ''}"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
