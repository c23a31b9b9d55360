"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from daybook.sources import tables
from daybook.sources.literals import create_literal_df
from daybook.sources.schema import Table
from daybook.sources.warehouse import Warehouse

INPUT_TABLES = (
    *tables.DETAIL_TABLES,
    tables.RUN_LOG,
    tables.POSTING_FEED,
    tables.ACCOUNT_FEED,
    tables.RATE_FEED,
    tables.EXTRACT_LINES,
)


def jan(day: int) -> date:
    """Return the given day of January 2018. Out-of-range days roll over, so day 0 is 2017-12-31."""
    return date(2017, 12, 31) + timedelta(days=day)


def _to_typed_records(table: Table, rows: Iterable[Sequence]) -> list[dict]:
    def cast_value(field, value):
        return (
            Decimal(value)
            if isinstance(field.type, DecimalType) and value is not None
            else value
        )

    return [
        {
            field.name: cast_value(field, value)
            for field, value in zip(table.fields, row, strict=True)
        }
        for row in rows
    ]


def frame(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the table's schema. Decimal values may be given as integers or strings."""
    return create_literal_df(spark, _to_typed_records(table, rows), table.schema())


def write_table(folder: Path, table: Table, rows: Iterable[Sequence]) -> None:
    """Write rows to ``<name>.parquet`` using the table's schema."""
    arrow_table = pa.Table.from_pylist(
        _to_typed_records(table, rows), to_arrow_schema(table.schema())
    )
    pq.write_table(arrow_table, folder / f"{table.name}.parquet")


def deliver(folder: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write Windows-style text files (UTF-8 BOM, CRLF line endings) and return the folder path."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("\r\n".join(lines) + "\r\n", encoding="utf-8-sig")
    return str(folder)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, rounding floats to nine decimal places."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def expected(table: Table, rows: Iterable[Sequence]) -> Counter:
    """Build a multiset like ``to_multiset``, accepting decimal values as integers or strings."""
    return to_multiset(record.values() for record in _to_typed_records(table, rows))


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def list_data_files(
    warehouse: Warehouse, table: Table, partitions: Iterable | None = None
) -> set[str]:
    """Return the data files of a table or the given partitions. Rewritten files get new names."""
    return set(warehouse.read(table, partitions).inputFiles())


def read_run_log(warehouse: Warehouse) -> list[Row]:
    """Return the run log rows in write order."""
    return sorted(warehouse.read(tables.RUN_LOG).collect())


@contextmanager
def failing_writes(warehouse: Warehouse, table: Table) -> Iterator[None]:
    """Simulate a storage failure by making ``warehouse.replace`` raise for the given table."""
    original_replace = warehouse.replace

    def failing_replace(target, *args, **kwargs):
        if target == table:
            raise OSError("made-up storage failure")
        return original_replace(target, *args, **kwargs)

    with mock.patch.object(warehouse, "replace", failing_replace):
        yield
