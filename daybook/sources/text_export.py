"""Lossless export and import of tables as UTF-8 CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from daybook.sources.schema import Table

# Longer than any string allowed in an exported table, so it cannot collide with a real value.
NULL_MARKER = "<null>"

_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_rows(df: DataFrame, table: Table, output_dir: str) -> int:
    """Write the table's columns as CSV and return the row count. ``output_dir`` must not already exist."""
    select_exprs = []
    for field in table.fields:
        if not isinstance(field.type, StringType):
            # Unlike the CSV writer, the cast formats small decimals without scientific notation.
            select_exprs.append(f"try_cast({field.name} AS string) AS {field.name}")
        elif field.max_length and field.max_length < len(NULL_MARKER):
            select_exprs.append(field.name)
        else:
            raise ValueError(
                f"{table}.{field.name} could hold the text {NULL_MARKER}, which stands for null"
            )
    observation = Observation()
    observed_df = df.selectExpr(*select_exprs).observe(
        observation, F.count("*").alias("rows")
    )
    observed_df.write.options(**_CSV_OPTIONS).csv(output_dir, quoteAll=True)
    return observation.get["rows"]


def import_rows(spark: SparkSession, table: Table, input_dir: str) -> DataFrame:
    """Read exported CSV files with the table's schema. A header mismatch or malformed value fails the job."""
    reader = spark.read.schema(table.schema()).options(**_CSV_OPTIONS)
    return reader.csv(input_dir, multiLine=True, enforceSchema=False, mode="FAILFAST")
