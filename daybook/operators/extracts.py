"""Parse delivered text lines into typed rows of the detail tables.

Each line contains its target table's columns in order, semicolon-delimited and unquoted. Fields are
trimmed of spaces and empty fields become null. Malformed lines never fail the job: each line is
classified as a header, accepted, or rejected with a reason.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.parsing import is_header_sql, parse_field_sql
from daybook.sources.schema import Table

SEPARATOR = ";"
HEADER = "header"
REJECTED = "rejected"
ACCEPTED = "accepted"

# line_id orders lines within a delivery; line_no orders them within a file.
LINE_COLUMNS = ("line_id", "file_name", "line_no", "target_table")


def validate_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse and validate the lines targeting ``table``, returning each with its ``verdict`` and typed columns.

    A rejected line keeps its ``line_text`` and gets the first matching ``reason``: ``blank``, ``field_count``,
    ``missing`` or ``invalid``. For the last two, ``column_name`` is the leftmost column with that error.
    """
    raw_columns = {field: f"text_of_{field.name}" for field in table.fields}
    checks = [
        ("coalesce(trim(line_text), '') = ''", "blank", "NULL"),
        (f"size(parts) <> {len(table.fields)}", "field_count", "NULL"),
        *(
            (f"{raw} IS NULL", "missing", f"'{field.name}'")
            for field, raw in raw_columns.items()
            if field.required
        ),
        *(
            (
                f"{raw} IS NOT NULL AND {field.name} IS NULL",
                "invalid",
                f"'{field.name}'",
            )
            for field, raw in raw_columns.items()
        ),
    ]
    violation_cases = " ".join(
        f"WHEN {condition} THEN struct('{reason}' AS reason, string({column}) AS column_name)"
        for condition, reason, column in checks
    )
    status_sql = f"""
        CASE WHEN fault IS NULL THEN '{ACCEPTED}'
             WHEN {is_header_sql("line_text", table.columns, SEPARATOR)} THEN '{HEADER}'
             ELSE '{REJECTED}' END
    """
    return (
        _ensure_line_numbers(lines)
        .filter(F.col("target_table") == table.name)
        .selectExpr("*", f"split(line_text, '{SEPARATOR}') AS parts")
        .selectExpr(
            "*",
            *(
                f"nullif(trim(get(parts, {i})), '') AS {raw}"
                for i, raw in enumerate(raw_columns.values())
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{parse_field_sql(raw, field)} AS {field.name}"
                for field, raw in raw_columns.items()
            ),
        )
        .selectExpr("*", f"CASE {violation_cases} END AS fault")
        .selectExpr("*", f"{status_sql} AS verdict")
        .selectExpr(
            *LINE_COLUMNS,
            "verdict",
            f"IF(verdict = '{REJECTED}', line_text, NULL) AS line_text",
            f"IF(verdict = '{REJECTED}', fault.reason, NULL) AS reason",
            f"IF(verdict = '{REJECTED}', fault.column_name, NULL) AS column_name",
            *table.columns,
        )
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their original text and rejection reason."""
    return validated.filter(F.col("verdict") == REJECTED).selectExpr(
        *LINE_COLUMNS, "line_text", "reason", "column_name"
    )


def reject_unknown_table_lines(
    lines: DataFrame, known_tables: Iterable[Table]
) -> DataFrame:
    """Return the lines whose target is not in ``known_tables``, with rejection reason ``unknown_table``."""
    unmatched = _ensure_line_numbers(lines).filter(
        ~F.col("target_table").isin([table.name for table in known_tables])
    )
    return unmatched.selectExpr(
        *LINE_COLUMNS,
        "line_text",
        "'unknown_table' AS reason",
        "string(NULL) AS column_name",
    )


def fingerprint_files(lines: DataFrame) -> DataFrame:
    """Compute a fingerprint (``file_print``), ``line_count``, ``first_line`` and ``last_line`` per file and target.

    The fingerprint hashes the file's base name, target table and content, treating null lines as empty.
    It excludes the directory, so a file redelivered to a different path is still recognised.
    """
    content_aggs = "count(1), bit_xor(xxhash64(line_no, coalesce(line_text, '')))"
    return (
        _ensure_line_numbers(lines)
        .groupBy("file_name", "target_table")
        .agg(
            F.expr(
                f"xxhash64(substring_index(file_name, '/', -1), target_table, {content_aggs}) AS file_print"
            ),
            F.expr("count(1) AS line_count"),
            F.expr("min(line_no) AS first_line"),
            F.expr("max(line_no) AS last_line"),
        )
    )


def _ensure_line_numbers(lines: DataFrame) -> DataFrame:
    """Default ``line_no`` to ``line_id`` if the column is missing."""
    return (
        lines
        if "line_no" in lines.columns
        else lines.withColumn("line_no", F.col("line_id"))
    )
