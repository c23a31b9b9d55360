"""Constraint checks for the detail tables. Parquet enforces no constraints, so they are validated on load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.skew import SkewedFacts
from daybook.sources.schema import Table
from daybook.sources.scratch import stage, stage_as_table


def build_violation_conditions(table: Table) -> dict[tuple[str, str], str]:
    """Return SQL predicates that match constraint violations, keyed by (rule, column)."""
    not_null_checks = {
        ("not_null", field.name): f"{field.name} IS NULL"
        for field in table.fields
        if field.required
    }
    length_checks = {
        ("too_long", field.name): f"length({field.name}) > {field.max_length}"
        for field in table.fields
        if field.max_length
    }
    return not_null_checks | length_checks


def with_first_violation(df: DataFrame, table: Table) -> DataFrame:
    """Add the ``reason`` and ``column_name`` of each record's first violation; both are null for valid records."""
    cases = " ".join(
        f"WHEN {condition} THEN struct('{rule}' AS reason, '{column}' AS column_name)"
        for (rule, column), condition in build_violation_conditions(table).items()
    )
    return df.withColumn("fault", F.expr(f"CASE {cases} END")).selectExpr(
        *df.columns, "fault.*"
    )


def filter_valid_records(df: DataFrame, table: Table) -> DataFrame:
    """Return the records that satisfy the table's not-null and length constraints."""
    return df.filter(
        " AND ".join(
            f"({condition}) IS NOT TRUE"
            for condition in build_violation_conditions(table).values()
        )
    )


def filter_invalid_records(df: DataFrame, table: Table) -> DataFrame:
    """Return the records that violate a not-null or length constraint, each with its first violation."""
    return with_first_violation(df, table).filter("reason IS NOT NULL")


def validate_inserts(df: DataFrame, table: Table, order: str) -> DataFrame:
    """Validate rows as if they were inserted into an empty table in ascending ``order``.

    Extends ``with_first_violation``: an otherwise valid row is flagged as ``duplicate_key`` if an earlier
    valid row has the same key. Nulls sort first and ties keep their read order. The first row per key is
    found by aggregation, so no single task has to collect all rows of a key.
    """
    validated = with_first_violation(df, table)
    if not table.key:
        return validated
    # Materialize the generated IDs so that they are a stable tiebreaker, even between identical rows.
    insert_order = F.struct(order, F.monotonically_increasing_id().alias("position"))
    staged = stage_as_table(validated.withColumn("_turn", insert_order)).frame
    by_key = staged.filter("reason IS NULL").groupBy(*table.key)
    duplicate_keys = stage(
        by_key.agg(F.min("_turn").alias("_first"), F.count("*").alias("_rows")).filter(
            "_rows > 1"
        )
    )
    reason = F.expr("coalesce(reason, IF(_turn > _first, 'duplicate_key', NULL))")
    flagged = (
        SkewedFacts(staged, table.key)
        .join(duplicate_keys.frame, duplicate_keys.rows)
        .withColumn("reason", reason)
    )
    return flagged.select(validated.columns)


def find_violations(df: DataFrame, table: Table, id_column: str) -> DataFrame:
    """Return the distinct constraint violations as (``record_id``, ``rule``, ``column_name``) rows.

    ``duplicate_key`` is reported for all records that share a fully non-null key, under the first key column.
    """
    violation_exprs = ", ".join(
        f"IF({condition}, struct('{rule}' AS rule, '{column}' AS column_name), NULL)"
        for (rule, column), condition in build_violation_conditions(table).items()
    )
    violations = df.filter(
        " OR ".join(build_violation_conditions(table).values())
    ).selectExpr(
        f"{id_column} AS record_id", f"inline(array_compact(array({violation_exprs})))"
    )
    if table.key:
        record_keys = df.select(id_column, *table.key).dropna(subset=list(table.key))
        duplicate_keys = stage(
            record_keys.groupBy(*table.key).count().filter("count > 1")
        )
        duplicates = SkewedFacts(record_keys, table.key).join(
            duplicate_keys.frame, duplicate_keys.rows, "left_semi"
        )
        violations = violations.union(
            duplicates.select(id_column, F.lit("duplicate_key"), F.lit(table.key[0]))
        )
    return violations.distinct()


def count_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count the rows that violate each of the table's constraints, in a single scan."""
    conditions = build_violation_conditions(table)
    counts = {rule: f"broken_{i}" for i, rule in enumerate(conditions)}
    counts_by_key = df.groupBy(*table.key).agg(
        F.expr("count(1) AS rows"),
        *(
            F.expr(f"count_if({conditions[rule]}) AS {name}")
            for rule, name in counts.items()
        ),
    )
    if table.key:
        key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in table.key)
        counts["duplicate_key", table.key[0]] = (
            f"IF(rows > 1 AND {key_not_null}, rows, 0)"
        )
    summary_exprs = ", ".join(
        f"struct('{rule}' AS rule, '{column}' AS column_name, coalesce(sum({count}), 0) AS violating_rows)"
        for (rule, column), count in counts.items()
    )
    totals = counts_by_key.selectExpr(
        f"array({summary_exprs}) AS findings", "coalesce(sum(rows), 0) AS checked_rows"
    )
    return totals.selectExpr(
        f"'{table.name}' AS table_name", "inline(findings)", "checked_rows"
    )
