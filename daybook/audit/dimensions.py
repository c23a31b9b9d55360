"""Validity interval and referential integrity checks for slowly changing dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.accounts import has_known_type
from daybook.operators.history import (
    OPEN_END,
    DimensionHistory,
    account_history,
    chart_history,
    currency_history,
    merge_adjacent,
)
from daybook.operators.merge import union_by_name
from daybook.period import Period
from daybook.sources.schema import Table
from daybook.sources.tables import ACCOUNTS


def find_interval_violations(histories: Mapping[Table, DimensionHistory]) -> DataFrame:
    """Find versions with ``reversed`` dates or an ``overlap`` with any earlier version, ending at ``overlap_end``."""
    return (
        _with_previous_max_end(histories)
        .filter("reversed OR reach >= start_date")
        .selectExpr(
            "source_table",
            "entity_id",
            "start_date",
            "end_date",
            "IF(reversed, 'reversed', 'overlap') AS fault",
            "IF(reversed, NULL, least(last_day, reach)) AS overlap_end",
        )
    )


def find_interval_gaps(histories: Mapping[Table, DimensionHistory]) -> DataFrame:
    """Find date ranges within an entity's history that are not covered by any of its versions."""
    return (
        _with_previous_max_end(histories)
        .filter("NOT reversed AND datediff(start_date, reach) > 1")
        .selectExpr(
            "source_table",
            "entity_id",
            "reach + 1 AS gap_from",
            "start_date - 1 AS gap_to",
            "datediff(start_date, reach) - 1 AS gap_days",
        )
    )


def _with_previous_max_end(histories: Mapping[Table, DimensionHistory]) -> DataFrame:
    """Union all versions and add ``reach``, the maximum end date of the entity's earlier versions.

    A running maximum finds overlaps and gaps in one sort, without comparing versions pairwise.
    """
    versions = union_by_name(
        history.rows.selectExpr(
            f"'{table.name}' AS source_table",
            f"CAST({history.key} AS bigint) AS entity_id",
            f"{history.start} AS start_date",
            f"{history.end} AS end_date",
            f"coalesce({history.end}, DATE '{OPEN_END}') AS last_day",
        )
        for table, history in histories.items()
    ).withColumn("reversed", F.expr("last_day < start_date"))
    preceding_window = (
        Window.partitionBy("source_table", "entity_id")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return versions.withColumn(
        "reach", F.max(F.expr("IF(reversed, NULL, last_day)")).over(preceding_window)
    )


def repaired_accounts(accounts: DataFrame) -> DataFrame:
    """Return the account dimension with overlaps resolved, reversed versions dropped and unchanged versions merged.

    Preserves both the attributes effective on each date and any gaps in the history.
    """
    attributes = ("account_number", "char_type", "currency_rk", "currency_code")
    merged_spans = merge_adjacent(
        account_history(accounts).spans(*attributes), "account_rk", *attributes
    )
    versions = merged_spans.withColumnsRenamed(
        {"valid_from": "data_actual_date", "valid_to": "data_actual_end_date"}
    )
    return versions.select(ACCOUNTS.columns)


def find_account_violations(
    accounts: DataFrame, currencies: DataFrame, chart: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per attribute, chart or currency ``rule`` violated by an account effective on ``as_of``."""
    period = Period.day(as_of)
    chart_lookup = chart_history(chart).lookup(
        "version_date", "characteristic", period=period
    )
    currency_lookup = currency_history(currencies).lookup(
        "version_date", "currency_code", period=period
    )
    effective_accounts = account_history(accounts).in_force_on(
        as_of,
        "account_number",
        "ledger_account",
        "char_type",
        "currency_rk",
        "currency_code",
    )
    enriched = effective_accounts.withColumn("on_date", F.lit(as_of))
    enriched = currency_lookup.join(
        chart_lookup.join(enriched, "on_date", prefix="chart_"),
        "on_date",
        prefix="listed_",
    )
    rules = {
        "bad_number": ~F.col("account_number").rlike(r"\A[0-9]{20}\z"),
        "unknown_type": ~has_known_type(),
        "unknown_ledger": F.expr("chart_version_date IS NULL"),
        "wrong_side": F.expr("chart_characteristic <> char_type"),
        "unknown_currency": F.expr("listed_version_date IS NULL"),
        "code_mismatch": F.expr("listed_currency_code <> currency_code"),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    return enriched.select(
        "account_rk", F.explode(violations).alias("rule"), "account_number"
    )
