"""Jobs that publish the period trial balance (form 101) and validate its export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.audit.closing import reconcile_trial_balance
from daybook.functions.accounts import HOME_CURRENCY
from daybook.period import Period
from daybook.plans.run_log import Run, logged, format_period_subject
from daybook.reports.trial_balance import form_101
from daybook.sources.tables import (
    ACCOUNTS,
    BALANCES,
    CHART_OF_ACCOUNTS,
    F101,
    F101_COPY,
    TURNOVER,
)
from daybook.sources.text_export import export_rows, import_rows
from daybook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def fill_f101(
    warehouse: Warehouse, period: Period, home_currency: str = HOME_CURRENCY
) -> int:
    """Overwrite a period's report rows using the stored marts; return the number of rows written."""
    run = Run("fill_f101_round_f", F101, format_period_subject(period))
    with logged(warehouse, run):
        report = form_101(
            warehouse.read(BALANCES, [period.eve, period.last]),
            warehouse.read_days(TURNOVER, period),
            warehouse.read(ACCOUNTS),
            warehouse.read(CHART_OF_ACCOUNTS),
            period,
            home_currency,
        )
        return run.finish(warehouse.replace(F101, report, [period]))


def check_f101(warehouse: Warehouse, period: Period) -> DataFrame:
    """Reconcile each line of a period's stored report and break down differences by cause. Read-only."""
    marts = warehouse.read_days(BALANCES, period.with_eve), warehouse.read_days(
        TURNOVER, period
    )
    return reconcile_trial_balance(
        warehouse.read(F101, [period]), *marts, warehouse.read(ACCOUNTS), period
    )


def export_f101(warehouse: Warehouse, period: Period, parent: str | None = None) -> str:
    """Write a period's report as text files and return the output directory.

    Each export gets a new directory under ``parent`` (default: ``exports`` in the warehouse), so
    previous exports are never overwritten.
    """
    run = Run("export_f101_round_f", F101, format_period_subject(period))
    folder = f"{parent or f'{warehouse.root}/exports'}/f101_{period}_{run.log_id}"
    with logged(warehouse, run):
        run.finish(export_rows(warehouse.read(F101, [period]), F101, folder))
    return folder


def import_f101(warehouse: Warehouse, period: Period, folder: str) -> int:
    """Overwrite a period in the copy table with an export; return the mismatch count against the original."""
    run = Run("import_f101_round_f", F101_COPY, format_period_subject(period))
    with logged(warehouse, run):
        run.finish(
            warehouse.replace(
                F101_COPY, import_rows(warehouse.spark, F101_COPY, folder), [period]
            )
        )
    mismatch_count = diff_f101_copy(warehouse, period).count()
    if mismatch_count:
        logger.warning(
            "%d rows differ between %s and %s for %s",
            mismatch_count,
            F101,
            F101_COPY,
            period,
        )
    return mismatch_count


def diff_f101_copy(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return rows found only in the original or only in the copy, labelled by ``only_in``, preserving duplicates."""
    original = warehouse.read(F101, [period])
    copy = warehouse.read(F101_COPY, [period])
    only_in_original = original.exceptAll(copy).withColumn("only_in", F.lit("original"))
    return only_in_original.union(
        copy.exceptAll(original).withColumn("only_in", F.lit("copy"))
    )


def verify_f101_copy(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the copy's rows with a ``matches`` flag indicating whether the original has an identical row."""
    row_struct = F.struct(*F101.columns).alias("row")
    originals = (
        warehouse.read(F101, [period])
        .select(row_struct, F.lit(True).alias("found"))
        .distinct()
    )
    copies = warehouse.read(F101_COPY, [period]).select(row_struct)
    return copies.join(originals, "row", "left").selectExpr(
        "row.*", "found IS NOT NULL AS matches"
    )
