"""Incrementally update stored turnover with new postings, without rescanning earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.turnover import (
    ACCOUNT_DAY_KEY,
    add_totals,
    convert_totals,
    uncounted_totals,
)
from daybook.period import Period
from daybook.sizing import spread
from daybook.sources.key_sets import KeySet
from daybook.sources.scratch import StagedResult, stage
from daybook.sources.tables import ACCOUNTS, RATES, TURNOVER
from daybook.sources.upserts import stage_for_table
from daybook.sources.warehouse import Warehouse


def stage_turnover_increment(
    warehouse: Warehouse,
    existing_turnover: DataFrame,
    postings: DataFrame,
    sequence_col: str,
    period: Period | None = None,
) -> StagedResult:
    """Stage the turnover rows that the postings add or change, ready to be upserted.

    ``existing_turnover`` holds the mart rows for the posting dates, including lineage columns, and
    ``sequence_col`` names the load number column. The mart and the account dimension are filtered to the
    affected accounts at scan time, so a small load shuffles little data. The ``earliest`` metric is the
    first affected date.
    """
    increment = stage(uncounted_totals(existing_turnover, postings, sequence_col))
    if increment.is_small:
        new_totals = increment.frame
        previous_totals = increment.matching(existing_turnover, *ACCOUNT_DAY_KEY)
    else:
        new_totals = spread(
            increment.frame,
            increment.rows + existing_turnover.count(),
            *ACCOUNT_DAY_KEY,
        )
        previous_totals = existing_turnover
    totals = add_totals(
        new_totals,
        previous_totals.drop(sequence_col, "credit_amount_rub", "debet_amount_rub"),
    )
    if period is None:
        totals = spread(totals, increment.rows, "account_rk")
    accounts = warehouse.read(ACCOUNTS)
    account_versions = KeySet.of(increment, "account_rk", among=[accounts]).matching(
        accounts
    )
    turnover = convert_totals(totals, account_versions, warehouse.read(RATES), period)
    return stage_for_table(TURNOVER, turnover, earliest=F.min("on_date"))
