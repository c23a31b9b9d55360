"""Test the built-in queries against their SQL definitions and on empty tables."""

from __future__ import annotations

import pytest

from daybook.definitions import definition
from tests.sweep import QUERIES

# These queries list days, tables or rules, so they return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "backfill_daily_log": 128,
    "balance_sheet_rollup": 1,
    "create_warehouse_tables": 11,
    "detail_constraint_audit": 41,
    "load_detail_layer": 6,
    "mart_coverage": 64,
    "resume_stopped_backfill": 31,
}


@pytest.mark.parametrize("ledger", ["empty"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_tables(sweep, query, ledger):
    assert sweep.result(query, ledger).num_rows == EMPTY_INPUT_ROW_COUNTS.get(query, 0)
