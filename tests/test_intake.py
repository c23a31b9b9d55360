"""Test the initial load's row-level validation and the delivery register. All data and failures are synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import PurePath

import pytest

from daybook import Warehouse
from daybook.plans import feeds
from daybook.plans.first_fill import summarize_initial_load, insert_first_rows
from daybook.plans.register import read_register, receive_delivery
from daybook.sources.tables import (
    EXTRACT_LINES,
    POSTINGS,
    RATE_FEED,
    RATES,
    REJECTED_LINES,
    SNAPSHOTS,
    rejected_rows_table_for,
)
from tests.support import (
    to_multiset,
    deliver,
    expected,
    failing_writes,
    list_data_files,
    frame,
    jan,
)

NOON = datetime(2018, 2, 1, 12)


def read_file_register(warehouse):
    """Return each file's status and three line counts, keyed by delivery number and file stem."""
    return {
        (row.delivery, PurePath(row.file_name).stem): row[3:]
        for row in read_register(warehouse).collect()
    }


def test_initial_load_keeps_first_valid_row_per_key_and_rejects_others(
    spark_at_scale, tmp_path
):
    warehouse = Warehouse(spark_at_scale, str(tmp_path))
    duplicate_row = (jan(1), None, 2, 60, "")
    too_long_row = (jan(2), None, 2, 61, "840 ")
    changes = [
        (9, NOON, jan(2), None, 2, 63, None),
        (8, NOON, jan(2), None, 2, 62, None),
    ]
    source_dfs = {
        RATES: frame(spark_at_scale, RATES, [*[duplicate_row] * 30, too_long_row])
    }
    feed_dfs = {
        RATES: frame(
            spark_at_scale,
            RATE_FEED,
            [*changes, (7, NOON, jan(1), None, None, 1, "8400")],
        )
    }
    with failing_writes(warehouse, RATES), pytest.raises(OSError, match="made-up"):
        insert_first_rows(warehouse, source_dfs, feed_dfs)
    insert_first_rows(warehouse, source_dfs, feed_dfs)
    assert to_multiset(warehouse.read(RATES)) == expected(
        RATES, [duplicate_row, changes[1][2:]]
    )
    assert to_multiset(
        summarize_initial_load(warehouse, source_dfs).drop("table_name")
    ) == to_multiset(
        [
            ("stored", None, None, 2),
            ("duplicate_key", None, None, 29),
            ("duplicate_key", None, 9, 1),
            ("too_long", "code_iso_num", None, 1),
            ("not_null", "currency_rk", 7, 1),
        ]
    )
    rejected_df = warehouse.read(rejected_rows_table_for(RATES))
    assert to_multiset(
        rejected_df.filter("reason = 'too_long'").select(RATES.columns)
    ) == expected(RATES, [too_long_row])

    files_before = list_data_files(warehouse, RATES), list_data_files(
        warehouse, rejected_rows_table_for(RATES)
    )
    insert_first_rows(warehouse, source_dfs, feed_dfs)
    assert (
        list_data_files(warehouse, RATES),
        list_data_files(warehouse, rejected_rows_table_for(RATES)),
    ) == files_before


def test_loads_reused_file_names_and_skips_redelivered_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    first_delivery = {
        "ft_posting_f.csv": ["2018-01-05;1;2;3;4", "cut;"],
        "md_exchange_rate_d.csv": [
            "2018-01-01;;2;60;",
            "2018-01-02;;2;61;",
            "2018-01-03;;2;62;",
            "2018-01-04;;2;63;",
        ],
    }
    second_delivery = {
        "ft_posting_f.csv": ["2018-01-05;1;2;3;4"],
        "md_exchange_rate_d.csv": ["2018-01-01;;2;60;", "2018-01-04;;2;71;"],
    }
    with failing_writes(warehouse, RATES), pytest.raises(OSError, match="made-up"):
        receive_delivery(warehouse, deliver(tmp_path / "inbox", first_delivery))
    assert receive_delivery(warehouse, str(tmp_path / "inbox")) == 1
    corrections = [
        (1, NOON, jan(2), None, 2, 70, None),
        (2, NOON, jan(4), None, 2, 71, None),
    ]
    feeds.load_rate_feed(warehouse, frame(spark, RATE_FEED, corrections))
    receive_delivery(warehouse, deliver(tmp_path / "inbox", second_delivery))

    files_before = [
        list_data_files(warehouse, table) for table in (POSTINGS, RATES, REJECTED_LINES)
    ]
    receive_delivery(warehouse, deliver(tmp_path / "resent", first_delivery))
    assert [
        list_data_files(warehouse, table) for table in (POSTINGS, RATES, REJECTED_LINES)
    ] == files_before
    assert to_multiset(warehouse.read(POSTINGS)) == expected(
        POSTINGS, [(jan(5), 1, 2, 3, 4)] * 2
    )
    assert sorted(row.reduced_cource for row in warehouse.read(RATES).collect()) == [
        60,
        62,
        70,
        71,
    ]
    assert warehouse.read(REJECTED_LINES).count() == 1
    assert read_file_register(warehouse) == {
        (1, POSTINGS.name): ("loaded", 2, 1, 1),
        (1, RATES.name): ("loaded", 4, 4, 1),
        (2, POSTINGS.name): ("loaded", 1, 1, 1),
        (2, RATES.name): ("loaded", 2, 2, 2),
        (3, POSTINGS.name): ("skipped", 2, 0, 0),
        (3, RATES.name): ("skipped", 4, 0, 0),
    }


def test_skips_redelivered_dataframe_regardless_of_line_ids(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def make_lines_df(first_id, blank_text):
        numbered_lines = enumerate(["2017-12-31;1;1;10", blank_text], start=first_id)
        return frame(
            spark,
            EXTRACT_LINES,
            [
                (line_id, "balances", SNAPSHOTS.name, text)
                for line_id, text in numbered_lines
            ],
        )

    receive_delivery(warehouse, make_lines_df(1, None))
    receive_delivery(warehouse, make_lines_df(100, ""), number=5)
    with pytest.raises(ValueError, match="delivery 4 cannot follow delivery 5"):
        receive_delivery(warehouse, make_lines_df(200, " "), number=4)
    assert read_file_register(warehouse) == {
        (1, "balances"): ("loaded", 2, 1, 1),
        (5, "balances"): ("skipped", 2, 0, 0),
    }
