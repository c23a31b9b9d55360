"""Tests for partition overwrites, catalog registration, and text exports."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daybook import Catalog, Period, Warehouse
from daybook.plans import publishing, setup
from daybook.sources.tables import F101, F101_COPY, RATES, SNAPSHOTS
from daybook.sources.text_export import export_rows
from tests import worked_ledger as worked
from tests.support import to_multiset, expected, list_data_files, frame, jan

THREE_DAY_ROWS = [(jan(1), 1, 1, 10), (jan(2), 1, 1, 20), (jan(3), 1, 1, 30)]


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"))
    warehouse.replace(SNAPSHOTS, frame(spark, SNAPSHOTS, THREE_DAY_ROWS))
    return warehouse


def test_replace_clears_target_partitions_without_new_rows_and_preserves_others(
    spark, warehouse
):
    unaffected_files = list_data_files(warehouse, SNAPSHOTS, [jan(1)])
    assert (
        warehouse.replace(
            SNAPSHOTS,
            frame(spark, SNAPSHOTS, [(jan(3), 2, 1, 5)]),
            Period(jan(2), jan(4)),
        )
        == 1
    )
    assert to_multiset(warehouse.read(SNAPSHOTS)) == expected(
        SNAPSHOTS, [THREE_DAY_ROWS[0], (jan(3), 2, 1, 5)]
    )
    assert list_data_files(warehouse, SNAPSHOTS, [jan(1)]) == unaffected_files


def test_replace_rejects_rows_outside_target_partitions(spark, warehouse):
    with pytest.raises(Exception, match="2018-01-01 is not among the partitions"):
        warehouse.replace(
            SNAPSHOTS, frame(spark, SNAPSHOTS, [(jan(1), 2, 1, 5)]), [jan(2)]
        )
    assert to_multiset(warehouse.read(SNAPSHOTS)) == expected(SNAPSHOTS, THREE_DAY_ROWS)


def test_failed_write_preserves_unpartitioned_table(spark, warehouse):
    warehouse.replace(RATES, frame(spark, RATES, worked.RATES))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace(
            RATES,
            warehouse.read(RATES).withColumn(
                "code_iso_num", F.raise_error("made-up failure")
            ),
        )
    assert to_multiset(warehouse.read(RATES)) == expected(RATES, worked.RATES)


def test_unwritten_table_is_empty_and_external_table_is_read_only(spark, warehouse):
    assert warehouse.read(RATES).schema.simpleString() == RATES.schema().simpleString()
    assert warehouse.read(RATES).isEmpty()
    rates_df = frame(spark, RATES, worked.RATES)
    with pytest.raises(ValueError, match="external"):
        warehouse.reading(RATES, rates_df).replace(RATES, rates_df)


def test_sql_reads_rows_written_before_and_after_table_registration(spark, warehouse):
    catalog_warehouse = Warehouse(
        spark, warehouse.root, catalog=Catalog(spark, "trial_")
    )
    setup.create_tables(catalog_warehouse)
    query = "SELECT on_date, account_rk, currency_rk, balance_out FROM trial_ds.ft_balance_f"
    assert to_multiset(spark.sql(query)) == expected(SNAPSHOTS, THREE_DAY_ROWS)

    catalog_warehouse.replace(
        SNAPSHOTS, frame(spark, SNAPSHOTS, [(jan(4), 2, 1, 5)]), Period(jan(2), jan(4))
    )
    catalog_warehouse.replace(RATES, frame(spark, RATES, worked.RATES))
    assert to_multiset(spark.sql(query)) == expected(
        SNAPSHOTS, [THREE_DAY_ROWS[0], (jan(4), 2, 1, 5)]
    )
    assert to_multiset(spark.table("trial_ds.md_exchange_rate_d")) == expected(
        RATES, worked.RATES
    )

    catalog_warehouse.replace(
        F101_COPY, frame(spark, F101, [make_report_row(Period.day(jan(1)), "10101")])
    )
    assert (
        spark.table("trial_dm.dm_f101_round_f_v2").schema
        == spark.table("trial_dm.dm_f101_round_f").schema
    )
    assert [
        spark.table(f"trial_dm.{table.name}").count() for table in (F101, F101_COPY)
    ] == [0, 1]


def make_report_row(period, ledger_account, char="П"):
    return (
        period.first,
        period.last,
        char,
        ledger_account,
        char,
        "0.00000001",
        "-999999999999999.99999999",
        None,
        *[0] * 9,
    )


def test_export_round_trips_all_values_and_diff_detects_mismatches(spark, warehouse):
    month = Period.month(2018, 3)
    quarter = Period(jan(1), jan(90))
    # Synthetic edge-case strings that a naive CSV export would corrupt.
    ledger_accounts = ["00042", " 1 ", "a;b", '"', '""', 'a"b"', "\\", '\\"', "\\N"]
    ledger_accounts += ["a\nb", "a\r\nb", "\r", "\t", "#1", "ТЕХ-1", "null"]
    rows = [
        make_report_row(month, ledger_account) for ledger_account in ledger_accounts
    ]
    rows += [
        make_report_row(month, char, char) for char in (None, "", " ", ";", "😀", "\0")
    ]
    warehouse.replace(F101, frame(spark, F101, rows))
    warehouse.replace(
        F101_COPY, frame(spark, F101, [make_report_row(quarter, "10101")])
    )

    export_dir = publishing.export_f101(warehouse, month)
    assert "0.00000001" in next(Path(export_dir).glob("*.csv")).read_text()
    for _ in range(2):
        assert publishing.import_f101(warehouse, month, export_dir) == 0
    assert to_multiset(warehouse.read(F101_COPY)) == expected(
        F101, [*rows, make_report_row(quarter, "10101")]
    )

    warehouse.replace(
        F101, frame(spark, F101, [make_report_row(month, "42"), *rows[1:]]), [month]
    )
    diff_df = publishing.diff_f101_copy(warehouse, month).select(
        "ledger_account", "only_in"
    )
    assert to_multiset(diff_df) == to_multiset([("42", "original"), ("00042", "copy")])
    verification_rows = publishing.verify_f101_copy(warehouse, month).collect()
    assert [row.ledger_account for row in verification_rows if not row.matches] == [
        "00042"
    ]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_rows(warehouse.read(F101), F101, export_dir)
