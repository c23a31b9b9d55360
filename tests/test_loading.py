"""Test delivery loads, feeds and the month-end pipeline. All input lines and failures are synthetic."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest

from daybook import Warehouse
from daybook.cli import main
from daybook.functions.accounts import ASSET, LIABILITY
from daybook.operators.extracts import validate_lines
from daybook.plans import feeds, loading, month_end, setup
from daybook.sources import tables
from daybook.sources.deliveries import read_delivery
from daybook.sources.tables import (
    ACCOUNTS,
    F101,
    POSTINGS,
    RATE_FEED,
    RATES,
    REJECTED_LINES,
    SNAPSHOTS,
)
from tests import worked_ledger as worked
from tests.support import (
    to_multiset,
    deliver,
    expected,
    failing_writes,
    list_data_files,
    frame,
    jan,
    read_run_log,
)
from tests.worked_ledger import PERIOD, create_example_warehouse

HEADER = ";".join(POSTINGS.columns)
NOON = datetime(2018, 2, 1, 12)
EVENING = datetime(2018, 2, 1, 18)

EXPECTED_CLASSIFICATIONS = {
    " 05.01.2018 ; 1;2; -0.5 ;": ("accepted", None, None),
    HEADER.upper(): ("header", None, None),
    HEADER.replace("k", "\N{KELVIN SIGN}"): ("rejected", "invalid", "oper_date"),
    None: ("rejected", "blank", None),
    "\t": ("rejected", "field_count", None),
    "2018-01-05;1;2;3;4;": ("rejected", "field_count", None),
    "soon;1; ;3;4": ("rejected", "missing", "debet_account_rk"),
    "29.02.2018;1;2;3;4": ("rejected", "invalid", "oper_date"),
    "1899-12-31;1;2;3;4": ("rejected", "invalid", "oper_date"),
    "2018-01-05;-1;2;3;4": ("rejected", "invalid", "credit_account_rk"),
    "2018-01-05;1;2;1e3;4,5": ("rejected", "invalid", "credit_amount"),
    "2018-01-05;1;2;3;0.123456789": ("rejected", "invalid", "debet_amount"),
    "2018-01-05;1;2;3;4\n": ("rejected", "invalid", "debet_amount"),
}


def test_validation_reports_first_error_per_line(spark):
    texts = list(EXPECTED_CLASSIFICATIONS)
    lines_df = frame(
        spark,
        tables.EXTRACT_LINES,
        [(line_id, "f", POSTINGS.name, text) for line_id, text in enumerate(texts)],
    )
    validated_rows = validate_lines(lines_df, POSTINGS).collect()
    assert {
        texts[row.line_id]: (row.verdict, row.reason, row.column_name)
        for row in validated_rows
    } == EXPECTED_CLASSIFICATIONS


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    files = {
        "a/ft_posting_f_0002.csv": [f"a{n}" for n in range(1, 301)],
        "b/md_account_d.txt": ["b1", "b2"],
    }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    lines = sorted(read_delivery(session, deliver(tmp_path, files)).collect())
    assert [line.line_id for line in lines] == list(range(1, 303))
    assert [line.line_text for line in lines] == [
        text for texts in files.values() for text in texts
    ]
    assert all(line.line_text[1:] == str(line.line_no) for line in lines)
    assert (lines[0].target_table, lines[-1].target_table) == (
        "ft_posting_f",
        "md_account_d",
    )


def test_reloading_folder_ingests_only_new_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    files = {
        "ft_posting_f_0002.csv": [
            HEADER,
            "2018-01-05;1;2;3;4",
            "2018-01-05;1;2;3;4",
            "cut;",
        ],
        "ft_balance_f_0001.csv": ["2017-12-31;1;1;10", "2017-12-31;2;1;20"],
        "ft_balance_f_0002.csv": ["31.12.2017;1;;", "2017-12-31;2;1;oops"],
        "ft_limit_f_0001.csv": ["anything"],
    }
    folder = deliver(tmp_path / "delivery", files)
    stats = loading.load_delivery(warehouse, folder, [POSTINGS, SNAPSHOTS])[POSTINGS]
    assert (
        stats.header_lines,
        stats.rejected_lines,
        stats.accepted_lines,
        stats.rows_inserted,
    ) == (1, 1, 2, 2)
    assert to_multiset(warehouse.read(SNAPSHOTS)) == expected(
        SNAPSHOTS, [(jan(0), 1, None, None), (jan(0), 2, 1, 20)]
    )
    expected_rejections = [
        ("cut;", "field_count"),
        ("2017-12-31;2;1;oops", "invalid"),
        ("anything", "unknown_table"),
    ]
    assert to_multiset(
        warehouse.read(REJECTED_LINES).select("line_text", "reason")
    ) == to_multiset(expected_rejections)

    files_before = list_data_files(warehouse, SNAPSHOTS), list_data_files(
        warehouse, REJECTED_LINES
    )
    deliver(tmp_path / "delivery", {"ft_posting_f_0001.csv": ["2018-01-05;1;2;3;4"]})
    assert (
        loading.load_delivery(warehouse, folder, [POSTINGS, SNAPSHOTS])[
            POSTINGS
        ].rows_inserted
        == 1
    )
    assert to_multiset(warehouse.read(POSTINGS)) == expected(
        POSTINGS, [(jan(5), 1, 2, 3, 4)] * 3
    )
    assert (
        list_data_files(warehouse, SNAPSHOTS),
        list_data_files(warehouse, REJECTED_LINES),
    ) == files_before


def test_deduplicates_files_by_name_and_content_across_folders(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    original_files, changed_files = (
        {"ft_posting_f.csv": [f"2018-01-05;1;2;{amount};4", "cut;"]}
        for amount in (3, 5)
    )

    def load_postings(folder, files):
        return loading.load_delivery(
            warehouse, deliver(tmp_path / folder, files), [POSTINGS]
        )[POSTINGS].rows_inserted

    assert (
        load_postings("inbox", original_files),
        load_postings("copy", original_files),
    ) == (1, 0)
    with pytest.raises(
        loading.ChangedFileError, match="inbox/ft_posting_f.csv has changed"
    ):
        load_postings("inbox", changed_files)
    assert read_run_log(warehouse)[-1].event == "ERROR"
    assert load_postings("tuesday", changed_files) == 1
    assert to_multiset(warehouse.read(POSTINGS)) == expected(
        POSTINGS, [(jan(5), 1, 2, 3, 4), (jan(5), 1, 2, 5, 4)]
    )
    assert warehouse.read(REJECTED_LINES).count() == 2


def test_retrying_delivery_preserves_later_correction(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    files = {
        "md_exchange_rate_d.csv": ["2018-01-02;;2;65;"],
        "ft_balance_f.csv": ["2017-12-31;1;1;10"],
    }
    load = partial(
        loading.load_delivery,
        warehouse,
        deliver(tmp_path / "delivery", files),
        [RATES, SNAPSHOTS],
    )
    with failing_writes(warehouse, SNAPSHOTS), pytest.raises(OSError, match="made-up"):
        load()
    feeds.load_rate_feed(
        warehouse, frame(spark, RATE_FEED, [(1, NOON, jan(2), None, 2, 70, None)])
    )
    corrected_files = list_data_files(warehouse, RATES)
    assert [stats.rows_inserted for stats in load().values()] == [0, 1]
    assert list_data_files(warehouse, RATES) == corrected_files
    assert to_multiset(warehouse.read(RATES)) == expected(
        RATES, [(jan(2), None, 2, 70, None)]
    )


def test_initial_load_fails_on_constraint_violations(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    rows_by_table = {
        SNAPSHOTS: worked.SNAPSHOTS,
        POSTINGS: [(jan(1), None, 2, 3, 3)],
        RATES: [(jan(1), None, 2, 60, "8400"), (jan(1), jan(9), 2, 61, None)],
    }
    with pytest.raises(setup.ConstraintViolationError) as exc_info:
        setup.fill_empty_tables(
            warehouse,
            {table: frame(spark, table, rows) for table, rows in rows_by_table.items()},
        )
    assert str(exc_info.value).split("; ") == [
        "ft_posting_f.credit_account_rk: not_null in 1 rows",
        "md_exchange_rate_d.data_actual_date: duplicate_key in 2 rows",
        "md_exchange_rate_d.code_iso_num: too_long in 1 rows",
    ]
    assert not any(map(warehouse.partitions, rows_by_table))


def test_rate_feed_upserts_latest_valid_change_regardless_of_arrival_order(
    spark, tmp_path
):
    warehouse = create_example_warehouse(spark, tmp_path, stored=[RATES])
    latest_valid_change = (2, NOON, jan(2), None, 2, 61, None)
    too_long_change = (3, EVENING, jan(2), None, 2, 99, "8400")
    merge_stats = feeds.load_rate_feed(
        warehouse, frame(spark, RATE_FEED, [latest_valid_change, too_long_change])
    )
    assert (merge_stats.inserted, merge_stats.replaced) == (0, 1)

    files_before = list_data_files(warehouse, RATES)
    feeds.load_rate_feed(
        warehouse,
        frame(
            spark, RATE_FEED, [(1, NOON, jan(2), None, 2, 59, None), too_long_change]
        ),
    )
    assert list_data_files(warehouse, RATES) == files_before
    assert to_multiset(warehouse.read(RATES)) == expected(
        RATES, [worked.RATES[0], latest_valid_change[2:], *worked.RATES[2:]]
    )
    quarantined_df = warehouse.read(tables.quarantine_table_for(RATE_FEED)).select(
        "change_id", "reason", "column_name"
    )
    assert to_multiset(quarantined_df) == to_multiset([(3, "too_long", "code_iso_num")])


def test_month_end_stops_on_stage_failure_and_restarts_without_duplicates(
    spark, tmp_path
):
    warehouse = create_example_warehouse(
        spark, tmp_path / "warehouse", stored=[POSTINGS, ACCOUNTS, RATES, SNAPSHOTS]
    )
    files = {
        "ft_posting_f.csv": ["2018-01-03;2;1;1;1000"],
        "md_exchange_rate_d.csv": ["2018-01-02;;2;65;"],
    }
    inputs = {
        "delivery": deliver(tmp_path / "delivery", files),
        "rate_feed": frame(spark, RATE_FEED, [(1, NOON, jan(2), None, 2, 70, None)]),
        "posting_feed": frame(
            spark, tables.POSTING_FEED, [(1, NOON, jan(3), 2, 1, 1, 2000)] * 2
        ),
    }
    with failing_writes(warehouse, tables.BALANCES), pytest.raises(
        OSError, match="made-up"
    ):
        month_end.close_month(warehouse, PERIOD, **inputs)
    assert read_run_log(warehouse)[-1].event == "ERROR"
    assert warehouse.read(F101).isEmpty()

    export_path = month_end.close_month(warehouse, PERIOD, **inputs)
    report = {row.characteristic: row for row in warehouse.read(F101).collect()}
    assert report[ASSET].turn_deb_rub == 100 + 4 + 8 + 1000 + 2000
    assert report[LIABILITY].turn_cre_val == 2 * 50 + 2 * 70
    assert spark.read.csv(export_path, header=True, sep=";").count() == len(report) == 2


def test_cli_runs_nightly_pipeline(spark, small_folder, tmp_path, capsys):
    root = str(tmp_path)
    main(["init", root, "--detail", small_folder])
    main(["seed", root, "2017-12-31", "--overlaps", "latest"])
    main(["close-day", root, "2018-01-01", "--overlaps", "latest"])
    main(["f101", root, "2018-01-01..2018-01-01"])
    seed_row_count, report_row_count = map(int, capsys.readouterr().out.split())
    warehouse = Warehouse(spark, root)
    assert seed_row_count == warehouse.read(SNAPSHOTS, [jan(0)]).count() > 0
    assert report_row_count == warehouse.read(F101).count() > 0
    assert warehouse.partitions(tables.BALANCES) == {"2017-12-31", "2018-01-01"}

    main(["check-f101", root, "2018-01-01..2018-01-01", "--out", f"{root}/control"])
    assert 0 < spark.read.parquet(f"{root}/control").count() <= report_row_count
    main(["carry-over", root, "2018-01-02..2018-01-03"])
    assert (
        int(capsys.readouterr().out) == warehouse.read(tables.OPENING_CHECK).count() > 0
    )
