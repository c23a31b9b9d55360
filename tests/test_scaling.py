"""Tests that jobs minimise shuffles, scale partitions and keep their results when low thresholds simulate large data."""

from __future__ import annotations

import io
import re
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from functools import partial
from threading import get_ident
from unittest import mock

import pytest
from pyspark.sql import functions as F

from daybook import settings
from daybook.audit import postings as posting_checks
from daybook.audit.marts import find_balance_discontinuities
from daybook.books import Books
from daybook.definitions import definition
from daybook.network import circles, rank
from daybook.operators.skew import running_totals
from daybook.plans import marts, nightly, recovery, restatement, upkeep
from daybook.reports import queries as reports
from daybook.sources import tables
from daybook.sources.key_sets import KeySet
from daybook.sources.scratch import stage
from daybook.streaming import ledger, runner
from tests import worked_ledger as worked
from tests.sessions import large_data_session
from tests.support import (
    INPUT_TABLES,
    to_multiset,
    connect_duckdb,
    expected,
    frame,
    jan,
    write_table,
)
from tests.sweep import QUERIES
from tests.worked_ledger import PERIOD, create_example_warehouse

LATE_MESSAGES = [
    (1, datetime(2018, 1, 4, 12), jan(2), 2, 1, 5, 5),
    (2, datetime(2018, 1, 4, 12), jan(3), 9, 3, 7, 7),
]


@pytest.fixture
def crowded(spark):
    session = large_data_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def in_five_tasks(crowded, rough_folder):
    """Return a session configured to split the account-days in ``rough_folder`` across five tasks."""
    dataset = Books(crowded, rough_folder)
    crowded.conf.set(
        settings.TASK_ROWS, str(dataset.accounts.count() * len(dataset.period) // 5 + 1)
    )
    return crowded


def run_and_verify_query(query_name, spark, data_dir):
    """Run a query, check it against its reference SQL in DuckDB, and return the result."""
    result_df = QUERIES[query_name](spark, data_dir)
    with connect_duckdb(data_dir) as conn:
        assert to_multiset(result_df.select("*")) == to_multiset(
            conn.sql(definition(query_name)).fetchall()
        )
    return result_df


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def parse_shuffles(plan):
    """Return the partitioning columns and partition count of each shuffle in a plan, from the top down."""
    matches = re.findall(r"\bExchange \w+\((.*?)(?:, )?(\d+)\), [A-Z]", plan)
    return [
        (re.sub(r"#\d+L?", "", columns), int(num_partitions))
        for columns, num_partitions in matches
    ]


@contextmanager
def writes_of(warehouse):
    """Record the shuffles in each warehouse write, grouped by target table."""
    original_write = warehouse._write
    shuffles_by_table = defaultdict(list)

    def record_write(table, rows, mode):
        shuffles_by_table[table].append(parse_shuffles(get_query_plan(rows)))
        return original_write(table, rows, mode)

    with mock.patch.object(warehouse, "_write", record_write):
        yield shuffles_by_table


@contextmanager
def staged_by(module):
    """Record the plans a module stages on this thread only, as other tests may be running background queries."""
    plans, thread_id = [], get_ident()

    def record_stage(rows, **metrics):
        if get_ident() == thread_id:
            plans.append(get_query_plan(rows))
        return stage(rows, **metrics)

    with mock.patch.object(module, "stage", record_stage):
        yield plans


def test_key_set_above_broadcast_limit_splits_table_exactly_without_shuffle(crowded):
    crowded.conf.set(settings.BROADCAST_ROWS, "500")
    df = crowded.range(6000).selectExpr("IF(id = 1, NULL, id * id - 99) AS key", "id")
    keys = KeySet.of(stage(df.filter("id % 3 = 1")), "key", among=[df])
    assert keys.strays.rows
    assert sorted(row.id for row in keys.matching(df).collect()) == list(
        range(4, 6000, 3)
    )
    assert sorted(row.id for row in keys.others(df).collect()) == [
        n for n in range(6000) if n % 3 != 1 or n == 1
    ]
    assert not parse_shuffles(
        get_query_plan(keys.matching(df)) + get_query_plan(keys.others(df))
    )


def test_large_restatement_writes_balances_without_shuffle(crowded, closed):
    crowded.conf.set(settings.BROADCAST_ROWS, "2")
    warehouse = create_example_warehouse(crowded, closed.root)
    with writes_of(warehouse) as writes:
        restatement.restate_postings(
            warehouse, frame(crowded, tables.POSTING_FEED, LATE_MESSAGES), PERIOD
        )
    assert writes[tables.BALANCES] == [[]]
    restated_balances = to_multiset(closed.read(tables.BALANCES))
    marts.rebuild(closed, PERIOD)
    assert to_multiset(closed.read(tables.BALANCES)) == restated_balances


def test_flow_rank_broadcast_limit_is_cumulative_across_iterations(crowded):
    crowded.conf.set(settings.BROADCAST_ROWS, "10")
    cycle_df = frame(
        crowded,
        tables.POSTINGS,
        [(jan(1), (payer + 1) % 5, payer, 1, 1) for payer in range(5)],
    )
    with staged_by(rank) as plans:
        assert to_multiset(
            rank.compute_flow_rank(cycle_df, iterations=3)
        ) == to_multiset((account, 0.2) for account in range(5))
    assert "Broadcast" not in "".join(plans)


def test_rebuild_writes_without_shuffle_and_large_upsert_shuffles_only_on_join_keys(
    crowded, tmp_path
):
    warehouse = create_example_warehouse(crowded, tmp_path)
    with writes_of(warehouse) as writes:
        marts.rebuild(warehouse, PERIOD)
        assert writes[tables.TURNOVER][-1] == writes[tables.BALANCES][-1] == []
        assert to_multiset(warehouse.read(tables.BALANCES)) == expected(
            tables.BALANCES, worked.BALANCES
        )
        restatement.restate_postings(
            warehouse, frame(crowded, tables.POSTING_FEED, LATE_MESSAGES), PERIOD
        )
        assert writes[tables.TURNOVER][-1] == [("on_date, account_rk", 2)] * 2


def test_balance_history_write_shuffles_balances_once(crowded, tmp_path):
    warehouse = create_example_warehouse(crowded, tmp_path)
    with writes_of(warehouse) as writes:
        nightly.publish_nights(
            warehouse,
            frame(crowded, tables.POSTING_FEED, LATE_MESSAGES),
            PERIOD,
            PERIOD,
        )
    assert writes[tables.BALANCE_HISTORY] == [[("on_date, account_rk", 2)] * 2]
    versions_df = warehouse.read(tables.BALANCE_HISTORY, [jan(2)]).filter(
        "account_rk = 1"
    )
    assert to_multiset(versions_df) == to_multiset(
        [(jan(2), 1, jan(2), jan(3), 20, 20), (jan(2), 1, jan(4), None, 25, 25)]
    )


def test_daily_trial_balance_partitions_scale_with_account_days(
    in_five_tasks, rough_folder
):
    shuffles = parse_shuffles(
        get_query_plan(
            run_and_verify_query("daily_trial_balance", in_five_tasks, rough_folder)
        )
    )
    assert {
        num_partitions for columns, num_partitions in shuffles if columns == "_entity"
    } == {5}
    assert ("account_rk", 5) in shuffles


def test_large_batch_is_stored_without_shuffle_and_turnover_is_not_shuffled_by_date_alone(
    crowded, tmp_path
):
    crowded.conf.set(settings.TASK_ROWS, "2")
    warehouse = create_example_warehouse(crowded, tmp_path)
    with writes_of(warehouse) as writes:
        runner.replay(
            warehouse.read(tables.POSTINGS),
            tables.POSTINGS,
            partial(ledger.maintain_turnover, warehouse),
            2,
        )
    assert writes[tables.STREAMED_POSTINGS] == [[], []]
    assert {columns for write in writes[tables.TURNOVER] for columns, _ in write} == {
        "on_date, account_rk"
    }
    assert to_multiset(warehouse.read(tables.TURNOVER)) == expected(
        tables.TURNOVER, worked.TURNOVER
    )


def test_rate_restatement_replaces_balances_without_shuffle(crowded, closed):
    crowded.conf.set(settings.BROADCAST_ROWS, "1")
    warehouse = create_example_warehouse(crowded, closed.root, stored=[tables.RATES])
    feed_df = frame(
        crowded,
        tables.RATE_FEED,
        [(1, datetime(2018, 2, 1), *worked.RATES[0][:3], 55, None)],
    )
    with writes_of(warehouse) as writes:
        restatement.restate_rates(warehouse, feed_df, PERIOD)
    assert writes[tables.BALANCES] == [[]]
    balances = sorted(
        warehouse.read(tables.BALANCES).filter("account_rk = 2").collect()
    )
    assert [row.balance_out_rub for row in balances] == [550, 660, 480, 480, 480]
    assert warehouse.read(tables.BALANCES).count() == len(worked.BALANCES)


def test_rate_restatement_replaces_turnover_without_shuffle(crowded, closed):
    crowded.conf.set(settings.BROADCAST_ROWS, "1")
    warehouse = create_example_warehouse(crowded, closed.root, stored=[tables.RATES])
    corrections = [
        (change_id, datetime(2018, 2, 1), *rate[:3], 55, None)
        for change_id, rate in enumerate(worked.RATES)
    ]
    with writes_of(warehouse) as writes:
        restatement.restate_rates(
            warehouse, frame(crowded, tables.RATE_FEED, corrections), PERIOD
        )
    assert writes[tables.TURNOVER] == [[]]
    restated_marts = [
        to_multiset(warehouse.read(mart, lineage=True))
        for mart in (tables.TURNOVER, tables.BALANCES)
    ]
    marts.rebuild(warehouse, PERIOD)
    assert [
        to_multiset(warehouse.read(mart, lineage=True))
        for mart in (tables.TURNOVER, tables.BALANCES)
    ] == restated_marts


def test_dropped_balances_partitions_scale_with_account_days(
    in_five_tasks, rough_folder
):
    assert parse_shuffles(
        get_query_plan(
            run_and_verify_query("dropped_balances", in_five_tasks, rough_folder)
        )
    )[0] == ("account_rk", 5)


def test_dropped_balances_does_not_explode_inactive_days(crowded, rough_folder):
    assert "explode(sequence(valid_from" not in get_query_plan(
        run_and_verify_query("dropped_balances", crowded, rough_folder)
    )


def test_original_and_restated_trial_balance_partitions_scale_with_account_days(
    in_five_tasks, rough_folder
):
    sequential_patch = mock.patch.object(
        reports, "side_by_side", lambda _, *steps: [step() for step in steps]
    )
    with sequential_patch, staged_by(reports) as plans:
        run_and_verify_query("f101_restatement_diff", in_five_tasks, rough_folder)
    assert [
        ("account_rk", 5) in parse_shuffles(plan)
        for plan in plans
        if "characteristic" in plan
    ] == [True, True]


def test_late_posting_merge_partitions_scale_with_booked_turnover_rows(
    crowded, tmp_path
):
    crowded.conf.set(settings.TASK_ROWS, "20")
    postings = [(jan(day), 1, 2, 5, 5) for day in range(1, 31)]
    rows_by_table = {
        tables.POSTINGS: postings,
        tables.ACCOUNTS: worked.ACCOUNTS,
        tables.POSTING_FEED: LATE_MESSAGES,
    }
    for table in INPUT_TABLES:
        write_table(tmp_path, table, rows_by_table.get(table, []))
    sequential_patch = mock.patch.object(
        reports, "side_by_side", lambda _, *steps: [step() for step in steps]
    )
    with sequential_patch, staged_by(reports) as plans:
        run_and_verify_query("f101_restatement_diff", crowded, str(tmp_path))
    merge_partitions, update_partitions = (
        [n for columns, n in parse_shuffles(plan) if columns == "on_date, account_rk"]
        for plan in plans[-2:]
    )
    assert merge_partitions == [3, 3]
    assert set(update_partitions) == {3}


def test_balance_interval_merge_partitions_scale_with_account_days(
    in_five_tasks, rough_folder, tmp_path
):
    warehouse = create_example_warehouse(in_five_tasks, tmp_path)
    with writes_of(warehouse) as writes:
        upkeep.store_balance_intervals(
            warehouse, Books(in_five_tasks, rough_folder).steps
        )
    assert [
        n
        for columns, n in writes[tables.BALANCE_INTERVALS][0]
        if columns == "account_rk"
    ][0] == 5


def test_balances_and_intervals_share_one_sort(crowded, rough_folder):
    plan = get_query_plan(upkeep.merge_steps(Books(crowded, rough_folder).steps))
    assert plan[: plan.index("Exchange")].count("Sort [") == 1


def test_backfill_closes_days_before_rejected_day_without_rereading_postings(
    spark, tmp_path
):
    warehouse = create_example_warehouse(spark, tmp_path)
    with mock.patch.object(
        warehouse, "read_days", wraps=warehouse.read_days
    ) as read_spy:
        with pytest.raises(recovery.DayRejectedError):
            recovery.resume_backfill(
                warehouse, PERIOD, sign_off=lambda day, _: day != jan(4)
            )
    assert [call.args[0] for call in read_spy.call_args_list].count(
        tables.POSTINGS
    ) == 1
    expected_rows = [row for row in worked.TURNOVER if row[0] < jan(4)]
    assert to_multiset(warehouse.read(tables.TURNOVER)) == expected(
        tables.TURNOVER, expected_rows
    )


@pytest.mark.parametrize("hot_key_rows", [5, 10**9])
def test_running_totals_partitions_scale_with_row_count(crowded, hot_key_rows):
    crowded.conf.set(settings.TASK_ROWS, "20")
    crowded.conf.set(settings.HOT_KEY_ROWS, str(hot_key_rows))
    df = crowded.range(100).selectExpr("least(id DIV 10, 5) AS page", "id")
    numbered_df = running_totals(
        df, ["page"], ["id"], {"line": F.lit(1)}, sizes=df.groupBy("page").count()
    )
    assert numbered_df.rdd.getNumPartitions() == 5
    assert to_multiset(numbered_df) == to_multiset(
        (page := min(n // 10, 5), n, n - 10 * page + 1) for n in range(100)
    )


def test_cycle_detection_partitions_scale_with_leg_count(crowded):
    crowded.conf.set(settings.TASK_ROWS, "2")
    cycle_df = frame(
        crowded,
        tables.POSTINGS,
        [(jan(1), (payer + 1) % 3, payer, 5, 5) for payer in range(3)],
    )
    with staged_by(circles) as plans:
        assert to_multiset(circles.find_posting_cycles(cycle_df)) == to_multiset(
            [(jan(1), 5, 0, 1, 2, 1)]
        )
    assert parse_shuffles(plans[0]) == [("oper_date, amount, account_rk", 3)]
    assert plans[0].rindex("HashAggregate") < plans[0].index("Exchange")


def test_balanced_postings_in_dominant_currency_are_filtered_before_shuffle(spark):
    accounts_df = frame(spark, tables.ACCOUNTS, worked.ACCOUNTS)
    unbalanced_rows = [
        (jan(1), 1, 3, 5, 6),
        (jan(1), 1, 3, None, None),
        (jan(1), 1, 2, 5, 5),
        (jan(1), 2, 1, 5, 5),
    ]
    postings_df = frame(
        spark, tables.POSTINGS, [(jan(1), 1, 3, 5, 5), *unbalanced_rows]
    )
    assert to_multiset(
        posting_checks._find_unbalanced_candidates(postings_df, accounts_df)
    ) == to_multiset(unbalanced_rows)
    result_df = posting_checks.find_unbalanced_postings(
        postings_df, accounts_df, frame(spark, tables.RATES, worked.RATES)
    )
    assert to_multiset(result_df.select(tables.POSTINGS.columns)) == to_multiset(
        unbalanced_rows
    )


def test_control_totals_do_not_shuffle_postings_by_credit_or_debit_account(
    crowded, rough_folder
):
    shuffles = parse_shuffles(
        get_query_plan(
            run_and_verify_query("daily_control_totals", crowded, rough_folder)
        )
    )
    assert shuffles
    assert not [
        columns
        for columns, _ in shuffles
        if re.search("(credit|debet)_account_rk", columns)
    ]


def test_currency_position_partitions_scale_with_account_days(
    in_five_tasks, rough_folder
):
    shuffles = parse_shuffles(
        get_query_plan(
            run_and_verify_query("currency_position", in_five_tasks, rough_folder)
        )
    )
    assert {("account_rk", 5), ("_entity", 5)} <= set(shuffles)


def test_currency_position_explodes_days_after_account_join(crowded, rough_folder):
    plan = get_query_plan(
        run_and_verify_query("currency_position", crowded, rough_folder)
    )
    assert plan.index("explode(sequence(valid_from") < plan.index(
        "SortMergeJoin [account_rk"
    )


def test_continuity_check_shuffles_by_account_only(crowded):
    corrupted_balances = [
        (*row[:2], 21, 20) if row[:2] == (jan(4), 1) else row for row in worked.BALANCES
    ]
    rows_by_table = {
        tables.BALANCES: corrupted_balances,
        tables.TURNOVER: worked.TURNOVER,
        tables.ACCOUNTS: worked.ACCOUNTS,
    }
    result_df = find_balance_discontinuities(
        *(frame(crowded, table, rows) for table, rows in rows_by_table.items()), PERIOD
    )
    assert {columns for columns, _ in parse_shuffles(get_query_plan(result_df))} <= {
        "account_rk",
        "moved_rk",
    }
    assert to_multiset(result_df) == to_multiset([(jan(4), 1, 21, 20, 20, 20)])
