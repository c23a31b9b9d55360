"""Tests for the physical plans of core calculations and for job-level scan and shuffle metrics."""

from __future__ import annotations

import re
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from daybook import Period
from daybook.books import Books
from daybook.operators.legs import convert_legs
from daybook.reports.queries import top_accounts_by_ledger
from daybook.sources.tables import BALANCES, LATE_POSTINGS, POSTINGS
from tests import workload


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_turnover_uses_single_scan_with_date_pushdown_and_partial_aggregation(
    spark, small_folder, plan_of
):
    plan = plan_of(Books(spark, small_folder).turnover, "formatted")
    assert plan.count("ft_posting_f") == 1
    assert (
        "GreaterThanOrEqual(oper_date,2018-01-01), LessThanOrEqual(oper_date,2018-01-31)"
        in plan
    )
    assert "partial_sum" in plan
    assert "account_number" not in plan


def test_balance_plan_size_is_independent_of_period_length(
    spark, small_folder, plan_of
):
    week, month = (
        Period(date(2018, 1, 1), date(2018, 1, last_day)) for last_day in (7, 31)
    )
    plans = [
        plan_of(Books(spark, small_folder, period).balances) for period in (week, month)
    ]
    assert plans[0].count("\n") == plans[1].count("\n")
    # The explode into daily rows runs after all shuffles, so it appears above them in the plan.
    assert plans[1].index("Generate explode(sequence") < plans[1].index("Exchange")


def test_large_dimensions_use_equi_joins_without_broadcast(
    spark_at_scale, small_folder, plan_of
):
    dataset = Books(spark_at_scale, small_folder)
    for result_df in (
        dataset.balance_mart,
        convert_legs(dataset.postings, dataset.accounts, dataset.rates),
    ):
        assert not re.search(
            "Broadcast|Cartesian|Python|SinglePartition", plan_of(result_df)
        )


def test_top_accounts_applies_group_limit_before_shuffle(spark, small_folder, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(top_accounts_by_ledger(spark, small_folder)),
    )


@pytest.fixture(scope="module")
def figures(small_folder, tmp_path_factory):
    event_log_dir = tmp_path_factory.mktemp("events")
    command = [sys.executable, "-m", workload.__name__, small_folder, event_log_dir]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True)
    return workload.read_workload_metrics(event_log_dir)


@pytest.mark.parametrize("name", workload.QUERIES)
def test_postings_are_scanned_at_most_twice_without_broadcast(
    spark, small_folder, figures, name
):
    assert (
        0
        < figures[name][POSTINGS.name]
        <= 2 * Books(spark, small_folder).postings.count()
    )


def test_single_late_message_does_not_shuffle_unaffected_rows_or_rescan_earlier_loads(
    figures,
):
    assert figures[workload.SINGLE_MESSAGE_WORKLOAD][BALANCES.name] > 1000
    assert (
        figures[workload.SINGLE_MESSAGE_WORKLOAD][workload.MAX_SHUFFLED_ROWS_METRIC]
        < 40
    )
    assert figures[workload.SINGLE_MESSAGE_WORKLOAD][LATE_POSTINGS.name] <= 2
