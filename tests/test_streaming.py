"""Tests that streaming jobs are idempotent when Spark replays a micro-batch after a crash."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from daybook import Warehouse
from daybook.functions.accounts import LIABILITY
from daybook.plans import marts, restatement
from daybook.sources import tables
from daybook.streaming import ledger, monitors, runner
from tests import worked_ledger as worked
from tests.support import to_multiset, expected, frame, jan
from tests.worked_ledger import PERIOD, create_example_warehouse

NINE = datetime(2018, 1, 4, 9, 30)
TEN = datetime(2018, 1, 4, 10, 30)
MESSAGE = (1, NINE, jan(2), 9, 1, 5, 5)
INCOMPLETE_MESSAGE = (2, NINE, jan(1), None, 1, 5, 5)
SAME_PAYLOAD_MESSAGE = (3, TEN, *MESSAGE[2:])


class StreamingJobHarness:
    """Run a job on a file source, optionally crashing after a micro-batch is applied but before it is committed."""

    def __init__(self, spark, folder, feed, job):
        self.spark = spark
        self.folder = str(folder / "inbox")
        self.feed = feed
        self.job = job

    def deliver(self, rows, crash=False):
        frame(self.spark, self.feed, rows).write.mode("append").parquet(self.folder)
        if crash:
            with (
                mock.patch.object(ledger, "start", self._crashing_start),
                mock.patch.object(monitors, "start", self._crashing_start),
                pytest.raises(StreamingQueryException, match="made-up crash"),
            ):
                self._drain()
        self._drain()

    def _drain(self):
        self.job(
            runner.watch_folder(self.spark, self.folder, self.feed)
        ).awaitTermination()

    def _crashing_start(
        self, warehouse, name, stream_df, apply_batch, trigger_interval
    ):
        def apply_and_crash(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        # Crash only this job's stream, as other tests may be running streams in the background.
        should_crash = warehouse is self.job.args[0]
        return runner.start(
            warehouse,
            name,
            stream_df,
            apply_and_crash if should_crash else apply_batch,
            trigger_interval,
        )


def test_messages_are_stored_exactly_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    harness = StreamingJobHarness(
        spark, tmp_path, tables.POSTING_FEED, partial(ledger.ingest_postings, warehouse)
    )
    harness.deliver([MESSAGE, MESSAGE, INCOMPLETE_MESSAGE], crash=True)
    harness.deliver([MESSAGE, SAME_PAYLOAD_MESSAGE, INCOMPLETE_MESSAGE])
    assert to_multiset(warehouse.read(tables.LATE_POSTINGS)) == to_multiset(
        [(*MESSAGE, 2), (*SAME_PAYLOAD_MESSAGE, 2)]
    )
    quarantine = tables.quarantine_table_for(tables.POSTING_FEED)
    assert to_multiset(warehouse.read(quarantine)) == to_multiset(
        [(*INCOMPLETE_MESSAGE, "not_null", "credit_account_rk")]
    )


def test_turnover_is_summed_before_rounding(spark, tmp_path):
    warehouse = create_example_warehouse(spark, tmp_path)
    harness = StreamingJobHarness(
        spark, tmp_path, tables.POSTINGS, partial(ledger.maintain_turnover, warehouse)
    )
    min_unit_posting = (jan(2), 6, 5, None, "0.00000001")
    harness.deliver([min_unit_posting])
    harness.deliver([min_unit_posting], crash=True)
    expected_rows = [
        (jan(2), 5, 0, 0, "0.00000002", "0.00000001"),
        (jan(2), 6, None, None, 0, 0),
    ]
    assert to_multiset(warehouse.read(tables.TURNOVER)) == expected(
        tables.TURNOVER, expected_rows
    )
    marts.fill_turnover(create_example_warehouse(spark, tmp_path, postings=[]), jan(2))
    assert to_multiset(warehouse.read(tables.TURNOVER)) == expected(
        tables.TURNOVER, expected_rows
    )


def test_restatement_applies_streamed_turnover_to_balances(spark, closed, tmp_path):
    StreamingJobHarness(
        spark, tmp_path, tables.POSTINGS, partial(ledger.maintain_turnover, closed)
    ).deliver([MESSAGE[2:]])
    changes_df = restatement.restate_postings(
        closed, frame(spark, tables.POSTING_FEED, []), PERIOD
    )
    assert to_multiset(changes_df) == to_multiset(
        (jan(day), 1, "changed", 20, 25, 20, 25) for day in (2, 3, 4)
    )


def test_backdated_posting_updates_all_later_balances(spark, closed, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        tables.POSTING_FEED,
        partial(ledger.maintain_marts, closed, period=PERIOD),
    )
    harness.deliver([MESSAGE, (4, TEN, jan(40), 9, 1, 99, 99)], crash=True)
    balances = sorted(closed.read(tables.BALANCES).filter("account_rk = 1").collect())
    assert [row.balance_out for row in balances] == [100, 200, 25, 25, 25]


def test_older_change_does_not_overwrite_newer_change(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        tables.ACCOUNT_FEED,
        partial(ledger.maintain_accounts, warehouse),
    )
    newer_version = worked.version(1, worked.LONG_AGO, jan(9), LIABILITY, 2)
    harness.deliver([(1, TEN, *newer_version)])
    harness.deliver([(2, NINE, *worked.ACCOUNTS[0])], crash=True)
    assert to_multiset(warehouse.read(tables.ACCOUNTS, lineage=True)) == to_multiset(
        [(*newer_version, TEN, 1)]
    )


def test_lateness_counts_each_message_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        tables.POSTING_FEED,
        partial(monitors.watch_lateness, warehouse),
    )
    harness.deliver([MESSAGE, (4, TEN, jan(4), 9, 1, 5, 5)], crash=True)
    harness.deliver([MESSAGE, INCOMPLETE_MESSAGE])
    expected_rows = [
        (NINE.replace(minute=0), 2, 1, 1, jan(2)),
        (TEN.replace(minute=0), 1, 0, 0, None),
    ]
    assert to_multiset(warehouse.read(monitors.LATENESS)) == to_multiset(expected_rows)


def test_alerts_handle_out_of_order_events(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    harness = StreamingJobHarness(
        spark, tmp_path, tables.RUN_LOG, partial(monitors.watch_runs, warehouse)
    )

    def make_event(log_id, name, started_at, extra=None):
        return (
            log_id,
            "load",
            None,
            name,
            started_at,
            None if name == "START" else started_at,
            None,
            extra,
            NINE,
        )

    def read_alerts():
        return dict(warehouse.read(monitors.ALERTS).select("log_id", "alert").collect())

    harness.deliver(
        [make_event(1, "START", NINE), make_event(4, "ERROR", TEN, "parent_log_id=3")]
    )
    assert read_alerts() == {1: "unfinished"}
    harness.deliver([make_event(2, "END", NINE)])
    assert read_alerts() == {}
    harness.deliver([make_event(3, "START", TEN)], crash=True)
    assert read_alerts() == {3: "failed"}
