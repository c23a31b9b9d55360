"""Incremental restatement of closed marts after retroactive input changes.

Each job produces the same marts as a full backfill. ``period`` covers closed days and starts on the
day after the opening snapshot; it is extended to include days closed after its end. No job
rereads the booked postings: account-currency totals come from the turnover mart. Only affected
accounts are recomputed, from the first affected day, and only changed partitions are rewritten.
If an earlier job left days stale by recomputing a day but not the following ones, all accounts
are recomputed from that point on.

The jobs return the changed balance rows in the ``compare_balances`` output format. They are
safe to rerun after a failure.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.balances import balance_steps, compare_balances, opening_balances
from daybook.operators.history import account_history, stage_days
from daybook.operators.merge import union_by_name
from daybook.operators.turnover import convert_totals
from daybook.period import ONE_DAY, Period
from daybook.plans import feeds, progress
from daybook.plans.increments import stage_turnover_increment
from daybook.plans.merging import MergeResult
from daybook.plans.parallel import side_by_side
from daybook.plans.run_log import DailyRuns, logged
from daybook.sizing import coalesce_for_write, spread
from daybook.sources.key_sets import KeySet
from daybook.sources.schema import Table
from daybook.sources.scratch import StagedResult, stage
from daybook.sources.tables import ACCOUNTS, BALANCES, RATES, SNAPSHOTS, TURNOVER
from daybook.sources.upserts import stage_for_table, upsert
from daybook.sources.warehouse import Warehouse, collect_partition_names


def restate_postings(
    warehouse: Warehouse, feed: DataFrame, period: Period
) -> DataFrame:
    """Load the feed's late postings and propagate them from their booking days to the end of the period."""
    period = _extend_to_later_closed_days(warehouse, period)
    with _logged_restatement(warehouse, "restate_postings", period) as restatement:
        feeds.load_posting_feed(warehouse, feed)
        watermarks = progress.counted_loads(warehouse)
        pending = feeds.read_late_postings(
            warehouse, period, after_load=min(watermarks.get(day, 0) for day in period)
        )
        booking_days, last_load = pending.agg(
            F.collect_set("oper_date"), F.max("load_no")
        ).first()
        stored = warehouse.read(TURNOVER, booking_days, lineage=True)
        turnover = stage_turnover_increment(
            warehouse, stored, pending, "load_no", period
        )
        changes = restatement.apply(
            _clip_period_start(turnover.metrics["earliest"], period), turnover, turnover
        )
        if last_load:
            progress.mark_counted(warehouse, period, last_load)
        return changes


def restate_rates(warehouse: Warehouse, feed: DataFrame, period: Period) -> DataFrame:
    """Merge rate corrections and reconvert amounts in the affected currencies, including opening balances."""
    period = _extend_to_later_closed_days(warehouse, period)
    with _logged_restatement(warehouse, "restate_rates", period) as restatement:
        merged = feeds.load_rate_feed(warehouse, feed)
        days = _clip_period_start(_earliest_start(merged), period)
        snapshot = merged.winners.matching(
            warehouse.read_days(SNAPSHOTS, Period.day(period.eve)), "currency_rk"
        )
        versions = merged.winners.matching(
            account_history(warehouse.read(ACCOUNTS)).within(days).rows, "currency_rk"
        )
        accounts = stage(
            union_by_name([snapshot, versions]).select("account_rk").distinct()
        )
        opening = (
            opening_balances(snapshot, warehouse.read(RATES), period.eve)
            if days == period
            else None
        )
        return restatement.apply(
            days, accounts, restatement.reconverted(days, accounts), opening
        )


def restate_accounts(
    warehouse: Warehouse, feed: DataFrame, period: Period
) -> DataFrame:
    """Merge account changes and recompute the affected accounts, dropping balances outside their validity ranges."""
    period = _extend_to_later_closed_days(warehouse, period)
    with _logged_restatement(warehouse, "restate_accounts", period) as restatement:
        merged = feeds.load_account_feed(warehouse, feed)
        days = _clip_period_start(_earliest_start(merged), period)
        return restatement.apply(
            days, merged.winners, restatement.reconverted(days, merged.winners)
        )


@dataclass(frozen=True)
class _ReconvertedTurnover(StagedResult):
    """Changed turnover rows, plus the full turnover (``whole``) of the affected ``accounts`` on the same days.

    The full turnover can replace stored rows by account, which avoids a join on account and date.
    """

    accounts: KeySet
    whole: StagedResult


@dataclass(frozen=True)
class _Restatement:
    warehouse: Warehouse
    period: Period
    turnover_runs: DailyRuns
    balance_runs: DailyRuns

    def reconverted(self, days: Period, accounts: StagedResult) -> _ReconvertedTurnover:
        """Reconvert the accounts' turnover and return the rows whose rouble amounts changed."""
        warehouse = self.warehouse
        rub_amounts = F.struct("credit_amount_rub", "debet_amount_rub")
        inputs = warehouse.read_days(TURNOVER, days, lineage=True), warehouse.read(
            ACCOUNTS
        )
        affected_keys = KeySet.of(accounts, "account_rk", among=inputs)
        stored, versions = map(affected_keys.matching, inputs)
        converted = convert_totals(
            stored.withColumn("before", rub_amounts),
            versions,
            warehouse.read(RATES),
            days,
        )
        flagged = converted.withColumn(
            "changed", ~rub_amounts.eqNullSafe(F.col("before"))
        ).drop("before")
        # A changed row replaces all stored rows for its account and date, including duplicates from overlapping rates.
        should_keep = F.col("changed") == F.max("changed").over(
            Window.partitionBy("account_rk", "on_date")
        )
        staged = stage(
            flagged.withColumn("stays", should_keep).filter("stays").drop("stays"),
            changed=F.count_if("changed"),
            partitions=collect_partition_names(TURNOVER, F.col("changed")),
        )
        changed = staged.frame.filter("changed").drop("changed")
        all_rows = staged.frame.drop("changed")
        return _ReconvertedTurnover(
            changed,
            staged.metrics["changed"],
            staged.metrics,
            affected_keys,
            staged.narrowed(all_rows),
        )

    def apply(
        self,
        days: Period,
        accounts: StagedResult,
        turnover: StagedResult,
        opening: DataFrame | None = None,
    ) -> DataFrame:
        """Recompute the accounts' balances from the changed ``turnover`` and ``opening`` rows; write both marts."""
        warehouse = self.warehouse
        stale_days = progress.stale_days(warehouse).intersection(self.period)
        days = Period(min({days.first} | stale_days), days.last)
        inputs = (
            warehouse.read_days(BALANCES, days.with_eve),
            warehouse.read_days(TURNOVER, days),
            warehouse.read(ACCOUNTS),
        )
        affected_keys = (
            None if stale_days else KeySet.of(accounts, "account_rk", among=inputs)
        )
        old_balances, movements, versions = (
            map(affected_keys.matching, inputs) if affected_keys else inputs
        )
        prior_day_balances = old_balances.filter(F.col("on_date") == days.eve)
        if opening is not None:
            prior_day_balances = stage(opening).patch(prior_day_balances, *BALANCES.key)
        replace_by_account = isinstance(turnover, _ReconvertedTurnover)
        movements = (
            turnover.whole.frame
            if replace_by_account and affected_keys
            else turnover.patch(movements, *TURNOVER.key)
        )
        new_balances = stage_days(
            balance_steps(
                prior_day_balances, movements, versions, days, with_opening=True
            )
        )
        changes = stage_for_table(
            BALANCES,
            compare_balances(
                old_balances,
                spread(new_balances.frame, new_balances.rows, *BALANCES.key),
            ),
        )

        def write_marts() -> None:
            # Write turnover last, so a rerun after a failure detects the same changes.
            self._replace(
                BALANCES, changes.metrics["partitions"], affected_keys, new_balances
            )
            if replace_by_account:
                self._replace(
                    TURNOVER,
                    turnover.metrics["partitions"],
                    turnover.accounts,
                    turnover.whole,
                )
            else:
                upsert(warehouse, TURNOVER, turnover)
            progress.mark_current(warehouse, self.period)

        def count_changes_per_day() -> list[dict[date, int]]:
            return [
                dict(staged.frame.groupBy("on_date").count().collect())
                for staged in (turnover, changes)
            ]

        _, (turnover_counts, balance_counts) = side_by_side(
            warehouse.spark, write_marts, count_changes_per_day
        )
        self.turnover_runs.finish(turnover_counts)
        self.balance_runs.finish(balance_counts)
        return changes.frame

    def _replace(
        self,
        mart: Table,
        days: list[str],
        affected_keys: KeySet | None,
        staged: StagedResult,
    ) -> None:
        """Overwrite the affected accounts (all if ``None``) on ``days`` with the ``staged`` rows, without a shuffle."""
        if not days:
            return
        df = coalesce_for_write(staged.frame, staged.rows).filter(
            F.col("on_date").isin([date.fromisoformat(day) for day in days])
        )
        if affected_keys:
            df = affected_keys.others(
                self.warehouse.read(mart, days, lineage=True)
            ).unionByName(df)
        self.warehouse.replace(mart, df, days, arranged=True)


@contextmanager
def _logged_restatement(
    warehouse: Warehouse, job: str, period: Period
) -> Iterator[_Restatement]:
    """Yield a restatement logged as one run per mart and day, since it brings the whole period up to date."""
    runs = [DailyRuns(mart, period, f"job={job}") for mart in (TURNOVER, BALANCES)]
    with logged(warehouse, *chain(*runs)):
        yield _Restatement(warehouse, period, *runs)


def _extend_to_later_closed_days(warehouse: Warehouse, period: Period) -> Period:
    """Extend the period over the consecutive closed days after it, whose cumulative balances would otherwise go stale."""
    later_days = [
        day
        for day in map(date.fromisoformat, warehouse.partitions(BALANCES))
        if day > period.last
    ]
    closed_days = warehouse.rows_per_day(BALANCES, later_days)
    last_day = period.last
    while last_day + ONE_DAY in closed_days:
        last_day += ONE_DAY
    return Period(period.first, last_day)


def _earliest_start(merged: MergeResult) -> date | None:
    """Return the changes' earliest start date. Changes keep their version's start date, so earlier days are unaffected."""
    return merged.winners.frame.agg(F.min("data_actual_date")).first()[0]


def _clip_period_start(earliest: date | None, period: Period) -> Period:
    """Return the period from ``earliest`` onward, or just its last day if no day in it is affected."""
    return Period(
        min(max(earliest or period.last, period.first), period.last), period.last
    )
