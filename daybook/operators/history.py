"""Effective-dated (SCD Type 2) dimensions: accounts, exchange rates, currencies and the chart of accounts.

A version is *valid* from its start date to its end date, inclusive. A null end date is open-ended, and a
version that ends before it starts is never valid. Keys include the start date but not the end date, so
versions can overlap; the *effective* version on a day is the valid one with the latest start date.
Values are never forward-filled past a version's end date.

An entity has at most one version per start date, so per-entity state is bounded by the number of
calendar days regardless of the dimension's size.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from enum import Enum
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.accounts import extract_ledger_account
from daybook.operators.merge import latest_per_key
from daybook.operators.skew import SkewedFacts, HotKeyFinder, find_hot_keys
from daybook.period import Period
from daybook.sizing import spread
from daybook.sources.scratch import StagedResult, stage

OPEN_END = date.max

# Any interval between the years 1 and 9999 can be decomposed into blocks of up to 2^21 days.
_TOP_LEVEL = 21

# Entities with more versions than this are joined on 32-day buckets, so that each fact is compared
# with only a few versions instead of the full history.
LONG_HISTORY_THRESHOLD = 64


class Overlaps(Enum):
    """Strategy for handling multiple versions that are valid on the same day."""

    REPEAT = "repeat"
    """Return one row per valid version, like a plain SQL join."""
    LATEST = "latest"
    """Use only the effective version."""


@dataclass(frozen=True)
class DimensionHistory:
    """A dimension's rows and the names of its entity key, start date and end date columns."""

    rows: DataFrame
    key: str
    start: str = "data_actual_date"
    end: str = "data_actual_end_date"

    def within(self, period: Period) -> DimensionHistory:
        """Filter out versions that end before the period or start after it."""
        end_condition = f"{self.end} IS NULL OR {self.end} >= DATE '{period.first}'"
        return replace(
            self,
            rows=self.rows.filter(
                f"{self.start} <= DATE '{period.last}' AND ({end_condition})"
            ),
        )

    def versions(self, *columns: str, period: Period | None = None) -> DataFrame:
        """Return the versions that are valid on at least one day, within ``period`` if given.

        The result has the key, ``version_date`` (the start date), ``valid_from`` and ``valid_to`` (the
        validity interval, clipped to the period) and ``columns``.
        """
        df = self.rows
        start_sql = self.start
        end_sql = f"coalesce({self.end}, DATE '{OPEN_END}')"
        if period:
            df = self.within(period).rows
            start_sql = f"greatest({start_sql}, DATE '{period.first}')"
            end_sql = f"least({end_sql}, DATE '{period.last}')"
        return df.selectExpr(
            self.key,
            f"{self.start} AS version_date",
            f"{start_sql} AS valid_from",
            f"{end_sql} AS valid_to",
            *columns,
        ).filter("valid_from <= valid_to")

    def valid_on(self, day: date, *columns: str) -> DataFrame:
        """Return the key, ``version_date`` and ``columns`` of every version valid on ``day``."""
        return self.versions(*columns, period=Period.day(day)).drop(
            "valid_from", "valid_to"
        )

    def latest_in(self, period: Period, *columns: str) -> DataFrame:
        """Return the key and ``columns`` of each entity's latest version, by start date, valid within ``period``."""
        return self._latest(self.versions(*columns, period=period)).select(
            self.key, *columns
        )

    def in_force_on(self, day: date, *columns: str) -> DataFrame:
        """Return the key and ``columns`` of each entity's effective version on ``day``."""
        return self.latest_in(Period.day(day), *columns)

    def spans(self, *columns: str, period: Period | None = None) -> DataFrame:
        """Return ``versions`` clipped to the non-overlapping intervals in which each is effective.

        The effective version changes only when a version starts, or ends while an older one is still valid.
        From that day on, it is the most recently started version if that is still valid, and otherwise
        the latest of the day's candidates.
        """
        if period and len(period) == 1:
            return self._latest(self.versions(*columns, period=period))
        window_sql = f"PARTITION BY {self.key} ORDER BY day, version"
        return (
            self._candidates(columns, period)
            .selectExpr(
                "*",
                f"max(version) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS last_started",
                f"lead(day) OVER ({window_sql}) AS next_day",
            )
            .filter("next_day IS DISTINCT FROM day")
            .selectExpr(
                "*",
                "IF(last_started.valid_to >= day, last_started, version) AS in_force",
            )
            .selectExpr(
                self.key,
                "in_force.version_date",
                "day AS valid_from",
                "least(in_force.valid_to, next_day - 1) AS valid_to",
                *(f"in_force.{column}" for column in columns),
            )
        )

    def days(self, period: Period, *columns: str) -> DataFrame:
        """Return one row per entity and day of the period (``on_date``) that has an effective version."""
        return explode_days(self.spans(*columns, period=period))

    def lookup(
        self,
        *columns: str,
        period: Period | None = None,
        overlaps: Overlaps = Overlaps.LATEST,
    ) -> AsOfLookup:
        """Create an as-of lookup that adds ``columns`` to facts. All fact dates must fall within ``period``."""
        return AsOfLookup(self, columns, period, overlaps)

    def spread(
        self, df: DataFrame, period: Period, key: str | None = None
    ) -> DataFrame:
        """Repartition ``df`` by entity, with enough partitions for one row per entity and day of the period."""
        return spread(df, self.rows.count() * len(period), key or self.key)

    def _latest(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, [self.key], ["version_date"])

    def _candidates(self, columns: tuple[str, ...], period: Period | None) -> DataFrame:
        """Return each ``version`` on its start ``day``, plus older versions on days they may become effective again.

        Only a version that ends after its successor can resume. It is indexed under the few aligned
        blocks of 1, 2, 4, ... days that cover its interval (a dyadic decomposition). The day after a nested
        version ends is then probed against each block containing it, to find that block's latest version.
        This avoids pairwise comparisons, so the cost stays close to linear however versions are nested;
        without nesting there is no extra work.
        """
        window_sql = f"PARTITION BY {self.key} ORDER BY version_date"
        running_max_end = f"max(valid_to) OVER ({window_sql} ROWS UNBOUNDED PRECEDING)"
        first_block = "shiftright(unix_date(valid_from) - 1, level) + 1"
        block_after_end = "shiftright(unix_date(valid_to) + 1, level)"
        last_block = f"{block_after_end} - 1"

        def build_entry(
            condition: str,
            block: str,
            probe_date: str = "date(NULL)",
            indexed: bool = True,
        ) -> str:
            return f"IF({condition}, struct({block} AS block, {probe_date} AS day, {indexed} AS filed), NULL)"

        entries = (
            # At level -1 each version has its own block, which makes it the candidate for its start date.
            build_entry(
                "level < 0", "unix_date(version_date)", probe_date="valid_from"
            ),
            build_entry(
                f"level >= 0 AND can_resume AND {first_block} <= {last_block}",
                first_block,
            ),
            build_entry(
                f"level >= 0 AND can_resume AND {first_block} < {last_block}",
                last_block,
            ),
            build_entry(
                "level >= 0 AND nested",
                block_after_end,
                probe_date="valid_to + 1",
                indexed=False,
            ),
        )
        latest_in_block = f"max(IF(filed, version, NULL)) OVER (PARTITION BY {self.key}, level, block)"
        return (
            self.versions(*columns, period=period)
            .selectExpr(
                "*",
                f"struct({', '.join(['version_date', 'valid_to', *columns])}) AS version",
                f"valid_to > lead(valid_to) OVER ({window_sql}) AS can_resume",
                f"valid_to < {running_max_end} AS nested",
            )
            .selectExpr(
                "*",
                f"explode(sequence(-1, IF(can_resume OR nested, {_TOP_LEVEL}, -1))) AS level",
            )
            .selectExpr(
                self.key, "level", "version", f"inline(array({', '.join(entries)}))"
            )
            .filter("block IS NOT NULL")
            .selectExpr(self.key, "day", f"{latest_in_block} AS version")
            .filter("day IS NOT NULL AND version IS NOT NULL")
        )


def account_history(accounts: DataFrame) -> DimensionHistory:
    """Return the account dimension history, with ``ledger_account`` added to each version."""
    return DimensionHistory(
        accounts.withColumn("ledger_account", extract_ledger_account()), "account_rk"
    )


def currency_history(df: DataFrame) -> DimensionHistory:
    """Return the dimension history for exchange rates or currencies, both keyed by ``currency_rk``."""
    return DimensionHistory(df, "currency_rk")


def chart_history(chart: DataFrame) -> DimensionHistory:
    """Return the chart of accounts history, with ``ledger_account`` cast to string to match account numbers."""
    with_string_key = chart.withColumn(
        "ledger_account", F.col("ledger_account").cast("string")
    )
    return DimensionHistory(with_string_key, "ledger_account", "start_date", "end_date")


def explode_days(
    intervals: DataFrame, start_column: str = "valid_from", end_column: str = "valid_to"
) -> DataFrame:
    """Explode each interval into one row per day, with ``on_date`` as the first column."""
    other_columns = [
        column
        for column in intervals.columns
        if column not in (start_column, end_column)
    ]
    return intervals.selectExpr(
        f"explode(sequence({start_column}, {end_column})) AS on_date", *other_columns
    )


def stage_days(intervals: DataFrame) -> StagedResult:
    """Return the ``explode_days`` rows and their count. Only the intervals are staged; they are exploded on read."""
    staged = stage(
        intervals, days=F.expr("coalesce(sum(datediff(valid_to, valid_from) + 1), 0)")
    )
    return StagedResult(explode_days(staged.frame), staged.metrics["days"], {})


def merge_adjacent(intervals: DataFrame, key: str, *value_columns: str) -> DataFrame:
    """Merge each entity's adjacent intervals that have equal ``value_columns``.

    Intervals run from ``valid_from`` to ``valid_to`` and must not overlap. Value comparison is null-safe.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    value = F.struct(*value_columns)

    def can_merge(
        neighbour_day: Column, day: Column, neighbour_value: Column
    ) -> Column:
        return neighbour_day.over(window).eqNullSafe(day) & neighbour_value.over(
            window
        ).eqNullSafe(value)

    boundaries = intervals.select(
        key,
        "valid_from",
        "valid_to",
        *value_columns,
        (
            ~can_merge(F.lag("valid_to"), F.date_sub("valid_from", 1), F.lag(value))
        ).alias("opens"),
        (
            ~can_merge(F.lead("valid_from"), F.date_add("valid_to", 1), F.lead(value))
        ).alias("closes"),
    ).filter("opens OR closes")
    merged_end = F.when(F.col("closes"), F.col("valid_to")).otherwise(
        F.lead("valid_to").over(window)
    )
    return (
        boundaries.withColumn("valid_to", merged_end)
        .filter("opens")
        .drop("opens", "closes")
    )


@dataclass(frozen=True)
class _DimensionStats:
    """Join statistics: an upper bound on a dimension's ``rows`` and the number of entities with a ``long`` history.

    ``long_histories`` lists each such ``_entity`` with the ``_last_bucket`` in which one of its versions starts.
    """

    rows: int
    long: int = 0
    long_histories: DataFrame | None = None


@dataclass(frozen=True)
class AsOfLookup:
    """As-of join that adds dimension columns to facts by each fact's date; they are null if no version matches."""

    history: DimensionHistory
    columns: tuple[str, ...]
    period: Period | None
    overlaps: Overlaps

    def join_daily(self, facts: DataFrame, date_column: str = "on_date") -> DataFrame:
        """Join facts that have one row per entity and day. There are no hot keys, so Spark picks the join strategy."""
        key = self.history.key
        join_condition = F.expr(
            f"{key} = _entity AND {date_column} BETWEEN _valid_from AND _valid_to"
        )
        intervals = self._intervals("_entity")
        if self.period:
            intervals = self.history.spread(intervals, self.period, "_entity")
        joined = facts.join(intervals, join_condition, "left")
        return joined.drop("_entity", "_valid_from", "_valid_to")

    def join(
        self,
        facts: DataFrame,
        date_column: str,
        key: str | None = None,
        prefix: str = "",
        hot: HotKeyFinder | None = None,
    ) -> DataFrame:
        """Join possibly skewed facts on their entity column ``key``, prepending ``prefix`` to the added column names.

        Estimates the dimension's size first to choose between a broadcast join and a salted shuffle join.
        See ``SkewedFacts`` for that choice and for ``hot``, the hot key finder.
        """
        key, stats = key or self.history.key, self._shape
        hot = hot or cache(lambda: find_hot_keys(facts, [key]))
        indexed_facts = facts
        join_keys = [key]
        intervals = self.indexed_intervals(key, prefix)
        if stats.long:
            long_histories = stats.long_histories.withColumnRenamed("_entity", key)
            with_last_bucket = SkewedFacts(facts, join_keys, hot=hot).join(
                long_histories, stats.long
            )
            indexed_facts = with_last_bucket.withColumn(
                "_bucket", _bucket(date_column)
            ).drop("_last_bucket")
            join_keys = [key, "_bucket"]
        range_condition = F.expr(f"{date_column} BETWEEN _valid_from AND _valid_to")
        joined = SkewedFacts(indexed_facts, join_keys, hot=hot).join(
            intervals, stats.rows, where=range_condition
        )
        return joined.drop("_bucket", "_valid_from", "_valid_to")

    def indexed_intervals(self, key: str, prefix: str = "") -> DataFrame:
        """Return the dimension side of ``join``, with one row per interval and ``_bucket`` if any history is long."""
        intervals = self._intervals(key, prefix)
        stats = self._shape
        if not stats.long:
            return intervals
        # There are no hot keys here: an entity's interval count is bounded by the number of calendar days.
        long_histories = stats.long_histories.withColumnRenamed("_entity", key)
        with_last_bucket = SkewedFacts(intervals, [key], hot=lambda: None).join(
            long_histories, stats.long
        )
        buckets = F.explode(F.sequence(_bucket("_valid_from"), _bucket("_valid_to")))
        return with_last_bucket.withColumn("_bucket", buckets).drop("_last_bucket")

    def _intervals(self, key: str, prefix: str = "") -> DataFrame:
        return self._resolved.selectExpr(
            f"{self.history.key} AS {key}",
            "valid_from AS _valid_from",
            "valid_to AS _valid_to",
            *(f"{column} AS {prefix}{column}" for column in self.columns),
        )

    @cached_property
    def _resolved(self) -> DataFrame:
        resolve = (
            self.history.spans
            if self.overlaps is Overlaps.LATEST
            else self.history.versions
        )
        return resolve(
            *(column for column in self.columns if column != "version_date"),
            period=self.period,
        )

    @cached_property
    def _shape(self) -> _DimensionStats:
        # Each version yields at most two spans: one at its start, and one for an older version resuming after its end.
        versions = self.history.versions(period=self.period)
        if self.period and len(self.period) <= LONG_HISTORY_THRESHOLD:
            return _DimensionStats(2 * versions.count())
        start_bucket = _bucket_number_sql("valid_from")
        end_bucket = _bucket_number_sql("valid_to")
        bucket_range = f"(max({start_bucket}) - min({start_bucket}))"
        # Disjoint spans split an entity's buckets between them; overlapping versions may each cover every bucket.
        extra_rows = (
            bucket_range
            if self.overlaps is Overlaps.LATEST
            else f"least(sum({end_bucket} - {start_bucket}), count(1) * {bucket_range})"
        )
        entity_stats = versions.groupBy(F.col(self.history.key).alias("_entity")).agg(
            F.expr(f"count(1) > {LONG_HISTORY_THRESHOLD} AS long"),
            F.expr(
                f"2 * count(1) + IF(count(1) > {LONG_HISTORY_THRESHOLD}, {extra_rows}, 0) AS rows"
            ),
            F.expr(f"max({start_bucket}) AS _last_bucket"),
        )
        staged = stage(
            entity_stats, size=F.expr("coalesce(sum(rows), 0)"), long=F.count_if("long")
        )
        long_histories = staged.frame.filter("long").select("_entity", "_last_bucket")
        return _DimensionStats(
            staged.metrics["size"], staged.metrics["long"], long_histories
        )


def _bucket(date_column: str) -> Column:
    """Return the secondary join key: the date's bucket capped at ``_last_bucket``, or 0 for a short history."""
    return F.expr(
        f"IF(_last_bucket IS NULL, 0, least({_bucket_number_sql(date_column)}, _last_bucket))"
    )


def _bucket_number_sql(date_column: str) -> str:
    """Return the SQL expression for a date's 32-day bucket number."""
    return f"shiftright(unix_date({date_column}), 5)"
