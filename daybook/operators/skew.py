"""Skew-resistant joins and running totals.

Key skew is normal in a ledger: a settlement account appears in a large share of all postings.
Aggregations need no special handling, because Spark partially aggregates each key before the
shuffle. This module handles skew in joins and window functions over individual postings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook import settings
from daybook.sizing import shuffle_tasks, spread
from daybook.sources.scratch import stage, stage_as_table

_SAMPLES_PER_SLICE = 100


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the ``keys`` values that have too many rows for a single task."""

    keys: Sequence[str]
    hashes: list[int]
    tasks_for_largest: int
    tasks_for_all: int

    @property
    def test(self) -> Column:
        """A predicate that is true for rows with a hot key."""
        return F.xxhash64(*self.keys).isin(self.hashes)


HotKeyFinder = Callable[[], HotKeys | None]


def find_hot_keys(
    frame: DataFrame, keys: Sequence[str], weight: str = "1"
) -> HotKeys | None:
    """Find, in one pass, any keys that would fill more than half of an average shuffle partition.

    There are at most twice as many hot keys as partitions, so their hashes can be inlined in the query plan.
    If the input is already aggregated by key, ``weight`` names the row count column.
    """
    max_hot_keys = 2 * settings.shuffle_partitions(frame.sparkSession)
    min_rows = settings.hot_key_rows(frame.sparkSession)
    weighted = frame.select(
        F.xxhash64(*keys).alias("hash"), F.expr(weight).alias("weight")
    )
    candidates = (
        weighted.rollup("hash")
        .agg(F.sum("weight").alias("size"))
        .filter(F.col("size") > min_rows)
    )
    top_sizes = dict(candidates.orderBy(F.desc("size"), "hash").take(max_hot_keys + 1))
    rows_per_task = max(min_rows, top_sizes.pop(None, 0) // max_hot_keys)
    sizes = {
        key_hash: size for key_hash, size in top_sizes.items() if size > rows_per_task
    }
    if not sizes:
        return None
    return HotKeys(
        keys,
        list(sizes),
        tasks_for_largest=math.ceil(max(sizes.values()) / rows_per_task),
        tasks_for_all=math.ceil(sum(sizes.values()) / rows_per_task),
    )


class SkewedFacts:
    """Fact rows with possible key skew, for joining to lookup tables that have few rows per key.

    A lookup known to be small is broadcast, which avoids shuffling the facts. Otherwise both
    sides are shuffled and the hot keys are salted: their fact rows are distributed across several
    tasks, and the matching lookup rows are replicated to each task.

    Detecting hot keys requires a scan of the facts. When chaining joins, pass the original facts
    as ``source`` so that this scan does not recompute the earlier joins. Alternatively, pass
    ``hot``, a callable that returns the hot values of the leading keys without an extra scan.
    Passing the row count as ``rows`` gives the shuffle enough tasks to sort in memory.
    """

    def __init__(
        self,
        frame: DataFrame,
        keys: Sequence[str],
        source: DataFrame | None = None,
        hot: HotKeyFinder | None = None,
        rows: int = 0,
    ) -> None:
        self.frame = frame
        self.rows = rows
        self.keys = list(keys)
        self._find_hot = hot or (
            lambda: find_hot_keys(frame if source is None else source, keys)
        )

    def join(
        self,
        lookup: DataFrame,
        max_rows: float,
        how: str = "left",
        where: Column | None = None,
    ) -> DataFrame:
        """Join on key equality and ``where``. ``max_rows`` is an upper bound on the lookup's row count."""
        use_broadcast = max_rows <= settings.broadcast_rows(self.frame.sparkSession)
        facts, keys = (
            (self._unmoved(), self.keys)
            if use_broadcast
            else (self._salted(), self._shuffle_keys)
        )
        if not use_broadcast and self._hot:
            max_salt = F.when(
                self._hot.test, self._hot.tasks_for_largest - 1
            ).otherwise(0)
            lookup = lookup.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), max_salt))
            )
        if not use_broadcast:
            facts = spread(facts, self.rows, *keys)
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        lookup = lookup.withColumnsRenamed(key_aliases).hint(
            "broadcast" if use_broadcast else "merge"
        )
        condition = F.expr(
            " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
        )
        if where is not None:
            condition &= where
        return facts.join(lookup, condition, how).drop("_salt", *key_aliases.values())

    @cached_property
    def _hot(self) -> HotKeys | None:
        hot = self._find_hot()
        return hot and replace(hot, keys=self.keys[: len(hot.keys)])

    @property
    def _shuffle_keys(self) -> list[str]:
        return [*self.keys, "_salt"] if self._hot else self.keys

    def _unmoved(self) -> DataFrame:
        return self.frame

    def _salted(self) -> DataFrame:
        if not self._hot:
            return self.frame
        # The hash spreads the rows of one input partition, and the partition ID spreads duplicate rows.
        # Both are stable across task retries.
        salt = F.pmod(
            F.hash(*self.frame.columns).cast("long") + F.spark_partition_id(),
            self._hot.tasks_for_largest,
        )
        return self.frame.withColumn("_salt", F.when(self._hot.test, salt).otherwise(0))


class CachedFacts(SkewedFacts):
    """Fact rows cached for repeated joins within a ``with`` block.

    The facts are shuffled at most once: the cache keeps them partitioned and sorted by the join keys.
    """

    def __enter__(self) -> CachedFacts:
        self._cached: dict[str, DataFrame] = {}
        return self

    def __exit__(self, *_: object) -> None:
        for frame in self._cached.values():
            frame.unpersist()

    def _unmoved(self) -> DataFrame:
        if "unmoved" not in self._cached:
            self._cached["unmoved"] = self.frame.persist()
        return self._cached["unmoved"]

    def _salted(self) -> DataFrame:
        if "salted" not in self._cached:
            num_partitions = settings.shuffle_partitions(self.frame.sparkSession)
            keys = self._shuffle_keys
            self._cached["salted"] = (
                super()
                ._salted()
                .repartition(num_partitions, *keys)
                .sortWithinPartitions(*keys)
                .persist()
            )
        return self._cached["salted"]


def running_totals(
    frame: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: dict[str, Column],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add the running sums named in ``totals``, partitioned by ``group_cols`` and ordered by ``order_cols``.

    Equivalent to ``SUM(...) OVER (PARTITION BY group_cols ORDER BY order_cols ROWS UNBOUNDED
    PRECEDING)``, but hot groups are split across tasks. An empty ``group_cols`` gives a global
    running total. The summed values must not be null, and their sums should stay within 37 digits.
    Passing ``sizes``, the row ``count`` per group, avoids a scan to detect hot groups and
    gives the shuffle enough tasks to sort in memory.
    """
    if not group_cols:
        num_slices = settings.shuffle_partitions(frame.sparkSession)
        return _sliced_totals(
            _assign_slices(frame, order_cols, F.lit(True), num_slices),
            group_cols,
            order_cols,
            totals,
            num_slices,
        )
    hot = (
        find_hot_keys(frame, group_cols)
        if sizes is None
        else find_hot_keys(sizes, group_cols, "count")
    )
    row_count = 0 if sizes is None else sizes.agg(F.sum("count")).first()[0] or 0
    if not hot:
        # Repartition first so that Spark does not evaluate the summed expressions early and shuffle them too.
        return _window_totals(
            spread(frame.repartition(*group_cols), row_count, *group_cols),
            group_cols,
            order_cols,
            totals,
        )
    sliced = _assign_slices(
        frame, [*group_cols, *order_cols], hot.test, hot.tasks_for_all
    )
    return _sliced_totals(
        sliced,
        group_cols,
        order_cols,
        totals,
        shuffle_tasks(frame.sparkSession, row_count),
    )


def _window_totals(
    frame: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return frame.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )


def _assign_slices(
    frame: DataFrame, order_cols: Sequence[str], predicate: Column, num_slices: int
) -> DataFrame:
    """Flag rows matching ``predicate`` as ``_chosen`` and assign each a ``_slice``, an evenly sized range of ``order_cols``.

    The input is materialized once without repartitioning. Slice boundaries are estimated from a sample
    and each row is assigned by binary search, so the input is not shuffled here.
    """
    # A unique row ID breaks ties, so that duplicate rows can also be split across slices.
    with_row_ids = frame.withColumns(
        {"_tie": F.monotonically_increasing_id(), "_chosen": predicate}
    )
    staged = stage_as_table(with_row_ids, chosen=F.count_if("_chosen"))
    sort_key = F.struct(*order_cols, "_tie")
    sample_interval = max(
        staged.metrics["chosen"] // (num_slices * _SAMPLES_PER_SLICE), 1
    )
    sample = staged.frame.filter(
        f"_chosen AND pmod(xxhash64(_tie), {sample_interval}) = 0"
    )
    quantiles_expr = f"transform(sequence(1L, {num_slices}L), n -> get(places, int(n * size(places) DIV {num_slices})))"
    sorted_sample = sample.agg(F.sort_array(F.collect_list(sort_key)).alias("places"))
    bounds = stage(
        sorted_sample.selectExpr(f"{quantiles_expr} AS bounds")
    ).frame.scalar()

    sliced = staged.frame.withColumn("_slice", F.when(F.col("_chosen"), 0))
    slice_id = F.col("_slice")
    for bit in reversed(range((num_slices - 1).bit_length())):
        in_upper_half = sort_key >= F.get(bounds, slice_id + (1 << bit) - 1)
        sliced = sliced.withColumn(
            "_slice", slice_id + F.when(in_upper_half, 1 << bit).otherwise(0)
        )
    return sliced.drop("_tie")


def _sliced_totals(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: dict[str, Column],
    num_partitions: int,
) -> DataFrame:
    """Compute running totals per slice or unsliced group in one shuffle, then add the preceding slices' totals."""
    # Spark would expand a filter on ``_slice`` into every branch of the binary search.
    by_slice = sliced.filter("_chosen").groupBy(*group_cols, "_slice")
    slice_totals = by_slice.agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    data_types = {name: slice_totals.schema[name].dataType for name in totals}
    # Each window partition has one row per slice. Only a slice's first group can start in an earlier
    # slice, so the broadcast also has at most one row per slice.
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = slice_totals.select(
        F.struct(*group_cols, "_slice").alias("_place"),
        F.count("*").over(preceding_window).alias("_earlier"),
        F.struct(
            *(
                F.sum(name).over(preceding_window).cast(data_types[name]).alias(name)
                for name in totals
            )
        ).alias("_carried"),
    ).filter("_earlier > 0")

    repartitioned = sliced.withColumn(
        "_task", F.coalesce("_slice", F.hash(*group_cols, "_slice"))
    ).repartitionById(num_partitions, "_task")
    local_totals = _window_totals(
        repartitioned, [*group_cols, "_task"], order_cols, totals
    )
    joined = local_totals.join(
        F.broadcast(offsets), F.struct(*group_cols, "_slice") == F.col("_place"), "left"
    )
    final_totals = {
        name: F.coalesce(
            F.expr(f"{name} + _carried.{name}").cast(data_types[name]), name
        )
        for name in totals
    }
    return joined.withColumns(final_totals).drop(
        "_chosen", "_slice", "_task", *offsets.columns
    )
