"""Streaming jobs that monitor the feeds and the run log for warehouse operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DecimalType

from daybook.audit.runs import with_alerts
from daybook.functions.log_text import END, ERROR, START, extract_parent_log_id
from daybook.operators.constraints import with_first_violation
from daybook.operators.runs import closings, filter_closing_events, starts
from daybook.operators.skew import SkewedFacts
from daybook.sources.schema import Field, Table
from daybook.sources.scratch import StagedResult, stage
from daybook.sources.tables import (
    BIGINT,
    DATE,
    POSTINGS,
    RUN_LOG,
    TEXT,
    TIMESTAMP,
    partition_by_month,
)
from daybook.sources.upserts import append_new, stage_for_table, upsert
from daybook.sources.warehouse import Warehouse
from daybook.streaming.runner import start

ARRIVALS = Table(
    "monitor",
    "feed_arrivals",
    (
        Field("message_id", BIGINT),
        Field("hour_start", TIMESTAMP),
        Field("oper_date", DATE),
        Field("complete", BooleanType()),
    ),
    key=("message_id",),
    partitioning=partition_by_month("hour_start"),
)

LATENESS = Table(
    "monitor",
    "feed_lateness",
    (
        Field("hour_start", TIMESTAMP),
        Field("messages", BIGINT),
        Field("incomplete", BIGINT),
        Field("late", BIGINT),
        Field("earliest_oper_date", DATE),
    ),
    key=("hour_start",),
)

# run_id is the log id of a START event, or the parent log id referenced by a closing event.
SEEN_EVENTS = Table(
    "monitor",
    "run_events",
    (*RUN_LOG.fields, Field("run_id", BIGINT), Field("started_on", DATE)),
    key=RUN_LOG.key,
    partitioning=RUN_LOG.partitioning,
)

ALERTS = Table(
    "monitor",
    "run_alerts",
    (
        Field("log_id", BIGINT),
        Field("process", TEXT),
        Field("on_date", DATE),
        Field("started_at", TIMESTAMP),
        Field("duration_sec", DecimalType(18, 3)),
        Field("alert", TEXT),
    ),
    key=("log_id",),
    partitioning=partition_by_month("started_at"),
)


def watch_lateness(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count incomplete and late messages (entered after their booking date) per hour of entry.

    Hours affected by a micro-batch are recomputed from the messages received so far, deduplicated by id.
    """

    def update_hourly_counts(batch_df: DataFrame, _batch_id: int) -> None:
        arrivals = with_first_violation(batch_df, POSTINGS).selectExpr(
            "message_id",
            # Truncating would convert through the session time zone and shift hours that fall in a DST gap.
            "CAST(to_date(entered_at) AS timestamp_ntz) + make_dt_interval(0, hour(entered_at)) AS hour_start",
            "oper_date",
            "reason IS NULL AS complete",
        )
        staged = stage_for_table(
            ARRIVALS, arrivals.distinct(), first=F.expr("string(min(hour_start))")
        )
        if not staged.rows:
            return
        append_new(warehouse, ARRIVALS, staged)
        is_late = "complete AND oper_date < to_date(hour_start)"
        hourly_counts = (
            warehouse.read(ARRIVALS, staged.metrics["partitions"])
            .filter(f"hour_start >= TIMESTAMP_NTZ '{staged.metrics['first']}'")
            .groupBy("hour_start")
            .agg(
                F.expr("count(1) AS messages"),
                F.expr("count_if(NOT complete) AS incomplete"),
                F.expr(f"count_if({is_late}) AS late"),
                F.expr(f"min(IF({is_late}, oper_date, NULL)) AS earliest_oper_date"),
            )
        )
        upsert(warehouse, LATENESS, stage_for_table(LATENESS, hourly_counts))

    return start(warehouse, "watch_lateness", messages, update_hourly_counts, every)


def watch_runs(
    warehouse: Warehouse,
    log: DataFrame,
    slow_after_sec: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain alerts for failed, slow and unfinished runs, tolerating out-of-order events.

    Events are persisted, and only the runs that a micro-batch starts or closes are matched again.
    """

    def update_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        run_id = F.when(F.col("event") == START, F.col("log_id")).otherwise(
            extract_parent_log_id().try_cast("bigint")
        )
        batch_events = _stage_events(
            batch_df.filter(F.col("event").isin(START, END, ERROR)).withColumns(
                {"run_id": run_id, "started_on": F.to_date("started_at")}
            )
        )
        append_new(warehouse, SEEN_EVENTS, batch_events)
        seen_events = warehouse.read(SEEN_EVENTS)
        affected_starts = _stage_events(
            _find_linked_events(starts(seen_events), batch_events, _run_link_hash())
        )
        closing_events = _find_linked_events(
            closings(seen_events), affected_starts, _explode_link_hashes()
        )
        runs = with_alerts(
            filter_closing_events(
                affected_starts.frame.unionByName(stage(closing_events).frame)
            ),
            slow_after_sec,
        )
        upsert(
            warehouse,
            ALERTS,
            stage_for_table(ALERTS, runs.select(ALERTS.columns)),
            keep=F.col("alert").isNotNull(),
        )

    return start(warehouse, "watch_runs", log, update_alerts, every)


def _stage_events(events: DataFrame) -> StagedResult:
    ranges = {
        column: F.array(F.min(column), F.max(column))
        for column in ("run_id", "started_on")
    }
    return stage_for_table(SEEN_EVENTS, events, **ranges)


def _run_link_hash() -> Column:
    """Hash the join key that links an event to its run: the START id if known, else the process and start time.

    The hash only narrows down which events are matched again, so collisions affect performance, not correctness.
    """
    return F.expr("IF(run_id IS NULL, xxhash64(process, started_at), xxhash64(run_id))")


def _explode_link_hashes() -> Column:
    """Emit one row per link hash of an event. A closing event may reference a START by either join key."""
    start_time_hash = F.when(
        F.col("event") == START, F.xxhash64("process", "started_at")
    )
    return F.explode(F.array_compact(F.array(_run_link_hash(), start_time_hash)))


def _find_linked_events(
    seen_events: DataFrame, lookup_events: StagedResult, lookup_hash: Column
) -> DataFrame:
    """Return the rows of ``seen_events`` that share a link hash with ``lookup_events``.

    Ids and start dates increase over time, so Parquet min/max statistics limit the scan to recent files.
    """
    in_range = F.col("run_id").between(*lookup_events.metrics["run_id"])
    in_range |= F.col("started_on").between(*lookup_events.metrics["started_on"])
    join_keys = lookup_events.frame.select(lookup_hash.alias("link")).distinct()
    matched = SkewedFacts(
        seen_events.filter(in_range).withColumn("link", _explode_link_hashes()),
        ["link"],
    ).join(join_keys, 2 * lookup_events.rows, "left_semi")
    return matched.drop("link").distinct()
