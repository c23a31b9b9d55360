"""Convert between runs and run log events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions import log_text
from daybook.functions.log_text import END, ERROR, OPEN, START
from daybook.operators.skew import SkewedFacts
from daybook.sources.scratch import stage


def event_text() -> Column:
    """Build an event's ``extra`` text from its run's ``subject``, ``parent_log_id``, timestamps and ``message``.

    A run without a ``parent_log_id`` is matched by start time instead, and its closing event has null text
    unless the run failed.
    """
    end_text_sql = log_text.format_template_sql(
        log_text.END_TEXT, "parent_log_id", log_text.duration_sql()
    )
    error_text_sql = log_text.format_template_sql(
        log_text.ERROR_TEXT, "parent_log_id", "message"
    )
    return F.expr(f"""
        CASE WHEN event = '{START}' THEN subject
             WHEN event = '{ERROR}' THEN concat_ws('; ', subject, {error_text_sql})
             WHEN parent_log_id IS NOT NULL THEN concat_ws('; ', subject, {end_text_sql}) END
    """)


def starts(log: DataFrame) -> DataFrame:
    """Return the START events."""
    return log.filter(F.col("event") == START)


def closings(log: DataFrame) -> DataFrame:
    """Return the closing events (END and ERROR)."""
    return log.filter(F.col("event").isin(END, ERROR))


def filter_closing_events(log: DataFrame) -> DataFrame:
    """Return one row per START event, with the status, duration and ``closing_id`` of its latest closing event.

    A closing event with a parent log ID matches only that START; one without matches every START
    with the same process and start time. Closing events are deduplicated to the latest per parent
    or start time before the join, so duplicates cannot cause join fan-out.
    """
    outcome = F.struct("log_id", "event", "finished_at", "rows_affected")
    closing_events = closings(log).select(
        "process",
        "started_at",
        log_text.extract_parent_log_id().alias("parent"),
        outcome.alias("closing"),
    )
    latest_by_parent = (
        closing_events.filter("parent IS NOT NULL")
        .groupBy(F.col("parent").try_cast("bigint").alias("log_id"))
        .agg(F.max("closing").alias("by_parent"))
    )
    latest_by_start_time = stage(
        closing_events.filter("parent IS NULL AND started_at IS NOT NULL")
        .groupBy("process", "started_at")
        .agg(F.max("closing").alias("by_time"))
    )
    start_events = starts(log).select(
        "log_id",
        "process",
        log_text.extract_processing_date().alias("on_date"),
        "started_at",
    )
    return (
        SkewedFacts(start_events, ["process", "started_at"])
        .join(latest_by_start_time.frame, latest_by_start_time.rows)
        .join(latest_by_parent, "log_id", "left")
        .withColumn("closing", F.greatest("by_parent", "by_time"))
        .select(
            "log_id",
            "process",
            "on_date",
            F.coalesce("closing.event", F.lit(OPEN)).alias("status"),
            "started_at",
            "closing.finished_at",
            "closing.rows_affected",
            F.expr(log_text.duration_sql(finished_at="closing.finished_at")).alias(
                "duration_sec"
            ),
            F.col("closing.log_id").alias("closing_id"),
        )
    )
