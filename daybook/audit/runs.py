"""Run log analysis. Most functions take the runs returned by ``filter_closing_events``."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.log_text import (
    BALANCE_PROCESS,
    END,
    ERROR,
    OPEN,
    SEED_PROCESS,
    TURNOVER_PROCESS,
    extract_error_message,
    extract_processing_date,
    extract_subject,
)
from daybook.operators.runs import closings, event_text, filter_closing_events, starts
from daybook.operators.skew import SkewedFacts, running_totals
from daybook.sources.scratch import stage


def summarise_runs(runs: DataFrame) -> DataFrame:
    """Aggregate runs by process and start date: status counts, rows written, and median and maximum duration.

    The median is exact, taking the lower value for an even count. It is computed from the cumulative
    counts of a duration histogram, so a group's runs are never collected into a single partition.
    """
    is_ended = F.col("status") == END
    # A struct join key also matches groups whose day is null.
    group_key = F.struct("process", F.to_date("started_at").alias("run_day")).alias(
        "run_group"
    )
    histogram = stage(
        runs.groupBy(
            group_key, F.when(is_ended, F.col("duration_sec")).alias("seconds")
        ).agg(
            F.count("*").alias("runs"),
            F.count_if(is_ended).alias("ended"),
            F.count_if(F.col("status") == ERROR).alias("failed"),
            F.count_if(F.col("status") == OPEN).alias("unfinished"),
            F.coalesce(F.sum(F.when(is_ended, F.col("rows_affected"))), F.lit(0)).alias(
                "rows_written"
            ),
        )
    ).frame
    count_cols = ["runs", "ended", "failed", "unfinished", "rows_written"]
    groups = stage(
        histogram.groupBy("run_group").agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.max("seconds").alias("max_sec"),
            F.expr("(sum(IF(seconds IS NULL, 0, runs)) + 1) DIV 2 AS middle"),
        )
    )
    durations = histogram.filter("seconds IS NOT NULL").select(
        "run_group", "seconds", "runs"
    )
    ranked = running_totals(
        durations, ["run_group"], ["seconds"], {"last_place": F.col("runs")}
    )
    contains_median = F.expr("middle > last_place - runs AND middle <= last_place")
    medians = (
        SkewedFacts(ranked, ["run_group"])
        .join(
            groups.frame.select("run_group", "middle"),
            groups.rows,
            "left_semi",
            where=contains_median,
        )
        .selectExpr("run_group", "seconds AS median_sec")
    )
    return groups.frame.join(medians, "run_group", "left").select(
        "run_group.*", *count_cols, "median_sec", "max_sec"
    )


def find_stale_dates(runs: DataFrame, seed_day: date) -> DataFrame:
    """Flag each balance date as stale if an upstream dependency finished after its last successful run.

    A date depends on the seed, on turnover up to and including that date, and on all earlier balances.
    """

    def last_finished_at(process: str) -> Column:
        return F.max(F.when(F.col("process") == process, F.col("finished_at")))

    seed_process = SEED_PROCESS.format(seed_day)
    is_seed = F.col("process") == seed_process
    finish_times = (
        runs.filter((F.col("status") == END) & (is_seed | F.col("on_date").isNotNull()))
        .groupBy(F.when(~is_seed, F.col("on_date")).alias("on_date"))
        .agg(
            last_finished_at(BALANCE_PROCESS).alias("balance_at"),
            F.greatest(
                last_finished_at(TURNOVER_PROCESS), last_finished_at(seed_process)
            ).alias("fed_at"),
        )
    )
    # An unpartitioned window is safe with only one row per date. The seed's null date sorts first.
    date_window = Window.orderBy("on_date")
    inputs_at = F.greatest(
        F.max("fed_at").over(date_window.rowsBetween(Window.unboundedPreceding, 0)),
        F.max("balance_at").over(
            date_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    return (
        finish_times.select("on_date", "balance_at", inputs_at.alias("inputs_at"))
        .filter("balance_at IS NOT NULL")
        .withColumn("stale", F.expr("(inputs_at > balance_at) IS TRUE"))
    )


def with_alerts(runs: DataFrame, slow_threshold_sec: int) -> DataFrame:
    """Add ``alert``: ``failed``, ``unfinished``, ``slow``, or null for a run that needs no attention."""
    status = F.col("status")
    alert = (
        F.when(status == ERROR, "failed")
        .when(status == OPEN, "unfinished")
        .when(F.col("duration_sec") > slow_threshold_sec, "slow")
    )
    return runs.withColumn("alert", alert)


def normalise_log(log: DataFrame) -> DataFrame:
    """Normalise the log so that each run has its original START and at most one closing event.

    Unmatched and duplicate closing events are dropped, and each closing event's text references its START,
    which legacy processes omitted. If one event closed several runs, it is assigned to the first run; each
    other run gets a copy whose id is the bitwise complement of its START's id.
    """
    start_events = starts(log).select(
        "log_id", "object_name", extract_subject().alias("subject")
    )
    closed_runs = stage(
        filter_closing_events(log)
        .filter("closing_id IS NOT NULL")
        .join(start_events, "log_id")
    ).frame
    closing_events = closings(log).select(
        F.col("log_id").alias("closing_id"),
        "created_at",
        extract_error_message().alias("message"),
    )
    first_runs = (
        closed_runs.groupBy("closing_id")
        .agg(F.min("log_id").alias("first_run"))
        .join(closing_events, "closing_id")
    )
    # Never broadcast: messages are free text, so the row count does not bound their size.
    linked = SkewedFacts(closed_runs, ["closing_id"]).join(
        first_runs, math.inf, "inner"
    )
    event_id = F.expr("IF(log_id = first_run, closing_id, ~log_id)")
    rewritten = linked.withColumns(
        {"parent_log_id": F.col("log_id"), "log_id": event_id, "event": F.col("status")}
    )
    return starts(log).union(
        rewritten.withColumn("extra", event_text()).select(log.columns)
    )


def with_step_numbers(log: DataFrame) -> DataFrame:
    """Add ``step`` to each event: the 1-based position of its run, ordered by start time."""
    run_key = ["started_at", "process"]
    steps = running_totals(
        log.select(run_key).distinct(), [], run_key, {"step": F.lit(1)}
    )
    return log.join(steps, run_key).select(F.col("step").cast("int"), *log.columns)


def daily_mart_events(log: DataFrame) -> DataFrame:
    """Return mart job events with their ``on_date`` and a ``run_no`` that numbers the runs per mart and date."""
    events = log.filter(
        F.col("process").isin(TURNOVER_PROCESS, BALANCE_PROCESS)
    ).withColumn("on_date", extract_processing_date())
    run_no = F.dense_rank().over(
        Window.partitionBy("process", "on_date").orderBy("started_at")
    )
    detail_cols = [
        "event",
        "log_id",
        "object_name",
        "started_at",
        "finished_at",
        "rows_affected",
        "extra",
    ]
    return events.select(run_no.alias("run_no"), "process", "on_date", *detail_cols)
