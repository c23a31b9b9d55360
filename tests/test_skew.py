"""Tests that skew-aware operators spread hot keys across partitions and match the standard operators' results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daybook import settings
from daybook.audit.postings import match_reversals
from daybook.operators.skew import SkewedFacts, find_hot_keys, running_totals
from tests.support import to_multiset, jan

ROWS = 6000


@pytest.fixture
def facts(spark):
    """Return a skewed DataFrame: half the rows have key 0 (mostly duplicates) and a sixth have a null key."""
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_ROWS, "10")
    session.conf.set(settings.HOT_KEY_ROWS, "100")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(ROWS, numPartitions=16).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 1000 END AS key",
        "CAST(IF(id % 10 = 0 OR id % 2 = 1, id * 1.00000001, 7) AS decimal(23,8)) AS amount",
    )


def get_max_task_share(df):
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / ROWS


def test_find_hot_keys_flags_only_frequent_keys(facts):
    hot_keys = find_hot_keys(facts, ["key"])
    assert {row.key for row in facts.filter(hot_keys.test).collect()} == {0, None}
    assert find_hot_keys(facts.filter("key > 0"), ["key"]) is None


def test_salted_join_matches_left_join(facts):
    lookup_df = (
        facts.sparkSession.range(1200)
        .selectExpr("id % 600 AS key", "id AS payload")
        .filter("payload <> 600")
    )
    joined_df = SkewedFacts(facts, ["key"]).join(lookup_df, max_rows=1200)
    assert to_multiset(joined_df) == to_multiset(facts.join(lookup_df, "key", "left"))
    assert (
        get_max_task_share(joined_df.filter("payload < 600 OR payload IS NULL")) < 0.3
    )


def test_salted_join_splits_hot_key_from_single_input_partition(facts):
    partitioned_df = facts.withColumn(
        "number", F.monotonically_increasing_id()
    ).repartition("key")
    joined_df = SkewedFacts(partitioned_df, ["key"]).join(
        facts.sparkSession.range(1000).toDF("key"), max_rows=1000
    )
    assert get_max_task_share(joined_df) < 0.3


@pytest.mark.parametrize("group", [["key"], []])
def test_running_totals_match_window_aggregation(facts, group):
    window = (
        Window.partitionBy(*group)
        .orderBy("amount")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_df = running_totals(
        facts, group, ["amount"], {"place": F.lit(1), "total": F.col("amount")}
    )
    assert to_multiset(result_df) == to_multiset(
        facts.select("*", F.count("*").over(window), F.sum("amount").over(window))
    )
    assert get_max_task_share(result_df) < 0.3


def test_running_totals_plan_stays_small_with_many_partitions(facts, capsys):
    facts.sparkSession.conf.set("spark.sql.shuffle.partitions", "50000")
    running_totals(facts, [], ["amount"], {"place": F.lit(1)}).explain()
    assert len(capsys.readouterr().out) < 50_000


def test_match_reversals_finds_all_pairs_for_hot_key(spark):
    postings_df = spark.range(55_000).selectExpr(
        "DATE '2018-01-01' + int(id DIV 20000) AS oper_date",
        "IF(id < 30000, 2L, 1L) AS credit_account_rk",
        "IF(id < 30000, 1L, 2L) AS debet_account_rk",
        "5BD AS credit_amount",
        "5BD AS debet_amount",
    )
    pair_ranges_df = (
        match_reversals(postings_df)
        .groupBy("forward_date", "mirror_date")
        .agg(
            F.min("pair_no"),
            F.max("pair_no"),
            F.count("*"),
            F.count_distinct("pair_no"),
        )
    )
    assert to_multiset(pair_ranges_df) == to_multiset(
        [
            (jan(1), jan(2), 1, 10_000, 10_000, 10_000),
            (jan(1), jan(3), 10_001, 20_000, 10_000, 10_000),
            (jan(2), jan(3), 20_001, 25_000, 5_000, 5_000),
        ]
    )
