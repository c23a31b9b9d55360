"""Find connected components of accounts linked, directly or transitively, by postings in both directions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.network.edges import both_ways, transfers
from daybook.operators.components import connected_components
from daybook.operators.skew import SkewedFacts
from daybook.sources.scratch import stage


def find_linked_groups(postings: DataFrame) -> DataFrame:
    """Return each linked account with its group's lowest account key and size, and its count of direct ``links``."""
    mutual_edges = stage(
        transfers(postings)
        .groupBy(
            F.expr("least(payer, payee) AS low"),
            F.expr("greatest(payer, payee) AS high"),
        )
        .agg(F.expr("min(payer) <> max(payer) AS mutual"))
        .filter("mutual")
        .drop("mutual")
    )
    degrees = (
        both_ways(mutual_edges.frame, "low", "high")
        .groupBy("account_rk")
        .agg(F.count("*").alias("links"))
    )
    labels = connected_components(mutual_edges).withColumnRenamed("node", "account_rk")
    members = stage(degrees.join(labels, "account_rk")).frame
    groups = stage(
        members.groupBy("label").agg(
            F.min("account_rk").alias("group_rk"), F.count("*").alias("group_size")
        )
    )
    enriched_members = SkewedFacts(members, ["label"]).join(
        groups.frame, groups.rows, "inner"
    )
    return enriched_members.select("account_rk", "group_rk", "group_size", "links")
