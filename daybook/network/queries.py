"""Entry points that run the graph analyses on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.books import Books
from daybook.network.circles import find_posting_cycles
from daybook.network.groups import find_linked_groups
from daybook.network.rank import compute_flow_rank
from daybook.network.tracing import trace_funds, find_unknown_accounts


def linked_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of accounts linked by postings in both directions."""
    return find_linked_groups(Books(spark, folder).postings)


def account_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's PageRank score in the posting graph."""
    return compute_flow_rank(Books(spark, folder).postings)


def trace_unknown_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Return every account reachable by funds from accounts missing from the account dimension."""
    ledger = Books(spark, folder)
    return trace_funds(
        ledger.postings, find_unknown_accounts(ledger.postings, ledger.accounts)
    )


def circular_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return same-day cycles of one amount through three accounts."""
    return find_posting_cycles(Books(spark, folder).postings)
