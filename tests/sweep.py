"""Run the built-in queries in background threads, concurrently with the other tests.

On small tables a query leaves most cores idle, so running them sequentially would take
several times as long.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession

from daybook.registry import discover_queries

QUERIES = discover_queries()


class QueryResults:
    """Asynchronous results keyed by query and ledger name. Each ledger is a (session, table folder) pair."""

    def __init__(
        self,
        ledgers: Mapping[str, tuple[SparkSession, str]],
        cases: Iterable[tuple[str, str]],
    ) -> None:
        self._ledgers = ledgers
        self._pool = ThreadPoolExecutor(5)
        self._results = {case: self._pool.submit(self._run, *case) for case in cases}

    def folder(self, ledger_name: str) -> str:
        return self._ledgers[ledger_name][1]

    def result(self, query_name: str, ledger_name: str) -> pa.Table:
        """Block until the query finishes, then return its result or raise its exception."""
        return self._results[query_name, ledger_name].result()

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, query_name: str, ledger_name: str) -> pa.Table:
        return QUERIES[query_name](*self._ledgers[ledger_name]).toArrow()
