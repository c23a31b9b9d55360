"""Daybook: turnover, balances and reports for a double-entry ledger, on Apache Spark."""

from daybook.operators.history import Overlaps
from daybook.period import Period
from daybook.sources.catalog import Catalog
from daybook.sources.warehouse import Warehouse

__all__ = ["Catalog", "Overlaps", "Period", "Warehouse"]
