"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "operators",
    "audit",
    "reports",
    "streaming",
    "network",
    "analytics",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module. Each takes a session and a folder of tables."""
    modules = [import_module(f"daybook.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
