"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def side_by_side(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently, so small jobs can use the cores a large job leaves idle.

    Waits for all steps, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        # Wrap each step separately, or the threads would share one set of Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
