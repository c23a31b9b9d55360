"""Spark session factories for the test suite."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from daybook import settings
from daybook.session import get_or_create_session

FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g"
)


def small_data_session(extra_conf: Mapping[str, str]) -> SparkSession:
    """Return a local session tuned for small data, with ``extra_conf`` overriding the defaults."""
    session = get_or_create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny plans, which do not benefit from large pages or the optimising JIT compiler.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            **extra_conf,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def large_data_session(spark: SparkSession) -> SparkSession:
    """Return a session that forces the large-data code paths by disabling broadcasts and lowering the hot-key threshold."""
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_ROWS, "0")
    session.conf.set(settings.HOT_KEY_ROWS, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
