"""Staging of intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daybook import settings
from daybook.sources.folders import get_fs_and_path

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class StagedResult:
    """A materialized intermediate result, with the row count and metrics observed during the write."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the observed row count is low enough to broadcast the keys."""
        return self.rows <= settings.broadcast_rows(self.frame.sparkSession)

    def matching(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return the rows of ``df`` whose key is in the staged result (left semi join)."""
        return df.join(self._keys(key_cols), list(key_cols), "left_semi").selectExpr(
            *df.columns
        )

    def others(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the staged result (left anti join)."""
        return df.join(self._keys(key_cols), list(key_cols), "left_anti").selectExpr(
            *df.columns
        )

    def patch(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return ``df`` with the staged rows upserted by key."""
        return (
            self.others(df, *key_cols)
            .unionByName(self.frame, allowMissingColumns=True)
            .selectExpr(*df.columns)
        )

    def narrowed(self, frame: DataFrame) -> Self:
        """Return a copy wrapping a filter or projection of the staged rows. ``rows`` becomes an upper bound."""
        return replace(self, frame=frame)

    def _keys(self, key_cols: tuple[str, ...]) -> DataFrame:
        """Return the join keys, broadcast if small and otherwise deduplicated before the shuffle."""
        keys_df = self.frame.select(*key_cols)
        return F.broadcast(keys_df) if self.is_small else keys_df.distinct()


@dataclass(frozen=True)
class StagedTable(StagedResult):
    """A result written to its own Parquet directory by ``stage_as_table``."""

    _folder: str

    def discard(self) -> None:
        """Delete the staged files. Call only after all downstream results have been materialized."""
        fs, path = get_fs_and_path(self.frame.sparkSession, self._folder)
        fs.delete(path, True)


def stage(frame: DataFrame, **metrics: Column) -> StagedResult:
    """Eagerly checkpoint ``frame``, computing the ``metrics`` aggregates in the same pass."""
    shared_folder(frame.sparkSession)
    return _stage_with_metrics(
        frame, metrics, lambda observed_df: observed_df.checkpoint()
    )


def stage_as_table(frame: DataFrame, **metrics: Column) -> StagedTable:
    """Like ``stage``, but write Parquet to give later scans data skipping and accurate size statistics.

    A checkpoint inherits its plan's size estimate. Iteratively joining checkpointed results
    multiplies those estimates until query planning takes longer than execution.
    """
    spark = frame.sparkSession
    staging_dir = new_folder(spark, "table")

    def materialize(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(staging_dir)
        return spark.read.schema(frame.schema).parquet(staging_dir)

    staged = _stage_with_metrics(frame, metrics, materialize)
    return StagedTable(staged.frame, staged.rows, staged.metrics, staging_dir)


def _stage_with_metrics(
    frame: DataFrame,
    metrics: dict[str, Column],
    materialize: Callable[[DataFrame], DataFrame],
) -> StagedResult:
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    staged_df = materialize(
        frame.observe(observation, F.expr("count(1) AS staged_rows"), *metric_cols)
    )
    observed_metrics = dict(observation.get)
    return StagedResult(
        staged_df, observed_metrics.pop("staged_rows"), observed_metrics
    )
