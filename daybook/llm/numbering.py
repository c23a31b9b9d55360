"""Consecutive row numbering within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook import settings


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    output_col: str,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add zero-based row numbers per group, ordered by ``first_by``, then in an order determined by ``id_cols``.

    To avoid sending a whole group to one task, groups are salted with a hash of ``id_cols``. Each slice is
    numbered independently and offset by the sizes of the preceding slices. ``df`` is read twice, so it should
    be materialised. ``group_cols`` and ``first_by`` must be non-null, and ``first_by`` should have low cardinality.
    """
    num_slices = settings.shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_slice", F.pmod(F.xxhash64(*id_cols), F.lit(num_slices)))
    slice_keys = [*group_cols, *first_by, "_slice"]
    cumulative_window = Window.partitionBy(*group_cols).orderBy(*first_by, "_slice")
    offsets_df = (
        salted_df.groupBy(*slice_keys)
        .count()
        .select(
            *slice_keys,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias(output_col),
        )
    )
    numbered_df = salted_df.withColumn(
        "_within",
        F.row_number().over(Window.partitionBy(*slice_keys).orderBy(*id_cols)) - 1,
    )
    return numbered_df.join(offsets_df, slice_keys).select(
        *df.columns, (F.col(output_col) + F.col("_within")).alias(output_col)
    )
