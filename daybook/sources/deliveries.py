"""Reads a folder of delivered text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.skew import SkewedFacts, running_totals
from daybook.sources.scratch import stage, stage_as_table

# Files are named after their target table, with an optional sequence number: ft_posting_f_0007.csv.
_TABLE_NAME_PATTERN = r"([^/.]*?)(?:_[0-9]+)?(?:\.[^/]*)?\z"


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all UTF-8 files under ``folder`` as input for ``load_delivery``.

    Files are ordered by path. ``line_id`` numbers lines across the delivery and ``line_no`` within
    each file, regardless of how Spark splits the input: a line's number is its position in its block
    plus the line count of the preceding blocks.
    """
    raw_lines = spark.read.option("recursiveFileLookup", True).text(folder)
    indexed_lines = raw_lines.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    ).withColumn("target_table", F.regexp_extract("file_name", _TABLE_NAME_PATTERN, 1))
    # Materialize to keep the generated positions stable. Parquet also lets each load skip other tables' lines.
    lines = stage_as_table(indexed_lines).frame

    block_key = ["file_name", "block"]
    block_sizes = lines.groupBy(*block_key).agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    global_offsets = running_totals(
        block_sizes, [], block_key, {"last_id": F.col("lines")}
    )
    block_offsets = stage(
        global_offsets.withColumn("last_no", F.sum("lines").over(file_window))
    )
    return (
        SkewedFacts(lines, block_key)
        .join(block_offsets.frame, block_offsets.rows, "inner")
        .selectExpr(
            "last_id - (last_position - position) AS line_id",
            "file_name",
            "last_no - (last_position - position) AS line_no",
            "target_table",
            "line_text",
        )
    )
