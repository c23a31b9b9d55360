"""Column expressions and joins shared by all corpus operators. None of them runs Python on an executor."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["doc_key", "text_key"]
NULL_ID_SENTINEL = 2**63 - 1
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def key_columns() -> list[Column]:
    """Return the composite document key: the id and a hash of the text.

    The hash distinguishes documents with null or duplicate ids. Neither column is ever null:
    a null id is replaced by a sentinel that sorts last.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias(
            "doc_key"
        ),
        F.xxhash64(F.col("text").cast("string")).alias("text_key"),
    ]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the key columns, id and text of each document."""
    return docs.select(
        *key_columns(), F.col("doc_id").cast("long"), F.col("text").cast("string")
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the key columns and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def count_covered_words(starts: Column, width: int) -> Column:
    """Count the words in the union of the ``width``-word windows at ``starts``, which must be sorted."""
    next_starts = F.slice(starts, 2, F.size(starts))
    return array_sum(
        F.zip_with(
            starts,
            next_starts,
            lambda start, next_start: F.least(next_start - start, F.lit(width)),
        )
    )


def array_sum(values: Column) -> Column:
    """Sum an array of integers, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a document belongs to ``fold``, based on the CRC-32 of its id. Null ids match no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )
