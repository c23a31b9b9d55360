"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last returns the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.corpus import read_corpus_table
from daybook.llm.decontamination import drop_contaminated
from daybook.llm.near_duplicates import drop_near_duplicates
from daybook.llm.packing import pack_documents
from daybook.llm.quality_rules import drop_low_quality
from daybook.llm.steps import store
from daybook.llm.substrings import deduplicate_substrings
from daybook.llm.tokens import Encoder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and remove duplicate rows."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings found in an earlier document, drop documents left empty, and recompute ``n_chars``."""
    return deduplicate_substrings(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences. Null text produces only the end-of-document token."""
    return pack_documents(docs, Encoder())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet. Empty input yields empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = store(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.frame
        previous_output = stage_output
    return docs
