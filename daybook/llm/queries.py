"""Entry points that run each corpus operator on a folder of tables with its production parameters.

The folder contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``benchmark`` (``item_id``,
``text``) and ``labels`` (``doc_id``, ``quality``). Texts and lists are reported as hashes, which makes
runs easy to compare. Each model excludes one fold from training and flags it as ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.corpus import KEY, in_fold, read_corpus_table
from daybook.llm.decontamination import measure_contamination
from daybook.llm.language_id import LanguageIdentifier
from daybook.llm.language_model import LanguageModel
from daybook.llm.near_duplicates import near_duplicate_groups
from daybook.llm.packing import pack_documents
from daybook.llm.quality_classifier import QualityModel
from daybook.llm.quality_rules import evaluate_quality
from daybook.llm.sharding import assign_shards, build_duplicate_edges
from daybook.llm.substrings import remove_duplicate_spans
from daybook.llm.token_matrices import pack_sequences, write_sequences
from daybook.llm.tokens import Encoder
from daybook.sources.scratch import new_folder


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and flag contaminated documents."""
    return measure_contamination(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, fixed-rule results and outlier check within its language and source."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(_read_documents(spark, folder)).select(
        "doc_id", *stat_columns, "base_failed", "kept", "distance"
    )


def sequence_packing(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of every document chunk in training sequences of 1,024 tokens."""
    return pack_documents(_read_documents(spark, folder), Encoder(tokenizer))


def token_matrices(
    spark: SparkSession,
    folder: str,
    tokenizer: str | None = None,
    to: str | None = None,
) -> DataFrame:
    """Write the corpus as packed rows of 1,024 token ids, by default to the shared folder, and return what was written."""
    sequences = pack_sequences(_read_documents(spark, folder), Encoder(tokenizer))
    return write_sequences(sequences, to or new_folder(spark, "token-matrices"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document, and return word counts and a hash of the remaining text."""
    # The pattern skips single spaces, which make up nearly all whitespace and need no replacement.
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    deduplicated = remove_duplicate_spans(_read_documents(spark, folder))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being labelled good, using a size bucket derived from its text as metadata."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(5, 0)
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out)
    size_bucket = F.floor(F.log2(F.octet_length("text")))
    scores = QualityModel.fit(docs, labels, metadata=[size_bucket]).score(docs)
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log-probability under trigram and unigram models of the corpus."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(7, 2)
    scores = LanguageModel.fit(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text alone, with a calibrated confidence score."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(4, 2)
    languages = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def balanced_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, co-locating exact duplicates.

    The balancing criterion (``law``) is ``rows``: row counts differ by at most one. Adding a shard requires
    a full reassignment, so ``grown_shard`` is always null.
    """
    docs = _read_documents(spark, folder)
    return assign_shards(docs, build_duplicate_edges(docs), shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates at a similarity threshold of 0.75 over five-word shingles, and mark the documents to keep."""
    return near_duplicate_groups(_read_documents(spark, folder)).drop(*KEY)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")
