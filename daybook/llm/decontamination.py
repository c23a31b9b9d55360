"""Benchmark decontamination using a prefix-filtered set join, implemented with Spark built-in functions.

Each window of a benchmark item is a set of short shingles. A document span that matches the window
must contain all of them, so the prefix filter only needs to join on the rarest one. Each occurrence of
that shingle determines a single candidate span. Candidates that extend outside the document are
dropped, and the rest are verified word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.corpus import (
    KEY,
    ascii_lower,
    select_keyed_text,
    extract_words,
    select_keyed_rows,
)
from daybook.llm.steps import lookup, store
from daybook.sources.scratch import StagedResult

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_percent: int = 5,
    shingle: int = 4,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter. ASCII case
    and ASCII punctuation are ignored. ``shingle`` is the shingle size in words and only affects performance.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matched window),
    ``item_ids`` (distinct matched items, sorted as strings), ``contaminated`` (there is a match and at
    least ``min_percent`` percent of the words are covered) and the document key.

    Null or empty text has no words, so such an item matches nothing. Items with a null id count towards
    ``n_hit`` but are omitted from ``item_ids``. Rows with null or duplicate ids are each scored on their own
    text. Ties in shingle frequency are broken by hash. An empty benchmark produces no matches.
    """
    docs = select_keyed_text(docs)
    windows = store(_build_benchmark_windows(benchmark, window_size))
    shingles = store(
        _build_window_shingles(windows.frame, shingle), widths=F.collect_set("width")
    )
    doc_shingles = store(
        _find_shingles(docs, shingles, sorted(shingles.metrics["widths"]) or [shingle])
    )
    candidates = store(_candidates(doc_shingles.frame.filter("known"), shingles))
    hits = store(_aggregate_hits(_verify_candidates(docs, candidates, windows)))
    for staged in (windows, shingles, candidates):
        staged.discard()

    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        doc_shingles.frame.filter("first")
        .join(hits.frame, KEY, "left")
        .select(
            "doc_id",
            F.col("n_words").cast("long"),
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            (
                (n_hit > 0)
                & (100 * n_hit >= min_percent * F.col("n_words").cast("long"))
            ).alias("contaminated"),
            *KEY,
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``measure_contamination`` and return the rest unchanged."""
    flagged_keys = store(
        measure_contamination(docs, benchmark, window_size, min_percent)
        .filter("contaminated")
        .select(KEY)
        .distinct()
    )
    return (
        select_keyed_rows(docs)
        .join(lookup(flagged_keys.frame, flagged_keys.rows), KEY, "left_anti")
        .select("row.*")
    )


def _words() -> Column:
    return extract_words(ascii_lower("text"), WORD_PATTERN).alias("words")


def _shingle_hash_at(start_col: str, width: Column, max_width: int) -> Column:
    """Hash ``width`` words starting at ``start_col``. Null padding up to ``max_width`` does not affect the hash."""
    return F.xxhash64(
        *(
            F.when(width > i, F.get("words", F.col(start_col) + i))
            for i in range(max_width)
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), _words()).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_size + 1, F.lit(1))
    )
    passages = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_size), " ")
    )
    return items.select("item_id", F.explode(passages).alias("passage")).distinct()


def _build_window_shingles(windows: DataFrame, shingle: int) -> DataFrame:
    tokenized = (
        windows.select("passage")
        .distinct()
        .withColumn("words", F.split("passage", " "))
    )
    with_sizes = tokenized.withColumns(
        {"length": F.size("words"), "width": F.least(F.size("words"), F.lit(shingle))}
    )
    exploded = with_sizes.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
    )
    return exploded.withColumn(
        "shingle", _shingle_hash_at("offset", F.col("width"), shingle)
    ).drop("words")


def _find_shingles(
    docs: DataFrame, shingles: StagedResult, widths: list[int]
) -> DataFrame:
    """Return benchmark shingle occurrences (flagged ``known``) and one row per document (flagged ``first``)."""
    tokenized = docs.select(*KEY, "doc_id", _words())
    exploded = tokenized.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    doc_shingles = exploded.withColumn("width", F.explode(F.lit(widths))).select(
        *KEY,
        "doc_id",
        "position",
        F.size("words").alias("n_words"),
        _shingle_hash_at("position", F.col("width"), widths[-1]).alias("shingle"),
        ((F.coalesce("position", F.lit(0)) == 0) & (F.col("width") == widths[0])).alias(
            "first"
        ),
    )
    known_shingles = (
        shingles.frame.select("shingle").distinct().withColumn("known", F.lit(True))
    )
    return doc_shingles.join(
        lookup(known_shingles, shingles.rows), "shingle", "left"
    ).filter(F.col("known") | F.col("first"))


def _candidates(occurrences: DataFrame, shingles: StagedResult) -> DataFrame:
    """Collect each document's candidate spans: those with a window's rarest shingle at the expected offset."""
    frequencies = occurrences.groupBy("shingle").count()
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset", "length"
    )
    rarest = (
        shingles.frame.join(frequencies, "shingle", "left")
        .groupBy("passage")
        .agg(F.min(sort_key).alias("rarest"))
    )
    prefixes = rarest.select("rarest.*").filter("count > 0").drop("count").distinct()
    start = F.col("position") - F.col("offset")
    return (
        occurrences.join(lookup(prefixes, shingles.rows), "shingle")
        .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .groupBy(*KEY)
        .agg(F.collect_set(F.struct(start.alias("start"), "length")).alias("stretches"))
    )


def _verify_candidates(
    docs: DataFrame, candidates: StagedResult, windows: StagedResult
) -> DataFrame:
    """Return the candidate spans that exactly match a window, with one row per span and benchmark item."""
    candidate_docs = docs.join(
        lookup(candidates.frame.select(KEY), candidates.rows), KEY
    ).join(candidates.frame, KEY)
    spans = candidate_docs.select(*KEY, "stretches", _words()).select(
        *KEY, "words", F.inline_outer("stretches")
    )
    passage = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    span_passages = spans.select(
        *KEY, "start", F.expr("start + length AS end"), passage.alias("passage")
    )
    return (
        span_passages.join(lookup(windows.frame, windows.rows), "passage")
        .drop("passage")
        .distinct()
    )


def _aggregate_hits(matches: DataFrame) -> DataFrame:
    preceding_rows = (
        Window.partitionBy(*KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_rows)), F.lit(0)
    )
    return (
        matches.withColumn("new_words", new_words)
        .groupBy(*KEY)
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
