"""Train a smoothed trigram language model, store it as sharded Elias-Fano tries, and score texts with it.

The model uses interpolated absolute discounting. Given a context seen ``n`` times, a word that follows it
``c`` times has probability ``(c - discount) / (n + prior) + backoff * lower``, where ``lower`` is its
lower-order probability and ``backoff`` normalises the distribution. Unigrams use add-one smoothing.

The log probability is ``log(lower) + log(backoff) + log(lift)``, where the lift is 1 unless the n-gram
is stored. Each n-gram's lift and backoff weight are therefore combined into one quantised value, and a
text's score is the sum of its n-gram values. Lookups are partitioned by their first two words, and only
per-document sums are returned. No process holds more than one shard at a time.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import settings
from daybook.llm import parcels
from daybook.llm.arrays import (
    reduce_rows,
    offsets_to_row_indices,
    run_offsets,
    stable_argsort,
    sum_rows,
    to_lists,
)
from daybook.llm.corpus import KEY, select_keyed_text
from daybook.llm.ngram_counts import (
    NO_WORD,
    CommonWords,
    NgramCounts,
    Tokens,
    count_words,
    compute_shard_ids,
    serialise_trigrams,
)
from daybook.llm.ngram_trie import QUANTISATION_STEP, Trie, Vocabulary, write_trie
from daybook.llm.steps import CorpusFacts, lookup, max_broadcast_rows, store
from daybook.llm.tasks import split_into_blocks, map_blocks
from daybook.sources.folders import make_folder
from daybook.sources.scratch import StagedTable, new_folder

# Number of sequential passes for large shuffles. Each pass's shuffle files are removed before the next starts.
_PARTS = 4
_LOOKUP_BYTES = 3 << 20
# A task flushes its partial sums once it holds more than this many documents (32 bytes each).
_HELD_DOCUMENTS = 4_000_000
_MERGED_ROWS = 500_000
_LOOKUP_RESULT_SCHEMA = "doc_key long, text_key long, steps long"
_WORD_SUMS_SCHEMA = (
    "doc_key long, text_key long, doc_id long, n_tokens long, n_known long, log_counts double, log_backoffs double, "
    "rare array<long>"
)


@dataclass(frozen=True)
class SmoothingConfig:
    """Absolute discounting parameters.

    N-grams seen fewer than ``min_count`` times are pruned, and their probability mass goes to the backoff.
    Nothing is pruned by default.
    """

    discount: float = 0.9
    prior: float = 8.0
    min_count: int = 1

    def backoff[T: (Column, np.ndarray)](
        self, word_count: T, bigrams: T, count: T
    ) -> T:
        """Return a word's backoff weight, given the number of stored ``bigrams`` it starts and their total ``count``."""
        return 1 - (count - bigrams * self.discount) / (word_count + self.prior)


@dataclass(frozen=True)
class LanguageModel:
    """A model stored as ``words``, ``tries`` and a ``shards`` manifest in a folder accessible to all executors."""

    spark: SparkSession
    folder: str

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        smoothing: SmoothingConfig = SmoothingConfig(),
        common_words: int = 1_000_000,
        ngrams_per_shard: int = 1_000_000,
    ) -> LanguageModel:
        """Train a model on ``docs`` and write it to a new ``folder``, by default under the shared folder.

        Null texts are treated as empty, and duplicate rows are all counted. With an empty corpus, every token
        is unknown and has probability 1. At most ``common_words`` words are broadcast; neither this limit nor
        the shard size affects scores. The trigrams around each remaining word are counted by a single task,
        so the common words should include all very frequent words to avoid skew.
        """
        spark = docs.sparkSession
        texts = docs.select(F.col("text").cast("string"))
        model = cls(spark, folder or new_folder(spark, "language-model"))
        word_counts = store(
            count_words(texts), tokens=F.coalesce(F.sum("count"), F.lit(0))
        )
        num_tokens = word_counts.metrics["tokens"]
        common = spark.sparkContext.broadcast(
            CommonWords.of(word_counts.frame, common_words)
        )
        # Each token starts one bigram and at most one trigram.
        shards = max(math.ceil(2 * num_tokens / ngrams_per_shard), 1)
        ngrams = NgramCounts.of(texts, common, num_tokens, shards, smoothing.min_count)
        words = store(
            _with_backoffs(word_counts.frame, ngrams.contexts(), common, smoothing)
        )
        words.frame.write.parquet(f"{model.folder}/words")
        common.unpersist()
        for staged in (word_counts, words):
            staged.discard()

        manifest_parts = model._write_tries(
            ngrams, shards, num_tokens + word_counts.rows + 1, smoothing
        )
        manifest = reduce(DataFrame.union, (part.frame for part in manifest_parts))
        manifest.withColumn("shards", F.lit(shards)).hint("rebalance").write.parquet(
            f"{model.folder}/shards"
        )
        for staged in (ngrams.stored, *manifest_parts):
            staged.discard()
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row, with the log10 probability of its full text as ``score``.

        The other columns are ``doc_id``, ``n_tokens`` (words plus the end token), ``n_known`` (tokens seen in
        training), ``train_tokens`` and ``base_score`` (the unigram-only score). Quantisation error is at most
        ``QUANTISATION_STEP`` per token. A null text is treated as empty, so only its end token is scored.
        Rows with null or duplicate IDs are each scored on their own text.
        """
        docs = _with_compact_keys(docs)
        words = self._table("words")
        vocab_size, num_tokens = words.agg(
            F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
        ).first()
        word, count, backoff = (
            column.to_numpy()
            for column in self._common_words("word", "count", "backoff")
        )
        table = pa.table(
            {
                "word": word,
                "log_count": np.log10(count + 1),
                "log_backoff": np.log10(backoff),
            }
        )
        common = self.spark.sparkContext.broadcast(CommonWords(table))

        common_sums = store(
            map_blocks(
                docs,
                lambda block: _sum_common_words(block, common.value),
                _WORD_SUMS_SCHEMA,
            )
        ).frame
        ngram_sums = self._ngram_sums(docs, common)
        rare = CorpusFacts(
            common_sums.select(*KEY, F.explode("rare").alias("word")), ["word"]
        )
        rare_sums = rare.join(
            words.filter("NOT common"), vocab_size - len(table), "inner"
        ).select(
            *KEY,
            F.expr("1 AS known"),
            F.expr("log10(count + 1) AS counts"),
            F.expr("log10(backoff) AS backoffs"),
        )
        # Rows with the same ID and text contribute to the same sums, so divide by the number of copies.
        parts = [common_sums.select(*KEY, F.expr("1 AS copies")), rare_sums, ngram_sums]
        partial_sums = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), parts
        )
        sum_columns = ["known", "counts", "backoffs", "steps"]
        agg_exprs = (
            F.expr(f"coalesce(sum({name}), 0) / sum(copies) AS {name}")
            for name in sum_columns
        )
        doc_sums = partial_sums.groupBy(*KEY).agg(*agg_exprs)

        base_score = F.expr("log_counts + counts") - F.col("n_tokens") * math.log10(
            num_tokens + vocab_size + 1
        )
        return common_sums.join(store(doc_sums).frame, KEY).select(
            "doc_id",
            "n_tokens",
            F.expr("n_known + bigint(known) AS n_known"),
            F.lit(num_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            F.least(
                base_score
                + F.expr("log_backoffs + backoffs")
                + F.col("steps") * QUANTISATION_STEP,
                F.lit(0.0),
            ).alias("score"),
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _common_words(self, *columns: str) -> pa.Table:
        table = self._table("words").filter("common").select("code", *columns).toArrow()
        return table.sort_by("code").drop_columns("code")

    def _write_tries(
        self, ngrams: NgramCounts, shards: int, total: int, smoothing: SmoothingConfig
    ) -> list[StagedTable]:
        """Write one trie per shard and return the manifest parts.

        Each task attempt writes to a unique file, so retries are safe.
        """
        folder = f"{self.folder}/tries"
        common = self._common_words("count", "backoff")
        encoder = self.spark.sparkContext.broadcast(
            _ShardEncoder(common, ngrams.hot_counts(), total, smoothing)
        )

        def write_shard(trigrams: pa.Table) -> pa.Table:
            records = parcels.deserialise_records(trigrams, 5)
            uri = f"{folder}/{trigrams['bucket'][0]}-{uuid.uuid4().hex}.trie"
            traffic = records[3].sum(where=records[0] != NO_WORD)
            manifest_entry = pa.table(
                {"bucket": trigrams["bucket"][:1], "uri": [uri], "traffic": [traffic]}
            )
            if not (content := encoder.value.encode(records)):
                return manifest_entry[:0]
            write_trie(uri, content)
            return manifest_entry

        def write_part(part: int) -> StagedTable:
            part_trigrams = ngrams.trigrams().filter(F.col("bucket") % _PARTS == part)
            return store(
                part_trigrams.groupBy("bucket").applyInArrow(
                    write_shard, "bucket int, uri string, traffic long"
                )
            )

        make_folder(self.spark, folder)
        manifest_parts = [write_part(part) for part in range(min(_PARTS, shards))]
        encoder.unpersist()
        return manifest_parts

    def _ngram_sums(self, docs: DataFrame, common: Broadcast[CommonWords]) -> DataFrame:
        """Sum each document's quantised bigram and trigram values into ``steps``."""
        manifest = self._table("shards")
        shards, total_traffic = manifest.agg(F.max("shards"), F.sum("traffic")).first()
        build_requests = partial(
            _build_lookup_requests, common=common, shards=shards or 1
        )
        # Any task can memory-map any shard, so salt each shard in proportion to its share of the training text.
        tasks_per_shard = F.ceil(
            F.col("traffic")
            / (total_traffic or 1)
            * settings.shuffle_partitions(self.spark)
        )
        salt = F.pmod("sender", tasks_per_shard).alias("lane")
        # Every task emits a row for each document it serves, so scale the task count with the cores rather than
        # the shard count, which grows with the corpus. Each task processes its partitions sequentially.
        num_cores = self.spark.sparkContext.defaultParallelism

        def sum_part(part: int) -> DataFrame:
            part_docs = docs.drop("doc_id").filter(
                F.pmod(F.xxhash64("doc_key"), _PARTS) == part
            )
            requests = map_blocks(part_docs, build_requests, parcels.SCHEMA)
            routed = requests.withColumn("sender", F.spark_partition_id()).join(
                lookup(manifest, shards or 0), "bucket"
            )
            rebalanced = routed.select("bucket", salt, "uri", "size", "parcel").hint(
                "rebalance", "bucket", "lane"
            )
            partial_sums = (
                rebalanced.sortWithinPartitions("bucket")
                .coalesce(num_cores)
                .mapInArrow(_answer, _LOOKUP_RESULT_SCHEMA)
            )
            return store(
                partial_sums.groupBy(*KEY).agg(F.sum("steps").alias("steps"))
            ).frame

        return reduce(DataFrame.union, map(sum_part, range(_PARTS)))


def _with_compact_keys(docs: DataFrame) -> DataFrame:
    """Add document keys, zeroing the text hash where the ID is unique, since keys are shuffled with every token."""
    docs = select_keyed_text(docs)
    duplicate_keys = store(docs.groupBy("doc_key").count().filter("count > 1"))
    if duplicate_keys.rows > max_broadcast_rows(docs.sparkSession):
        return docs
    joined = docs.join(F.broadcast(duplicate_keys.frame), "doc_key", "left")
    return joined.withColumn("text_key", F.expr("if(count IS NULL, 0, text_key)")).drop(
        "count"
    )


def _with_backoffs(
    words: DataFrame,
    contexts: DataFrame,
    common: Broadcast[CommonWords],
    smoothing: SmoothingConfig,
) -> DataFrame:
    """Add each word's ``code``, ``common`` flag and ``backoff`` weight."""

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "code", pa.array(common.value.codes(batch["word"].to_numpy()))
            )

    encoded_words = words.mapInArrow(add_codes, "word long, count long, code long")
    word_stats = encoded_words.join(
        contexts.withColumnRenamed("count", "stored"), "code", "left"
    )
    backoff = F.coalesce(
        smoothing.backoff(F.col("count"), F.col("bigrams"), F.col("stored")), F.lit(1.0)
    )
    new_columns = {
        "common": F.col("code") <= len(common.value.table),
        "backoff": backoff,
    }
    return word_stats.withColumns(new_columns).drop("bigrams", "stored")


@dataclass(frozen=True)
class _ShardEncoder:
    """Smooths and encodes a shard using ``common`` word statistics, hot bigram counts and the unigram ``total``."""

    common: pa.Table
    hot_counts: np.ndarray
    total: int
    smoothing: SmoothingConfig

    def encode(self, records: np.ndarray) -> bytes | None:
        """Encode a shard's records as a trie, or return None if no n-gram reaches ``min_count``."""
        is_word_stats = records[0] == NO_WORD
        ngrams = [column[~is_word_stats] for column in records]
        vocabulary = Vocabulary.of(*ngrams[:3])
        word_stats = self._words(
            vocabulary, records[1:].compress(is_word_stats, axis=1)
        )
        first, second, third = map(vocabulary.numbers, ngrams[:3])
        order = stable_argsort(first * len(vocabulary) + second)
        first, second, third, counts, suffix_counts = (
            column[order] for column in (first, second, third, *ngrams[3:])
        )

        bigram_offsets = run_offsets(first, second)
        min_count = self.smoothing.min_count
        bigram_counts = sum_rows(counts, bigram_offsets)
        bigram_mask = bigram_counts >= min_count
        trigram_mask = (counts >= min_count) & (vocabulary.codes[third] != NO_WORD)
        if not bigram_mask.any():
            return None
        bigram_word_ids = [
            column[bigram_offsets[:-1][bigram_mask]] for column in (first, second)
        ]
        discounted_probs, backoff_probs = self._bigram_shares(
            *bigram_word_ids, bigram_counts[bigram_mask], *word_stats
        )
        bigram_lifts = (1 + discounted_probs / backoff_probs).astype(np.float32)

        *trigram_word_ids, counts, suffix_counts = (
            column[trigram_mask]
            for column in (first, second, third, counts, suffix_counts)
        )
        bigrams, trigrams = (
            [vocabulary.codes[word_ids] for word_ids in level]
            for level in (bigram_word_ids, trigram_word_ids)
        )
        is_hot = np.maximum(*trigrams[1:]) < len(self.hot_counts)
        contexts = offsets_to_row_indices(bigram_offsets)[trigram_mask]
        suffix_counts[is_hot] = self.hot_counts[
            trigrams[1][is_hot], trigrams[2][is_hot]
        ]
        lower_order_probs = np.add(
            *self._bigram_shares(*trigram_word_ids[1:], suffix_counts, *word_stats)
        ).astype(np.float32)
        discounted_probs = (counts - self.smoothing.discount) / (
            bigram_counts[contexts] + self.smoothing.prior
        )
        backoffs = 1 - np.bincount(contexts, discounted_probs, len(bigram_counts))
        trigram_lifts = 1 + discounted_probs / (backoffs[contexts] * lower_order_probs)
        return Trie.encode(
            [
                (bigrams, np.log10(bigram_lifts * backoffs[bigram_mask])),
                (trigrams, np.log10(trigram_lifts)),
            ]
        )

    def _words(
        self, vocabulary: Vocabulary, rare: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and backoff weight of each word in a shard, given its ``rare`` word statistics."""
        word_counts = np.zeros(len(vocabulary), np.int64)
        backoffs = np.ones(len(vocabulary))
        is_common = (vocabulary.codes != NO_WORD) & (
            vocabulary.codes <= len(self.common)
        )
        word_counts[is_common], backoffs[is_common] = self.common.take(
            vocabulary.codes[is_common] - 1
        ).columns
        rare_ids = vocabulary.numbers(rare[0])
        word_counts[rare_ids], backoffs[rare_ids] = rare[1], self.smoothing.backoff(
            *rare[1:]
        )
        return word_counts, backoffs

    def _bigram_shares(
        self,
        first: np.ndarray,
        second: np.ndarray,
        counts: np.ndarray,
        word_counts: np.ndarray,
        backoffs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the discounted term and the backoff term of each bigram's probability."""
        discounted_probs = (counts - self.smoothing.discount) / (
            word_counts[first] + self.smoothing.prior
        )
        return (
            discounted_probs,
            backoffs[first] * (word_counts[second] + 1) / self.total,
        )


def _sum_common_words(block: pa.RecordBatch, common: CommonWords) -> pa.RecordBatch:
    """Sum the common words' score contributions per text, and list the ``rare`` words for a later join."""
    tokens = Tokens.of(block["text"])
    ranks = common.ranks(tokens.prints)
    common_indices = np.flatnonzero(ranks >= 0)
    offsets = np.searchsorted(common_indices, tokens.bounds)
    log_counts, log_backoffs = (
        common.table[name].to_numpy().take(ranks[common_indices])
        for name in ("log_count", "log_backoff")
    )
    return pa.record_batch(
        {
            **{name: block[name] for name in [*KEY, "doc_id"]},
            "n_tokens": np.diff(tokens.bounds),
            "n_known": np.diff(offsets),
            "log_counts": reduce_rows(np.add, log_counts, offsets),
            "log_backoffs": reduce_rows(np.add, log_backoffs, offsets),
            "rare": to_lists(tokens.prints[ranks < 0], tokens.bounds - offsets),
        }
    )


def _build_lookup_requests(
    block: pa.RecordBatch, common: Broadcast[CommonWords], shards: int
) -> pa.RecordBatch:
    tokens = Tokens.of(block["text"])
    first, second, third = tokens.trigrams(common.value)
    key_columns = [
        np.repeat(block[name].to_numpy(), np.diff(tokens.bounds)) for name in KEY
    ]
    return serialise_trigrams(
        compute_shard_ids(first, second, shards),
        shards,
        [first, second, third, *key_columns],
    )


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the requested n-grams and yield per-document partial sums across this task's shards."""
    open_trie = lru_cache(maxsize=1)(Trie.open)
    accumulator = _ScoreAccumulator()
    for batch in batches:
        shard_batches = (
            batch[start:end]
            for start, end in pairwise(run_offsets(batch["bucket"].to_numpy()))
        )
        for block in split_into_blocks(shard_batches, "parcel", _LOOKUP_BYTES):
            records = parcels.deserialise_records(block, 5)
            accumulator.add(
                *records[3:], open_trie(block["uri"][0].as_py()).path_sums(records[:3])
            )
            if len(accumulator) > _HELD_DOCUMENTS:
                yield accumulator.rows()
                accumulator = _ScoreAccumulator()
    yield accumulator.rows()


class _ScoreAccumulator:
    """Running totals of quantised scores per document, sorted by the sum of ID and text hash.

    Documents with colliding sort keys are never merged, but may produce more than one row each.
    """

    def __init__(self) -> None:
        self._columns = [
            np.zeros(0, dtype) for dtype in (np.uint64, np.int64, np.int64, np.int64)
        ]
        self._waiting, self._waiting_rows = [], 0

    def __len__(self) -> int:
        return len(self._columns[0])

    def add(
        self, doc_keys: np.ndarray, text_keys: np.ndarray, steps: np.ndarray
    ) -> None:
        self._waiting.append(_sum_by_key_run(doc_keys, text_keys, steps))
        self._waiting_rows += len(self._waiting[-1][0])
        # Merging copies all totals, so buffer enough rows to amortise the cost.
        if self._waiting_rows >= min(len(self), _MERGED_ROWS):
            self._merge()

    def rows(self) -> pa.RecordBatch:
        if self._waiting:
            self._merge()
        return pa.record_batch(self._columns[1:], names=[*KEY, "steps"])

    def _merge(self) -> None:
        buffered = list(map(np.concatenate, zip(*self._waiting)))
        self._waiting, self._waiting_rows = [], 0
        order = stable_argsort(np.add(*buffered[:2]))
        updates = _sum_by_key_run(*(column[order] for column in buffered))
        updates = [np.add(*updates[:2]).view(np.uint64), *updates]
        sort_keys, doc_keys, text_keys, steps = self._columns
        positions, is_new = np.searchsorted(sort_keys, updates[0]), np.ones(
            len(updates[0]), bool
        )
        if len(self):
            is_new = (doc_keys.take(positions, mode="clip") != updates[1]) | (
                text_keys.take(positions, mode="clip") != updates[2]
            )
        np.add.at(steps, positions[~is_new], updates[3][~is_new])
        self._columns = [
            np.insert(existing, positions[is_new], incoming[is_new])
            for existing, incoming in zip(self._columns, updates)
        ]


def _sum_by_key_run(
    doc_keys: np.ndarray, text_keys: np.ndarray, steps: np.ndarray
) -> list[np.ndarray]:
    """Return both key columns and the sum of ``steps`` for each run of consecutive equal keys."""
    offsets = run_offsets(doc_keys, text_keys)
    return [doc_keys[offsets[:-1]], text_keys[offsets[:-1]], sum_rows(steps, offsets)]
