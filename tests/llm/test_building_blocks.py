"""Test tokenisation, bucket serialisation and row numbering against reference implementations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.llm import parcels
from daybook.llm.arrays import stable_argsort
from daybook.llm.numbering import with_row_numbers
from daybook.llm.tasks import split_into_blocks
from daybook.llm.words import TokenizedTexts, ngram_hashes
from tests.llm.made_up import split, windows

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1f",
    "\x00",
    "a",
    "A",
    "É",
    "@",
    "[",
    "😀",
    "\xa0",
    "abcdefgh",
    "b" * 63,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans(), st.integers(1, 7))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, lower, width):
    tokenized = TokenizedTexts.split(
        pa.array(["skipped", *texts], pa.string())[1:], lower
    )
    assert tokenized.counts.tolist() == [len(split(text)) for text in texts]
    ngrams = [ngram for text in texts for ngram in windows(split(text, lower), width)]
    hashes = ngram_hashes(tokenized.prints(), width)[tokenized.windows(width)].tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300))),
    st.integers(1, 300),
)
def test_serialisation_buckets_all_records_in_order(records, num_buckets):
    columns = np.array(records, np.int64).reshape(-1, 2).T.copy()
    serialised = parcels.serialise_by_bucket(
        columns[0].view(np.uint64), num_buckets, list(columns)
    )
    deserialised = list(zip(*parcels.deserialise_records(serialised, 2).tolist()))
    assert deserialised == sorted(
        records, key=lambda record: record[0] % 2**64 % num_buckets
    )
    assert serialised["bucket"].to_pylist() == sorted(
        {key % 2**64 % num_buckets for key, _ in records}
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_argsort_is_stable_and_compares_all_64_bits(keys):
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_split_into_blocks_bounds_size_and_preserves_rows():
    texts = ["ab", None, "c" * 50, "", "de", "fgh", "ijk", "l"]
    batch = pa.record_batch({"text": texts})
    blocks = [
        block["text"].to_pylist()
        for block in split_into_blocks(iter([batch[:0], batch]), block_bytes=5)
    ]
    assert sum(blocks, []) == texts
    assert all(
        block and sum(len(text or "") for text in block[:-1]) < 5 for block in blocks
    )


def test_skewed_group_gets_consecutive_row_numbers_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr(
        "id DIV 2 AS name", "int(id % 10 = 0) AS team", "id % 3 AS urgency"
    )
    numbered_df = with_row_numbers(df, ["team"], ["name"], "turn", ["urgency"])
    result = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    skewed_group = sorted((row.turn, row.urgency) for row in result if row.team == 0)
    assert [row_number for row_number, _ in skewed_group] == list(range(2700))
    assert [urgency for _, urgency in skewed_group] == sorted(
        urgency for _, urgency in skewed_group
    )
    assert max(Counter(row.task for row in result).values()) < 1200
