"""Test encoding against the tokenizer, packing plans against per-item packing, and token matrices by round trip."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm.best_fit import best_fit_decreasing
from daybook.llm.packing import complement_packing, pack_documents
from daybook.llm.token_matrices import (
    TokenMatrix,
    pack_sequences,
    unpack_sequences,
    write_sequences,
)
from daybook.llm.tokens import Encoder
from tests.llm.made_up import documents, edge_case_rows, random_text
from tests.support import to_multiset

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    "\x1c",
    "a",
    "the",
    "É",
    "'",
    "'s",
    "7",
    ".",
    ",",
    "!",
]
TEXT_FRAGMENTS += ["\x00", "😀", "語", "<|endoftext|>"]
LENGTHS = st.lists(st.integers(1, 40), max_size=120)
RANDOM = Random(4)
ROWS = [(doc_id, random_text(RANDOM, RANDOM.randint(1, 90))) for doc_id in range(200)]
ROWS += [
    (300 + n_words, " the" * n_words) for n_words in (62, 63, 64, 127)
] + edge_case_rows()


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


@pytest.fixture(scope="module")
def ids_of(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def expand_bin_patterns(patterns):
    return [
        [length for length, count in runs for _ in range(count)]
        for runs, n_bins in patterns
        for _ in range(n_bins)
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        ids_of(text) for text in texts
    ]


def test_encoding_matches_tokenizer_for_unicode_letters(encoder, ids_of):
    text = "".join(
        f" a{letter}b" for letter in map(chr, range(0x11000)) if letter.isalpha()
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "Hello,  World's end."
    ids, _ = Encoder(path, end_id=70_000).encode(pa.array([text]))
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        70_000,
    ]


@settings(deadline=None, database=None)
@given(LENGTHS)
def test_histogram_packing_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 40), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    bins = expand_bin_patterns(best_fit_decreasing(Counter(lengths), 40))
    assert sorted(map(sum, bins)) == sorted(loads)
    assert Counter(sum(bins, [])) == Counter(lengths)


@settings(deadline=None, database=None)
@given(LENGTHS)
def test_complement_packing_assigns_each_item_once_within_capacity(lengths):
    bins = expand_bin_patterns(complement_packing(Counter(lengths), 40))
    assert Counter(sum(bins, [])) == Counter(lengths)
    assert all(0 < sum(items) <= 40 for items in bins)


def test_complement_packing_finds_exact_fits_that_best_fit_misses():
    full_bins = [[70, 30], [51, 26, 23], [27, 27, 23, 23]]
    counts = {
        length: count * 10**12 for length, count in Counter(sum(full_bins, [])).items()
    }
    patterns = complement_packing(counts, 100)
    assert (
        expand_bin_patterns((runs, n_bins // 10**12) for runs, n_bins in patterns)
        == full_bins
    )
    assert sum(n_bins for _, n_bins in best_fit_decreasing(counts, 100)) > 3 * 10**12


def test_packs_each_piece_once_with_near_optimal_sequence_count(
    spark_at_scale, encoder, ids_of
):
    pieces = pack_documents(
        documents(spark_at_scale, ROWS), encoder, capacity=64, with_ids=True
    ).collect()
    expected = []
    for doc_id, text in ROWS:
        ids = np.array(ids_of(text), "<u4")
        boundaries = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            piece_tokens = ids[start:end]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(piece_tokens),
                    piece_tokens.astype("<u2").tobytes(),
                )
            )
    assert to_multiset(piece[:6] for piece in pieces) == to_multiset(expected)

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 64
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 64 + 6


def test_token_matrix_round_trip_preserves_all_tokens(spark, encoder, ids_of, tmp_path):
    sequences = pack_sequences(
        documents(spark, ROWS), encoder, capacity=64, pad_id=1, pool_tokens=5000
    )
    stored = write_sequences(sequences, str(tmp_path / "tokens"))
    encoded = [(doc_id, ids_of(text)) for doc_id, text in ROWS]
    expected = [
        (doc_id, start, *ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert to_multiset(
        (doc_id, start, *ids)
        for doc_id, start, ids in unpack_sequences(stored).collect()
    ) == to_multiset(expected)

    table = pq.read_table(tmp_path / "tokens").combine_chunks()
    assert len(set(table["sequence_id"].to_pylist())) == len(table)
    matrix = TokenMatrix.of(table.to_batches()[0])
    assert matrix.input_ids.shape == (len(table), 64) and matrix.mask.mean() > 0.98
    positions = [
        position for size in np.diff(matrix.cu_seqlens) for position in range(size)
    ]
    assert matrix.position_ids[matrix.mask].tolist() == positions
    assert set(matrix.input_ids[~matrix.mask]) == {1} and set(
        matrix.position_ids[~matrix.mask]
    ) == {0}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_sequences(sequences, str(tmp_path / "tokens"))


@pytest.mark.parametrize("partitions", [1, 4])
def test_fills_remaining_capacity_across_partitions(
    spark_at_scale, encoder, partitions
):
    docs = spark_at_scale.range(0, 8, 1, partitions).selectExpr(
        "id doc_id", "repeat(' the', if(id < 4, 39, 23)) text"
    )
    sequences = pack_sequences(docs, encoder, capacity=64, pool_tokens=64).collect()
    assert [sequence.cu_seqlens for sequence in sequences] == [[0, 40, 64]] * 4
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    ) == list(range(8))
