"""Encode texts as token ids in Spark tasks, using a ``tokenizers`` file."""

from __future__ import annotations

import codecs
import json
import os
import string
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from daybook.llm.arrays import from_binary, to_binary

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Leading bytes of UTF-8 whitespace characters, plus the ASCII control characters.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PUNCTUATION = ".,!"
_MAX_CACHE_BYTES = 96 << 20
_BYTES_PER_ENTRY = 120

# A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class Encoder:
    """A tokenizer with an end-of-document id. Broadcast it so that each worker reuses its cache.

    A byte-level BPE never merges across the space before a word, or between a word and its trailing
    punctuation. Texts are split at those boundaries, and each distinct chunk is encoded once and stored in
    a bounded cache. The ids match those of the unsplit text. Other tokenizer types receive whole texts.
    """

    def __init__(self, path: str | None = None, end_id: int = 2) -> None:
        """Load the tokenizer definition. ``path`` defaults to the byte-level BPE file in ``TOKENIZER_DIR``."""
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text("utf-8")
        self.end_id = end_id
        parsed = json.loads(self.definition)
        vocab_size = max(
            end_id + 1, len(parsed["model"]["vocab"]) + len(parsed["added_tokens"])
        )
        self.dtype = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
        self._cuts_words = _encodes_words_independently(parsed)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Each text ends with the end id; nulls are treated as empty."""
        data, byte_offsets = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            space_indices = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[space_indices] = ~_MAY_BE_SPACE[data[space_indices + 1]]
            for punct_byte in _PUNCTUATION.encode():
                preceding_indices = np.flatnonzero(data[1:] == punct_byte)
                is_boundary[preceding_indices + 1] = _IS_LETTER[data[preceding_indices]]
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary(data, boundaries).dictionary_encode()
        encoded = pa.array(self._chunk_ids.of(chunks.dictionary), pa.binary())
        ids, chunk_offsets = from_binary(encoded.take(chunks.indices), self.dtype)
        text_offsets = chunk_offsets[np.searchsorted(boundaries, byte_offsets)]
        return np.insert(ids, text_offsets[1:], self.end_id), text_offsets + np.arange(
            len(text_offsets)
        )

    @cached_property
    def _chunk_ids(self) -> _ChunkIdCache:
        return _ChunkIdCache(
            Tokenizer.from_str(self.definition), self.dtype.char, self._cuts_words
        )


class _ChunkIdCache(dict[bytes, bytes]):
    """A cache of packed token ids by UTF-8 chunk. Once it is full, misses are encoded but not stored."""

    def __init__(self, tokenizer: Tokenizer, type_code: str, byte_level: bool) -> None:
        super().__init__()
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._encode = tokenizer.encode
        self._merge = tokenizer.model.tokenize
        self._type_code = type_code
        self._byte_level = byte_level
        self._room = _MAX_CACHE_BYTES

    def of(self, chunks: pa.Array) -> list[bytes]:
        """Return the packed token ids for each chunk."""
        return list(
            map(self.__getitem__, chunks.to_numpy(zero_copy_only=False).tolist())
        )

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode("utf-8", "replace")
        # Alphabetic words skip pre-tokenisation and only need BPE merges. Four-byte letters are excluded
        # because their classification varies between Unicode versions.
        if (
            self._byte_level
            and text.removeprefix(" ").isalpha()
            and b"\xf0" not in chunk
        ):
            ids = [
                token.id
                for token in self._merge(
                    codecs.charmap_decode(chunk, None, _BYTE_TO_UNICODE)[0]
                )
            ]
        else:
            ids = self._encode(text, add_special_tokens=False).ids
        packed = array(self._type_code, ids).tobytes()
        if self._room > 0:
            self[chunk] = packed
            self._room -= _BYTES_PER_ENTRY + len(chunk) + len(packed)
        return packed


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether the tokenizer encodes each word, including its leading space, independently."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(map(_is_chunk_safe_token, definition["added_tokens"]))
    )


def _is_chunk_safe_token(added: dict) -> bool:
    """Return whether an added token can neither span a chunk boundary nor occur inside an alphabetic word."""
    content = added["content"]
    return not (
        added["lstrip"]
        or added["rstrip"]
        or content.isalpha()
        or set(content) & {" ", *_PUNCTUATION}
    )
