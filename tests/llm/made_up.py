"""Synthetic test documents: random text and edge-case rows that every operator must handle."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.literals import create_literal_df

COLUMNS = ["doc_id", "text", "lang", "source"]
VOCABULARY = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiou", "lmnrs", ["", "a", "en", "ing"])
]

# Valid input column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "doc_key",
    "text_key",
    "row",
    "words",
    "count",
    "label",
    "node",
    "size",
    "shard",
    "score",
    "kept",
    "cut",
]
COLLIDING_COLUMNS += [
    "marks",
    "traits",
    "cohort",
    "vector",
    "n_words",
    "length",
    "rank",
    "metadata",
    "quality",
    "_salt",
    "a.b",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(
    rng: Random, num_words: int, vocabulary: Sequence[str] = VOCABULARY
) -> str:
    return " ".join(rng.choices(vocabulary, k=num_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank, unusual and very long texts, duplicates, and null, repeated and extreme ids."""
    rng = Random(99)
    duplicate_text = random_text(rng, 70)
    null_id_text = random_text(rng, 70)
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "?! ...",
        "İstanbul ΑΣ.Α É é \N{KELVIN SIGN}",
        "😀 " * 60,
    ]
    texts += [
        "a\x00b no\xa0break wide \x1f \x85",
        "x" * 5000,
        "x" * 4999 + "y",
        random_text(rng, 30_000),
    ]
    rows = [(9000 + i, text) for i, text in enumerate(texts)]
    rows += [
        (9100, duplicate_text),
        (9100, duplicate_text),
        (9100, random_text(rng, 70)),
        (-(2**63), random_text(rng, 20)),
    ]
    return [
        *rows,
        (None, null_id_text),
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from rows of id, text and optional language and source, adding all colliding columns."""
    schema = "doc_id long, text string, lang string, source string"
    df = create_literal_df(spark, (dict(zip(COLUMNS, row)) for row in rows), schema)
    return df.coalesce(partitions).select(
        "*", *(F.lit("clash").alias(name) for name in COLLIDING_COLUMNS)
    )


def with_colliding_columns(rows: Iterable[Sequence]) -> list[tuple]:
    """Pad the rows with nulls and colliding column values to match the output of ``documents``."""
    return [
        (*row, *[None] * (len(COLUMNS) - len(row)), *["clash"] * len(COLLIDING_COLUMNS))
        for row in rows
    ]


def split(
    text: str | None, lower: bool = False, word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(
        word_pattern, (text or "").translate(_ASCII_LOWER if lower else {})
    )


def windows(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def rank(doc_id: int | None) -> float:
    """Return a sort key that orders ids with nulls last."""
    return float("inf") if doc_id is None else doc_id
