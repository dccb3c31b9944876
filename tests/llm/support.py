"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "word",
    "Two words",
    "It's  spaced\u00a0oddly ,\r\nisn't it?\n\n\nYes.\n",
    "ÉCOLE école e\u0301cole Straße İstanbul ΟΔΟΣ 漢字と仮名 🙂🙂",
    "before<|endoftext|>after <|endoftext|> <|ENDOFTEXT|>",
    "zero\x00byte 12345.678 a=\u0338b 3×4.",
]


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 400
) -> list[str]:
    """Sample words uniformly from a numbered vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}é" for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions applied."""
    edited = list(words)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(30)}"
    return edited


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with the rows distributed across three partitions."""
    return create_df(spark, rows, schema).repartition(3)


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Number ``texts`` and the edge-case texts from 0, then add a duplicate and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[0][1])]
