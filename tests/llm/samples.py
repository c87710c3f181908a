"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, collect_records

COLUMNS = {"doc_id": "long", "text": "string", "source": "string"}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One  TWO\tthree\r\n",
    "Ünï cödé 日本語 😀 İ\x00 \x1c\x85",
    "it's <|endoftext|> we'll 12³ ''s",
)
# Names that collide with columns the operators use internally.
CONFLICTING_COLUMNS = (
    "original",
    "count",
    "rank",
    "line",
    "KEPT",
    "score",
    "ids",
    "words",
    "a.b",
)


def create_documents_df(
    spark: SparkSession, rows: Iterable[str | tuple | None]
) -> DataFrame:
    """Create a DataFrame from texts (assigned ids from 0) or ``(doc_id, text[, source])`` tuples."""
    row_tuples = (
        row if isinstance(row, tuple) else (i, row, "host")
        for i, row in enumerate(rows)
    )
    return create_df(
        spark, COLUMNS, (dict(zip(COLUMNS, row)) for row in row_tuples)
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = collect_records(df)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def generate_text(rng: random.Random, words: int) -> str:
    syllables = (
        "ba",
        "ke",
        "li",
        "mo",
        "nu",
        "ré",
        "sha",
        "tö",
        "vi",
        "zu",
        "an",
        "or",
    )
    lengths = (rng.randint(1, 4) for _ in range(words))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)
