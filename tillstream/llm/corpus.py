"""Word splitting, line splitting and document id handling shared by all operators."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.shuffles import checkpoint_and_cleanup
from tillstream.operators.lookup import lookup_join

# Word delimiters: the same six ASCII whitespace characters that ``bytes.split`` uses.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based ``line_numbers`` from ``text``. A null array is a no-op."""
    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    remaining_lines = F.transform(
        F.array(split_lines(text)),
        lambda lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda line_number: lines[line_number],
        ),
    )[0]
    return F.when(line_numbers.isNull(), text).otherwise(
        F.array_join(remaining_lines, "\n")
    )


class Corpus:
    """A table of documents, deduplicated by ``doc_id``.

    Rows with a null id are dropped. For duplicate ids, the row with the lexicographically greatest
    text is kept. Only the ids are shuffled to detect duplicates.

    ``rows`` contains ``doc_id``, ``text`` and the full input row nested in ``original``, so that an
    operator's intermediate columns cannot collide with the input columns.
    """

    def __init__(self, docs: DataFrame):
        self._columns = docs.columns
        rows = docs.where(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long"),
            F.col("text").cast("string"),
            F.struct("*").alias("original"),
        )
        duplicate_ids = checkpoint_and_cleanup(
            rows.groupBy("doc_id").count().where("count > 1")
        )
        self.rows = (
            rows if duplicate_ids.isEmpty() else _deduplicate_by_id(rows, duplicate_ids)
        )

    def with_columns(self, rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Restore the input columns from ``rows``, adding or replacing ``columns`` by name."""
        original_cols = {name: F.col("original")[name] for name in self._columns}
        retained_cols = {
            n: c
            for n, c in original_cols.items()
            if n in columns or n.lower() not in columns
        }
        # Assign names last: inside a lambda, Spark would mistake a new ``text`` alias for the input.
        output_cols = {**retained_cols, **columns}
        return rows.select(*output_cols.values()).toDF(*output_cols)


def _deduplicate_by_id(rows: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    with_counts = lookup_join(rows, duplicate_ids, ["doc_id"])
    max_row = F.max_by(
        F.struct("text", "original"), F.struct("text", F.to_json("original"))
    )
    deduplicated = (
        with_counts.where("count IS NOT NULL")
        .groupBy("doc_id")
        .agg(max_row.alias("row"))
    )
    return (
        with_counts.where("count IS NULL")
        .drop("count")
        .union(deduplicated.select("doc_id", "row.*"))
    )
