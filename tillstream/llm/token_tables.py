"""Corpus token counts and per-document sums of token values.

The table of distinct tokens grows with the corpus and cannot be broadcast. A bounded set of the
most frequent tokens (the *head*) covers most of the text and is broadcast for map-side lookup. The
remaining tokens are joined against the full table, so none are dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import Batches, map_batches
from tillstream.llm.corpus import text_bytes

HEAD_TOKENS = 2**18
MAX_HEAD_TOKEN_LENGTH = 64


@dataclass(frozen=True)
class Tokenizer:
    """Splits texts into tokens of a single Spark type. Every text yields at least one token."""

    # Maps texts to a flat token array and the offsets that delimit each text's tokens.
    of: Callable[[list[bytes]], tuple[pa.Array, np.ndarray]]
    spark_type: str

    def counts(self, docs: DataFrame) -> DataFrame:
        """Return each distinct ``token`` and its ``count``."""
        tokenize = self.of

        def count_tokens(batches: Batches) -> Batches:
            for batch in batches:
                tokens, _ = tokenize(batch["text"].to_pylist())
                yield pa.record_batch(
                    tokens.value_counts().flatten(), ["token", "count"]
                )

        partial_counts = map_batches(
            docs.select(text_bytes()),
            count_tokens,
            f"token {self.spark_type}, count long",
        )
        return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def terms(self, docs: DataFrame, top_tokens: DataFrame) -> DataFrame:
        """Return the per-document ``count`` of each ``token`` with no ``value`` in ``top_tokens``.

        An extra row per document, with a null token, holds the count and ``subtotal`` of the rest.
        """
        broadcast_table = docs.sparkSession.sparkContext.broadcast(
            top_tokens.select("token", "value").toArrow()
        )
        tokenize = self.of

        def look_up_tokens(batches: Batches) -> Batches:
            for batch in batches:
                tokens, offsets = tokenize(batch["text"].to_pylist())
                yield _build_term_count_batch(
                    batch["doc_id"],
                    tokens.dictionary_encode(),
                    offsets,
                    broadcast_table.value,
                )

        schema = f"doc_id long, token {self.spark_type}, count long, subtotal double"
        return map_batches(docs.select("doc_id", text_bytes()), look_up_tokens, schema)


def get_top_tokens(counts: DataFrame, max_tokens: int) -> DataFrame:
    """Return up to ``max_tokens`` most frequent short tokens. Only a histogram is collected."""
    short_tokens = counts.where(
        F.octet_length(F.col("token").cast("string")) <= MAX_HEAD_TOKEN_LENGTH
    )
    bucket = F.floor(4 * F.log2("count"))
    histogram = sorted(
        short_tokens.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    )
    cumulative_sizes = accumulate(size for _, size in histogram)
    return short_tokens.where(
        bucket.isin(
            [
                row[0]
                for row, size in zip(histogram, cumulative_sizes)
                if size <= max_tokens
            ]
        )
    )


def sum_token_values_by_document(terms: DataFrame, values: DataFrame) -> DataFrame:
    """Return per-document ``n_tokens``, ``n_known`` (tokens with a value) and ``total`` value."""
    # Null tokens never match. Salt the join key so that they do not all land in one partition.
    salt = F.when(F.col("token").isNull(), F.col("doc_id")).otherwise(0)
    lookup_df = values.select("token", "value", F.lit(0).cast("long").alias("lane"))
    subtotal = F.coalesce("subtotal", F.col("count") * F.col("value"))
    return (
        terms.withColumn("lane", salt)
        .join(lookup_df, ["token", "lane"], "left")
        .groupBy("doc_id")
        .agg(
            F.sum("count").alias("n_tokens"),
            F.sum(F.when(subtotal.isNotNull(), F.col("count"))).alias("n_known"),
            F.sum(subtotal).alias("total"),
        )
    )


def _build_term_count_batch(
    doc_ids: pa.Array,
    tokens: pa.DictionaryArray,
    offsets: np.ndarray,
    top_tokens: pa.Table,
) -> pa.RecordBatch:
    values = top_tokens["value"].take(
        pc.index_in(tokens.dictionary, top_tokens["token"])
    )
    codes = tokens.indices.to_numpy()
    subtotals = np.add.reduceat(values.fill_null(0).to_numpy()[codes], offsets[:-1])
    unmatched_indices = np.flatnonzero(values.is_null().to_numpy()[codes])
    rows = offsets.searchsorted(unmatched_indices, "right") - 1
    pairs, counts = np.unique(rows << 32 | codes[unmatched_indices], return_counts=True)
    unmatched_tokens = tokens.dictionary.take(pairs & 0xFFFFFFFF)
    return pa.record_batch(
        {
            "doc_id": pa.concat_arrays([doc_ids, doc_ids.take(pairs >> 32)]),
            "token": pa.concat_arrays(
                [pa.nulls(len(doc_ids), unmatched_tokens.type), unmatched_tokens]
            ),
            "count": np.append(
                np.diff(offsets) - np.bincount(rows, minlength=len(doc_ids)), counts
            ),
            "subtotal": pa.concat_arrays(
                [pa.array(subtotals), pa.nulls(len(unmatched_tokens), pa.float64())]
            ),
        }
    )
