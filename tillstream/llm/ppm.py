"""Byte-level language model scoring using prediction by partial matching (PPM).

A byte is coded in the longest context in which it was seen during training. Each longer context
incurs an escape, weighted by its number of distinct successor bytes (method C of Moffat,
"Implementing the PPM Data Compression Scheme", 1990), which are excluded from shorter contexts.

The trie is a table with one row per context, so it grows with the corpus and is never collected.
Texts are normalised by lowercasing ASCII, joining words with one space and appending an end token.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import with_pushdown_barrier
from tillstream.llm.batches import sliding_uint64, to_bytes_and_offsets
from tillstream.llm.corpus import Corpus
from tillstream.llm.shuffles import checkpoint_and_cleanup
from tillstream.llm.token_tables import (
    HEAD_TOKENS,
    Tokenizer,
    sum_token_values_by_document,
    get_top_tokens,
)
from tillstream.llm.unigram import END_TOKEN

ALPHABET_SIZE = 256
# A byte and its context must fit into one positive 64-bit integer.
MAX_ORDER = 6


@dataclass(frozen=True)
class PpmModel:
    # ``node`` is a context's bytes prefixed with a 1; ``followers`` maps successor bytes to counts.
    # Dropping the first context byte gives the parent. The table can be saved and loaded as is.
    trie: DataFrame
    order: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> PpmModel:
        """Train a model by counting each byte of ``text`` in contexts of up to ``order`` bytes."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 0 and {MAX_ORDER}")
        context_nodes = F.array(
            *(_context_node_id(length) for length in range(order + 1))
        )
        trie = (
            _ngram_tokenizer(order)
            .counts(docs)
            .select(
                F.explode(context_nodes).alias("node"),
                _last_byte().alias("byte"),
                "count",
            )
            .groupBy("node", "byte")
            .agg(F.sum("count").alias("count"))
            .groupBy("node")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("byte", "count"))).alias(
                    "followers"
                )
            )
        )
        return cls(checkpoint_and_cleanup(trie), order)

    def score(self, docs: DataFrame, head: int = HEAD_TOKENS) -> DataFrame:
        """Return ``doc_id``, the text's log10 probability as ``score``, and ``bits_per_byte``.

        A null or blank text is scored as just the end token. An untrained model assigns eight bits
        to every byte. See ``Corpus`` for how ids are handled. Other columns are ignored.
        ``head`` has no effect on the result.
        """
        frequent_log_probs = self._log_chances(get_top_tokens(self._leaves(), head))
        terms = checkpoint_and_cleanup(
            _ngram_tokenizer(self.order).terms(Corpus(docs).rows, frequent_log_probs)
        )
        rare_log_probs = checkpoint_and_cleanup(
            self._log_chances(terms.select("token").dropna().distinct())
        )
        bits_per_byte = -F.col("total") / math.log10(2) / F.col("n_tokens")
        return sum_token_values_by_document(terms, rare_log_probs).select(
            "doc_id",
            F.col("total").alias("score"),
            bits_per_byte.alias("bits_per_byte"),
        )

    def _level(self, length: int) -> DataFrame:
        return self.trie.where(F.shiftright("node", 8 * length) == 1)

    def _leaves(self) -> DataFrame:
        entries = self._level(self.order).select("node", F.explode("followers"))
        ngram = (F.col("node") - ALPHABET_SIZE**self.order) * ALPHABET_SIZE + F.col(
            "key"
        )
        return entries.select(ngram.alias("token"), F.col("value").alias("count"))

    def _log_chances(self, ngrams: DataFrame) -> DataFrame:
        """Return the log10 probability of each n-gram's last byte as ``value``.

        Runs one join per context length.
        """
        excluded = F.col("excluded")
        successors = F.col("followers")
        candidates = F.col("offered")
        is_coded = F.array_contains(excluded, _last_byte())
        num_candidates = F.size(candidates)
        total = F.aggregate(
            F.map_values(candidates),
            num_candidates.cast("long"),
            lambda acc, x: acc + x,
        )
        weight = F.coalesce(F.try_element_at(candidates, _last_byte()), num_candidates)
        log_prob = F.when(num_candidates > 0, F.log10(weight / total)).otherwise(0)
        not_excluded = F.map_filter(
            successors, lambda byte, _: ~F.array_contains(excluded, byte)
        )

        rows = ngrams.select(
            "token",
            F.lit(0.0).alias("value"),
            F.array().cast("array<int>").alias("excluded"),
        )
        for length in range(self.order, -1, -1):
            # Give already coded n-grams distinct join keys that match no node, to avoid skew.
            node = F.when(is_coded, -F.col("token")).otherwise(_context_node_id(length))
            rows = (
                rows.withColumn("node", node)
                .join(self._level(length), "node", "left")
                .select("*", with_pushdown_barrier({"offered": not_excluded}))
                .select(
                    "token",
                    (F.col("value") + log_prob).alias("value"),
                    # A context's successors are a superset of those of the longer contexts.
                    F.coalesce(F.map_keys(successors), excluded).alias("excluded"),
                )
            )
        unseen_penalty = F.when(is_coded, 0).otherwise(
            F.log10(ALPHABET_SIZE - F.size(excluded))
        )
        return rows.select("token", (F.col("value") - unseen_penalty).alias("value"))


def _last_byte() -> Column:
    return (F.col("token") % ALPHABET_SIZE).cast("int")


def _context_node_id(length: int) -> Column:
    return F.shiftright("token", 8) % ALPHABET_SIZE**length + ALPHABET_SIZE**length


def _ngram_tokenizer(order: int) -> Tokenizer:
    return Tokenizer(partial(_extract_ngrams, order=order), "long")


def _extract_ngrams(texts: list[bytes], order: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte and the ``order`` bytes before it into one integer.

    Texts are left-padded with end tokens.
    """
    normalised = [
        END_TOKEN * order + b" ".join(text.lower().split()) + END_TOKEN
        for text in texts
    ]
    data, offsets = to_bytes_and_offsets(pa.array(normalised, pa.large_binary()))
    ngrams = sliding_uint64(data)
    ngrams >>= np.uint64(8 * (7 - order))
    cross_boundary_indices = (offsets[1:, None] - np.arange(1, order + 1)).ravel()
    valid_ngrams = np.delete(ngrams, cross_boundary_indices).view(np.int64)
    return pa.array(valid_ngrams), offsets - order * np.arange(len(offsets))
