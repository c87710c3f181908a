"""A smoothed word-level unigram model, used as the baseline for language model scores."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import Corpus
from tillstream.llm.shuffles import checkpoint_and_cleanup
from tillstream.llm.token_tables import (
    HEAD_TOKENS,
    Tokenizer,
    sum_token_values_by_document,
    get_top_tokens,
)

SMOOTHING = 0.5
# Words never contain whitespace, so this token cannot collide with one.
END_TOKEN = b"\n"


def _words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    token_lists = pa.array(
        [[*text.lower().split(), END_TOKEN] for text in texts], pa.list_(pa.binary())
    )
    return token_lists.values, token_lists.offsets.to_numpy()


WORD_TOKENIZER = Tokenizer(_words, "binary")


def unigram_scores(
    train_df: DataFrame, docs_df: DataFrame, head_tokens: int = HEAD_TOKENS
) -> DataFrame:
    """Score ``docs_df`` using the word counts from all rows of ``train_df``.

    Each text is split into words, ASCII-lowercased, and terminated with an end token. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and ``base_score``,
    the log10 probability with add-0.5 smoothing over the known tokens and one unknown token.

    A null text yields only the end token. With no training rows, every score is 0. See ``Corpus``
    for how IDs are handled. Other columns are ignored. ``head_tokens`` does not affect the result.
    """
    counts_df = checkpoint_and_cleanup(WORD_TOKENIZER.counts(train_df))
    total_tokens, vocab_size = counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    smoothed_total = total_tokens + SMOOTHING * (vocab_size + 1)
    log_probs_df = counts_df.withColumn(
        "value", F.log10((F.col("count") + SMOOTHING) / smoothed_total)
    )
    terms = WORD_TOKENIZER.terms(
        Corpus(docs_df).rows, get_top_tokens(log_probs_df, head_tokens)
    )
    oov_log_prob = (F.col("n_tokens") - F.col("n_known")) * math.log10(
        SMOOTHING / smoothed_total
    )
    return checkpoint_and_cleanup(
        sum_token_values_by_document(terms, log_probs_df)
    ).select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (F.col("total") + oov_log_prob).alias("base_score"),
    )
