"""Multi-label toxicity classification with a chain of linear classifiers.

Each category's model takes the text and the probabilities of the preceding categories as features
(Read et al., "Classifier Chains for Multi-label Classification", 2011). Training uses out-of-fold
probabilities, so later models learn how reliable they are on unseen examples.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    Batches,
    to_binary_array,
    to_bytes_and_offsets,
    map_batches,
)
from tillstream.llm.corpus import Corpus, text_bytes
from tillstream.llm.linear import NUM_STYLE_FEATURES, Examples, LinearModel
from tillstream.llm.shuffles import add_row_index

MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 64 * 2**20


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        folds: int = 4,
        max_examples: int = MAX_EXAMPLES,
        max_example_bytes: int = MAX_EXAMPLE_BYTES,
    ) -> ClassifierChain:
        """Fit one model per category, in the given order. ``labels`` has a 0/1 column for each.

        Training uses a deterministic sample of distinct, untruncated, labelled texts, limited to
        ``max_examples`` texts and ``max_example_bytes`` in total. A null label excludes the text
        from that category only. Conflicting labels resolve to positive. A category that lacks
        positive or negative examples falls back to its smoothed base rate.
        """
        if folds < 2:
            raise ValueError("out-of-fold predictions need at least two folds")
        examples, targets = _sample_examples(
            docs, labels, categories, max_examples, max_example_bytes
        )
        fold_ids = np.arange(len(targets)) % folds
        models = []
        for target in targets.T:
            models.append(_fit_subset(examples, target, ~np.isnan(target)))
            if len(models) < len(categories):
                examples = examples.with_measure(
                    predict_out_of_fold(examples, target, fold_ids)
                )
        return cls(tuple(categories), tuple(models))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``<category>_probability`` per category, using the full text.

        Every row is scored, including duplicates and rows with a null id. Null text is treated as
        empty. Other columns are ignored. No shuffle is required.
        """
        models = self.models
        output_cols = [f"{category}_probability" for category in self.categories]

        def predict(batches: Batches) -> Batches:
            for batch in batches:
                examples = Examples.of(batch["text"].to_pylist())
                for model in models:
                    examples = examples.with_measure(model.probabilities(examples))
                probabilities = examples.measures[:, NUM_STYLE_FEATURES:].T
                yield pa.record_batch(
                    [batch["doc_id"], *probabilities], ["doc_id", *output_cols]
                )

        schema = ", ".join(
            ["doc_id long", *(f"`{name}` double" for name in output_cols)]
        )
        return map_batches(
            docs.select(F.col("doc_id").cast("long"), text_bytes()), predict, schema
        )


def predict_out_of_fold(
    examples: Examples, target: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    """Predict each example's probability with a model fitted on the other folds."""
    probabilities = np.zeros(len(target))
    for fold in np.unique(fold_ids):
        is_held_out = fold_ids == fold
        model = _fit_subset(examples, target, ~is_held_out & ~np.isnan(target))
        probabilities[is_held_out] = model.probabilities(examples.where(is_held_out))
    return probabilities


def _fit_subset(
    examples: Examples, target: np.ndarray, mask: np.ndarray
) -> LinearModel:
    return LinearModel.fit(examples.where(mask), target[mask] > 0)


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    max_bytes: int,
) -> tuple[Examples, np.ndarray]:
    """Return the examples with the lowest text hashes and their labels, with NaN for null."""
    texts = Corpus(docs).rows.select("doc_id", text_bytes())
    label_array = F.array(*(F.col(name).cast("int") for name in categories)).alias(
        "marks"
    )
    merged_labels = F.array(
        *(F.max(F.col("marks")[n]) for n in range(len(categories)))
    ).alias("marks")
    candidates = (
        texts.select(
            "doc_id", F.xxhash64("text").alias("lot"), F.length("text").alias("bytes")
        )
        .where(F.col("bytes") <= max_bytes)
        .join(
            labels.dropna("all", subset=list(categories)).select("doc_id", label_array),
            "doc_id",
        )
        .groupBy("lot", "bytes")
        .agg(F.min("doc_id").alias("doc_id"), merged_labels)
    )
    indexed_df, _ = add_row_index(candidates, ["lot", "bytes"], "place")
    top_candidates = (
        indexed_df.where(F.col("place") < max_examples).toArrow().sort_by("place")
    )
    sample_size = int(np.sum(top_candidates["bytes"].to_numpy().cumsum() <= max_bytes))

    sampled_ids = F.broadcast(
        indexed_df.where(F.col("place") < sample_size).select("doc_id", "place")
    )
    schema = "place long, terms binary, measures array<double>"
    features = (
        map_batches(texts.join(sampled_ids, "doc_id"), _extract_features, schema)
        .toArrow()
        .sort_by("place")
    )
    terms, offsets = to_bytes_and_offsets(features["terms"].combine_chunks())
    examples = Examples(
        terms.view(np.uint32),
        np.diff(offsets) // 4,
        _to_matrix(features["measures"], NUM_STYLE_FEATURES),
    )
    return examples, _to_matrix(top_candidates["marks"][:sample_size], len(categories))


def _extract_features(batches: Batches) -> Batches:
    for batch in batches:
        terms, sizes, style_features = Examples.of(batch["text"].to_pylist())
        packed_terms = to_binary_array(terms, np.append(0, sizes.cumsum()))
        columns = {
            "place": batch["place"],
            "terms": packed_terms,
            "measures": list(style_features),
        }
        yield pa.record_batch(columns)


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(-1, width)
