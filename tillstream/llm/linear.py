"""Sparse logistic regression for text, trained on a sample that fits in a single process."""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

STEM_BYTES = 5
NUM_STYLE_FEATURES = 4
MAX_FEATURES = 5000

_L1, _L2, _SWEEPS = 0.3, 0.01, 30
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_PUNCTUATION_AND_DIGITS = (string.punctuation + string.digits).encode()
_UPPERCASE = string.ascii_uppercase.encode()


def describe(text: bytes) -> tuple[np.ndarray, list[float]]:
    """Extract hashed terms (distinct words and word prefixes) and style features from a text."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )
    unique_words = set(words)
    terms = unique_words | {
        word[:STEM_BYTES] + b"-" for word in unique_words if len(word) >= STEM_BYTES
    }
    counts = [
        len(text) - len(text.translate(None, chars))
        for chars in (_PUNCTUATION_AND_DIGITS, _UPPERCASE)
    ]
    ratios = [count / (len(text) + 1) for count in counts]
    style_features = [
        math.log1p(len(words)),
        len(unique_words) / (len(words) + 1),
        *ratios,
    ]
    return np.fromiter(map(zlib.crc32, terms), np.uint32, len(terms)), style_features


class Examples(NamedTuple):
    """Text features: a row-major sparse term matrix and a dense feature matrix, ``measures``."""

    terms: np.ndarray
    sizes: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Examples:
        terms, style_features = zip(*map(describe, texts))
        return cls(
            np.concatenate(terms),
            np.array(list(map(len, terms))),
            np.array(style_features),
        )

    def where(self, mask: np.ndarray) -> Examples:
        terms = self.terms[np.repeat(mask, self.sizes)]
        return Examples(terms, self.sizes[mask], self.measures[mask])

    def with_measure(self, values: np.ndarray) -> Examples:
        return self._replace(measures=np.column_stack([self.measures, values]))

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of each term found in the sorted ``vocabulary``."""
        # Prefilter on the high bits of the hash to reject most terms without a binary search.
        prefilter = np.zeros(2**20, bool)
        prefilter[vocabulary >> 12] = True
        candidates = np.flatnonzero(prefilter[self.terms >> 12])
        columns = np.minimum(
            vocabulary.searchsorted(self.terms[candidates]), len(vocabulary) - 1
        )
        is_match = vocabulary[columns] == self.terms[candidates]
        return (
            self.sizes.cumsum().searchsorted(candidates[is_match], "right"),
            columns[is_match],
        )


class LinearModel(NamedTuple):
    terms: np.ndarray
    term_weights: np.ndarray
    measure_weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, examples: Examples, labels: np.ndarray) -> LinearModel:
        """Fit elastic-net logistic regression, or use the smoothed base rate if a class is absent."""
        num_positives = labels.sum()
        prior = math.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))
        if num_positives in (0, len(labels)):
            zero_weights = np.zeros(examples.measures.shape[1])
            return cls(np.zeros(0, np.uint32), np.zeros(0), zero_weights, prior)

        terms = _select_terms_by_chi_square(examples, labels)
        means = examples.measures.mean(axis=0)
        stds = examples.measures.std(axis=0) + 0.01
        dense = np.column_stack(
            [np.ones(len(labels)), (examples.measures - means) / stds]
        )
        weights, dense_weights = _run_coordinate_descent(
            *examples.occurrences(terms), dense, labels, prior
        )
        measure_weights = dense_weights[1:] / stds
        bias = prior + dense_weights[0] - means @ measure_weights
        return cls(terms[weights != 0], weights[weights != 0], measure_weights, bias)

    def probabilities(self, examples: Examples) -> np.ndarray:
        rows, columns = examples.occurrences(self.terms)
        term_logits = np.bincount(rows, self.term_weights[columns], len(examples.sizes))
        return _logistic(
            term_logits + examples.measures @ self.measure_weights + self.bias
        )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _select_terms_by_chi_square(examples: Examples, labels: np.ndarray) -> np.ndarray:
    """Return the top terms by chi-square among those in at least two examples, sorted by hash."""
    terms, counts = np.unique(examples.terms, return_counts=True)
    positive_terms, positive_counts = np.unique(
        examples.where(labels).terms, return_counts=True
    )
    residuals = -labels.mean() * counts
    residuals[terms.searchsorted(positive_terms)] += positive_counts
    chi_square = (residuals**2 / (counts * (len(labels) - counts + 1)))[counts > 1]
    return np.sort(
        terms[counts > 1][np.argsort(-chi_square, kind="stable")[:MAX_FEATURES]]
    )


def _run_coordinate_descent(
    rows: np.ndarray,
    columns: np.ndarray,
    dense: np.ndarray,
    labels: np.ndarray,
    initial_logit: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the elastic-net loss by coordinate descent, skipping terms that would stay at 0."""
    rows_by_term = np.split(
        rows[np.argsort(columns, kind="stable")], np.bincount(columns).cumsum()
    )[:-1]
    weights = np.zeros(len(rows_by_term))
    dense_weights = np.zeros(dense.shape[1])
    logits = np.full(len(labels), initial_logit)

    def update_weight(
        weight: float, indices: np.ndarray | slice, values: np.ndarray | float
    ) -> float:
        probs = _logistic(logits[indices])
        gradient = np.sum((probs - labels[indices]) * values) + _L2 * weight
        hessian = np.sum(probs * (1 - probs) * values**2) + _L2
        target = weight - gradient / hessian
        target = math.copysign(max(abs(target) - _L1 / hessian, 0), target)
        step = min(max(target - weight, -1), 1)
        logits[indices] += step * values
        return weight + step

    for _ in range(_SWEEPS):
        abs_gradients = np.abs(np.bincount(columns, (_logistic(logits) - labels)[rows]))
        active_set = np.flatnonzero((abs_gradients > _L1) | (weights != 0))
        for term in active_set[np.argsort(-abs_gradients[active_set], kind="stable")]:
            weights[term] = update_weight(weights[term], rows_by_term[term], 1.0)
        for i, values in enumerate(dense.T):
            dense_weights[i] = update_weight(dense_weights[i], slice(None), values)
    return weights, dense_weights
