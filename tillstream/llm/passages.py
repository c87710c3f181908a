"""Find duplicate word-aligned passages without shuffling one row per word.

A passage's *anchor* is its minimum-hash n-gram, with n about half the passage's word count.
Identical passages have identical anchors, and adjacent passages usually share one. Consecutive
passages with the same anchor form a *stretch*.

1. Spark matches stretches by anchor. An anchor is dropped if it is unique, or if all of its
   stretches are within known duplicate spans.
2. The passages in the remaining stretches are matched individually.

There are no false negatives. Anchors and passages are compared by 64-bit fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import Batches, to_bytes_and_offsets, mix64
from tillstream.llm.corpus import WHITESPACE, text_bytes
from tillstream.llm.phrases import Fingerprints, winnow
from tillstream.llm.shuffles import (
    find_duplicate_key_rows,
    checkpoint_and_cleanup,
    mark_key_occurrences,
    join_texts,
)
from tillstream.operators.lookup import lookup_join

_SPAN_SCHEMA = (
    "doc_id long, start int, end int, known boolean, anchor long, sighting byte"
)
_PASSAGE_SCHEMA = "doc_id long, start int, end int, content long, sighting byte"
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITESPACE.encode()))
_TEXTS_PER_CHUNK = 64


def find_repeated_passages(
    docs: DataFrame, known_spans: DataFrame, words: int, window: int
) -> DataFrame:
    """Find duplicate passages that are ``words`` words long and shorter than ``window`` bytes.

    Returns ``doc_id``, ``start`` and ``end``. ``known_spans`` has ``doc_id`` and sorted ``spans``.
    Passages within those spans may be omitted, but their copies elsewhere are still reported.
    """
    texts = docs.select("doc_id", text_bytes())
    emit_rows = partial(_rows, describe=_Passages.stretches, words=words, window=window)
    stretches = find_duplicate_key_rows(
        lookup_join(texts, known_spans, ["doc_id"]), emit_rows, _SPAN_SCHEMA, "anchor"
    )
    unresolved_anchors = checkpoint_and_cleanup(
        stretches.where("NOT known").groupBy("anchor").count()
    )
    candidates = checkpoint_and_cleanup(
        lookup_join(stretches, unresolved_anchors, ["anchor"])
        .where("count IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    emit_rows = partial(_rows, describe=_Passages.contents, words=words, window=window)
    return find_duplicate_key_rows(
        join_texts(candidates, texts), emit_rows, _PASSAGE_SCHEMA, "content"
    ).drop("content")


def _rows(batches: Batches, describe: Callable, words: int, window: int) -> Batches:
    """Apply ``describe`` to each batch's passages and mark key occurrences by its last column."""
    for batch in batches:
        chunks = (
            batch.slice(i, _TEXTS_PER_CHUNK)
            for i in range(0, len(batch), _TEXTS_PER_CHUNK)
        )
        chunk_passages = (_Passages(chunk, words, window) for chunk in chunks)
        if results := [
            describe(passages) for passages in chunk_passages if len(passages)
        ]:
            rows = pa.concat_batches(results)
            yield rows.append_column(
                "sighting", pa.array(mark_key_occurrences(rows.columns[-1].to_numpy()))
            )


class _Passages:
    """The passages shorter than ``window`` bytes in a batch of concatenated texts."""

    def __init__(self, docs: pa.RecordBatch, words: int, window: int):
        self._docs, self._words = docs, words
        self._data, self._bounds = to_bytes_and_offsets(docs["text"])
        self._word_starts, self._word_ends = _find_word_boundaries(
            self._data, self._bounds
        )
        ends = self._word_ends[words - 1 :]
        starts = self._word_starts[: len(ends)]
        text_ends = self._bounds[self._bounds.searchsorted(starts, "right")]
        self._first_words = np.flatnonzero(
            (ends <= text_ends) & (ends - starts < window)
        )
        self._starts, self._ends = starts[self._first_words], ends[self._first_words]

    def __len__(self) -> int:
        return len(self._starts)

    def stretches(self) -> pa.RecordBatch:
        """Return stretches with their ``anchor``, flagged ``known`` if within the text's spans."""
        fingerprints = Fingerprints(self._data)
        half_length = self._words // 2
        ngram_ends = self._word_ends[half_length:]
        hashes = mix64(
            fingerprints.between(self._word_starts[: len(ngram_ends)], ngram_ends)
        )
        first_windows, anchors = winnow(hashes, self._words - half_length)
        bounds = np.append(self._first_words.searchsorted(first_windows), len(self))
        non_empty = np.flatnonzero(np.diff(bounds))
        starts = self._starts[bounds[non_empty]]
        ends = self._ends[bounds[non_empty + 1] - 1]
        is_known = self._in_spans(starts, ends)
        rows = self._table(
            starts,
            ends,
            known=is_known,
            anchor=hashes[anchors[non_empty]].view(np.int64),
        )

        # Known stretches only serve as match targets, so they can be deduplicated by content.
        _, unique_indices = np.unique(
            fingerprints.between(starts[is_known], ends[is_known]), return_index=True
        )
        return rows.take(
            np.append(
                np.flatnonzero(~is_known), np.flatnonzero(is_known)[unique_indices]
            )
        )

    def contents(self) -> pa.RecordBatch:
        """Return each passage within its text's spans, with its fingerprint as ``content``."""
        in_spans = self._in_spans(self._starts, self._ends)
        starts = self._starts[in_spans]
        ends = self._ends[in_spans]
        content_hashes = Fingerprints(self._data).between(starts, ends)
        return self._table(starts, ends, content=content_hashes.view(np.int64))

    def _in_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = self._docs["spans"].flatten()
        offsets = self._bounds[pc.list_parent_indices(self._docs["spans"]).to_numpy()]
        span_starts, span_ends = (
            offsets + spans.field(name).to_numpy() for name in ("start", "end")
        )
        return (
            ends <= np.append(0, span_ends)[span_starts.searchsorted(starts, "right")]
        )

    def _table(
        self, starts: np.ndarray, ends: np.ndarray, **extra_columns: np.ndarray
    ) -> pa.RecordBatch:
        doc_indices = self._bounds.searchsorted(starts, "right") - 1
        return pa.record_batch(
            {
                "doc_id": self._docs["doc_id"].take(doc_indices),
                "start": (starts - self._bounds[doc_indices]).astype(np.int32),
                "end": (ends - self._bounds[doc_indices]).astype(np.int32),
                **extra_columns,
            }
        )


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word. Words never cross text boundaries."""
    in_word = _IS_WORD_BYTE[data]
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])[
        : len(data) + 1
    ]
    continues_word[text_offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )
