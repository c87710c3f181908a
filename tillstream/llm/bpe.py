"""Vectorised byte-level BPE encoding over batches of documents.

Each task deduplicates the words in a block of the corpus and applies the vocabulary's merges to
all of them together, in rank order. Independent merges are grouped into a wave and applied at
once. An inverted index tracks the positions of each token pair, so a merge only touches its own
positions and their neighbours. No shuffle is required.

Token ids are stored as one binary value per document, packed as little-endian uint32. This is the
format that trainers read, and it lets Spark move the ids without per-element processing.
"""

from __future__ import annotations

import heapq
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    Batches,
    to_binary_array,
    to_bytes_and_offsets,
    coalesce_batches,
    concat_binary_groups,
    map_batches,
    offsets_in_runs,
)
from tillstream.llm.corpus import text_or_empty
from tillstream.llm.vocabulary import NO_MERGE, Vocabulary

ID_TYPE = np.dtype("<u4")
# Larger blocks re-encode fewer words, but a block needs about 12x its size in memory.
BLOCK_BYTES = 7 * 2**20

_WORD_SEPARATOR = -1
_POSITIONS_PER_CHUNK = 2**18


def encode(
    docs: DataFrame, vocabulary: Vocabulary, id_type: np.dtype = ID_TYPE
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicates and null doc ids.

    Null or empty text yields no tokens. Invalid UTF-8 is replaced with U+FFFD. Texts are never
    truncated. Other columns are ignored. ``decode`` only supports the default ``id_type``.
    """
    if not np.can_cast(narrowest_id_type(vocabulary), id_type):
        raise ValueError(f"the vocabulary's ids do not fit into {id_type}")
    text = F.make_valid_utf8(text_or_empty()).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    encode_fn = partial(_encode_batches, vocabulary=vocabulary, id_type=id_type)
    return map_batches(texts, encode_fn, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes. Null ``ids`` are treated as empty."""
    bytes_by_id = vocabulary.tokens

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = to_bytes_and_offsets(batch["ids"])
            tokens = bytes_by_id.take(data.view(ID_TYPE))
            yield batch.append_column(
                "decoded", concat_binary_groups(tokens, offsets // ID_TYPE.itemsize)
            )

    rows = encoded.select(F.col("doc_id").cast("long"), "ids")
    return map_batches(rows, decode_batches, "doc_id long, ids binary, decoded binary")


def narrowest_id_type(vocabulary: Vocabulary) -> np.dtype:
    return np.min_scalar_type(len(vocabulary.tokens) - 1).newbyteorder("<")


def _encode_batches(
    batches: Batches, vocabulary: Vocabulary, id_type: np.dtype
) -> Batches:
    encoder = _BlockEncoder(vocabulary)
    for block in coalesce_batches(batches, BLOCK_BYTES):
        data, offsets = to_bytes_and_offsets(encoder.encode(block["text"]))
        ids = to_binary_array(
            data.view(ID_TYPE).astype(id_type, copy=False), offsets // ID_TYPE.itemsize
        )
        yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids})
        # Release unused memory so that a worker reused for lighter tasks does not retain it.
        pa.default_memory_pool().release_unused()


class _BlockEncoder:
    """Encodes blocks sequentially, caching the previous block's words to avoid re-encoding them."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        whole_word_ids = vocabulary.whole_word_ids.astype(ID_TYPE)
        ids = to_binary_array(whole_word_ids, np.arange(len(whole_word_ids) + 1))
        self._known = self._whole = pa.record_batch(
            {"word": vocabulary.whole_words, "ids": ids}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_bytes_and_offsets(texts)
        word_offsets = self._vocabulary.splitter.word_bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary)
        return concat_binary_groups(
            ids.take(words.indices), word_offsets.searchsorted(text_offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = self._known["ids"].take(pc.index_in(words, self._known["word"]))
        uncached_ids = _MergeReplay(words.filter(ids.is_null()), self._vocabulary).run()
        ids = pc.replace_with_mask(ids, ids.is_null(), uncached_ids)
        self._known = pa.concat_batches(
            [self._whole, pa.record_batch({"word": words, "ids": ids})]
        )
        return ids


class _MergeReplay:
    """Applies BPE merges to a flat token array of all words, indexing pair positions by wave.

    The array has one slot per byte, and each token id is stored at the token's first byte. Its
    other slots hold values below ``_WORD_SEPARATOR``. The last of them holds the negated token
    length, which serves as a back pointer to the start of the token.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = to_bytes_and_offsets(words)
        self._vocabulary = vocabulary
        self._token = np.insert(vocabulary.byte_ids[data], offsets, _WORD_SEPARATOR)
        # Each entry packs the merge rank into the high 32 bits and the position into the low 32.
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        num_pairs = len(self._token) - 1
        for start in range(0, num_pairs, _POSITIONS_PER_CHUNK):
            positions = np.arange(start, min(start + _POSITIONS_PER_CHUNK, num_pairs))
            self._index_pairs(positions, positions + 1)

    def run(self) -> pa.Array:
        """Apply all matching merges and return the token ids for each word."""
        while self._due:
            self._merge(heapq.heappop(self._due))
        tokens = self._token.compress(self._token >= _WORD_SEPARATOR)
        separators = np.flatnonzero(tokens == _WORD_SEPARATOR)
        return to_binary_array(
            np.delete(tokens, separators).astype(ID_TYPE),
            separators - np.arange(len(separators)),
        )

    def _merge(self, wave: int) -> None:
        tokens, vocabulary = self._token, self._vocabulary
        entries = np.sort(np.concatenate(self._index.pop(wave)))
        ranks = entries >> 32
        left_pos = entries & 0xFFFFFFFF
        left_ids, right_ids, merged_ids = vocabulary.merges.take(ranks, axis=0).T
        right_pos = left_pos + vocabulary.left_lengths.take(ranks)
        # Skip stale entries, which stay indexed after an adjacent merge consumes either token.
        is_valid = (tokens.take(left_pos) == left_ids) & (
            tokens.take(right_pos) == right_ids
        )
        # Deduplicate: adjacent tokens created in the same wave both index their shared pair.
        is_valid[1:] &= entries[1:] != entries[:-1]
        selected = np.flatnonzero(is_valid)
        if (overlaps := left_pos[selected[1:]] == right_pos[selected[:-1]]).any():
            # Pairs overlap in a run of identical tokens, so merge alternate pairs from the left.
            selected = selected[offsets_in_runs(np.append(True, ~overlaps)) % 2 == 0]
        left_pos = left_pos[selected]
        right_pos = right_pos[selected]
        next_pos = right_pos + vocabulary.right_lengths.take(ranks[selected])
        tokens[left_pos] = merged_ids[selected]
        tokens[right_pos] = tokens[next_pos - 1] = (left_pos - next_pos).astype(
            tokens.dtype
        )
        prev_pos = left_pos + np.minimum(tokens.take(left_pos - 1), -1)
        self._index_pairs(
            np.concatenate([prev_pos, left_pos]), np.concatenate([left_pos, next_pos])
        )

    def _index_pairs(self, left_pos: np.ndarray, right_pos: np.ndarray) -> None:
        ranks = self._vocabulary.rank_of(
            self._token.take(left_pos), self._token.take(right_pos)
        )
        mergeable = np.flatnonzero(ranks != NO_MERGE)
        if not len(mergeable):
            return
        ranks = ranks[mergeable].astype(np.int64)
        waves = self._vocabulary.waves[ranks]
        order = waves.argsort(kind="stable")
        entries = (ranks << 32 | left_pos[mergeable])[order]
        waves = waves[order]
        starts = np.append(0, np.flatnonzero(waves[1:] != waves[:-1]) + 1)
        spans = pairwise([*starts.tolist(), len(entries)])
        for wave, (start, end) in zip(waves[starts].tolist(), spans):
            if wave not in self._index:
                heapq.heappush(self._due, wave)
            self._index.setdefault(wave, []).append(entries[start:end])
