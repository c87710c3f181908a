"""Byte-level BPE vocabularies, loaded from ``tiktoken`` or ``tokenizers`` files."""

from __future__ import annotations

import base64
import json
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillstream.llm.pretokens import Splitter

NO_MERGE = -1

_SLOT_BITS = 18


class Vocabulary:
    """BPE tokens and the rank-ordered merges that build them from single bytes.

    ``unmerged`` tokens are not produced by any merge and only match a whole word. ``special``
    tokens are also extracted from the text before it is split. ``waves`` holds each merge's
    dependency level: applying the merges one whole level at a time gives the same tokens as
    applying them in rank order.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        unmerged: Sequence[bytes] = (),
        special: Sequence[bytes] = (),
    ):
        _validate_merge_order(ids, merges)
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)], pa.binary()
        )
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        merge_ids = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        self.merges = np.array(merge_ids, np.int32).reshape(-1, 3)
        self.left_lengths = np.array([len(left) for left, _ in merges], np.int32)
        self.right_lengths = np.array([len(right) for _, right in merges], np.int32)
        self.waves = _assign_merge_levels(merge_ids)
        whole_words = [*unmerged, *special]
        self.whole_words = pa.array(whole_words, pa.binary())
        self.whole_word_ids = np.array([ids[word] for word in whole_words], np.int32)
        self.splitter = Splitter(special)

        pair_keys = _pack_pair_keys(self.merges[:, 0], self.merges[:, 1])
        # A trailing sentinel keeps every binary search result in bounds.
        self._pairs = np.append(np.sort(pair_keys), np.iinfo(np.int64).max)
        self._ranks = np.append(np.argsort(pair_keys), NO_MERGE).astype(np.int32)
        # A hash table avoids most binary searches. Each slot points to its lowest-rank pair.
        slots, first_indices, slot_counts = np.unique(
            _hash_to_slots(pair_keys), return_index=True, return_counts=True
        )
        self._row_by_slot = np.full(
            2**_SLOT_BITS, len(pair_keys), np.min_scalar_type(len(pair_keys))
        )
        self._row_by_slot[slots] = self._pairs.searchsorted(pair_keys[first_indices])
        self._is_shared = np.zeros(len(self._pairs), bool)
        self._is_shared[self._row_by_slot[slots]] = slot_counts > 1

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file. The format has no merges, so they are inferred from ranks."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ids = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        merge_by_token = {
            t: _find_last_merge(t, ids) for t in sorted(ids, key=ids.get) if len(t) > 1
        }
        unmerged = [token for token, pair in merge_by_token.items() if pair is None]
        return cls(ids, [pair for pair in merge_by_token.values() if pair], unmerged)

    @classmethod
    def from_tokenizer_file(cls, path: str | Path) -> Vocabulary:
        """Load a plain byte-level BPE model from a ``tokenizers`` JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        unsupported_options = (
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            model.get("ignore_merges"),
        )
        if not is_byte_level or any(unsupported_options):
            raise ValueError(f"{path} is not a plain byte-level BPE model")
        alphabet = _build_byte_alphabet()

        def decode_token(token: str) -> bytes:
            return token.translate(alphabet).encode("latin-1")

        special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        ids = {
            decode_token(token): token_id for token, token_id in model["vocab"].items()
        } | special
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            ids,
            [(decode_token(left), decode_token(right)) for left, right in pairs],
            special=list(special),
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE`` if it has none."""
        pair_keys = _pack_pair_keys(left, right)
        indices = self._row_by_slot.take(_hash_to_slots(pair_keys)).astype(np.intp)
        found = self._pairs.take(indices) == pair_keys
        collisions = np.flatnonzero(self._is_shared.take(indices) & ~found)
        indices[collisions] = self._pairs.searchsorted(pair_keys[collisions])
        found[collisions] = self._pairs[indices[collisions]] == pair_keys[collisions]
        return np.where(found, self._ranks.take(indices), NO_MERGE)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _hash_to_slots(pair_keys: np.ndarray) -> np.ndarray:
    """Apply Fibonacci hashing: multiply by 2**64 / golden ratio and keep the top bits."""
    products = pair_keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (products >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _assign_merge_levels(merges: Sequence[tuple[int, int, int]]) -> np.ndarray:
    """Return the earliest dependency level at which each merge can be applied.

    A merge depends only on lower-rank merges that produce or could consume one of its tokens:
    ``x a`` and ``b y`` conflict with ``a b``. Its order relative to other merges does not matter.
    """
    output_levels = Counter()
    left_levels = Counter()
    right_levels = Counter()
    levels, barrier, max_level = [], 0, 0
    for left, right, merged in merges:
        level = 1 + max(
            barrier,
            output_levels[left],
            output_levels[right],
            right_levels[left],
            left_levels[right],
        )
        if merged in output_levels:
            # A second merge producing the same token can re-enable earlier ones, so it is a barrier.
            level = barrier = max_level + 1
        output_levels[merged], max_level = level, max(max_level, level)
        left_levels[left], right_levels[right] = max(left_levels[left], level), max(
            right_levels[right], level
        )
        levels.append(level)
    return np.array(levels, np.min_scalar_type(max_level))


def _find_last_merge(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[bytes, bytes] | None:
    """Return the final pair that BPE merges into ``token``, or None if it is unreachable."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not candidates:
            return None
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def _validate_merge_order(
    ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> None:
    """Check that every byte has a token and that no merge depends on a later merge's output.

    A single pass in rank order is only correct if there are no such dependencies.
    """
    known_tokens = {bytes([byte]) for byte in range(256)}
    if not known_tokens <= ids.keys():
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    for left, right in merges:
        if left not in known_tokens or right not in known_tokens:
            raise ValueError(f"{left + right!r} is ranked before one of its parts")
        known_tokens.add(left + right)


def _build_byte_alphabet() -> dict[int, int]:
    """Map U+0100 and up to the space and non-printable bytes they encode in JSON vocabularies."""
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {256 + i: byte for i, byte in enumerate(escaped_bytes)}
