"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

``SPLIT_PATTERN`` defines a word. Each word boundary depends only on a few surrounding characters,
so a whole batch of texts can be split with vectorized operations, which is about ten times faster
than matching the regex.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import regex

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class Splitter:
    """Splits text by ``SPLIT_PATTERN`` after isolating ``special`` tokens, which are kept intact."""

    def __init__(self, special: Sequence[bytes] = ()):
        characters = "".join(map(chr, range(sys.maxunicode + 1)))
        self._kinds = np.full(len(characters), _OTHER, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_SPACE, r"\s+"),
        ):
            for match in regex.finditer(pattern, characters):
                self._kinds[match.start() : match.end()] = char_class
        longest_first = sorted(special, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first))) if special else None
        )

    def word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return word boundaries for the concatenated texts in ``data``. Requires valid UTF-8."""
        special_spans = self._special_spans(data, text_offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[special_spans] = True

        char_classes = self._kind_of_each_byte(data)
        is_start = is_hard_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before a word. If it is a space, prefix the word.
        last_whitespace = np.flatnonzero(
            (char_classes == _SPACE) & is_start[1:] & ~is_hard_boundary[1:]
        )
        is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation_byte
        is_start[last_whitespace] = True

        _split_contractions(data, is_start, is_hard_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)

    def _special_spans(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        text_ranges = pairwise(text_offsets.tolist()) if self._special else ()
        spans = [
            match.span()
            for bounds in text_ranges
            for match in self._special.finditer(data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kind_of_each_byte(self, data: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256]), np.uint8
        )
        lead_positions = np.flatnonzero(data >= 0xC0)
        for num_bytes, prefix in ((2, 0b110), (3, 0b1110), (4, 0b11110)):
            positions = lead_positions[
                data[lead_positions] >> (7 - num_bytes) == prefix
            ]
            code_points = data[positions].astype(np.int32) & (0x7F >> num_bytes)
            for i in range(1, num_bytes):
                code_points = code_points << 6 | data[positions + i] & 0x3F
            for i in range(num_bytes):
                char_classes[positions + i] = self._kinds[code_points]
        return char_classes


def _split_contractions(
    data: np.ndarray, is_start: np.ndarray, is_hard_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        positions = apostrophes
        for i, byte in enumerate(contraction[1:], 1):
            positions = positions[~is_hard_boundary[positions + i]]
            positions = positions[data[positions + i] == byte]
        is_start[positions + 1], is_start[positions + len(contraction)] = False, True
