"""Shingle sets and signatures for a set similarity join with no false negatives.

Sets in the same size band hash their shingles into the same segments. Two sets that meet the
similarity threshold differ in at most H shingles, for some bound H. Give each segment a mismatch
budget of 0, 1 or 2, summing to H + 1. By the pigeonhole principle, the sets differ in some segment
by less than its budget, so they match there exactly or after one deletion (Deng et al., "An
Efficient Partition Based Method for Exact Set Similarity Joins", 2015).
"""

from __future__ import annotations

from bisect import bisect_left
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import xxhash

from tillstream.llm.batches import mix64

# A signature's ``slot`` packs the segment index into the high bits and these flags into the low.
DELETED, DEEP, GUEST = 1, 2, 4
FLAG_BITS = 3


class BandAssignment(NamedTuple):
    """A set's assignment to its own size band, or to one it only probes for smaller sets."""

    band: int
    is_guest: bool
    segments: int
    # Number of leading segments that also index single-deletion variants, allowing a budget of 2.
    deep_segments: int
    # Slack between the segments' maximum total budget and the budget required.
    spare: int


def padded_words(text: bytes, length: int) -> list[bytes]:
    """Split into lowercase words, padding a non-empty result to ``length`` with empty words."""
    words = text.lower().split()
    return words + [b""] * (length - len(words)) if words else []


class SegmentationScheme:
    """Size bands and segments for shingles of ``words`` words and a minimum Jaccard similarity."""

    def __init__(self, words: int, similarity: float):
        if words < 1 or not 0 < similarity < 1:
            raise ValueError(
                "shingles need a word, and the similarity must lie between 0 and 1"
            )
        self.words = words
        self._part, self._whole = (
            Fraction(similarity).limit_denominator(10**4).as_integer_ratio()
        )
        # Bands are wide enough that a set's smaller matches fall in its own band or the one below.
        self._tops = [0]
        while self._tops[-1] < 2**31:
            self._tops.append((self._tops[-1] + 1) * self._whole // self._part)

    def similar(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return self._whole * intersection_size >= self._part * union_size

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        words = padded_words(text, self.words)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingles = mix64(hashes)
        for n in range(1, self.words):
            shingles = mix64(shingles[:-1] + hashes[n:])
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def visits(self, size: int) -> list[BandAssignment]:
        """Return assignments to the bands that may contain a match of this size or smaller."""
        own_band = bisect_left(self._tops, size)
        bands = [
            n
            for n in (own_band, own_band - 1)
            if n > 0 and self.similar(self._tops[n], size)
        ]
        return [self._visit(size, band, band != own_band) for band in bands]

    def signatures(
        self, shingles: np.ndarray, assignment: BandAssignment
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and slots for all segments and the indexed single-deletion variants."""
        shingle_segments = (shingles % np.uint64(assignment.segments)).astype(np.int64)
        segment_ids = np.arange(assignment.segments)
        segment_hashes = mix64((segment_ids + (assignment.band << 32)).view(np.uint64))
        np.add.at(segment_hashes, shingle_segments, shingles)
        is_deletable = shingle_segments < assignment.deep_segments
        deletion_hashes = (
            segment_hashes[shingle_segments[is_deletable]] - shingles[is_deletable]
        )
        slots = np.concatenate(
            [
                segment_ids << FLAG_BITS,
                shingle_segments[is_deletable] << FLAG_BITS | DEEP | DELETED,
            ]
        )
        slots[: assignment.deep_segments] |= DEEP
        return (
            np.concatenate([segment_hashes, deletion_hashes]).view(np.int64),
            slots | GUEST * assignment.is_guest,
        )

    def _visit(self, size: int, band: int, is_probe_only: bool) -> BandAssignment:
        max_size = self._tops[band]
        segments = (
            self._most_different(max_size * self._whole // self._part, max_size) + 1
        )
        deletion_segments = min(segments, 4 + segments // 16)
        required_budget = self._most_different(size, min(size, max_size)) + 1
        return BandAssignment(
            band,
            is_probe_only,
            segments,
            deletion_segments,
            segments + deletion_segments - required_budget,
        )

    def _most_different(self, size: int, other_size: int) -> int:
        return (
            (size + other_size)
            * (self._whole - self._part)
            // (self._whole + self._part)
        )
