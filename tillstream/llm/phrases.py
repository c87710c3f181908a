"""Content-defined chunking of text into phrases whose boundaries depend only on nearby bytes.

Among every ``spacing`` consecutive positions, the one whose 8-byte n-gram has the lowest hash is an
*anchor* (Schleimer et al., "Winnowing", 2003). A phrase runs from one anchor to the next. Identical
windows of text therefore contain the same phrases at the same offsets, regardless of position.

A window is assigned to the anchor of its first positions. An anchor's *core* is the run of phrases
starting there that is guaranteed to lie within all of its windows. Two windows are equal if and
only if their anchors' cores match and so do their *flanks*, the bytes on either side of the core.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillstream.llm.batches import sliding_uint64

MIN_WINDOW_BYTES = 16

_NGRAM_BYTES = 8
# An odd multiplier: 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Fingerprints:
    """64-bit polynomial hashes of arbitrary ranges of ``data``, using precomputed prefix sums."""

    def __init__(self, data: np.ndarray):
        self._powers = np.full(len(data) + 1, _HASH_BASE, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._sums = np.ones(len(data) + 1, np.uint64)
        self._sums[1:] += data
        self._sums *= self._powers
        np.cumsum(self._sums, out=self._sums)
        self._unscale = np.uint64(pow(_HASH_BASE, -len(data), 2**64))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            (self._sums[ends] - self._sums[starts])
            * self._powers[-1 - starts]
            * self._unscale
        )


class Phrases:
    """The phrases of a single text, which must be at least ``window`` bytes long."""

    def __init__(self, text: bytes, window: int):
        data = np.frombuffer(text, np.uint8)
        spacing = window // 4
        self._text, self._window = text, window
        self._first_windows, self._anchors = _anchors(data, spacing)
        starts = self._anchors[:-1]
        # Up to this position, a window contains all the bytes that determine an anchor.
        last_determined = starts + window + 2 - 2 * spacing - _NGRAM_BYTES
        self._core_ends = self._first_windows.searchsorted(last_determined, "right") - 1

        self.fingerprints = (
            Fingerprints(data).between(starts, self._anchors[1:]).view(np.int64)
        )
        self.core_sizes = self._core_ends - np.arange(len(starts))

    def monotonous_spans(self) -> np.ndarray:
        """Return the spans of long runs of one phrase. Every window within them is a duplicate."""
        changes = np.flatnonzero(self.fingerprints[1:] != self.fingerprints[:-1]) + 1
        run_bounds = self._anchors[np.concatenate([[0], changes, [-1]])]
        long_runs = np.flatnonzero(run_bounds[1:] - run_bounds[:-1] > 4 * self._window)
        return np.column_stack([run_bounds[long_runs], run_bounds[long_runs + 1]])

    def worth_sorting(self) -> np.ndarray:
        """Return all phrase indices except those in the interior of a long run of one phrase."""
        keep_mask = np.ones(len(self.fingerprints), bool)
        margin = 2 * self._window
        for start, end in self.monotonous_spans():
            keep_mask[
                slice(*self._anchors.searchsorted([start + margin, end - margin]))
            ] = False
        return np.flatnonzero(keep_mask)

    def flanked_core(self, index: int) -> Iterator[tuple[int, int, bytes, bytes]]:
        """Yield a phrase's core byte range and both flanks (left reversed), if it has windows."""
        first_window = self._first_windows[index]
        last_window = min(
            self._first_windows[index + 1] - 1, len(self._text) - self._window
        )
        if first_window <= last_window:
            start = self._anchors[index]
            end = self._anchors[self._core_ends[index]]
            yield start, end, self._text[first_window:start][::-1], self._text[
                end : last_window + self._window
            ]


def _anchors(data: np.ndarray, spacing: int) -> tuple[np.ndarray, np.ndarray]:
    return winnow(
        sliding_uint64(data)[: 1 - _NGRAM_BYTES] * np.uint64(_HASH_BASE), spacing
    )


def winnow(hashes: np.ndarray, spacing: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window to select each anchor, and the anchor positions (leftmost on ties)."""
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, spacing - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    first_windows = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
    return first_windows, (minima[first_windows] & _LOW_32_BITS_MASK).astype(np.int64)
