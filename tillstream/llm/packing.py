"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts the
open windows at each fill level and places each document to minimize the sum of squared counts.
This keeps gaps of all sizes available, so most windows are filled exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    BATCH_BYTES,
    Batches,
    to_bytes_and_offsets,
    map_batches,
)
from tillstream.llm.bpe import ID_TYPE, encode, narrowest_id_type
from tillstream.llm.vocabulary import Vocabulary

DOCS_PER_LANE = 10_000
MAX_LANES = 200_000
# Maximum number of open windows whose token ids are buffered per partition.
MOST_OPEN_WINDOWS = 10_000

_NUMERIC_COLUMNS = ("sequence_id", "offset", "doc_id", "start", "length", "doc_tokens")


class Piece(NamedTuple):
    """A slice of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 1024,
    end_id: int = 0,
    docs_per_lane: int = DOCS_PER_LANE,
) -> DataFrame:
    """Encode each text, append ``end_id``, and pack into sequences of at most ``window`` tokens.

    Returns one row per document piece: ``sequence_id``, ``offset`` in the sequence (pieces are
    contiguous), ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, binary ``ids``.

    Texts are encoded before the shuffle, then hash-partitioned by id and content. Each partition
    (lane) is packed in one pass, so the result is independent of the input partitioning and task
    retries produce the same rows. Sequence ids are unique but not consecutive across partitions.

    A null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Empty input produces no rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    shuffle_dtype = narrowest_id_type(vocabulary)

    def pack_partition(batches: Batches) -> Batches:
        documents = _iter_documents(batches, shuffle_dtype, end_id)
        windows = enumerate(
            fill_windows(documents, window), TaskContext.get().partitionId() << 32
        )
        while chunk := list(
            islice(windows, math.ceil(BATCH_BYTES / ID_TYPE.itemsize / window))
        ):
            yield _to_record_batch(chunk)

    num_partitions = min(max(math.ceil(docs.count() / docs_per_lane), 1), MAX_LANES)
    partitioned = (
        encode(docs, vocabulary, shuffle_dtype)
        .repartition(num_partitions, "doc_id", "ids")
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "ids")
    )
    schema = ", ".join([*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"])
    return map_batches(partitioned, pack_partition, schema)


def build_training_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``window`` and the piece ``lengths``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate(sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids, window * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return pieces.groupBy("sequence_id").agg(
        padded.alias("ids"), sorted_pieces["length"].alias("lengths")
    )


def fill_windows(documents: Iterable[Piece], size: int) -> Iterator[list[Piece]]:
    """Pack a document stream. Long documents emit full windows; only the remainder is bin-packed."""
    counts = np.zeros(size + 1, np.int64)
    open_windows: dict[int, list[list[Piece]]] = defaultdict(list)
    for piece in documents:
        while len(piece.ids) > size:
            full_piece, piece = piece.split(size)
            yield [full_piece]
        level = choose_fill_level(counts, len(piece.ids))
        window = open_windows[level].pop() if level else []
        counts[level] = len(open_windows[level])
        # Copy the slice so that a long document's full array can be freed.
        window.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == size:
            yield window
        else:
            open_windows[level].append(window)
            counts[level] += 1
        if counts.sum() >= MOST_OPEN_WINDOWS:
            yield from _flush_windows(open_windows, size)
            open_windows.clear()
            counts.fill(0)
    yield from _flush_windows(open_windows, size)


def choose_fill_level(counts: np.ndarray, length: int) -> int:
    """Return the fill level where a piece minimizes the sum of squares; the highest on a tie.

    ``counts`` is the number of open windows per level. The empty and full levels are always 0.
    """
    source_counts = counts[:-length]
    target_counts = counts[length:]
    delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
    delta[0] = 0
    delta[:-1] += 2 * target_counts[:-1] + 1
    return len(delta) - 1 - int(delta[::-1].argmin())


def _flush_windows(
    open_windows: dict[int, list[list[Piece]]], size: int
) -> Iterator[list[Piece]]:
    """Emit all open windows, concatenating and re-splitting those with over 1/16 padding."""
    pieces_to_repack: list[Piece] = []
    for level, windows in sorted(open_windows.items()):
        if size - level <= size // 16:
            yield from windows
        else:
            pieces_to_repack.extend(piece for window in windows for piece in window)
    window, remaining = [], size
    for piece in pieces_to_repack:
        while len(piece.ids) >= remaining:
            prefix, piece = piece.split(remaining)
            yield [*window, prefix]
            window, remaining = [], size
        if len(piece.ids):
            window.append(piece)
            remaining -= len(piece.ids)
    if window:
        yield window


def _iter_documents(
    batches: Batches, id_type: np.dtype, end_id: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], ID_TYPE)
    for batch in batches:
        data, offsets = to_bytes_and_offsets(batch["ids"])
        for doc_id, (start, stop) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets)
        ):
            ids = np.concatenate(
                [data[start:stop].view(id_type), end_token], dtype=ID_TYPE
            )
            yield Piece(doc_id, len(ids), 0, ids)


def _to_record_batch(windows: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in windows:
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            rows.append(
                (
                    sequence_id,
                    offset,
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    schema = pa.schema(
        [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
    )
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
