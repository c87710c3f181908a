"""Helpers for processing Arrow record batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with batches of about ``BATCH_BYTES``, unless a size is configured.

    Task memory usage scales with batch size. Spark reads the config at execution time, so it
    must remain set after this function returns.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    return df.mapInArrow(func, schema)


def coalesce_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Concatenate consecutive batches until they reach ``target_bytes`` or the input ends."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes, along with its value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, given in elements, not bytes."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_binary_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary ``values`` in each group delimited by ``group_offsets``."""
    data, offsets = to_bytes_and_offsets(values)
    return to_binary_array(data, offsets[group_offsets])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position as a big-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def offsets_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's offset from the start of its run."""
    index = np.arange(len(is_run_start))
    return index - np.maximum.accumulate(np.where(is_run_start, index, 0))


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive run lengths into each element's run index and offset within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - (np.cumsum(lengths) - lengths)[run_ids]
