"""Substring deduplication using a sparse suffix array built by prefix doubling.

Sorting one suffix per byte would shuffle hundreds of times the corpus size. Identical windows have
anchors at the same offsets (see ``phrases``), so it is enough to sort the suffixes that start at
anchors, treating each phrase as a symbol:

1. Spark sorts and reranks pairs of ranks at offsets of 1, 2, 4 ... phrases. A suffix is done once
   it is unique, or once its rank covers its core, the longest prefix the threshold allows.
2. Suffixes that are still tied are then sorted by their left and right context, which identifies
   their matching windows at byte precision.

There are no false negatives. Phrases and contexts are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import with_pushdown_barrier
from tillstream.llm.batches import (
    Batches,
    expand_run_lengths,
    to_bytes_and_offsets,
    map_batches,
    mix64,
)
from tillstream.llm.corpus import Corpus, text_bytes
from tillstream.llm.passages import find_repeated_passages
from tillstream.llm.phrases import MIN_WINDOW_BYTES, Fingerprints, Phrases
from tillstream.llm.shuffles import (
    find_duplicates_by_digest,
    find_duplicate_key_rows,
    checkpoint_and_cleanup,
    mark_key_occurrences,
    join_texts,
)
from tillstream.operators.lookup import lookup_join

_SUFFIX_SCHEMA = "doc_id long, position int, depth int, rank long, sighting byte"
# A document byte range: a tied core with its context, or a confirmed repeat if ``core`` is null.
_RANGE_SCHEMA = (
    "doc_id long, start long, end long, core long, left binary, right binary"
)
_RANGE_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "end", "core")]
    + [(name, pa.binary()) for name in ("left", "right")]
)
_RANGES_PER_BATCH = 10_000
_MAX_UTF8_CHAR_BYTES = 4


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Return every document with repeated substrings of at least ``min_bytes`` bytes removed.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches are computed on the input and never cross documents. Adds or replaces these columns:

    - ``spans``: the maximal removed byte ranges, as ``start`` and exclusive ``end``;
    - ``kept_bytes``: the remaining bytes;
    - ``text``: the remaining bytes as valid UTF-8, dropping characters split by a span boundary.

    If ``min_words`` is set, repeated passages of that many whole words are also removed, regardless
    of byte length. The struct ``by_bytes`` then holds the three columns for ``min_bytes`` alone.
    Without ``min_words``, texts shorter than ``min_bytes`` are never changed.

    A null text stays null and has no bytes. Ids are handled as described in ``Corpus``, so a
    duplicated input row does not match itself.
    """
    corpus = Corpus(docs)
    df = lookup_join(
        corpus.rows, find_repeated_spans(corpus.rows, min_bytes, min_words), ["doc_id"]
    )
    df = df.select("*", with_pushdown_barrier({"data": text_bytes()}))
    columns = _remove_spans(F.col("spans"))
    if min_words is not None:
        by_bytes = _remove_spans(F.col("window_spans"))
        columns["by_bytes"] = F.struct(
            *(column.alias(name) for name, column in by_bytes.items())
        )
    return corpus.with_columns(df, columns)


def _remove_spans(spans: Column) -> dict[str, Column]:
    """Remove ``spans`` from ``text``, whose bytes are in ``data``. Null spans remove nothing."""
    data = F.col("data")
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))

    def slice_bytes(start: Column, end: Column) -> Column:
        return F.substring(data, start + 1, end - start).cast("string")

    def slice_whole_chars(start: Column, end: Column) -> Column:
        return slice_bytes(
            _align_to_char_boundary(data, start, 1),
            _align_to_char_boundary(data, end, -1),
        )

    raw_text = F.concat_ws("", F.zip_with(starts, ends, slice_bytes))
    aligned_text = F.concat_ws("", F.zip_with(starts, ends, slice_whole_chars))

    def keep_if_no_spans(original: Column, modified: Column) -> Column:
        return F.when(spans.isNull(), original).otherwise(modified)

    return {
        "text": keep_if_no_spans(F.col("text"), F.make_valid_utf8(aligned_text)),
        "kept_bytes": keep_if_no_spans(data, raw_text.cast("binary")),
        "spans": keep_if_no_spans(F.array(), spans),
    }


def find_repeated_spans(
    docs: DataFrame, window: int, words: int | None = None
) -> DataFrame:
    """Return ``doc_id`` and the sorted ``spans`` of repeated windows, for documents that have any.

    If ``words`` is set, ``spans`` also covers repeated passages, and ``window_spans`` covers only
    the windows.
    """
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"repeats must be at least {MIN_WINDOW_BYTES} bytes long")
    if words is not None and words < 1:
        raise ValueError("repeats must be at least one word long")
    texts = docs.select("doc_id", text_bytes()).where(F.length("text") >= window)
    # Exact duplicates lose all their text. One copy stays in the sort for other documents to match.
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = checkpoint_and_cleanup(
        texts.select("doc_id", digest, F.length("text").alias("bytes"))
    )
    duplicates = find_duplicates_by_digest(digests, "digest")
    duplicate_ranges = digests.join(duplicates, "doc_id").select(
        "doc_id", F.lit(0), "bytes"
    )
    flagged_texts = lookup_join(texts, duplicates, ["doc_id"])
    distinct_texts = flagged_texts.where("first_id IS NULL OR first_id = doc_id").drop(
        "first_id"
    )

    suffixes = find_duplicate_key_rows(
        distinct_texts,
        partial(_emit_anchor_suffixes, window=window),
        _SUFFIX_SCHEMA,
        "rank",
    )
    ties = checkpoint_and_cleanup(
        _find_tied_cores(suffixes)
        .groupBy("doc_id")
        .agg(F.collect_list(F.array("position", "core")).alias("ties"))
    )
    ranges = map_batches(
        join_texts(ties, texts),
        partial(_emit_cores_with_context, window=window),
        _RANGE_SCHEMA,
    )
    windows = checkpoint_and_cleanup(
        _merge_ranges(_find_matching_windows(ranges, window).union(duplicate_ranges))
    )
    if words is None:
        return windows

    passages = find_repeated_passages(docs, windows, words, window)
    merged_spans = _merge_ranges(
        windows.select("doc_id", F.inline("spans")).union(passages)
    )
    window_spans = windows.withColumnRenamed("spans", "window_spans")
    return checkpoint_and_cleanup(
        merged_spans.join(window_spans.hint("merge"), "doc_id", "left")
    )


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in ``data`` from ``offset`` in ``direction``."""
    *candidates, fallback = (
        offset + direction * n for n in range(_MAX_UTF8_CHAR_BYTES)
    )
    boundaries = (
        F.when(~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
        for pos in candidates
    )
    return F.coalesce(*boundaries, fallback)


def _emit_anchor_suffixes(batches: Batches, window: int) -> Batches:
    """Emit one row per anchor, ranked by its first phrase, with its core size as ``depth``."""
    for batch in batches:
        parts = []
        for text in batch["text"].to_pylist():
            phrases = Phrases(text, window)
            indices = phrases.worth_sorting()
            parts.append(
                (indices, phrases.core_sizes[indices], phrases.fingerprints[indices])
            )
        positions, depths, ranks = map(np.concatenate, zip(*parts))
        yield pa.record_batch(
            {
                "doc_id": np.repeat(
                    batch["doc_id"].to_numpy(), [len(part[0]) for part in parts]
                ),
                "position": positions.astype(np.int32),
                "depth": depths.astype(np.int32),
                "rank": ranks,
                "sighting": mark_key_occurrences(ranks),
            }
        )


def _find_tied_cores(tied: DataFrame) -> DataFrame:
    """Use prefix doubling to find suffixes tied at full depth, with ``core`` as the group id."""
    depth = F.col("depth")
    finished = []
    prefix_len = 1
    while True:
        core = F.xxhash64(F.lit(prefix_len), "rank").alias("core")
        finished.append(
            tied.where(depth <= prefix_len).select("doc_id", "position", core)
        )
        unfinished = tied.where(depth > prefix_len)
        if unfinished.isEmpty():
            return reduce(DataFrame.union, finished)

        # A suffix's last step overlaps the previous one so that it ends at its depth. If the suffix
        # at that offset was dropped as unique, this one is unique too and the inner join drops it.
        lookahead = tied.where(depth >= prefix_len).select(
            "doc_id", F.col("position").alias("target"), F.col("rank").alias("second")
        )
        pairs = checkpoint_and_cleanup(
            unfinished.withColumn(
                "offset", F.least(depth - prefix_len, F.lit(prefix_len))
            )
            .withColumn("target", F.col("position") + F.col("offset"))
            .join(lookahead, ["doc_id", "target"])
            .select(
                "doc_id",
                "position",
                "depth",
                F.col("rank").alias("first"),
                "second",
                "offset",
            )
        )
        tied = _rerank_suffixes(pairs, ["first", "offset", "second"])
        prefix_len = 2 * prefix_len


def _rerank_suffixes(pairs: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rerank suffixes in key order, dropping those whose key is unique."""
    duplicate_keys = (
        pairs.groupBy(key_cols).count().where("count > 1").orderBy(key_cols)
    )
    ranks = checkpoint_and_cleanup(
        duplicate_keys.select(*key_cols, F.monotonically_increasing_id().alias("rank"))
    )
    return checkpoint_and_cleanup(pairs.join(ranks, key_cols).drop(*key_cols))


def _emit_cores_with_context(batches: Batches, window: int) -> Batches:
    def iter_ranges() -> Iterator[tuple]:
        for doc in (row for batch in batches for row in batch.to_pylist()):
            phrases = Phrases(doc["text"], window)
            for start, end in phrases.monotonous_spans():
                yield doc["doc_id"], start, end, None, None, None
            for position, core in doc["ties"]:
                for start, end, left, right in phrases.flanked_core(position):
                    yield doc["doc_id"], start, end, core, left, right

    rows = iter_ranges()
    while chunk := list(islice(rows, _RANGES_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=_RANGE_ARROW_SCHEMA
        )


def _find_matching_windows(ranges: DataFrame, window: int) -> DataFrame:
    """Find runs of repeated windows (``doc_id``, ``start``, ``end``) from cores and their context.

    Tied cores are sorted by their context on one side and compared per batch, so a passage shared
    by most documents is spread over many tasks. Only windows that may match in another batch
    proceed, first to a sort by the other side and then to a per-window count.
    """
    is_repeat = F.col("core").isNull()
    steps = [checkpoint_and_cleanup(ranges)]
    for side in ("left", "right"):
        sorted_candidates = (
            steps[-1].where(~is_repeat).orderBy("core", side, "doc_id", "start")
        )
        compare = partial(_compare_windows, window=window, side=side)
        steps.append(
            checkpoint_and_cleanup(
                map_batches(sorted_candidates, compare, _RANGE_SCHEMA)
            )
        )

    context_len = window - (F.col("end") - F.col("start"))
    left_len = F.col("before")
    contexts = F.substring("left", 1, left_len), F.substring(
        "right", 1, context_len - left_len
    )
    remaining_matches = (
        steps[-1]
        .where(~is_repeat)
        .withColumn(
            "before",
            F.explode(F.sequence(context_len - F.length("right"), F.length("left"))),
        )
        .withColumn("equals", F.count("*").over(Window.partitionBy("core", *contexts)))
        .where("equals > 1")
        .select("doc_id", F.col("start") - left_len, F.col("start") - left_len + window)
    )
    matches = [step.where(is_repeat).select("doc_id", "start", "end") for step in steps]
    return reduce(DataFrame.union, [*matches, remaining_matches])


def _compare_windows(batches: Batches, window: int, side: str) -> Batches:
    for batch in batches:
        yield _find_repeats_in_batch(batch, window)
        yield _find_cross_batch_candidates(batch, window, side)


def _find_repeats_in_batch(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    (left, left_offsets), (right, right_offsets) = to_bytes_and_offsets(
        batch["left"]
    ), to_bytes_and_offsets(batch["right"])
    context_lens = window - (batch["end"].to_numpy() - batch["start"].to_numpy())
    rows, shifts = expand_run_lengths(
        np.diff(left_offsets) + np.diff(right_offsets) - context_lens + 1
    )
    left_lens = np.diff(left_offsets)[rows] - shifts

    window_hashes = batch["core"].to_numpy().view(np.uint64)[rows]
    sides = (left, left_offsets[rows], left_lens), (
        right,
        right_offsets[rows],
        context_lens[rows] - left_lens,
    )
    for data, starts, lengths in sides:
        window_hashes = mix64(window_hashes) + Fingerprints(data).between(
            starts, starts + lengths
        )
    duplicate_indices = np.flatnonzero(mark_key_occurrences(window_hashes))

    # A core's windows all overlap, so its first and last repeated windows cover those in between.
    rows, starts = (
        rows[duplicate_indices],
        (batch["start"].to_numpy()[rows] - left_lens)[duplicate_indices],
    )
    is_first = np.diff(rows, prepend=-1) != 0
    is_last = np.diff(rows, append=-1) != 0
    spans = [
        batch["doc_id"].take(rows[is_first]),
        starts[is_first],
        starts[is_last] + window,
    ]
    return pa.record_batch(
        spans + [pa.nulls(is_first.sum())] * 3, schema=_RANGE_ARROW_SCHEMA
    )


def _find_cross_batch_candidates(
    batch: pa.RecordBatch, window: int, side: str
) -> pa.RecordBatch:
    """Return the cores whose windows may match in another batch, trimmed to those windows.

    In sort order, all rows between two matching windows share their core and their context prefix
    on ``side``. That includes the batch's first or last row if it lies between them.
    """
    boundary_batch = batch.take([0, len(batch) - 1])
    boundary_rows = boundary_batch.to_pylist()
    candidates = {}
    for row in batch.filter(
        pc.is_in(batch["core"], boundary_batch["core"])
    ).to_pylist():
        boundary_contexts = [
            boundary[side]
            for boundary in boundary_rows
            if boundary["core"] == row["core"]
        ]
        if row[side] not in boundary_contexts:
            row[side] = max(
                commonprefix([row[side], context]) for context in boundary_contexts
            )
        if len(row["left"]) + row["end"] - row["start"] + len(row["right"]) >= window:
            # Duplicates within the batch are already reported, so keep one representative.
            candidates[row["core"], row["left"], row["right"]] = row
    return pa.RecordBatch.from_pylist(list(candidates.values()), _RANGE_ARROW_SCHEMA)


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
