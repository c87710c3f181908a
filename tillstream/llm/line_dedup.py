"""Deduplication of repeated runs of lines, using a suffix array over line hashes.

A repeated run cannot contain a line that occurs only once. Each contiguous span of repeated lines
is therefore treated as a separate sequence, and unique lines are excluded from the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import with_pushdown_barrier
from tillstream.llm.corpus import (
    WHITESPACE,
    Corpus,
    has_word,
    split_lines,
    remove_lines,
)
from tillstream.llm.shuffles import add_row_index, checkpoint_and_cleanup
from tillstream.llm.suffix_array import SuffixArray
from tillstream.operators.lookup import lookup_join

# About four words. Shorter lines, such as headings or closing braces, repeat by chance.
MIN_LINE_BYTES = 20


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, min_bytes: int = MIN_LINE_BYTES
) -> DataFrame:
    """Remove duplicate runs of lines across the corpus, keeping the first occurrence.

    A single line counts as a run if it has at least ``min_bytes`` bytes or is the only line in its
    document. Shorter lines are only removed in runs of at least ``min_lines``.

    Occurrences are ordered by document id, then by position. A duplicate may overlap its first
    occurrence, so consecutive repeats of a line collapse to one. Lines are trimmed before
    comparison. Blank lines do not count towards or break a run, and are removed with any run that
    contains them.

    Rewrites ``text`` and adds ``n_removed_lines`` and ``n_removed_runs``, replacing any input
    columns with those names. Overlapping runs count as one. Null text stays null, and a fully
    duplicated document is kept with empty text. See ``Corpus`` for null and duplicate id handling.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    corpus = Corpus(docs)
    suffix_array = SuffixArray.of(
        _find_repeated_lines(corpus.rows, min_bytes), ["doc_id", "stretch"]
    )
    deletions = checkpoint_and_cleanup(
        _find_lines_to_remove(
            suffix_array.suffixes.join(
                _find_first_occurrences(suffix_array, min_lines), "rank"
            )
        )
    )
    return corpus.with_columns(
        lookup_join(corpus.rows, deletions, ["doc_id"]),
        {
            "text": remove_lines(F.col("text"), F.col("numbers")),
            "n_removed_lines": F.coalesce(F.array_size("numbers"), F.lit(0)).cast(
                "long"
            ),
            "n_removed_runs": F.coalesce("runs", F.lit(0)),
        },
    )


def _find_repeated_lines(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return repeated lines with their line ``number`` and ``position`` among non-blank lines.

    ``is_run`` flags lines that count as a run on their own.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(WHITESPACE))
        line_hash = F.xxhash64(trimmed).alias("symbol")
        num_bytes = F.octet_length(trimmed).alias("bytes")
        return F.when(
            has_word(line), F.struct(line_number.alias("number"), line_hash, num_bytes)
        )

    line_structs = F.array_compact(
        F.transform(split_lines(F.col("text")), build_line_struct)
    )
    is_run = (F.col("line.bytes") >= min_bytes) | (F.col("size") == 1)
    lines = checkpoint_and_cleanup(
        docs.select("doc_id", with_pushdown_barrier({"ids": line_structs}))
        .withColumn("size", F.size("ids"))
        .select("doc_id", "size", F.posexplode("ids").alias("position", "line"))
        .select(
            "doc_id", "position", "line.number", "line.symbol", is_run.alias("is_run")
        )
    )
    duplicate_hashes = checkpoint_and_cleanup(
        lines.groupBy("symbol").count().where("count > 1").select("symbol")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("position"))
    return (
        lines.join(duplicate_hashes, "symbol")
        .withColumn("stretch", F.col("position") - row_number)
        .withColumn(
            "end", F.max("position").over(Window.partitionBy("doc_id", "stretch")) + 1
        )
    )


def _find_first_occurrences(suffix_array: SuffixArray, min_lines: int) -> DataFrame:
    """Return the LCP interval and first occurrences for each suffix ``rank``.

    ``earliest_line`` is the first occurrence of the suffix's leading line.
    """
    ranks = suffix_array.suffixes.groupBy("rank").agg(
        F.min(F.col("end") - F.col("position")).alias("length"),
        F.min(F.struct("doc_id", "position")).alias("earliest"),
    )
    ranks = checkpoint_and_cleanup(ranks.join(suffix_array.common_prefixes(), "rank"))
    earliest_lines = _find_lcp_intervals(ranks, 1).select(
        "rank", F.col("earliest").alias("earliest_line")
    )
    return checkpoint_and_cleanup(
        _find_lcp_intervals(ranks, min_lines).join(earliest_lines, "rank")
    )


def _find_lcp_intervals(ranks: DataFrame, min_lines: int) -> DataFrame:
    """Assign each ``rank`` to the LCP interval whose suffixes share at least ``min_lines`` lines.

    ``run`` is the length in lines of their common prefix, and ``earliest`` is its first occurrence.
    """
    # A new interval starts at each rank whose LCP with the previous rank is below ``min_lines``.
    # Sorting these first lets other ranks derive the number of preceding starts from their row index.
    ranks = ranks.withColumn("continues", F.col("lcp") >= min_lines)
    continues_interval = F.col("continues")
    row_index = F.col("place")
    num_starts = F.col("rank") - (row_index - ranks.where(~continues_interval).count())
    indexed, _ = add_row_index(ranks, ["continues", "rank"], "place")
    with_intervals = indexed.withColumn(
        "interval", F.when(continues_interval, num_starts - 1).otherwise(row_index)
    )

    interval_stats = with_intervals.groupBy("interval").agg(
        F.min(
            F.when(continues_interval, F.col("lcp")).otherwise(F.col("length"))
        ).alias("run"),
        F.min("earliest").alias("earliest"),
    )
    valid_intervals = checkpoint_and_cleanup(
        interval_stats.where(F.col("run") >= min_lines)
    )
    return with_intervals.select("rank", "interval").join(
        valid_intervals, "interval", "left"
    )


def _find_lines_to_remove(suffixes: DataFrame) -> DataFrame:
    """Return each document's duplicate line ``numbers`` and the count of ``runs`` they form."""
    position = F.col("position")
    line_number = F.col("number")
    location = F.struct("doc_id", "position")
    is_duplicate_run = location > F.col("earliest")
    is_duplicate_line = F.col("is_run") & (location > F.col("earliest_line"))
    duplicate_end = F.when(is_duplicate_run, position + F.col("run")).when(
        is_duplicate_line, position + 1
    )
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    max_prev_end = F.max(duplicate_end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = F.coalesce(max_prev_end > position, F.lit(False))
    range_start = F.when(
        continues_run, F.lag(line_number).over(doc_window) + 1
    ).otherwise(line_number)
    return (
        suffixes.withColumns({"continues": continues_run, "first": range_start})
        .where(F.col("continues") | duplicate_end.isNotNull())
        .groupBy("doc_id")
        .agg(
            F.flatten(F.collect_list(F.sequence("first", line_number))).alias(
                "numbers"
            ),
            F.count_if(~F.col("continues")).alias("runs"),
        )
    )
