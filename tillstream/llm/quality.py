"""Quality filtering based on cross-document line frequency, using only DataFrame functions.

Lines shared by many documents from the same host are boilerplate, such as menus, footers and
notices. They are removed, and documents with too little remaining content are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import with_pushdown_barrier, alias_columns
from tillstream.llm.corpus import (
    WHITESPACE,
    Corpus,
    has_word,
    split_lines,
    text_or_empty,
    remove_lines,
    split_words,
)
from tillstream.llm.shuffles import checkpoint_and_cleanup
from tillstream.operators.lookup import lookup_join

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    # Base checks on the original text: word count and percentage of repeated words.
    min_words: int = 20
    max_repeat_percent: int = 30
    # A line is removed if its document frequency within a host exceeds both thresholds.
    max_line_documents: int = 5
    max_line_share: float = 0.005
    # A document is rejected if boilerplate removal leaves it below this word count or fraction.
    min_words_left: int = 10
    min_share_left: float = 0.3
    # Cap on the document count allowed by ``max_line_share``, regardless of host size.
    line_share_ceiling: int = 100


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return all documents with per-host boilerplate removed from ``text``, plus quality flags.

    Adds these columns, overwriting any input columns of the same name:

    - Computed on the original text: ``n_words``; ``word_chars`` (characters in words);
      ``n_symbols``; ``n_dup_lines`` (non-blank lines that duplicate an earlier line);
      ``n_repeat_words`` (words covered by a repeated 8-gram); and ``base_failed`` (whether these
      metrics violate a threshold).
    - ``n_removed_lines`` and ``n_removed_words``.
    - ``kept``: true unless the document failed the base checks or has too few words remaining.

    Line matching ignores case and whitespace and treats all digits as equal. Documents with
    identical text count once, so exact duplicates are not penalized. A null text stays null and
    has no words. Null hosts are grouped as one host. See ``Corpus`` for how ids are handled.
    """
    corpus = Corpus(docs)
    boilerplate = _find_boilerplate_lines(
        corpus.rows.withColumn("host", F.col("original")[host_col]), thresholds
    )
    rows = lookup_join(_add_quality_metrics(corpus.rows), boilerplate, ["doc_id"])

    num_words = F.col("n_words")
    num_removed = F.coalesce("removed_words", F.lit(0))
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * num_words
    )
    base_failed = (num_words < thresholds.min_words) | is_repetitive
    min_remaining = F.greatest(
        F.lit(thresholds.min_words_left), thresholds.min_share_left * num_words
    )
    too_few_remaining = (num_removed > 0) & (num_words - num_removed < min_remaining)
    return corpus.with_columns(
        rows,
        {
            "text": remove_lines(F.col("text"), F.col("removed_lines")),
            **{name: F.col(name) for name in METRIC_COLUMNS},
            "base_failed": base_failed,
            "kept": ~base_failed & ~too_few_remaining,
            "n_removed_lines": F.coalesce(F.array_size("removed_lines"), F.lit(0)).cast(
                "long"
            ),
            "n_removed_words": num_removed,
        },
    )


def _find_boilerplate_lines(
    docs: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return ``removed_lines`` and the ``removed_words`` count for documents with boilerplate."""
    lines = checkpoint_and_cleanup(_hash_lines(docs))
    doc_count = F.count_distinct("content")
    host_sizes = lines.groupBy("host").agg(doc_count.alias("host_documents"))
    candidate_lines = (
        lines.groupBy("host", "line")
        .agg(doc_count.alias("documents"))
        .where(F.col("documents") > thresholds.max_line_documents)
    )
    max_doc_count = thresholds.max_line_share * F.col("host_documents")
    boilerplate_lines = checkpoint_and_cleanup(
        candidate_lines.join(checkpoint_and_cleanup(host_sizes), "host")
        .where(
            F.col("documents")
            > F.least(max_doc_count, F.lit(thresholds.line_share_ceiling))
        )
        .select("host", "line", "documents")
    )
    return checkpoint_and_cleanup(
        lookup_join(lines, boilerplate_lines, ["host", "line"])
        .where("documents IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.collect_list("number").alias("removed_lines"),
            F.sum("words").alias("removed_words"),
        )
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    line = F.col("line")
    # ``translate`` deletes characters that have no replacement, which strips the whitespace.
    normalised = F.translate(F.lower(line), "123456789" + WHITESPACE, "0" * 9)
    return (
        docs.withColumns({"host": F.xxhash64("host"), "content": F.xxhash64("text")})
        .select("doc_id", "host", "content", F.posexplode(split_lines(F.col("text"))))
        .withColumnsRenamed({"pos": "number", "col": "line"})
        .where(has_word(line))
        .withColumns(
            {"line": F.xxhash64(normalised), "words": F.size(split_words(line))}
        )
    )


def _add_quality_metrics(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    words = F.col("words")
    lines = F.col("lines")
    split_columns = {
        "words": split_words(text),
        "lines": F.filter(split_lines(text), has_word),
    }
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    metric_columns = alias_columns(
        {name: metric.cast("long") for name, metric in metrics.items()}
    )
    return docs.select("*", with_pushdown_barrier(split_columns)).select(
        *docs.columns, *metric_columns
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""
    num_ngrams = F.size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), num_ngrams)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            neighbours = [
                F.get(sorted_ngrams, i + offset)["text"] for offset in (-1, 1)
            ]
            return entry["text"].isin(*neighbours)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        gaps = F.transform(
            duplicate_starts, lambda start, i: F.get(duplicate_starts, i + 1) - start
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    # Skip the sort when all n-gram hashes are distinct, as they are for most texts.
    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    all_distinct = (num_ngrams < 2) | (F.size(F.array_distinct(hashes)) == num_ngrams)
    # Wrap each intermediate result in an array so the next step does not recompute it.
    sorted_ngrams = F.array(F.sort_array(F.transform(starts, build_ngram_struct)))
    num_covered = F.transform(
        F.transform(sorted_ngrams, find_duplicate_starts), count_covered_words
    )[0]
    return F.when(all_distinct, 0).otherwise(num_covered)
