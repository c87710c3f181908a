"""Test the suffix array against a naive sort and line deduplication against brute force."""

import random
from os.path import commonprefix

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, read_input_rows, collect_tuples
from tillstream.llm import queries
from tillstream.llm.corpus import WHITESPACE
from tillstream.llm.line_dedup import remove_repeated_lines
from tillstream.llm.suffix_array import SuffixArray


def brute_force(texts, min_lines, min_bytes=20):
    seen_runs, seen_lines = set(), set()
    for text in texts:
        lines = (text or "").split("\n")
        non_blank = [
            (i, line.strip(WHITESPACE))
            for i, line in enumerate(lines)
            if line.strip(WHITESPACE)
        ]
        removed = set()
        for start in range(len(non_blank) - min_lines + 1):
            line_numbers, run = zip(*non_blank[start : start + min_lines])
            if run in seen_runs:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen_runs.add(run)
        for line_number, line in non_blank:
            if line in seen_lines and (
                len(line.encode()) >= min_bytes or len(non_blank) == 1
            ):
                removed.add(line_number)
            seen_lines.add(line)
        yield text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


def test_suffix_ranks_and_lcp_lengths_match_naive_sort(spark):
    rng = random.Random(1)
    sequences = [tuple(rng.choices([3, -5, 9], k=n)) for n in range(1, 20)] + [
        (3,) * 11
    ] * 2
    rows = [
        (i, *entry)
        for i, symbols in enumerate(sequences)
        for entry in enumerate(symbols)
    ]
    sorted_suffixes = sorted({sequences[i][pos:] for i, pos, _ in rows})

    suffix_array = SuffixArray.of(
        spark.createDataFrame(rows, "id int, position int, symbol long"), ["id"]
    )

    for row in collect_records(suffix_array.suffixes):
        assert sorted_suffixes[row["rank"]] == sequences[row["id"]][row["position"] :]
    lcp_lengths = [
        len(commonprefix(pair)) for pair in zip([(), *sorted_suffixes], sorted_suffixes)
    ]
    assert sorted(collect_tuples(suffix_array.common_prefixes())) == list(
        enumerate(lcp_lengths)
    )


@pytest.mark.parametrize("min_lines", [1, 3])
def test_keeps_only_first_occurrence_of_repeated_lines(spark, min_lines):
    rng = random.Random(min_lines)
    lines = [*"abcdef", " a\r", "", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        "z\n" * 9,
        "\n".join(f"line {i}" for i in range(50_000)) + "\na\nb\nc",
    ]
    texts += [
        "\n".join(rng.choices([*lines, f"own {i}"], k=i % 12)) for i in range(150)
    ]

    actual = collect_by_id(
        remove_repeated_lines(create_documents_df(spark, texts), min_lines)
    )

    assert [actual[i]["text"] for i in range(len(texts))] == list(
        brute_force(texts, min_lines)
    )


def test_removes_single_duplicate_lines_unless_short_and_in_multiline_document(spark):
    paragraph = generate_text(random.Random(1), 60)
    threshold_line = "\u00e9" * 10
    short_line = "s" * 19
    cases = [
        (paragraph, paragraph, 0, 0),
        (paragraph, "", 1, 1),
        (f"a\n {paragraph}\r\nb", "a\nb", 1, 1),
        (f"c\n{paragraph}\n\nb", "c", 3, 1),
        (f"{threshold_line}\nd\n{threshold_line}", f"{threshold_line}\nd", 1, 1),
        (f"{short_line}\ne\n {short_line}", f"{short_line}\ne\n {short_line}", 0, 0),
        ("f", "f", 0, 0),
        ("f", "", 1, 1),
    ]

    result = remove_repeated_lines(
        create_documents_df(spark, [case[0] for case in cases])
    )

    actual = collect_tuples(
        result.select("doc_id", "text", "n_removed_lines", "n_removed_runs")
    )
    assert sorted(actual) == [(i, *case[1:]) for i, case in enumerate(cases)]


def test_removal_counts_with_null_or_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a\nb"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\n\nb\nx\nb\nc"),
        (3, "a\nb\nc"),
    ]

    result = remove_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, rows))
    )

    assert collect_tuples(
        result.select("doc_id", "text", "n_removed_lines", "n_removed_runs", "line")
    ) == [
        (1, "a\nb\nc", 0, 0, "mine"),
        (2, "x", 5, 2, "mine"),
        (3, "", 3, 1, "mine"),
    ]
    assert remove_repeated_lines(create_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, given_data):
    docs = sorted(
        read_input_rows(given_data, "documents"), key=lambda doc: doc["doc_id"]
    )

    actual = collect_by_id(queries.deduplicated_lines(spark, given_data))

    texts = [doc["text"] for doc in docs]
    assert (
        [actual[doc["doc_id"]]["text"] for doc in docs]
        == list(brute_force(texts, 2))
        != texts
    )
