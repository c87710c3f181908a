"""Tests for sparse suffix array deduplication against a brute-force count of every window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, read_input_rows
from tillstream.llm import queries
from tillstream.llm.phrases import Phrases
from tillstream.llm.shuffles import join_texts
from tillstream.llm.substring_dedup import remove_repeated_substrings
from tillstream.operators import lookup
from tillstream.session import configured


def get_passage_slices(data, words):
    matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", data))
    return [
        slice(first.start(), last.end())
        for first, last in zip(matches, matches[words - 1 :])
    ]


def brute_force(texts, window, words=None):
    """Yield the expected removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[n : n + window] for data in encoded for n in range(len(data) - window + 1)
    )
    passage_slices = {
        data: get_passage_slices(data, words) if words else [] for data in encoded
    }
    passage_counts = Counter(
        data[span] for data in encoded for span in passage_slices[data]
    )
    for data in encoded:
        is_removed = np.zeros(len(data), bool)
        for span in passage_slices[data]:
            if passage_counts[data[span]] > 1:
                is_removed[span] = True
        for n in range(len(data) - window + 1):
            if window_counts[data[n : n + window]] > 1:
                is_removed[n : n + window] = True
        bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in bounds.tolist()]
        yield spans, np.frombuffer(data, np.uint8)[~is_removed].tobytes()


def generate_overlapping_texts(rng, window, count):
    """Yield texts built from roughly window-length excerpts of a few shared sources."""
    two_letter_text = "".join(rng.choices("ab", k=4 * window))
    sources = [generate_text(rng, window), two_letter_text, "xyz" * 3 * window]
    for _ in range(count):
        parts = []
        for source in rng.choices(sources, [6, 3, 1], k=rng.randint(1, 3)):
            start = rng.randrange(len(source) - window)
            parts += [
                source[start : start + window + rng.randint(-3, 6)],
                generate_text(rng, 1),
            ]
        yield "".join(parts[: rng.randint(1, len(parts))])


def assert_matches_brute_force(result_df, texts, window):
    actual = collect_by_id(result_df)
    assert len(actual) == len(texts)
    for n, expected in enumerate(brute_force(texts, window)):
        assert (actual[n]["spans"], actual[n]["kept_bytes"]) == expected


@pytest.mark.parametrize("window", [16, 400])
def test_removes_exactly_the_bytes_in_repeated_windows(spark, window):
    rng = random.Random(window)
    duplicate = generate_text(rng, 200)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        duplicate,
        duplicate,
        duplicate[:-1],
        "short",
        "short",
        long_text + long_text[777:1500],
    ]
    texts += [
        "q" * window,
        "r" * (window + 1),
        f"<{'=' * 9 * window}>",
        "-" + "=" * window,
    ]
    texts += generate_overlapping_texts(rng, window, 150)

    result_df = remove_repeated_substrings(
        with_conflicting_columns(create_documents_df(spark, texts)), window
    )

    assert_matches_brute_force(result_df, texts, window)


def test_resolves_ties_across_arrow_batches(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 20)[:36]

    def generate_padding():
        return "".join(rng.choices("abc", k=12))

    texts = [generate_padding() + passage + generate_padding() for _ in range(400)]

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = remove_repeated_substrings(create_documents_df(spark, texts), 48)

    assert_matches_brute_force(result_df, texts, 48)


def test_repetitive_text_yields_few_suffixes_to_sort():
    phrases = Phrases(b"a" * 10**6, 400)

    assert len(phrases.worth_sorting()) < 2000


def test_handles_edge_case_rows_and_split_characters_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT", -1)
    shared = "a passage that two texts share"
    rows = [(1, f"xé{shared}éy"), (2, f"x©{shared}èz"), (None, shared), (4, None)]
    rows += [(3, "one row that came twice over")] * 2

    actual = collect_by_id(
        remove_repeated_substrings(
            with_conflicting_columns(create_documents_df(spark, rows)), 20
        )
    )

    texts = {n: row["text"] for n, row in actual.items()}
    assert texts == {1: "xy", 2: "xz", 3: rows[-1][1], 4: None}
    assert (actual[1]["kept_bytes"], actual[1]["rank"]) == (b"x\xc3\xa9y", "mine")
    assert remove_repeated_substrings(create_documents_df(spark, [])).count() == 0


def test_drops_split_characters_but_preserves_existing_replacement_characters(spark):
    # Synthetic corrupted text, and characters that differ only in their first or last byte.
    shared = "a passage that all texts share"
    texts = [f"\ufffda\ufffd{shared}\ufffdb\ufffd", f"c\U0001f600{shared}\U0001f600d"]
    texts += [
        f"e\U0005f600{shared}\U0001f601f",
        f"\u65e5{shared}\u65e5",
        f"\u75e5{shared}\u65e6",
    ]

    actual = collect_by_id(
        remove_repeated_substrings(create_documents_df(spark, texts), 20)
    )

    expected = ["\ufffda\ufffd\ufffdb\ufffd", "cd", "ef", "", ""]
    assert [actual[n]["text"] for n in range(len(texts))] == expected


def test_job_reports_sizes_and_digests(spark, given_data):
    docs = read_input_rows(given_data, "documents")

    actual = collect_by_id(queries.substring_removals(spark, given_data))

    texts = [doc["text"] for doc in docs]
    references = zip(docs, brute_force(texts, 400), brute_force(texts, 400, 51))
    for doc, (spans, window_deduped), (_, fully_deduped) in references:
        size = len(doc["text"].encode())
        expected = [
            size,
            size - len(window_deduped),
            len(spans),
            hashlib.sha256(window_deduped).hexdigest(),
        ]
        expected += [size - len(fully_deduped), fully_deduped.decode(errors="ignore")]
        assert list(actual[doc["doc_id"]].values())[1:] == expected


def test_job_removes_repeated_passages_over_50_words_but_under_400_bytes(
    spark, tmp_path
):
    rng = random.Random(2)
    shared, fifty_words = (
        " ".join(rng.choices(["ab", "cde", "fghi"], k=n)) for n in (51, 50)
    )
    duplicate = f"{generate_text(rng, 80)} {shared} {generate_text(rng, 80)}"
    texts = [
        f"one {shared} two",
        duplicate,
        duplicate,
        f"three {fifty_words}",
        f"{fifty_words} four",
        None,
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    actual = collect_by_id(queries.substring_removals(spark, str(tmp_path)))

    assert [actual[n]["text"] for n in range(6)] == ["one  two", "", "", *texts[3:]]
    size = len(duplicate.encode())
    assert [actual[n]["n_repeated"] for n in range(6)] == [
        len(shared),
        size,
        size,
        0,
        0,
        0,
    ]
    assert [actual[n]["n_removed"] for n in range(6)] == [0, size, size, 0, 0, 0]
    assert actual[0]["kept_sha256"] == hashlib.sha256(texts[0].encode()).hexdigest()


@pytest.mark.parametrize(("window", "words"), [(16, 1), (48, 6), (400, 51)])
def test_removes_exactly_the_repeated_passages_and_windows(spark, window, words):
    rng = random.Random(words)
    source_words = generate_text(rng, 40 * words).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * words,
        "b " * (words + 1),
        "c d " * words,
        "e " * 9 * window,
    ]
    texts += ["e " * words, *generate_overlapping_texts(rng, window, 30)]
    for start in rng.choices(range(len(source_words)), k=250):
        excerpt = source_words[start : start + words + rng.randint(-1, words // 3 + 1)]
        texts.append(" ".join([*generate_text(rng, 2).split()[start % 3 :], *excerpt]))

    actual = collect_by_id(
        remove_repeated_substrings(create_documents_df(spark, texts), window, words)
    )

    assert len(actual) == len(texts)
    references = zip(brute_force(texts, window, words), brute_force(texts, window))
    for n, (expected_combined, expected_by_bytes) in enumerate(references):
        assert (actual[n]["spans"], actual[n]["kept_bytes"]) == expected_combined
        assert (
            actual[n]["by_bytes"]["spans"],
            actual[n]["by_bytes"]["kept_bytes"],
        ) == expected_by_bytes


@pytest.mark.parametrize(("limit", "filtered"), [(2**20, True), (-1, False)])
def test_prefilters_texts_with_semi_join_when_ids_fit_broadcast_limit(
    spark, monkeypatch, limit, filtered
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT", limit)

    joined_df = join_texts(
        spark.range(1, 7, 2).toDF("doc_id"), create_documents_df(spark, "abcd")
    )

    assert {n: row["text"] for n, row in collect_by_id(joined_df).items()} == {
        1: "b",
        3: "d",
    }
    assert ("LeftSemi" in get_physical_plan(joined_df)) == filtered
