"""Test the sum-of-squares bin packing heuristic and the lossless round trip of token ids."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, read_input_rows, collect_tuples
from tillstream.llm import packing, queries
from tillstream.llm.packing import (
    Piece,
    choose_fill_level,
    fill_windows,
    pack_documents,
)


def make_pieces(lengths):
    return (
        Piece(i, length, 0, np.zeros(length, "<u4")) for i, length in enumerate(lengths)
    )


def group_contiguous_pieces(pieces, group_key, position_key):
    """Group pieces by key and sort by position, asserting that each group is contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_key]):
        assert piece[position_key] == sum(
            prev["length"] for prev in groups[piece[group_key]]
        )
        groups[piece[group_key]].append(piece)
    return groups


def test_fill_level_minimizes_sum_of_squares():
    rng = np.random.default_rng(1)
    for _ in range(500):
        counts = np.array([0, *rng.integers(0, 3, 11), 0])
        length = rng.integers(1, 13)
        candidates = []
        for level in [0, *np.flatnonzero(counts[: 13 - length])]:
            new_counts = counts.copy()
            new_counts[level] -= 1
            new_counts[level + length] += 1
            candidates.append(((new_counts[1:-1] ** 2).sum(), -level))

        assert choose_fill_level(counts, length) == -min(candidates)[1]


def test_compatible_lengths_are_packed_with_few_splits():
    lengths = random.Random(2).choices([2, 3], k=3000)

    windows = list(fill_windows(make_pieces(lengths), 9))

    assert len(windows) <= sum(lengths) // 9 + 1
    assert sum(map(len, windows)) <= len(lengths) + 10


def test_open_window_count_is_bounded_for_incompatible_lengths(monkeypatch):
    monkeypatch.setattr(packing, "MOST_OPEN_WINDOWS", 50)
    stream = make_pieces([60] * 1000)

    windows = fill_windows(stream, 100)

    assert sum(len(piece.ids) for piece in next(windows)) == 100
    assert next(stream).doc_id == 50


@pytest.mark.parametrize("window", [1, 64])
def test_each_token_is_packed_exactly_once(spark, vocabulary, library_ids, window):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, "same", "same", generate_text(rng, 20 * window)]
    texts += [generate_text(rng, rng.randint(1, 30)) for _ in range(100)]
    docs = with_conflicting_columns(create_documents_df(spark, texts))

    pieces = collect_records(
        pack_documents(docs, vocabulary, window, end_id=7, docs_per_lane=40)
    )

    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        token_ids = np.frombuffer(
            b"".join(piece["ids"] for piece in pieces_by_doc[doc_id]), "<u4"
        ).tolist()
        assert token_ids == [*library_ids(text), 7]
        assert {piece["doc_tokens"] for piece in pieces_by_doc[doc_id]} == {
            len(token_ids)
        }
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    assert (
        max(sum(piece["length"] for piece in sequence) for sequence in sequences)
        == window
    )


def test_output_is_independent_of_input_partitioning(spark, vocabulary):
    rng = random.Random(4)
    rows = [(None, "no id"), (1, "twice"), (1, "twice")]
    docs = create_documents_df(
        spark, rows + [(i, generate_text(rng, i % 17)) for i in range(200)]
    )

    single_partition_rows, multi_partition_rows = (
        collect_tuples(
            pack_documents(
                docs.repartition(num_partitions), vocabulary, 64, docs_per_lane=70
            )
        )
        for num_partitions in (1, 5)
    )

    assert single_partition_rows == multi_partition_rows
    assert sum(start == 0 for _, _, _, start, *_ in single_partition_rows) == 203
    assert pack_documents(create_documents_df(spark, []), vocabulary).count() == 0


@pytest.mark.parametrize("doc_id", [None, 7])
def test_duplicate_doc_ids_do_not_cause_skew(spark, vocabulary, doc_id):
    docs = create_documents_df(spark, [(doc_id, f"text {i}") for i in range(400)])

    pieces = collect_records(pack_documents(docs, vocabulary, 64, docs_per_lane=100))

    lane_counts = Counter(
        piece["sequence_id"] >> 32 for piece in pieces if piece["start"] == 0
    )
    assert lane_counts.total() == 400 and max(lane_counts.values()) < 150


def test_sequences_are_padded_to_window_size(spark, vocabulary, library_ids):
    pieces = pack_documents(create_documents_df(spark, ["a b", "a b"]), vocabulary, 8)

    (sequence,) = collect_records(packing.build_training_sequences(pieces, 8, pad_id=9))

    assert np.frombuffer(sequence["ids"], "<u4").tolist() == [
        *library_ids("a b"),
        0,
    ] * 2 + [9, 9]
    assert sequence["lengths"] == [3, 3]


def test_job_packs_all_documents_with_little_padding(spark, given_data, library_ids):
    docs = read_input_rows(given_data, "documents")
    token_ids_by_doc = {doc["doc_id"]: [*library_ids(doc["text"]), 0] for doc in docs}

    pieces = collect_records(queries.packed_pieces(spark, given_data))

    for piece in pieces:
        expected_ids = token_ids_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4"))
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert total_tokens > 0.98 * 1024 * len(
        group_contiguous_pieces(pieces, "sequence_id", "offset")
    )
