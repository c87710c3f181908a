"""Test PPM against a byte-by-byte reference model and the unigram baseline against reference SQL."""

import math
import random
import statistics
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_reference_sql, collect_tuples
from tillstream.llm import queries
from tillstream.llm.ppm import PpmModel
from tillstream.llm.token_tables import get_top_tokens
from tillstream.llm.unigram import unigram_scores


def contexts_and_bytes(text, order):
    data = b"\n" * order + b" ".join((text or "").encode().lower().split()) + b"\n"
    for pos in range(order, len(data)):
        yield [data[pos - length : pos] for length in range(order, -1, -1)], data[pos]


def reference_ppm_scores(train_texts, texts, order):
    context_counts = defaultdict(Counter)
    for contexts, byte in (
        pair for text in train_texts for pair in contexts_and_bytes(text, order)
    ):
        for context in contexts:
            context_counts[context][byte] += 1

    def compute_probability(contexts, byte):
        escape_prob, excluded = 1.0, set()
        for context in contexts:
            counts = {
                b: n for b, n in context_counts[context].items() if b not in excluded
            }
            total = sum(counts.values()) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob *= len(counts) / total if counts else 1
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return [
        sum(
            math.log10(compute_probability(*p)) for p in contexts_and_bytes(text, order)
        )
        for text in texts
    ]


@pytest.mark.parametrize(("order", "head"), [(0, 0), (4, 200), (6, 10**6)])
def test_ppm_scores_match_reference_model(spark, order, head):
    rng = random.Random(order)
    train_texts = [None, "twice", "twice", *(generate_text(rng, 40) for _ in range(20))]
    texts = [*EDGE_CASE_TEXTS, train_texts[-1], generate_text(rng, 10_000)]
    docs = with_conflicting_columns(create_documents_df(spark, texts))

    actual = collect_by_id(
        PpmModel.train(create_documents_df(spark, train_texts), order).score(docs, head)
    )

    scores = [actual[i]["score"] for i in range(len(texts))]
    assert scores == pytest.approx(
        reference_ppm_scores(train_texts, texts, order), rel=1e-9
    )


def test_probabilities_sum_to_one_per_context(spark):
    model = PpmModel.train(create_documents_df(spark, ["abracadabra cadabra"]), order=2)
    contexts = [b"ab", b"za", b"zz"]
    ngrams = [
        (int.from_bytes(context) * 256 + byte,)
        for context in contexts
        for byte in range(256)
    ]

    log_probs = model._log_chances(spark.createDataFrame(ngrams, "token long"))

    totals = Counter()
    for token, log_prob in collect_tuples(log_probs):
        totals[token // 256] += 10**log_prob
    assert list(totals.values()) == pytest.approx([1, 1, 1])


def test_handles_empty_input_and_null_or_duplicate_ids(spark):
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, [(None, "x"), (1, "a b"), (1, "a b")])
    untrained = PpmModel.train(empty_df, order=1)

    assert collect_tuples(untrained.score(docs)) == [
        pytest.approx((1, -4 * math.log10(256), 8))
    ]
    assert collect_tuples(unigram_scores(empty_df, docs)) == [(1, 3, 0, 0, 0.0)]
    assert (
        untrained.score(empty_df).count() == unigram_scores(docs, empty_df).count() == 0
    )


def test_top_tokens_respect_row_and_token_size_limits(spark):
    rows = [
        (b"x" * 65, 10**6),
        (b"a", 900),
        (b"b", 80),
        *((b"%d" % i, 7) for i in range(50)),
    ]

    top_tokens = get_top_tokens(
        spark.createDataFrame(rows, "token binary, count long"), 10
    )

    assert collect_tuples(top_tokens) == [(b"a", 900), (b"b", 80)]


@pytest.mark.parametrize("head", [0, 20])
def test_unigram_scores_match_reference_sql(spark, tmp_path, head):
    rng = random.Random(1)
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS * 2,
            "w" * 10**6,
            *(generate_text(rng, n) for n in range(60)),
        ],
    )
    train_df = docs.where("doc_id % 3 > 0")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    train_df.write.parquet(str(tmp_path / "training.parquet"))

    result = unigram_scores(
        with_conflicting_columns(train_df), with_conflicting_columns(docs), head
    )

    assert_same_rows(result, run_reference_sql(tmp_path, "unigram_scores"))


def test_job_generalizes_to_held_out_documents(spark, given_data):
    actual = collect_by_id(queries.language_model_scores(spark, given_data))

    assert len(actual) == 200
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 1)
        for doc_id, row in actual.items()
    )
    train_rows, held_out_rows = (
        [r for r in actual.values() if r["held_out"] == held_out]
        for held_out in (False, True)
    )
    assert {row["train_tokens"] for row in held_out_rows} == {
        sum(row["n_known"] for row in train_rows)
    }
    median_bpb = [
        statistics.median(row["bits_per_byte"] for row in rows)
        for rows in (train_rows, held_out_rows)
    ]
    assert median_bpb[0] < median_bpb[1] < 3
