"""Test BPE encoding against the tiktoken and tokenizers libraries."""

import base64
import hashlib
import random
from itertools import pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_records, read_input_rows
from tillstream.llm import bpe, queries
from tillstream.llm.batches import to_binary_array, to_bytes_and_offsets
from tillstream.llm.pretokens import SPLIT_PATTERN, Splitter
from tillstream.llm.tables import get_tokenizer_path
from tillstream.llm.vocabulary import NO_MERGE, Vocabulary

HARD_TEXTS = (
    *EDGE_CASE_TEXTS,
    "a" * 20_001,
    "ab" * 5_000 + "=" * 999 + " " * 777 + "x",
    "Привет, мир! Ça va? 你好。",
    generate_text(random.Random(1), 150_000),
)
FRAGMENTS = (*" \n'stlmdaé1².😀  \x1c\x85日", "re", "ve", "ll")
SPLITTER = Splitter()


def build_tiktoken_encoding(path):
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def write_rank_file(out_dir, tokens):
    all_tokens = [bytes([byte]) for byte in range(256)] + tokens
    path = out_dir / "small.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(t), i) for i, t in enumerate(all_tokens)
        )
    )
    return path


def get_token_ids(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


def encode_in_single_task(vocabulary, *text_batches):
    batches = (
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        for texts in text_batches
    )
    encoded = bpe._encode_batches(batches, vocabulary, bpe.ID_TYPE)
    return [get_token_ids(row) for batch in encoded for row in batch.to_pylist()]


def apply_merges_by_rank(word, merges):
    parts = [bytes([byte]) for byte in word.encode()]
    while pair := min(
        set(pairwise(parts)) & set(merges), key=merges.index, default=None
    ):
        for i in range(len(parts)):
            if tuple(parts[i : i + 2]) == pair:
                parts[i : i + 2] = [b"".join(pair)]
    return parts


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_splitter_matches_regex_pattern(texts):
    data, offsets = to_bytes_and_offsets(pa.array(texts))

    words = to_binary_array(data, SPLITTER.word_bounds(data, offsets)).to_pylist()

    assert words == [
        w.encode() for text in texts for w in regex.findall(SPLIT_PATTERN, text)
    ]


def test_rank_file_encoding_matches_tiktoken_and_round_trips(spark):
    path = get_tokenizer_path(queries.MULTILINGUAL_RANKS)
    vocabulary = Vocabulary.from_rank_file(path)
    reference_encoding = build_tiktoken_encoding(path)
    docs = with_conflicting_columns(create_documents_df(spark, HARD_TEXTS))

    actual = collect_by_id(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))

    for doc_id, text in enumerate(HARD_TEXTS):
        assert get_token_ids(actual[doc_id]) == reference_encoding.encode_ordinary(
            text or ""
        )
        assert actual[doc_id]["decoded"] == (text or "").encode()


def test_tokenizer_file_encoding_matches_tokenizers_library(
    spark, vocabulary, library_ids
):
    actual = collect_by_id(
        bpe.encode(create_documents_df(spark, HARD_TEXTS), vocabulary)
    )

    assert [get_token_ids(actual[i]) for i in sorted(actual)] == list(
        map(library_ids, HARD_TEXTS)
    )


def test_independent_merges_are_batched(vocabulary, library_ids):
    texts = [token.decode(errors="ignore") for token in vocabulary.tokens.to_pylist()]
    replay_cls = bpe._MergeReplay

    with mock.patch.object(
        replay_cls, "_merge", autospec=True, side_effect=replay_cls._merge
    ) as merge_spy:
        actual = encode_in_single_task(vocabulary, texts)

    assert actual == list(map(library_ids, texts))
    assert 0 < merge_spy.call_count < len(vocabulary.merges) / 100


def test_words_from_previous_block_are_cached(monkeypatch, vocabulary, library_ids):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 1)
    texts = [" one two", " two three", " three two", "", " one<|endoftext|>"]

    with mock.patch.object(bpe, "_MergeReplay", wraps=bpe._MergeReplay) as replay_spy:
        actual = encode_in_single_task(vocabulary, *([text] for text in texts))

    assert actual == list(map(library_ids, texts))
    cache_misses = [call.args[0].to_pylist() for call in replay_spy.call_args_list]
    assert cache_misses == [[b" one", b" two"], [b" three"], [], [], [b" one"]]


def test_overlapping_merges_are_applied_in_rank_order(monkeypatch):
    monkeypatch.setattr("tillstream.llm.vocabulary.Splitter", lambda special: SPLITTER)
    rng = random.Random(5)
    for _ in range(50):
        # A small alphabet makes merges overlap and lets different merges produce the same token.
        tokens, merges = [b"a", b"b", b"c"], []
        while len(merges) < 30:
            pair = tuple(
                rng.choices(tokens, [len(token) ** -2 for token in tokens], k=2)
            )
            if pair not in merges:
                merges.append(pair)
                tokens.append(b"".join(pair))
        all_tokens = dict.fromkeys([bytes([byte]) for byte in range(256)] + tokens)
        token_to_id = {token: i for i, token in enumerate(all_tokens)}
        words = [b"".join(rng.choices(tokens, k=i % 9)).decode() for i in range(100)]

        actual = encode_in_single_task(Vocabulary(token_to_id, merges), words)

        assert actual == [
            [token_to_id[t] for t in apply_merges_by_rank(word, merges)]
            for word in words
        ]


def test_rank_of_returns_merge_rank_or_no_merge(vocabulary):
    ranks = {
        (left, right): rank
        for rank, (left, right, _) in enumerate(vocabulary.merges.tolist())
    }
    random_pairs = np.random.default_rng(6).integers(-1, 1000, (100_000, 2))
    pairs = np.concatenate([vocabulary.merges[:, :2], random_pairs])

    actual = vocabulary.rank_of(*pairs.T).tolist()

    assert actual == [ranks.get(tuple(pair), NO_MERGE) for pair in pairs.tolist()]


def test_token_unreachable_by_merges_matches_only_whole_words(spark, tmp_path):
    path = write_rank_file(tmp_path, [b"bc", b"ab", b"abc", b"xyz"])
    text = "xyz.xyzz.abcab"

    (row,) = collect_records(
        bpe.encode(create_documents_df(spark, [text]), Vocabulary.from_rank_file(path))
    )

    assert get_token_ids(row) == build_tiktoken_encoding(path).encode_ordinary(text)


def test_rejects_unsupported_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="ranked before"):
        Vocabulary.from_rank_file(write_rank_file(tmp_path, [b"abc", b"ab"]))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_tokenizer_file(get_tokenizer_path("word_bpe_49k.json"))


def test_encodes_null_ids_duplicate_ids_and_empty_input(spark, vocabulary):
    docs = create_documents_df(spark, [(None, "a"), (1, "a"), (1, "a")])

    assert (
        len({row["ids"] for row in collect_records(bpe.encode(docs, vocabulary))}) == 1
    )
    assert bpe.encode(docs, vocabulary).count() == 3
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )


def test_narrower_dtype_requires_all_token_ids_to_fit(spark, vocabulary, library_ids):
    text = "the last id is <|endoftext|>"
    docs = create_documents_df(spark, [text])

    (row,) = collect_records(
        bpe.encode(docs, vocabulary, bpe.narrowest_id_type(vocabulary))
    )

    assert np.frombuffer(row["ids"], "<u2").tolist() == library_ids(text)
    large_vocabulary = Vocabulary(
        {bytes([byte]): 2**16 - byte for byte in range(256)}, []
    )
    assert bpe.narrowest_id_type(large_vocabulary) == bpe.ID_TYPE
    with pytest.raises(ValueError, match="do not fit"):
        bpe.encode(docs, large_vocabulary, np.dtype("<u2"))


def test_invalid_utf8_is_replaced_and_plan_has_no_shuffle(spark, vocabulary):
    # The text is deliberately truncated in the middle of a multibyte character.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xe6").alias("text")
    )

    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)

    assert collect_records(result)[0]["decoded"].decode() == "a�"
    assert "Exchange" not in get_physical_plan(result)


def test_job_digests_match_tiktoken(spark, given_data):
    reference_encoding = build_tiktoken_encoding(
        get_tokenizer_path(queries.MULTILINGUAL_RANKS)
    )

    actual = collect_by_id(queries.bpe_round_trip(spark, given_data))

    for doc in read_input_rows(given_data, "documents"):
        token_ids = np.array(reference_encoding.encode_ordinary(doc["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, doc["text"].encode())
        ]
        assert list(actual[doc["doc_id"]].values())[1:] == [len(token_ids), *digests]
