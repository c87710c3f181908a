"""Tests for the classifier chain: held-out accuracy, use of earlier categories, and edge cases."""

import random

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_records, read_input_rows
from tillstream.llm import queries, toxicity
from tillstream.llm.linear import Examples
from tillstream.llm.tables import read_corpus_table
from tillstream.llm.toxicity import ClassifierChain, predict_out_of_fold


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, rude int, toxic int")


def test_job_detects_held_out_toxic_documents(spark, tmp_path):
    data_dir = get_data_dir("sf0.1")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    train_labels_df = read_corpus_table(spark, data_dir, "labels").where(
        "doc_id % 3 > 0"
    )
    train_labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    scores = collect_by_id(queries.toxicity_scores(spark, str(tmp_path)))

    held_out = [
        row for row in read_input_rows(data_dir, "labels") if row["doc_id"] % 3 == 0
    ]
    toxic_doc_preds = [
        scores[row["doc_id"]]["toxic"] for row in held_out if row["toxic"]
    ]
    clean_doc_preds = [
        scores[row["doc_id"]]["toxic"] for row in held_out if not row["toxic"]
    ]
    assert len(scores) == 10_000
    assert np.mean(toxic_doc_preds) > 0.6 and np.mean(clean_doc_preds) < 0.01


def test_chaining_improves_accuracy_of_later_category(spark):
    # Synthetic insults. Too few texts have the second label to learn them all from it alone.
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 20)} {n // 2 % 40}{'grr' if n % 2 else ''}"
        for n in range(900)
    ]
    labels_df = create_labels_df(
        spark, [(n, n % 2, n % 2 if n < 40 else None) for n in range(800)]
    )
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))

    chained_scores, standalone_scores = (
        collect_by_id(
            ClassifierChain.train(docs_df, labels_df, categories).score(docs_df)
        )
        for categories in (["rude", "toxic"], ["toxic"])
    )

    def accuracy(scores):
        return np.mean(
            [(scores[n]["toxic_probability"] > 0.5) == n % 2 for n in range(800, 900)]
        )

    assert accuracy(chained_scores) > 0.95 > 0.85 > accuracy(standalone_scores)


def test_out_of_fold_predictions_do_not_leak_labels():
    rng = random.Random(2)
    examples = Examples.of([generate_text(rng, 80).encode() for _ in range(400)])
    random_labels = np.array([rng.randint(0, 1) for _ in range(400)], float)

    probabilities = predict_out_of_fold(examples, random_labels, np.arange(400) % 4)

    assert abs(np.corrcoef(probabilities, random_labels)[0, 1]) < 0.15


def test_sampling_deduplicates_and_respects_row_and_byte_limits(spark):
    docs_df = create_documents_df(spark, [f"text {n % 50:05}" for n in range(200)])
    labels_df = create_labels_df(spark, [(n, None, int(n >= 150)) for n in range(200)])

    def sample_labels(max_rows, max_bytes):
        return (
            toxicity._sample_examples(
                docs_df, labels_df, ["toxic"], max_rows, max_bytes
            )[1]
            .ravel()
            .tolist()
        )

    assert sample_labels(1000, 10**6) == [1] * 50
    assert len(sample_labels(7, 10**6)) == 7 and len(sample_labels(1000, 35)) == 3


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1, 1)], [(0, 0, 1), (4, 1, None), (5, 0, 0), (None, 1, 1), (77, 1, 1)]],
)
def test_scores_all_edge_case_rows(spark, labels):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, (None, "no id"), (4, "one"), (99, "long " * 300_000)]
    )

    chain = ClassifierChain.train(
        docs_df, create_labels_df(spark, labels), ["rude", "toxic"]
    )

    rows = collect_records(chain.score(docs_df))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    assert all(0 < row["toxic_probability"] < 1 for row in rows)
    assert chain.score(create_documents_df(spark, [])).count() == 0
