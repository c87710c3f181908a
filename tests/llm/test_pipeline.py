"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records


def run_pipeline(spark, data_dir, rows):
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    with_conflicting_columns(docs).write.parquet(str(data_dir / "documents.parquet"))
    return corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    rng = random.Random(1)
    bodies = [generate_text(rng, 30) for _ in range(12)]
    repeated_lines = f"{bodies[10]}\n{bodies[11]}"
    duplicate_text = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    rows = [(i, f"{bodies[i]}\nAll rights reserved", "host") for i in range(6)]
    rows += [
        (6, f"{bodies[6]}\n{repeated_lines}"),
        (7, f"{bodies[7]}\n{repeated_lines}"),
        (8, f"{bodies[6]}\n{repeated_lines}"),
    ]
    rows += [(9, duplicate_text), (10, f"{duplicate_text} more")]
    rows += [(11, f"{bodies[8]}<{passage}"), (12, f"{passage}>{bodies[9]}")]
    rows += [
        (13, generate_text(rng, 50_000)),
        (None, duplicate_text),
        rows[0],
        *enumerate(EDGE_CASE_TEXTS, 20),
    ]

    pieces = collect_records(run_pipeline(spark, tmp_path, rows))

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    input_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    filtered, line_deduped, near_deduped, substring_deduped = (
        collect_by_id(df) for df in stage_dfs[:-1]
    )
    assert sorted(filtered) == list(range(14)) and filtered[0]["text"] == bodies[0]
    assert (
        filtered.keys() - line_deduped.keys() == {8}
        and line_deduped[7]["text"] == bodies[7]
    )
    assert line_deduped.keys() - near_deduped.keys() == {10}
    assert {
        doc_id: doc["text"]
        for doc_id, doc in substring_deduped.items()
        if doc != near_deduped[doc_id]
    } == {
        11: f"{bodies[8]}<",
        12: f">{bodies[9]}",
    }
    pieces.sort(key=lambda piece: piece["start"])
    for doc_id, doc in substring_deduped.items():
        token_ids = np.frombuffer(
            b"".join(p["ids"] for p in pieces if p["doc_id"] == doc_id), "<u4"
        )
        assert token_ids.tolist() == [*library_ids(doc["text"]), 0] and doc[
            "n_chars"
        ] == len(doc["text"])


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(spark):
    rng = random.Random(3)
    at_threshold, above_threshold, below_threshold = (
        " ".join(rng.choices("abcdefgh", k=n)) for n in (51, 70, 50)
    )
    table_text = "\n".join(f"{i} | \u00e9" for i in range(17))
    cases = [
        (at_threshold, None),
        (f"one {at_threshold} two", "one  two"),
        (f"{above_threshold} three {above_threshold}", " three "),
        (f"four\n{table_text}", "four\n"),
        (f"{table_text}\nfive", "\nfive"),
        (f"six {below_threshold}", f"six {below_threshold}"),
        (f"{below_threshold} seven", f"{below_threshold} seven"),
        (None, None),
    ]

    result = corpus_pipeline.substring_dedup(
        spark, create_documents_df(spark, [text for text, _ in cases]), ""
    )

    expected = {doc_id: text for doc_id, (_, text) in enumerate(cases) if text}
    assert {
        doc_id: doc["text"] for doc_id, doc in collect_by_id(result).items()
    } == expected


def test_cli_writes_padded_sequences_and_prints_row_counts(
    spark, tmp_path, capsys, library_ids
):
    text = generate_text(random.Random(2), 40)
    create_documents_df(spark, [text, text, None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])

    assert capsys.readouterr().out.split()[1::2] == ["2", "1", "1", "1", "1", "1"]
    (sequence,) = collect_records(spark.read.parquet(f"{tmp_path}/out/sequences"))
    token_ids = library_ids(text)
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == token_ids + [0] * (
        1024 - len(token_ids)
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).count() == 0
