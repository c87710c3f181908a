"""Test quality metrics and per-host boilerplate removal."""

import random

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    run_reference_sql,
    get_physical_plan,
)
from tillstream.llm import queries
from tillstream.llm.quality import QualityThresholds, apply_quality_rules
from tillstream.operators import lookup

NOTICE = " ".join(f"notice{chr(97 + i)}" for i in range(25))


def test_job_matches_reference_sql_without_python_udfs(spark):
    data_dir = get_data_dir("sf0.01")

    result = queries.quality_verdicts(spark, data_dir)

    assert_same_rows(result, run_reference_sql(data_dir, "quality_verdicts"))
    assert not any(node in get_physical_plan(result) for node in ("Python", "Arrow"))


def test_job_matches_reference_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "#1 <b>\n \n \n#1 <b>\n" * 9,
        "w " * 200_000,
    ]
    texts += [" ".join(rng.choices("ab\n", k=n)) for n in range(0, 300, 5)]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    assert_same_rows(
        queries.quality_verdicts(spark, str(tmp_path)),
        run_reference_sql(tmp_path, "quality_verdicts"),
    )


def test_removes_boilerplate_lines_per_host(spark):
    rng = random.Random(2)
    bodies = [generate_text(rng, 30) for _ in range(9)]
    rows = [(i, f"Page {i}  of 9\n{bodies[i]}\n\n{NOTICE}", None) for i in range(6)]
    rows += [
        (6, f"{NOTICE.upper()}\nlittle else", None),
        (7, f"{bodies[7]}\n{NOTICE}", "other"),
    ]
    rows += [(i, bodies[8], None) for i in range(10, 30)]

    actual = collect_by_id(apply_quality_rules(create_documents_df(spark, rows)))

    assert [actual[i]["text"] for i in range(6)] == [f"{body}\n" for body in bodies[:6]]
    assert (actual[0]["n_removed_lines"], actual[0]["n_removed_words"]) == (2, 29)
    assert [doc_id for doc_id, row in actual.items() if not row["kept"]] == [6]
    assert not actual[6]["base_failed"]
    assert actual[7]["n_removed_lines"] == actual[10]["n_removed_lines"] == 0


def test_keeps_lines_within_max_line_share(spark):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 25) + (f"\n{NOTICE}" if i < 10 else "") for i in range(100)
    ]

    result = apply_quality_rules(
        create_documents_df(spark, texts), QualityThresholds(max_line_share=0.1)
    )

    assert all(
        row["text"] == texts[doc_id] and row["kept"]
        for doc_id, row in collect_by_id(result).items()
    )


def test_removes_lines_in_over_100_documents_regardless_of_host_size(spark, tmp_path):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    footers = ["\nfrequent footer"] * 101 + ["\nrarer footer"] * 100 + [""] * 21_000
    texts = [
        str(i).translate(digits_to_letters) + footer for i, footer in enumerate(footers)
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    result = queries.quality_verdicts(spark, str(tmp_path))

    assert sorted(collect_by_id(result.where("n_removed_lines > 0"))) == list(
        range(101)
    )
    assert_same_rows(result, run_reference_sql(tmp_path, "quality_verdicts"))


def test_handles_null_or_duplicate_ids_and_conflicting_columns_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT", -1)
    rows = [
        (None, "no id"),
        (1, "a"),
        (1, "b c"),
        (1, None),
        (2, "same"),
        (2, "same"),
        (3, None),
    ]

    result = apply_quality_rules(
        with_conflicting_columns(create_documents_df(spark, rows))
    )

    actual = collect_by_id(result)
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == {
        1: "b c",
        2: "same",
        3: None,
    }
    assert actual[1]["words"] == actual[1]["original"] == actual[1]["a.b"] == "mine"
    assert "KEPT" not in result.columns and actual[3]["kept"] is False
    assert apply_quality_rules(create_documents_df(spark, [])).count() == 0
