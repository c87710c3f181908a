"""Test CSV and TSV uploads, using Python's csv module as the reference."""

import csv
import io
from datetime import date
from random import Random

from tests import odd_tables
from tests.support import (
    START,
    assert_same_rows,
    run_reference_sql,
    create_df,
    collect_records,
    read_input_rows,
    collect_tuples,
)
from tillstream.plans.budgets.revenue_plans import RevenuePlanStore, import_uploads
from tillstream.schemas import INPUT_TABLES
from tillstream.sources.uploads import validate_uploads, get_valid_records

HEADER = "plan_date,brand,planned_revenue,note\n"


def create_uploads_df(spark, *files):
    rows = [
        {
            "upload_id": upload_id,
            "file_name": file_name,
            "uploaded_at": START,
            "body": body,
        }
        for upload_id, (file_name, body) in enumerate(files)
    ]
    return create_df(spark, INPUT_TABLES["upload_files"], rows)


def test_arbitrary_text_round_trips_through_csv_writer(spark):
    rng, files, expected = Random(5), [], []
    alphabet = [*'"",\t\n\\ #\'aя', "\r\n", "\r", "😀"]
    for upload_id in range(60):
        file_name, delimiter = rng.choice([("a.csv", ","), ("a.tsv", "\t")])
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, delimiter=delimiter, quoting=quoting)
        writer.writerow(["header"])
        for _ in range(50):
            brand = "".join(rng.choices(alphabet, k=rng.randint(1, 5)))
            note = "".join(rng.choices(alphabet, k=rng.randint(0, 5)))
            writer.writerow(["2026-01-02", brand, "1.5", note])
            expected.append((upload_id, brand, note or None))
        files.append((file_name, buffer.getvalue()))

    actual_df = get_valid_records(
        validate_uploads(create_uploads_df(spark, *files))
    ).select("upload_id", "brand", "note")

    assert sorted(collect_tuples(actual_df), key=repr) == sorted(expected, key=repr)


def test_rejected_files_and_records_are_reported(spark, tmp_path):
    # The first file deliberately contains an unterminated quote.
    lines = [
        "2026-01-02,A,1,",
        "2026-02-30,A,1,",
        "2026-01-02,,1,",
        "2026-01-02,A,1e3,",
        "a,b",
    ]
    uploads_df = create_uploads_df(
        spark,
        ("broken.csv", HEADER + '"never closed,1,2\n'),
        ("mixed.CSV", HEADER + "\n".join(lines)),
        ("plan.xlsx", HEADER + lines[0]),
    )

    valid_table, rejected_table = import_uploads(uploads_df, str(tmp_path))

    assert collect_tuples(valid_table.read().select("upload_id", "plan_date")) == [
        (1, date(2026, 1, 2))
    ]
    assert collect_tuples(
        rejected_table.read().select("upload_id", "record_no", "reason")
    ) == [
        (0, 1, "bad_field_count"),
        (1, 2, "bad_date"),
        (1, 3, "bad_brand"),
        (1, 4, "bad_amount"),
        (1, 5, "bad_field_count"),
        (2, None, "bad_file_type"),
    ]


def test_long_files_and_fields_are_not_truncated(spark):
    note = '""a,\n' * 50_000
    body = HEADER + "2026-01-02,A,1,\n" * 5000 + f'2026-01-02,A,1,"{note}"'

    rows = collect_records(
        get_valid_records(
            validate_uploads(create_uploads_df(spark, ("long.csv", body)))
        )
    )

    assert len(rows) == 5001
    assert {row["note"] for row in rows} == {None, note.replace('""', '"')}


def test_revenue_plan_upsert_is_order_independent_and_idempotent(
    spark, odd_data, tmp_path
):
    files = read_input_rows(odd_data, "upload_files")
    recent_files = [
        file for file in files if file["uploaded_at"].date() > odd_tables.DAYS[0]
    ]
    store = RevenuePlanStore(spark, str(tmp_path))

    for batch in (recent_files, files, recent_files):
        store.apply(create_df(spark, INPUT_TABLES["upload_files"], batch))

    assert_same_rows(
        store.plan.read(), run_reference_sql(odd_data, "upload_plan_upsert")
    )
