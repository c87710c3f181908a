"""Revenue plans that analysts upload as CSV or TSV files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import floor_div
from tillstream.functions.columns import with_pushdown_barrier
from tillstream.functions.numbers import is_decimal_text, is_finite

# Supported file extensions and their field separators.
SEPARATORS = {"csv": ",", "tsv": "\t"}
PLAN_RECORDS = {
    "upload_id": "bigint",
    "plan_date": "date",
    "brand": "string",
    "planned_revenue": "double",
    "note": "string",
}
RECORDS_PER_SLICE = 1000

_FILE_COLUMNS = ("upload_id", "file_name", "uploaded_at")
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each file in a directory as an upload row, keyed by path and modification time."""
    return spark.read.load(path, format="binaryFile").select(
        F.xxhash64("path", "modificationTime").alias("upload_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("uploaded_at"),
        F.col("content").cast("string").alias("body"),
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return one typed row per record or rejected file, with a nullable rejection ``reason``.

    Files are split into records independently, so malformed quoting cannot affect other files.
    Records are then repartitioned in slices so that large files are validated in parallel.
    """
    files = uploads.withColumn(
        "ending", F.lower(F.regexp_extract("file_name", r"\.([^.]*)\z", 1))
    )
    is_unsupported_file = ~F.col("ending").isin(*SEPARATORS)
    # Unsupported files have a null record array, which explodes to one row with a null position.
    exploded = F.posexplode_outer(_dispatch_by_format(_split_records)).alias(
        "record_no", "record"
    )
    records = (
        files.select(*_FILE_COLUMNS, "ending", exploded)
        .where(is_unsupported_file | (F.col("record_no") > 0))
        .repartition("upload_id", floor_div(F.col("record_no"), RECORDS_PER_SLICE))
        .withColumn("fields", _dispatch_by_format(_parse_fields))
    )

    day = F.col("fields.day")
    amount = F.col("fields.amount")
    typed_columns = {
        "plan_date": F.when(
            day.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), day.try_cast("date")
        ),
        "brand": F.col("fields.brand"),
        "planned_revenue": F.when(is_decimal_text(amount), amount.try_cast("double")),
        "note": F.col("fields.note"),
    }
    reason = (
        F.when(is_unsupported_file, "bad_file_type")
        .when(F.col("fields.miscounted").isNotNull(), "bad_field_count")
        .when(typed_columns["plan_date"].isNull(), "bad_date")
        .when(typed_columns["brand"].isNull(), "bad_brand")
        .when(
            ~is_finite(typed_columns["planned_revenue"]).eqNullSafe(True), "bad_amount"
        )
    )
    return records.select(
        *_FILE_COLUMNS,
        "record_no",
        "record",
        with_pushdown_barrier({"reason": reason, **typed_columns}),
    )


def get_valid_records(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select(
        *PLAN_RECORDS, "uploaded_at"
    )


def get_rejections(validated: DataFrame) -> DataFrame:
    columns = ("upload_id", "file_name", "record_no", "reason", "record")
    return validated.where(F.col("reason").isNotNull()).select(*columns)


def _dispatch_by_format(build_expr: Callable[[str], Column]) -> Column:
    """Apply ``build_expr`` with the separator for each row's file type; null if unsupported."""
    formats = SEPARATORS.items()
    return F.coalesce(
        *(F.when(F.col("ending") == ext, build_expr(sep)) for ext, sep in formats)
    )


def _split_records(separator: str) -> Column:
    """Split ``body`` into non-empty records, preserving line breaks inside quoted fields."""
    field_pattern = rf'(?:"(?:[^"]++|"")*+")?+(?:[^{separator}\r\n]++|\r(?!\n))*+'
    record_pattern = rf"({field_pattern}(?:{separator}{field_pattern})*+)(?:\r?\n)?"
    body = F.regexp_replace("body", _BYTE_ORDER_MARK, "")
    return F.array_remove(F.regexp_extract_all(body, F.lit(record_pattern)), "")


def _parse_fields(separator: str) -> Column:
    """Parse a record into four string fields, with empty fields as null."""
    options = {
        "sep": separator,
        "escape": '"',
        "columnNameOfCorruptRecord": "miscounted",
    }
    schema = "day string, brand string, amount string, note string, miscounted string"
    return F.from_csv("record", schema, options)
