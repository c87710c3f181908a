"""Import revenue plans, maintain the latest targets and compare them with actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.events import CHECKOUT, is_event_type
from tillstream.marts import BRAND_STATS
from tillstream.session import cached, materialize, run_concurrently, new_scratch_folder
from tillstream.sources.dataset import read_table
from tillstream.sources.uploads import (
    PLAN_RECORDS,
    validate_uploads,
    get_valid_records,
    get_rejections,
)
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import Layout, partition_by_month
from tillstream.storage.table import Table

PLAN_KEY = ["plan_date", "brand"]
_MONTHLY_PARTITION = partition_by_month("plan_month", "plan_date")
_TARGET_COLUMNS = {
    name: PLAN_RECORDS[name] for name in (*PLAN_KEY, "planned_revenue", "upload_id")
}

RECORDS_LAYOUT = Layout(PLAN_RECORDS, order=PLAN_KEY, split=_MONTHLY_PARTITION)
REJECTIONS_LAYOUT = Layout(
    {
        "upload_id": "bigint",
        "file_name": "string",
        "record_no": "int",
        "reason": "string",
        "record": "string",
    },
    order=("upload_id", "record_no"),
)
TARGETS_LAYOUT = Layout(
    {**_TARGET_COLUMNS, "uploaded_at": "timestamp"},
    order=PLAN_KEY,
    split=_MONTHLY_PARTITION,
)
PLAN_LAYOUT = Layout(
    {**_TARGET_COLUMNS, "uploads": "bigint"}, order=PLAN_KEY, split=_MONTHLY_PARTITION
)


def sum_targets_by_file(uploads: DataFrame) -> DataFrame:
    """Sum planned revenue from valid records per file, day and brand."""
    records = get_valid_records(validate_uploads(uploads))
    per_file = records.groupBy(*PLAN_KEY, "upload_id", "uploaded_at")
    return per_file.agg(F.sum("planned_revenue").alias("planned_revenue"))


def get_latest_targets(targets: DataFrame) -> DataFrame:
    """Return the most recently uploaded target and the upload count for each day and brand."""
    latest = F.max(F.struct("uploaded_at", "upload_id", "planned_revenue")).alias(
        "newest"
    )
    plan = targets.groupBy(PLAN_KEY).agg(latest, F.count("*").alias("uploads"))
    return plan.select(
        *PLAN_KEY, "newest.planned_revenue", "newest.upload_id", "uploads"
    )


def compute_attainment(plan: DataFrame, brand_sales: DataFrame) -> DataFrame:
    """Compare planned and actual revenue for each day and brand with a target or sales."""
    targets = plan.select(
        F.col("plan_date").alias("event_date"), "brand", "planned_revenue"
    )
    actuals = brand_sales.where(F.col("purchases") > 0).select(
        "event_date", "brand", "total_revenue"
    )
    actual = F.coalesce("total_revenue", F.lit(0.0))
    target = F.col("planned_revenue")
    return targets.join(actuals, ["event_date", "brand"], "full").select(
        "event_date",
        "brand",
        target,
        actual.alias("actual_revenue"),
        F.when(target > 0, actual / target).alias("attainment"),
    )


class RevenuePlanStore:
    """Persistent revenue plan with idempotent, order-independent updates.

    An append-only ledger stores every file's targets. Plan rows affected by new files are
    recomputed from it and upserted, so a retry recovers from a failure between the two writes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = Table(spark, f"{root}/uploads/plan_figures", TARGETS_LAYOUT)
        self.plan = KeyedTable(spark, f"{root}/uploads/revenue_plan", PLAN_LAYOUT)

    def apply(self, uploads: DataFrame) -> None:
        incoming = materialize(sum_targets_by_file(uploads))
        partitions = TARGETS_LAYOUT.partitions_of(incoming)
        existing = self.ledger.read(self.ledger.parts(partitions))
        self.ledger.append(
            incoming.join(existing, [*PLAN_KEY, "upload_id"], "left_anti")
        )
        latest = get_latest_targets(self.ledger.read(self.ledger.parts(partitions)))
        self.plan.upsert(
            latest.join(incoming.select(PLAN_KEY).distinct(), PLAN_KEY, "left_semi")
        )


def import_uploads(uploads: DataFrame, root: str | None) -> tuple[Table, Table]:
    """Write valid records to one table, and rejected files and records to another."""
    spark = uploads.sparkSession
    root = root or new_scratch_folder(spark, "uploads")
    records = Table(spark, f"{root}/uploads/plan_records", RECORDS_LAYOUT)
    rejections = Table(spark, f"{root}/uploads/refusals", REJECTIONS_LAYOUT)
    with cached(validate_uploads(uploads)) as validated:
        writes = [
            lambda: records.overwrite(get_valid_records(validated)),
            lambda: rejections.overwrite(get_rejections(validated)),
        ]
        run_concurrently(spark, writes)
    return records, rejections


def upload_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import uploaded plan files into a typed table and return its records.

    A record requires a valid date, a brand, a decimal amount and a note, which may be empty.
    Invalid records, and files that are not CSV or TSV, are written to a separate rejections table.
    """
    records, _ = import_uploads(read_table(spark, data_dir, "upload_files"), out_dir)
    return records.read().select(*PLAN_RECORDS)


def upload_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded files and records that fail validation, with their rejection reasons."""
    return get_rejections(validate_uploads(read_table(spark, data_dir, "upload_files")))


def upload_plan_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the older half of the uploads, then the newer half, and return the stored plan.

    The latest file containing a given day and brand sets its target, so analysts can correct a
    plan by uploading only the changed rows. ``uploads`` counts the files containing that key.
    """
    uploads = read_table(spark, data_dir, "upload_files")
    store = RevenuePlanStore(spark, out_dir or new_scratch_folder(spark, "plan"))
    upload_micros = F.unix_micros("uploaded_at")
    median_micros = uploads.agg(F.percentile_approx(upload_micros, 0.5)).first()[0] or 0
    for batch_filter in (upload_micros <= median_micros, upload_micros > median_micros):
        store.apply(uploads.where(batch_filter))
    return store.plan.read()


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare checkout revenue with the current plan per day and brand.

    Includes sales without a target and targets without sales. ``attainment`` is actual divided by
    planned revenue, and is null unless the target is positive.
    """
    plan = get_latest_targets(
        sum_targets_by_file(read_table(spark, data_dir, "upload_files"))
    )
    checkouts = read_table(spark, data_dir, "raw_events").where(is_event_type(CHECKOUT))
    return compute_attainment(plan, BRAND_STATS.of(checkouts))
