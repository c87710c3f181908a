"""Metric page ingestion and exposition, and detection of failed scrapes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.defaults import AS_OF
from tillstream.functions.clock import (
    seconds_between,
    shift_timestamp,
    time_bucket_index,
    utc_day,
)
from tillstream.functions.labels import to_label_set, series_name
from tillstream.plans.monitoring.dashboard import build_panels_from_table
from tillstream.plans.monitoring.series import (
    RATE_WINDOW,
    get_latest_samples,
    filter_valid_samples,
)
from tillstream.session import materialize, new_scratch_folder
from tillstream.sources.dataset import read_table, stream_table
from tillstream.sources.metric_pages import (
    TARGET_LABELS,
    parse_pages,
    format_sample_line,
)
from tillstream.storage.table import Table
from tillstream.streaming.runner import UNTIL_DRAINED, finish, start_stream
from tillstream.warehouse import Warehouse


def ingest_metric_pages(pages: DataFrame, root: str | None) -> Table:
    """Append the samples of a stream of pages to the metric table of the warehouse at ``root``.

    A later run adds only the new pages.
    """
    warehouse = Warehouse(pages.sparkSession, root)
    table = warehouse.metrics
    checkpoint_dir = warehouse.progress_folder("metric_pages")
    finish(
        start_stream(parse_pages(pages), table.append, checkpoint_dir, UNTIL_DRAINED)
    )
    return table


def format_exposition(samples: DataFrame) -> DataFrame:
    """Return the latest sample of each series, with its ``line`` in the text exposition format."""
    return get_latest_samples(filter_valid_samples(samples)).select(
        "metric",
        series_name().alias("series"),
        "ts",
        "value",
        format_sample_line().alias("line"),
    )


def find_scrape_gaps(
    samples: DataFrame, threshold: timedelta = RATE_WINDOW
) -> DataFrame:
    """Find gaps longer than ``threshold`` between a target's consecutive sample timestamps.

    Such a gap cannot fit inside a time bucket of that width, so only each bucket's first and last
    timestamps are needed.
    """
    target_columns = [
        F.coalesce(F.col("labels")[name], F.lit("")).alias(name)
        for name in TARGET_LABELS
    ]
    buckets = samples.groupBy(*target_columns, time_bucket_index("ts", threshold)).agg(
        F.min("ts").alias("gap_end"), F.max("ts").alias("last")
    )
    target_window = Window.partitionBy(*TARGET_LABELS).orderBy("gap_end")
    return (
        buckets.select(
            *TARGET_LABELS,
            F.lag("last").over(target_window).alias("gap_start"),
            "gap_end",
        )
        .where(F.col("gap_end") > shift_timestamp("gap_start", threshold))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def compute_availability(pages: DataFrame) -> DataFrame:
    """Compute the scrape count, failure count and success rate per day and target."""
    is_failed = F.col("body").isNull()
    return pages.groupBy(
        utc_day("scraped_at").alias("scrape_date"), *TARGET_LABELS
    ).agg(
        F.count("*").alias("scrapes"),
        F.count_if(is_failed).alias("failures"),
        (F.count("body") / F.count("*")).alias("uptime"),
        F.max(F.when(is_failed, F.col("scraped_at"))).alias("last_failure"),
    )


def scrape_to_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest scraped metric pages into a warehouse's metrics table and return their samples.

    Each scrape also produces an ``up`` sample, which is 0 on failure. Lines without a timestamp
    default to the scrape time. ``series`` contains the labels sorted by name.
    """
    table = ingest_metric_pages(stream_table(spark, data_dir, "scrape_pages"), out_dir)
    series = series_name(to_label_set()).alias("series")
    scraped_samples = table.read().where(F.col("scrape_id").isNotNull())
    return scraped_samples.select("scrape_id", "metric", series, "ts", "value")


def scrape_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run monitoring end to end: ingest the scraped pages, then build the four dashboard panels."""
    return build_panels_from_table(
        ingest_metric_pages(stream_table(spark, data_dir, "scrape_pages"), out_dir),
        as_of,
    )


def metrics_exposition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the latest value of every series as text files for an external scraper.

    The files are written to a new directory. Returns each sample together with its ``line``.
    """
    lines = materialize(
        format_exposition(read_table(spark, data_dir, "metric_samples"))
    )
    page = lines.sortWithinPartitions("metric", "series").select("line")
    page.write.text(out_dir or new_scratch_folder(spark, "metric-page"))
    return lines


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps of more than a minute in each collector's samples.

    Rates cannot be computed across these gaps, which explains missing data in the charts. Time
    before a collector's first sample or after its last does not count as a gap.
    """
    return find_scrape_gaps(read_table(spark, data_dir, "metric_samples"))


def target_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each collector's daily scrape success rate, to identify unreliable collectors."""
    return compute_availability(read_table(spark, data_dir, "scrape_pages"))
