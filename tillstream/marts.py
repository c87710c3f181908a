"""Aggregate table definitions: the four data marts and the ingestion stage counters.

Each definition is shared by the bulk build, streaming, merge and rebuild paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import utc_day, utc_hour
from tillstream.functions.columns import alias_columns
from tillstream.functions.events import FUNNEL_STEPS, count_events, sales_measures
from tillstream.functions.sketches import user_hll_sketch
from tillstream.schemas import FUNNEL_MEASURES, SALES_MEASURES
from tillstream.sources.payloads import STAGES, stage_counts
from tillstream.storage.layout import Layout, partition_by_day, partition_by_month
from tillstream.storage.summary import Summary

_MONTHLY_PARTITION = partition_by_month("event_month", "event_date")


def _aggregate_daily_events(events: DataFrame) -> DataFrame:
    return events.groupBy(utc_day().alias("event_date"), "event_type", "device").agg(
        F.count("*").alias("event_count"), user_hll_sketch().alias("unique_users")
    )


def _aggregate_category_sales(events: DataFrame) -> DataFrame:
    # Pre-aggregate by name so that the pass over the events stays a hash aggregation; max() on a
    # string column would force a sort aggregation.
    sales_by_name_df = (
        events.where(F.col("category_id").isNotNull())
        .groupBy(utc_day().alias("event_date"), "category_id", "category_name")
        .agg(*sales_measures())
    )
    return sales_by_name_df.groupBy("event_date", "category_id").agg(
        F.coalesce(F.max("category_name"), F.lit("")).alias("category_name"),
        *(F.sum(measure).alias(measure) for measure in SALES_MEASURES),
    )


def _aggregate_brand_sales(events: DataFrame) -> DataFrame:
    branded_df = events.where(F.col("brand").isNotNull())
    return branded_df.groupBy(utc_day().alias("event_date"), "brand").agg(
        *sales_measures()
    )


def _aggregate_funnel_steps(events: DataFrame) -> DataFrame:
    step_counts = [
        count_events(step).alias(name)
        for step, name in zip(FUNNEL_STEPS, FUNNEL_MEASURES)
    ]
    return events.groupBy(utc_hour().alias("event_hour")).agg(*step_counts)


def _aggregate_stage_counts(decoded: DataFrame) -> DataFrame:
    hourly_df = decoded.groupBy(utc_hour("broker_ts").alias("broker_hour")).agg(
        *stage_counts()
    )
    stage_structs, received = [], F.col("messages")
    for stage in STAGES:
        counts = {
            "received": received,
            "sent": received - F.col(stage),
            "dropped": F.col(stage),
        }
        stage_structs.append(
            F.struct(F.lit(stage).alias("stage"), *alias_columns(counts))
        )
        received = counts["sent"]
    return hourly_df.select("broker_hour", F.inline(F.array(*stage_structs)))


DAILY_EVENTS = Summary(
    "daily_events_summary",
    Layout(
        {
            "event_date": "date",
            "event_type": "string",
            "device": "string",
            "event_count": "bigint",
            "unique_users": "binary",
        },
        order=("event_date", "event_type", "device"),
        split=_MONTHLY_PARTITION,
    ),
    _aggregate_daily_events,
)

CATEGORY_STATS = Summary(
    "category_stats",
    Layout(
        {"event_date": "date", "category_id": "string", "category_name": "string"}
        | SALES_MEASURES,
        order=("event_date", "category_id"),
        split=_MONTHLY_PARTITION,
    ),
    _aggregate_category_sales,
)

BRAND_STATS = Summary(
    "brand_stats",
    Layout(
        {"event_date": "date", "brand": "string"} | SALES_MEASURES,
        order=("event_date", "brand"),
        split=_MONTHLY_PARTITION,
    ),
    _aggregate_brand_sales,
)

CONVERSION_FUNNEL = Summary(
    "conversion_funnel",
    Layout(
        {"event_hour": "timestamp"} | FUNNEL_MEASURES,
        order=("event_hour",),
        split=partition_by_day("event_date", "event_hour"),
    ),
    _aggregate_funnel_steps,
)

MARTS = (DAILY_EVENTS, CATEGORY_STATS, BRAND_STATS, CONVERSION_FUNNEL)

# Unlike the marts, this is computed from all decoded messages, valid or not.
STAGE_COUNTERS = Summary(
    "stage_counters",
    Layout(
        {
            "broker_hour": "timestamp",
            "stage": "string",
            "received": "bigint",
            "sent": "bigint",
            "dropped": "bigint",
        },
        order=("broker_hour", "stage"),
        split=partition_by_day("broker_date", "broker_hour"),
    ),
    _aggregate_stage_counts,
)


def sketch_user_lists(increments_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate daily mart rows by ``keys``, converting ``user_ids`` to the stored HLL sketches.

    Input without a ``user_ids`` column is returned unchanged.
    """
    if "user_ids" not in increments_df.columns:
        return increments_df
    exploded_df = increments_df.select(
        "*", F.posexplode_outer("user_ids").alias("index", "user_id")
    )
    first_row_event_count = F.when(
        F.coalesce("index", F.lit(0)) == 0, F.col("event_count")
    )
    return exploded_df.groupBy(*keys).agg(
        F.sum(first_row_event_count).alias("event_count"),
        user_hll_sketch().alias("unique_users"),
    )
