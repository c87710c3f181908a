"""Producer that enriches site actions with catalog data and publishes them as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import format_utc
from tillstream.plans.reports.stored import read_daily_totals
from tillstream.session import materialize, new_scratch_folder
from tillstream.sources.catalog import get_latest_products, enrich_with_products
from tillstream.sources.dataset import read_table, stream_table
from tillstream.sources.payloads import PAYLOAD_FIELDS
from tillstream.sources.topic import FolderTopic, Topic
from tillstream.streaming.ingest import start_warehouse_ingest
from tillstream.streaming.runner import CONTINUOUS, UNTIL_DRAINED, Pace, finish
from tillstream.warehouse import Warehouse


def to_messages(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Serialize each action as a JSON message keyed by user ID, omitting null fields."""
    formatted_ts = format_utc("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    events = enrich_with_products(
        actions, materialize(get_latest_products(catalog))
    ).withColumns(
        {
            "timestamp": F.concat(
                F.replace(formatted_ts, F.lit(".000000")), F.lit("+00:00")
            ),
            "referrer": F.nullif(F.col("referrer"), F.lit("")),
        }
    )
    payload = F.to_json(F.struct(*PAYLOAD_FIELDS), {"ignoreNullFields": "true"})
    return events.select(
        F.col("user_id").cast("binary").alias("message_key"),
        payload.cast("binary").alias("payload"),
    )


def start_publishing(
    actions: DataFrame,
    catalog: DataFrame,
    topic: Topic,
    checkpoint_dir: str,
    trigger: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Publish a stream of actions enriched with product attributes from ``catalog``."""
    return trigger.start(topic.writer(to_messages(actions, catalog)), checkpoint_dir)


def publish_actions_to_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish site actions to a file-backed topic and return the messages as text.

    Product events include their catalog attributes, so consumers need no catalog lookup. All of a
    user's messages go to the same partition. ``field_names`` lists the keys of each payload.
    """
    topic = _publish(spark, data_dir, out_dir or new_scratch_folder(spark, "shop"))
    payload = F.col("payload").cast("string")
    return topic.read(spark).select(
        F.get_json_object(payload, "$.event_id").alias("event_id"),
        "topic",
        F.col("message_key").cast("string").alias("message_key"),
        payload.alias("payload"),
        F.array_join(F.sort_array(F.json_object_keys(payload)), ",").alias(
            "field_names"
        ),
    )


def actions_to_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish site actions, ingest the topic and return daily totals for each table."""
    warehouse = Warehouse(spark, out_dir)
    finish(
        start_warehouse_ingest(
            _publish(spark, data_dir, warehouse.root), warehouse, UNTIL_DRAINED
        )
    )
    return read_daily_totals(warehouse)


def _publish(spark: SparkSession, data_dir: str, root: str) -> FolderTopic:
    topic = FolderTopic(f"{root}/topic")
    actions = stream_table(spark, data_dir, "site_actions")
    catalog = read_table(spark, data_dir, "catalog_entries")
    finish(
        start_publishing(
            actions, catalog, topic, f"{root}/checkpoints/publish", UNTIL_DRAINED
        )
    )
    return topic
