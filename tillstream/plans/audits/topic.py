"""Profile raw topic messages, including invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import sum_where
from tillstream.sources.dataset import read_table
from tillstream.sources.json_objects import json_value_type, with_parsed_payload
from tillstream.sources.payloads import PAYLOAD_FIELDS


def compute_partition_stats(messages: DataFrame) -> DataFrame:
    """Compute the size, missing offset count and key skew of each topic partition."""
    key_stats = messages.groupBy("msg_partition", "message_key").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(F.coalesce(F.length("payload"), F.lit(0))).alias("payload_bytes"),
    )
    has_key = F.col("message_key").isNotNull()
    message_count = F.col("messages")
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    total = F.sum("messages")
    return key_stats.groupBy("msg_partition").agg(
        total.alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - total).alias("missing_offsets"),
        F.sum("payload_bytes").alias("payload_bytes"),
        sum_where(~has_key, "messages").alias("null_keys"),
        F.count("message_key").alias("distinct_keys"),
        F.min_by(
            "message_key", F.when(has_key, F.struct(-message_count, "message_key"))
        ).alias("top_key"),
        F.max(F.when(has_key, message_count).otherwise(0)).alias("top_key_messages"),
    )


def compute_field_usage(messages: DataFrame) -> DataFrame:
    """Compute message counts and first/last seen times per top-level field and JSON type."""
    entries = F.explode(F.try_variant_get("document", "$", "map<string, variant>"))
    fields = with_parsed_payload(messages).select(
        "broker_ts", entries.alias("field_name", "value")
    )
    usage = fields.groupBy(
        "field_name", json_value_type(F.col("value")).alias("kind")
    ).agg(
        F.count("*").alias("messages"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
    )
    return usage.withColumn("known", F.col("field_name").isin(*PAYLOAD_FIELDS))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's size, missing offsets and most frequent key.

    Invalid messages are included. Missing offsets may indicate data loss, and a hot key can explain
    consumer lag.
    """
    return compute_partition_stats(read_table(spark, data_dir, "topic_messages"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count top-level payload fields by JSON value type.

    ``known`` indicates whether ingestion stores the field. New fields and unexpected types, along
    with their first-seen times, help detect producer schema drift.
    """
    return compute_field_usage(read_table(spark, data_dir, "topic_messages"))
