"""Test catalog loading, publishing of enriched messages, and folder-backed and Kafka topics."""

import json
from collections import Counter

from pyspark.sql import functions as F

from tests.support import (
    START,
    append_parquet_file,
    run_reference_sql,
    make_event,
    create_df,
    collect_records,
    read_input_rows,
    collect_tuples,
)
from tillstream.functions.events import PRODUCT_EVENTS
from tillstream.plans.catalog.products import catalog_flatten
from tillstream.schemas import TOPIC_MESSAGES
from tillstream.sources.catalog import PRODUCT_ATTRIBUTES
from tillstream.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    resolve_topic,
)
from tillstream.streaming.publish import publish_actions_to_topic
from tillstream.streaming.runner import UNTIL_DRAINED, finish, start_stream


def reference_payloads(data_dir):
    catalog = {
        row["product_id"]: row
        for row in collect_records(run_reference_sql(data_dir, "last_listings"))
    }
    for row in read_input_rows(data_dir, "site_actions"):
        if row["event_type"] in PRODUCT_EVENTS and row["product_id"] in catalog:
            row |= {
                name: catalog[row["product_id"]][name] for name in PRODUCT_ATTRIBUTES
            }
        row |= {
            "timestamp": row["timestamp"].isoformat(),
            "referrer": row["referrer"] or None,
        }
        yield {name: value for name, value in row.items() if value is not None}


def to_multiset(payloads):
    return Counter(frozenset(payload.items()) for payload in payloads)


def test_each_action_becomes_one_json_message(spark, any_data, tmp_path):
    rows = collect_records(publish_actions_to_topic(spark, any_data, str(tmp_path)))

    payloads = [json.loads(row["payload"]) for row in rows]
    assert to_multiset(payloads) == to_multiset(reference_payloads(any_data))
    for row, payload in zip(rows, payloads):
        assert (row["event_id"], row["message_key"]) == (
            payload["event_id"],
            payload["user_id"],
        )
        assert (row["topic"], row["field_names"]) == (
            "raw_events",
            ",".join(sorted(payload)),
        )
        assert "\\u" not in row["payload"]

    published_df = FolderTopic(str(tmp_path / "topic")).read(spark)
    key_partition_pairs = collect_tuples(
        published_df.select("message_key", "msg_partition").distinct()
    )
    assert len(key_partition_pairs) == len(dict(key_partition_pairs))
    assert set(dict(key_partition_pairs).values()) == {0, 1, 2}


def test_replayed_batch_does_not_publish_duplicates(spark, tmp_path):
    append_parquet_file(tmp_path, "site_actions", [make_event("search")])
    append_parquet_file(tmp_path, "catalog_entries", [])
    publish_actions_to_topic(spark, str(tmp_path), str(tmp_path / "out"))
    # Delete the commit log so that the stream treats the batch as incomplete and replays it.
    for commit_file in (tmp_path / "out/checkpoints/publish/commits").iterdir():
        commit_file.unlink()

    assert (
        publish_actions_to_topic(spark, str(tmp_path), str(tmp_path / "out")).count()
        == 1
    )


def test_consumer_can_subscribe_before_the_first_message(spark, tmp_path):
    append_parquet_file(tmp_path, "site_actions", [make_event("search")])
    append_parquet_file(tmp_path, "catalog_entries", [])
    (tmp_path / "topic").mkdir()
    messages_df = FolderTopic(str(tmp_path / "topic")).subscribe(spark)
    publish_actions_to_topic(spark, str(tmp_path), str(tmp_path))
    received = []

    def collect_batch(batch_df, _):
        received.extend(collect_tuples(batch_df.select("topic", "message_key")))

    finish(
        start_stream(
            messages_df, collect_batch, str(tmp_path / "progress"), UNTIL_DRAINED
        )
    )

    assert received == [("raw_events", b"u1")]


def test_catalog_can_be_read_from_nested_json(spark, tmp_path):
    product = {
        "id": "p1",
        "name": "Шляпа",
        "brand": "Acme",
        "price": 990,
        "url": "/p1",
        "extra": 1,
    }
    categories = [
        {"id": "c0", "products": []},
        {"id": "c1", "name": "Hats", "products": [product, {}]},
    ]
    catalog_path = tmp_path / "catalog.json"
    catalog_path.write_text(json.dumps({"categories": categories}, indent=2))

    assert collect_tuples(catalog_flatten(spark, str(tmp_path), str(catalog_path))) == [
        (2, 1, "c1", "Hats", "p1", "Шляпа", "Acme", 990, "/p1"),
        (2, 2, "c1", "Hats", None, None, None, None, None),
    ]


def test_kafka_topic_reads_from_earliest_offset_and_writes_with_acks_all():
    topic = resolve_topic("kafka://one.example:9092,two.example:9092/clicks")

    assert topic == KafkaTopic("one.example:9092,two.example:9092", "clicks")
    assert topic.reader_options().items() >= {
        ("kafka.bootstrap.servers", topic.servers),
        ("subscribe", "clicks"),
        ("startingOffsets", "earliest"),
    }
    assert topic.writer_options().items() >= {
        ("topic", "clicks"),
        ("kafka.acks", "all"),
    }


def test_kafka_backlog_is_summed_over_partitions(spark):
    source_progress = {
        "latestOffset": {"raw_events": {"0": 10, "1": 7, "2": 4}},
        "endOffset": {"raw_events": {"0": 4, "1": 7}},
    }

    assert (
        KafkaTopic("one.example:9092").backlog(
            spark, {"sources": [source_progress]}, consumed=0
        )
        == 10
    )


def test_kafka_records_are_mapped_to_topic_messages_schema(spark):
    columns = {
        "key": "binary",
        "value": "binary",
        "topic": "string",
        "partition": "int",
    }
    record = {"key": b"u1", "value": b"{}", "topic": "clicks", "partition": 2}
    kafka_df = create_df(spark, columns, [record]).withColumns(
        {"offset": F.lit(7).cast("bigint"), "timestamp": F.lit(START)}
    )

    messages_df = from_kafka_records(kafka_df)

    assert messages_df.dtypes == list(TOPIC_MESSAGES.items())
    assert collect_tuples(messages_df) == [(7, 2, "clicks", START, b"u1", b"{}")]
