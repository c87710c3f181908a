"""The event topic, backed by Kafka or by a directory of Parquet files."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstream.schemas import TOPIC_MESSAGES, to_ddl
from tillstream.session import new_scratch_folder
from tillstream.sources.dataset import stream_files, table_path
from tillstream.storage.files import Folder, literal_paths

EVENT_TOPIC = "raw_events"
PARTITIONS = 3

# Wait for acks from all in-sync replicas, and retry idempotently to avoid duplicates.
PRODUCER_SETTINGS = {
    "acks": "all",
    "retries": "5",
    "retry.backoff.ms": "500",
    "enable.idempotence": "true",
    "compression.type": "lz4",
}

# Partition discovery moves partition columns to the end of the schema. Put the column last up
# front to avoid a schema mismatch in streams that start on an empty directory.
_FOLDER_COLUMNS = dict(
    sorted(TOPIC_MESSAGES.items(), key=lambda item: item[0] == "msg_partition")
)

# The minimum input size per decoding task, and the size at which Spark splits files automatically.
_MIN_TASK_BYTES = 2**18
_FILE_SPLIT_BYTES = 2**27


class Topic(Protocol):
    name: str

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream ``TOPIC_MESSAGES`` rows, starting from the earliest if there is no checkpoint."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream with binary ``message_key`` and ``payload`` columns."""

    def backlog(self, spark: SparkSession, progress: Mapping, consumed: int) -> int:
        """Return the consumer lag in messages, given a progress report and the consumed count."""


class _RowCounter:
    """Incremental row count over a growing set of files. Each file is counted once."""

    def __init__(self) -> None:
        self._counted: set[str] = set()
        self._rows = 0

    def total(self, rows: DataFrame) -> int:
        if new_files := set(rows.inputFiles()) - self._counted:
            paths = literal_paths(map(unquote, new_files))
            self._rows += (
                rows.sparkSession.read.schema(rows.schema).parquet(*paths).count()
            )
            self._counted |= new_files
        return self._rows


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory. Published messages are not assigned offsets.

    The file sink's metadata log makes retries idempotent. It is keyed by batch ID, so a directory
    supports only one producer, which must retain its checkpoint.
    """

    path: str
    name: str = EVENT_TOPIC
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    partitions: int = PARTITIONS
    _tally: _RowCounter = field(
        default_factory=_RowCounter, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, data_dir: str) -> FolderTopic:
        return cls(table_path(data_dir, "topic_messages"))

    def subscribe(self, spark: SparkSession) -> DataFrame:
        limits = self.files_per_batch, self.bytes_per_batch
        messages = stream_files(spark, self.path, _FOLDER_COLUMNS, *limits)
        # Decoding costs far more than a shuffle, so repartition small inputs to use idle cores.
        total_bytes = Folder(spark, self.path).size()
        num_tasks = min(
            spark.sparkContext.defaultParallelism, total_bytes // _MIN_TASK_BYTES
        )
        if (
            total_bytes // _FILE_SPLIT_BYTES < num_tasks
            and self._file_count(spark) < num_tasks
        ):
            return messages.repartition(num_tasks)
        return messages

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(to_ddl(TOPIC_MESSAGES)).parquet(self.path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        records = messages.select(
            F.pmod(F.hash("message_key"), F.lit(self.partitions)).alias(
                "msg_partition"
            ),
            F.lit(self.name).alias("topic"),
            F.current_timestamp().alias("broker_ts"),
            "message_key",
            "payload",
        )
        writer = records.writeStream.format("parquet").partitionBy("msg_partition")
        return writer.option("path", self.path)

    def backlog(self, spark: SparkSession, progress: Mapping, consumed: int) -> int:
        return max(self._tally.total(self.read(spark)) - consumed, 0)

    def in_batches(self, spark: SparkSession, batches: int) -> FolderTopic:
        """Return a topic that streams the same messages in roughly ``batches`` micro-batches.

        Micro-batches read whole files, so a topic with too few files is copied into smaller ones.
        """
        topic = self
        if self._file_count(spark) < batches:
            topic = replace(self, path=new_scratch_folder(spark, "topic"))
            messages = self.read(spark)
            rows_per_file = math.ceil(
                messages.count() / batches / spark.sparkContext.defaultParallelism
            )
            messages.write.option("maxRecordsPerFile", rows_per_file).parquet(
                topic.path
            )
        return replace(
            topic, files_per_batch=math.ceil(topic._file_count(spark) / batches)
        )

    def _file_count(self, spark: SparkSession) -> int:
        return len(self.read(spark).inputFiles())


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. Requires Spark's Kafka connector on the classpath.

    Messages are partitioned by key. The connector is not transactional, so delivery is
    at-least-once: republishing a batch after a crash produces duplicates.
    """

    servers: str
    name: str = EVENT_TOPIC
    messages_per_batch: int = 20_000_000
    messages_per_task: int = 200_000
    client_settings: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        return self._client({}) | {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            # Topics have few partitions and a hot key can skew one, so split each across tasks.
            "maxRecordsPerPartition": str(self.messages_per_task),
        }

    def writer_options(self) -> dict[str, str]:
        return self._client(PRODUCER_SETTINGS) | {"topic": self.name}

    def subscribe(self, spark: SparkSession) -> DataFrame:
        records = (
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )
        return from_kafka_records(records)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        records = messages.selectExpr("message_key AS key", "payload AS value")
        return records.writeStream.format("kafka").options(**self.writer_options())

    def backlog(self, spark: SparkSession, progress: Mapping, consumed: int) -> int:
        source = progress["sources"][0]
        latest, processed = (
            source[key][self.name] for key in ("latestOffset", "endOffset")
        )
        return sum(
            max(offset - processed.get(partition, 0), 0)
            for partition, offset in latest.items()
        )

    def _client(self, settings: Mapping[str, str]) -> dict[str, str]:
        config = {"bootstrap.servers": self.servers, **settings, **self.client_settings}
        return {f"kafka.{key}": value for key, value in config.items()}


def resolve_topic(address: str, batch_size: int | None = None) -> Topic:
    """Resolve ``kafka://<servers>[/<topic>]`` to a ``KafkaTopic``, or a path to a ``FolderTopic``.

    ``batch_size`` limits each micro-batch, in messages for Kafka and in bytes for a directory.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(address, bytes_per_batch=batch_size)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    return KafkaTopic(
        servers, name or EVENT_TOPIC, batch_size or KafkaTopic.messages_per_batch
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to match the ``TOPIC_MESSAGES`` schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        "topic",
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("message_key"),
        F.col("value").alias("payload"),
    )
