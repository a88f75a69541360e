"""Topics: append-only streams of binary messages, backed by a Parquet folder or by Kafka.

A topic's address is `kafka://host:port/name`, a folder, or `folder#name` for one of several topics
that share a folder. To read several topics, separate their names with commas.
"""

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    spark_partition_id,
    when,
)

from tallyloom import storage
from tallyloom.functions.text import message_payload
from tallyloom.session import core_count, create_empty_df
from tallyloom.sinks.parts import Part, PartFolder
from tallyloom.sources.files import stream_files

MESSAGE_SCHEMA = (
    "message_id bigint, topic string, published_at timestamp, payload binary"
)
KAFKA_SCHEME = "kafka://"
KAFKA_BATCH_MESSAGES_PER_CORE = 1_000_000

# Folder topic message ID layout, from high to low bits: part number, partition ID, row index.
_TASK_BITS = 16
_ROW_BITS = 27


class FolderTopic:
    """A topic backed by a folder of Parquet files. Supports one publisher at a time per folder."""

    def __init__(self, spark: SparkSession, address: str):
        self.spark = spark
        self.folder, _, self.name = address.partition("#")

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream all existing and new messages."""
        return self._own(
            stream_files(
                self.spark, self.folder, "parquet", MESSAGE_SCHEMA, files_per_batch
            )
        )

    def read(self) -> DataFrame:
        """Read the messages published so far."""
        if not storage.exists(self.spark, self.folder):
            return create_empty_df(self.spark, MESSAGE_SCHEMA)
        reader = self.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return self._own(reader.parquet(self.folder))

    def publish(self, rows: DataFrame, part: Part) -> None:
        """Publish each row's `message` as UTF-8. This streaming sink is exactly-once."""
        partition_id = spark_partition_id().cast("bigint")
        row_index = monotonically_increasing_id() - shiftleft(partition_id, 33)
        base_id = len(self._part_names) << (_TASK_BITS + _ROW_BITS)
        message_id = when(
            col("row") < 1 << _ROW_BITS,
            base_id + shiftleft(partition_id, _ROW_BITS) + col("row"),
        ).otherwise(raise_error("too many messages in one task; lower files_per_batch"))
        indexed_df = rows.coalesce(1 << _TASK_BITS).withColumn("row", row_index)
        messages = indexed_df.select(
            message_id.alias("message_id"),
            lit(self.name or self.folder.rstrip("/").rsplit("/", 1)[-1]).alias("topic"),
            current_timestamp().alias("published_at"),
            message_payload(col("message")).alias("payload"),
        )
        # Published messages cannot be retracted, so each closing part gets a unique name.
        name = f"{part.name}-{part.batch_id}" if part.closing else part.name
        PartFolder(self.spark, self.folder, MESSAGE_SCHEMA).write_once(messages, name)
        self._part_names.add(name)

    @cached_property
    def _part_names(self) -> set[str]:
        """The published part names. Safe to cache because this instance is the only publisher."""
        return set(PartFolder(self.spark, self.folder, MESSAGE_SCHEMA).names())

    def _own(self, messages: DataFrame) -> DataFrame:
        return (
            messages.filter(col("topic").isin(self.name.split(",")))
            if self.name
            else messages
        )


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    def __init__(self, spark: SparkSession, address: str):
        self.spark = spark
        servers, _, self.name = address.removeprefix(KAFKA_SCHEME).partition("/")
        self.options = {"kafka.bootstrap.servers": servers}

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream from the earliest offsets, limiting batches by message count, not file count."""
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=core_count(self.spark) * KAFKA_BATCH_MESSAGES_PER_CORE,
            **self.options,
        )
        return self.as_messages(reader.load())

    def read(self) -> DataFrame:
        """Read the messages still retained by the broker."""
        reader = self.spark.read.format("kafka").options(
            subscribe=self.name, **self.options
        )
        return self.as_messages(reader.load())

    def publish(self, rows: DataFrame, part: Part) -> None:
        """Publish each row's `message` as UTF-8. This streaming sink is at-least-once."""
        records = rows.select(message_payload(col("message")).alias("value"))
        records.write.format("kafka").options(topic=self.name, **self.options).save()

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, deriving each ID from the offset and partition."""
        return records.select(
            (shiftleft("offset", _TASK_BITS) + col("partition")).alias("message_id"),
            "topic",
            col("timestamp").alias("published_at"),
            col("value").alias("payload"),
        )


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Return the Kafka or folder topic for an address."""
    return (KafkaTopic if address.startswith(KAFKA_SCHEME) else FolderTopic)(
        spark, address
    )


def subscribe(spark: SparkSession, subscription: str, topic: str) -> None:
    """Create a subscription: a folder that stores a topic address and one job's checkpoint."""
    if not storage.exists(spark, f"{subscription}/topic"):
        storage.write_text_atomic(spark, subscription, "topic", topic)
    elif storage.read_text_file(spark, subscription, "topic") != topic:
        raise ValueError(f"{subscription} is a subscription to another topic")


def open_input(
    spark: SparkSession,
    topic: str | None,
    subscription: str | None,
    *outputs: str,
    purpose: str = "",
) -> tuple[Topic, str]:
    """Return the input topic and its checkpoint location. `subscription` takes precedence.

    If only a topic is given, the checkpoint is stored under the first folder in `outputs`, so a
    later run with the same topic and `purpose` resumes from it.
    """
    if subscription:
        address = storage.read_text_file(spark, subscription, "topic")
        return open_topic(spark, address), f"{subscription}/checkpoint"
    if topic:
        output_dir = next(
            output for output in outputs if not output.startswith(KAFKA_SCHEME)
        )
        digest = hashlib.sha256(
            f"{topic.rstrip('/')} {purpose.rstrip('/')}".encode()
        ).hexdigest()
        return (
            open_topic(spark, topic),
            f"{output_dir.partition('#')[0]}/_checkpoints/{digest[:16]}",
        )
    raise ValueError("a topic or a subscription is required")
